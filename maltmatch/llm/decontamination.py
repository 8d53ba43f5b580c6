"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered rarest first. A document that
contains the window must contain one of its first few shingles (the prefix), so only those are
joined (Chaudhuri, Ganti and Kaushik, 2006). Length and position filters prune more candidates (Xiao
et al., 2008), and the rest are verified word by word, so hash collisions cannot affect the result.

The corpus is never exploded into shingles. Tasks first test shingles against a Bloom filter of
bounded size; a very large benchmark only raises the number of false positives that reach the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.functions.arrays import to_list_array
from maltmatch.llm.batches import (
    split_batches,
    expand_sizes,
    find_runs,
    mix64,
    to_struct_array,
)
from maltmatch.llm.columns import evaluate_once
from maltmatch.llm.documents import (
    KEY_TYPE,
    to_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from maltmatch.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedWords
from maltmatch.operators.skew import salted_join
from maltmatch.workspace import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# The Bloom filter sent to tasks has this many bits per shingle, capped at 16 MB.
FILTER_BITS_PER_SHINGLE = 1024
MAX_FILTER_BITS = 1 << 27

# Matches in a long document are verified and merged in parallel, in segments of this many words.
SEGMENT_WORDS = 4096


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_mismatches: int = 0,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``(doc, n_words, n_hit, hits, item_ids)`` per row, where ``doc`` is the document key.

    Text is split into words on ASCII punctuation, control characters and spaces, with A-Z
    lowercased. A window is ``window_words`` consecutive words of a benchmark item
    ``(item_id, text)``, or the whole item if it is shorter. ``hits`` holds the merged
    ``(start, end)`` word ranges that match a window, ``n_hit`` counts the words in those ranges,
    and ``item_ids`` lists the ids of the matched items, sorted as strings.

    A match may differ in up to ``max_mismatches`` words, capped so that at least one shingle of the
    window stays intact. Null and empty texts have no words. Items that share an id count as one,
    and items with a null ``item_id`` produce hits but are not listed. Duplicate rows each get the
    same result, a null ``doc_id`` is a valid key, other columns are ignored, and either input may
    be empty. Long texts are searched in full, and the cost scales with matches plus items.
    """
    if window_words < 1 or max_mismatches < 0:
        raise ValueError(
            "a window needs a word or more, and mismatches cannot be negative"
        )
    texts_df = to_keyed_texts(docs)
    windows_df = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles_df = windows_df.select("window", "shingles", "width").distinct()
    shingles_df = shingles_df.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    counts_df = _count_corpus_shingles(
        texts_df, _ShingleFilter.of(shingles_df, max_filter_bits)
    )
    prefixes_df = materialize(
        _select_prefix_shingles(shingles_df, counts_df, max_mismatches)
    )
    scanned_df = materialize(
        _scan(texts_df, _ShingleFilter.of(prefixes_df, max_filter_bits), window_words)
    )

    candidates_df = scanned_df.select("doc", "n_words", F.inline("sightings"))
    segment_key = F.struct("doc", F.expr(f"position DIV {SEGMENT_WORDS}"))
    matches_df = materialize(
        _verified(salted_join(candidates_df, prefixes_df, ["shingle"], segment_key))
    )
    hits_df = _compute_hit_ranges(matches_df).join(
        _collect_matched_items(matches_df, windows_df), "doc"
    )
    report_df = scanned_df.select("doc", "n_words").join(hits_df, "doc", "left")
    report_df = report_df.withColumns(
        {name: F.nvl(name, F.array()) for name in ("hits", "item_ids")}
    )
    n_hit = F.expr(
        "aggregate(hits, 0L, (total, hit) -> total + hit.end - hit.start) AS n_hit"
    )
    return report_df.select("doc", "n_words", n_hit, "hits", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, unchanged."""
    report_df = find_contamination(docs, benchmark, window_words)
    return exclude_documents(
        docs, materialize(report_df.filter("n_hit > 0").select("doc"))
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A single-hash Bloom filter over shingles, with no false negatives and few false positives."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles_df: DataFrame, max_bits: int) -> "_ShingleFilter":
        count, widths = shingles_df.agg(F.count("*"), F.collect_set("width")).first()
        n_cells = (
            1 << (min(count * FILTER_BITS_PER_SHINGLE, max_bits) // 128).bit_length()
        )
        nonzero_cells = (
            shingles_df.groupBy(
                F.shiftrightunsigned("shingle", 6).bitwiseAND(n_cells - 1).alias("cell")
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_cells, np.int64)
        bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(bits, sorted(widths))

    def sightings(
        self, words: TokenizedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and hash of each shingle that passes, in text order."""
        vocab_hashes, codes = words.hashed()
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            hashes = _shingle_hashes(vocab_hashes[codes], width)
            cells = self.bits[hashes >> 6 & len(self.bits) - 1]
            starts = np.flatnonzero(cells >> (hashes & 63) & 1)
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + width <= words.bounds[text_indices + 1]
            matches.append(
                np.stack([text_indices, starts, hashes[starts]])[:, in_bounds]
            )
        text_indices, starts, hashes = np.hstack(matches)
        order = np.argsort(starts, kind="stable")
        return text_indices[order], starts[order], hashes[order]


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sequence of ``width`` consecutive words."""
    hashes = word_hashes
    for step in range(1, width):
        hashes = mix64(hashes[:-1]) + word_hashes[step:]
    return hashes.view(np.int64)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item window, with its shingle hashes and the shingle width in words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedWords(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            vocab_hashes, codes = words.hashed()
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                item_indices, offsets = expand_sizes(
                    np.where(lengths == length, words.counts - length + 1, 0)
                )
                window_starts = words.bounds[item_indices] + offsets
                width = min(length, SHINGLE_WORDS)
                shingle_starts = window_starts[:, None] + np.arange(length - width + 1)
                shingles = _shingle_hashes(vocab_hashes[codes], width)[shingle_starts]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "window": _to_string_array(
                            words.phrases(window_starts, window_starts + length)
                        ),
                        "shingles": to_list_array(shingles),
                        "width": np.full(len(item_indices), width, np.int32),
                    }
                )

    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    return items_df.mapInArrow(
        extract_windows,
        "item_id string, window string, shingles array<long>, width int",
    )


def _count_corpus_shingles(
    texts_df: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    """Return partial counts ``(shingle, uses)`` of the corpus shingles that pass the filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, _, hashes = shingle_filter.sightings(
                TokenizedWords(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            )
            shingles, run_bounds = find_runs(np.sort(hashes))
            yield pa.record_batch({"shingle": shingles, "uses": np.diff(run_bounds)})

    return texts_df.select("text").mapInArrow(count_shingles, "shingle long, uses long")


def _select_prefix_shingles(
    shingles_df: DataFrame, corpus_counts_df: DataFrame, max_mismatches: int
) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed mismatches could affect."""
    counts_df = corpus_counts_df.unionByName(
        shingles_df.selectExpr("shingle", "1L AS uses")
    )
    frequencies_df = counts_df.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest_first = Window.partitionBy("window").orderBy("uses", "shingle", "offset")
    return (
        shingles_df.join(frequencies_df, "shingle")
        .withColumn(
            "allowed",
            F.expr(f"least({max_mismatches}, (size(shingles) - 1) DIV width)"),
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= allowed * width + 1")
        .select("shingle", "width", "window", "offset", "allowed")
    )


def _scan(
    texts_df: DataFrame, shingle_filter: _ShingleFilter, window_words: int
) -> DataFrame:
    """Return each row's word count and candidate shingles, with the context a window could span."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedWords(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            text_indices, starts, hashes = shingle_filter.sightings(words)
            text_starts = words.bounds[text_indices]
            context_starts = np.maximum(
                starts - max(window_words - SHINGLE_WORDS, 0), text_starts
            )
            context_ends = np.minimum(
                starts + window_words, words.bounds[text_indices + 1]
            )
            candidates = to_struct_array(
                shingle=hashes,
                position=starts - text_starts,
                context_start=context_starts - text_starts,
                context=_to_string_array(words.phrases(context_starts, context_ends)),
            )
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            doc_candidates = pa.ListArray.from_arrays(offsets, candidates)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_words": words.counts,
                    "sightings": doc_candidates,
                }
            )

    candidate_type = (
        "struct<shingle: long, position: long, context_start: long, context: string>"
    )
    return texts_df.mapInArrow(
        scan_batches, f"doc {KEY_TYPE}, n_words long, sightings array<{candidate_type}>"
    )


def _verified(candidates_df: DataFrame) -> DataFrame:
    """Verify candidates word by word and return ``(doc, window, start, end)`` for each match."""
    aligned_df = candidates_df.withColumns(
        {"words": F.split("window", " "), "start": F.expr("position - offset")}
    )
    length_filter = F.expr("size(words) <= n_words")
    position_filter = F.expr(
        "start >= context_start AND start + size(words) <= n_words"
    )
    mismatches = F.expr(
        "size(filter(zip_with(words,"
        " slice(split(context, ' '), int(start - context_start) + 1, size(words)),"
        " (wanted, found) -> wanted <=> found), same -> NOT same))"
    )
    is_match = F.when(length_filter & position_filter, mismatches <= F.col("allowed"))
    return aligned_df.filter(is_match).selectExpr(
        "doc", "window", "start", "start + size(words) AS end"
    )


def _compute_hit_ranges(matches_df: DataFrame) -> DataFrame:
    """Return ``(doc, hits)``, merging per segment first so each document collects fewer ranges."""
    return (
        matches_df.groupBy("doc", F.expr(f"start DIV {SEGMENT_WORDS}"))
        .agg(_merge_ranges(F.collect_set(F.struct("start", "end"))).alias("hits"))
        .groupBy("doc")
        .agg(_merge_ranges(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` ranges and return them in order.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous
    end.
    """

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: F.nvl(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))

    return evaluate_once(
        F.array(F.sort_array(ranges.start), F.sort_array(ranges.end)), merge
    )


def _collect_matched_items(matches_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return ``(doc, item_ids)``, deduplicating so each window is joined once per document."""
    doc_windows_df = materialize(matches_df.select("doc", "window").distinct())
    doc_items_df = salted_join(
        doc_windows_df,
        windows_df.select("window", "item_id").distinct(),
        ["window"],
        "doc",
    )
    return doc_items_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _to_string_array(phrases: Iterable[bytes]) -> pa.Array:
    return pa.array(list(phrases), pa.binary()).view(pa.string())
