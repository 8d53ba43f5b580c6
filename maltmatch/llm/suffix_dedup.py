"""Exact substring deduplication using a distributed suffix sort.

Each task sorts the anchored suffixes of its texts into runs, resolves the duplicates within each
run, and shuffles the remaining suffixes front-coded. Each bucket then merges its runs with a loser
tree, producing its part of the sparse suffix array and the longest common prefix (LCP) lengths of
adjacent suffixes, which identify the duplicate windows. Suffixes are hash-partitioned on their
leading bytes rather than range-partitioned, since the order between buckets does not matter here.
Hashes are only used for routing: every duplicate is confirmed by comparing bytes.

With very many buckets, suffixes are shuffled in several hops and merged after each (Kurpicz et al.,
2024). This bounds the number of runs per merge, and therefore the copies of any one passage. Each
hop would leave a copy of all suffixes on disk, so such a corpus is sorted in as many *waves*: each
wave scans the texts for a subset of the buckets, and frees its shuffle data before the next starts.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import (
    split_batches,
    to_binary_array,
    flatten_values,
    sizes_to_offsets,
    find_runs,
    to_struct_array,
)
from maltmatch.llm.documents import to_keyed_texts
from maltmatch.llm.suffix_runs import (
    common_prefix_lengths,
    merge_sorted_runs,
    argsort_byte_strings,
)
from maltmatch.llm.suffixes import (
    SUFFIX_HEADER_DTYPE,
    MAX_WINDOW,
    MIN_WINDOW,
    SPAN_DTYPE,
    Suffixes,
    build_anchored_suffixes,
    find_duplicate_spans,
    max_anchor_offset,
)
from maltmatch.llm.words import hash_values
from maltmatch.operators.tiles import repartition_round_robin
from maltmatch.workspace import materialize, get_target_partition_count

WINDOW_BYTES = 100

# Approximate bytes of input text covered by one sorted run or one merged bucket.
RUN_BYTES = 5_000_000

# Maximum number of pieces a run is split into, and roughly the fan-in of a merge.
MAX_FAN_OUT = 4096

# Hot anchors are detected from a row sample. This affects load balancing, never the result.
SKEW_SAMPLE_FRACTION = 0.02
MAX_HOT_ANCHORS = 4096

_MAX_DOC_ID = np.iinfo(np.int64).max
_PIECES_SCHEMA = "bucket int, heads binary, tails binary, spans binary"
_SPANS_SCHEMA = "doc_id long, digest long, start int, end int"
_RANGES_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    run_bytes: int = RUN_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    skew_sample_fraction: float = SKEW_SAMPLE_FRACTION,
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, removed, kept)`` for every row.

    A byte of the UTF-8 text is removed if it is in a substring of ``window`` bytes that also starts
    earlier in the input: in a document with a smaller id, or at a lower offset in the same one.
    Substrings never span documents. ``removed`` lists the maximal ``(start, end)`` byte ranges, and
    ``kept`` is the remaining text as binary, since a range may end inside a character.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by digest. Duplicate rows count as one document, so each gets the same result. Other
    columns are ignored, and empty input gives an empty result. Very long texts are not truncated,
    and their suffixes are distributed across the buckets like any others.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW or max_fan_out < 2:
        raise ValueError(
            f"need a window of {MIN_WINDOW} to {MAX_WINDOW} and a fan-out above 1"
        )
    texts = to_keyed_texts(docs).select(
        F.col("doc.doc_id").alias("given_id"),
        F.coalesce("doc.doc_id", F.lit(_MAX_DOC_ID)).alias("doc_id"),
        "doc.digest",
        F.col("text").cast("binary"),
    )
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(
        corpus_bytes // run_bytes + 1, get_target_partition_count(docs.sparkSession)
    )
    network = _Network.covering(n_buckets, max_fan_out)
    run_size = 2 * run_bytes // (max_anchor_offset(window) + 2) + 1
    hot_anchors = _find_hot_anchors(texts, window, run_size // 8, skew_sample_fraction)

    def merge_by_bucket(
        pieces: DataFrame, merge_fn: Callable, schema: str
    ) -> DataFrame:
        by_bucket = repartition_round_robin(pieces, "bucket", network.buckets).groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(lambda group: merge_fn(group, window), schema)

    def compute_wave_spans(wave: int) -> DataFrame:
        def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wave_suffixes = (
                network.share(chunk, wave)
                for chunk in _iter_suffixes(batches, window, hot_anchors)
            )
            for run in _rebatch_suffixes(wave_suffixes, run_size):
                yield from _sort_and_route_run(run, network).to_batches()

        pieces = texts.drop("given_id").mapInArrow(sort_runs, _PIECES_SCHEMA)
        for hop in range(1, network.hops):
            pieces = merge_by_bucket(
                pieces,
                functools.partial(_merge_and_forward, network=network, hop=hop),
                _PIECES_SCHEMA,
            )
        return materialize(merge_by_bucket(pieces, _finalize_spans, _SPANS_SCHEMA))

    spans = functools.reduce(
        DataFrame.union, map(compute_wave_spans, range(network.waves))
    )
    ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    ranges_by_doc = spans.groupBy("doc_id", "digest").agg(ranges)
    return (
        texts.join(ranges_by_doc, ["doc_id", "digest"], "left")
        .selectExpr("given_id AS doc_id", "text", "nvl(ranges, array()) AS ranges")
        .mapInArrow(
            _remove_ranges,
            f"doc_id long, n_bytes long, removed {_RANGES_TYPE}, kept binary",
        )
    )


@dataclass(frozen=True)
class _Network:
    """Multi-hop shuffle topology. Each hop routes on one base-``fan_out`` digit of the bucket id.

    ``hops`` never exceeds ``waves``, so a wave shuffles at most one copy's worth of all suffixes.
    """

    fan_out: int
    hops: int
    waves: int

    @classmethod
    def covering(cls, n_buckets: int, max_fan_out: int) -> "_Network":
        waves = next(n for n in itertools.count(1) if max_fan_out**n >= n_buckets)
        hops = next(
            n for n in itertools.count(1) if waves * max_fan_out**n >= n_buckets
        )
        return cls(
            next(n for n in itertools.count(1) if waves * n**hops >= n_buckets),
            hops,
            waves,
        )

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def share(self, suffixes: Suffixes, wave: int) -> Suffixes:
        """Return the suffixes assigned to ``wave``. Suffixes sharing a window get the same wave."""
        if self.waves == 1:
            return suffixes
        return suffixes.take(
            np.flatnonzero(suffixes.route // self.buckets % self.waves == wave)
        )

    def step(
        self, source_bucket: int, destinations: np.ndarray, hop: int
    ) -> np.ndarray:
        stride = self.fan_out**hop
        return (
            source_bucket
            + (
                destinations // stride % self.fan_out
                - source_bucket // stride % self.fan_out
            )
            * stride
        )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], window: int, hot_anchors: np.ndarray
) -> Iterator[Suffixes]:
    for batch in split_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        digests = batch["digest"].to_numpy()
        yield from build_anchored_suffixes(
            *flatten_values(batch["text"]), doc_ids, digests, window, hot_anchors
        )


def _find_hot_anchors(
    texts: DataFrame, window: int, threshold: int, fraction: float
) -> np.ndarray:
    """Return the routing keys estimated to have more than ``threshold`` distinct suffixes.

    Copies of the same suffix do not cause skew, because each run only sends the first one.
    """

    def hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_suffixes(
            _iter_suffixes(batches, window, np.empty(0, np.uint64)), threshold
        ):
            content_hashes = hash_values(chunk.text, len(chunk)).view(np.int64)
            yield pa.record_batch(
                {"route": chunk.route.view(np.int64), "content": content_hashes}
            )

    hot_routes = (
        texts.sample(fraction, seed=0)
        .mapInArrow(hash_suffixes, "route long, content long")
        .groupBy("route")
        .agg(F.count_distinct("content").alias("different"))
        .filter(F.col("different") > threshold * fraction)
        .orderBy(F.desc("different"), "route")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.array([row.route for row in hot_routes.collect()], np.int64).view(
        np.uint64
    )


def _rebatch_suffixes(
    chunks: Iterable[Suffixes], batch_size: int
) -> Iterator[Suffixes]:
    """Regroup suffixes into non-empty batches of about ``batch_size`` rows."""
    pending, count = [], 0
    for chunk in chunks:
        pending.append(chunk)
        count += len(chunk)
        if count > batch_size:
            batch = Suffixes.concat(pending)
            pending = []
            count = 0
            yield batch
    if count:
        yield Suffixes.concat(pending)


def _sort_and_route_run(run: Suffixes, network: _Network) -> pa.Table:
    """Sort a new run and route its first hop, from a source bucket chosen by hashing its headers."""
    run.heads["bucket"] = run.route % np.uint64(network.buckets)
    source_bucket = int(hash_values([run.heads.tobytes()], 1)[0]) % network.buckets
    order = argsort_byte_strings(run.strings)
    spans, order = find_duplicate_spans(
        run, order, common_prefix_lengths(run.strings[order])
    )
    return _pieces(
        run,
        order,
        network.step(source_bucket, run.heads["bucket"], 0),
        spans,
        source_bucket,
    )


def _merge_and_forward(
    pieces: pa.Table, window: int, network: _Network, hop: int
) -> pa.Table:
    source_bucket = pieces["bucket"][0].as_py()
    run, order, spans = _merge_runs(pieces, window)
    return _pieces(
        run,
        order,
        network.step(source_bucket, run.heads["bucket"], hop),
        spans,
        source_bucket,
    )


def _finalize_spans(pieces: pa.Table, window: int) -> pa.Table:
    _, _, spans = _merge_runs(pieces, window)
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )


def _merge_runs(
    pieces: pa.Table, window: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Return a bucket's suffixes, the sort order of the unresolved ones, and all spans so far."""
    headers, run_offsets = _decompress_parts(pieces["heads"], SUFFIX_HEADER_DTYPE)
    run = Suffixes.from_front_coded(
        window, headers, _decompress_parts(pieces["tails"], np.uint8)[0]
    )
    spans, order = find_duplicate_spans(
        run, *merge_sorted_runs(run.strings, headers["shared"], run_offsets)
    )
    return (
        run,
        order,
        np.concatenate([_decompress_parts(pieces["spans"], SPAN_DTYPE)[0], spans]),
    )


def _pieces(
    run: Suffixes,
    order: np.ndarray,
    targets: np.ndarray,
    spans: np.ndarray,
    source_bucket: int,
) -> pa.Table:
    """Build one sorted, front-coded piece per target bucket.

    Spans need no further merging, so they stay in ``source_bucket``.
    """
    order = order[np.argsort(targets[order], kind="stable")]
    run, (targets, offsets) = run.take(order), find_runs(targets[order])
    run.heads["shared"] = common_prefix_lengths(run.strings)
    run.heads["shared"][offsets[:-1]] = 0
    tails, sizes = run.front_coded()
    compressed_spans = _compress_parts(spans, np.array([0, len(spans)]))
    return pa.table(
        {
            "bucket": pa.array(np.append(targets, source_bucket), pa.int32()),
            "heads": pa.array(
                [*_compress_parts(run.heads, offsets), None], pa.binary()
            ),
            "tails": pa.array(
                [*_compress_parts(tails, sizes_to_offsets(sizes)[offsets]), None],
                pa.binary(),
            ),
            "spans": pa.array([None] * len(targets) + compressed_spans, pa.binary()),
        }
    )


def _compress_parts(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(part)
        for part in to_binary_array(values, offsets).to_pylist()
    ]


def _decompress_parts(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    parts = [decompressor.decompress(value.as_py()) for value in column.drop_null()]
    values = np.frombuffer(b"".join(parts), dtype)
    return values, sizes_to_offsets([len(part) for part in parts]) // values.itemsize


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted ranges that overlap or are adjacent, and remove those bytes."""
    for batch in split_batches(batches):
        data, offsets = flatten_values(batch["text"])
        row_idx = np.repeat(
            np.arange(len(batch)), batch["ranges"].value_lengths().to_numpy()
        )
        start, end = (
            row_idx << 32 | endpoint.to_numpy()
            for endpoint in batch["ranges"].flatten().flatten()
        )
        max_end = np.maximum.accumulate(end)
        is_new_range = start > np.append(-1, max_end)[:-1]
        row_idx = row_idx[is_new_range]
        start = start[is_new_range].astype(np.int32)
        end = max_end[np.roll(is_new_range, -1)].astype(np.int32)

        edges = np.column_stack(
            [offsets[row_idx] + start, offsets[row_idx] + end]
        ).ravel()
        lengths = np.diff(edges, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_bytes = np.diff(offsets)
        n_kept = n_bytes - np.bincount(row_idx, end - start, len(batch)).astype(
            np.int64
        )
        range_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "removed": pa.ListArray.from_arrays(
                    range_offsets, to_struct_array(start=start, end=end)
                ),
                "kept": to_binary_array(data[keep_mask], sizes_to_offsets(n_kept)),
            }
        )
