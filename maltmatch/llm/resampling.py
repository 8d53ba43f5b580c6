"""Sample documents similar to a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean
log-likelihood ratio of its n-grams under the target model versus the source model. Adding Gumbel
noise and taking the top scores samples without replacement, in proportion to the likelihood ratio.

Texts are scanned twice and never shuffled. Logarithms are stored as fixed-point integers
(thousandths), so sums are exact and results do not depend on partitioning.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from maltmatch.llm.batches import SLICE_BYTES, split_batches, apply_text_udf
from maltmatch.llm.documents import (
    to_keyed_texts,
    select_distinct_documents,
    text_or_empty,
    with_struct_fields,
)
from maltmatch.llm.words import ALPHANUMERIC_LOWER_TABLE
from maltmatch.operators.ranking import with_row_number
from maltmatch.workspace import materialize

# Fixed-point scale factor for natural logarithms.
WEIGHT_SCALE = 1000

_WEIGHT_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
)


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features for n from 1 to ``longest``, joined by spaces and hashed with CRC-32.

    Words are split on ASCII punctuation, control characters and spaces, with A-Z lowercased. The
    driver and every task hold one number per hash bucket in memory.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def of(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(n, bucket ids of the n-grams)`` for each n and each chunk of UTF-8 text."""
        carryover = [[] for _ in range(self.longest)]
        for words in _iter_word_chunks(text):
            hashes = list(map(zlib.crc32, words))
            yield 1, [crc % self.buckets for crc in hashes]
            for prefix_len in range(1, self.longest):
                # Seed the next word's CRC with the prefix's CRC to avoid building n-gram strings.
                seeds = carryover[prefix_len] + hashes
                carryover[prefix_len] = seeds[-1:]
                next_words = words[len(words) - len(seeds) + 1 :]
                hashes = [
                    zlib.crc32(b" " + word, seed)
                    for word, seed in zip(next_words, seeds)
                ]
                yield prefix_len + 1, [crc % self.buckets for crc in hashes]

    def count(self, docs: DataFrame) -> Counter:
        """Count the features in each bucket, over the full ``text`` of every row."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for batch in split_batches(batches):
                for text in _to_bytes_list(batch["text"]):
                    for _, buckets in self.of(text):
                        counts.update(buckets)
            if counts:
                yield pa.record_batch(
                    {"bucket": list(counts), "n": list(counts.values())}
                )

        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        return Counter(dict(partial_counts.groupBy("bucket").sum("n").collect()))


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in chunks of bounded size."""
    normalized = text.translate(ALPHANUMERIC_LOWER_TABLE)
    start = 0
    while (end := normalized.find(b" ", start + SLICE_BYTES)) >= 0:
        yield normalized[start:end].split()
        start = end
    yield normalized[start:].split()


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. ``gains`` holds each bucket's target-to-source log ratio."""

    features: HashedNgrams
    gains: list[int]

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> "ImportanceModel":
        """Fit the model on the feature counts of both full tables, including duplicate rows.

        Add-one smoothing is applied to both distributions, so either table may be empty.
        """
        source_counts = features.count(docs)
        target_counts = features.count(target)
        source_total, target_total = (
            counts.total() + features.buckets
            for counts in (source_counts, target_counts)
        )
        ratios = (
            (target_counts[bucket] + 1.0)
            * source_total
            / ((source_counts[bucket] + 1.0) * target_total)
            for bucket in range(features.buckets)
        )
        return cls(
            features, [math.floor(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the mean feature log ratio rounded down.

        Null or empty text has no features and weight 0. Long texts are processed in chunks, without
        truncation. All rows and columns are preserved, except that existing columns with these
        names are replaced.
        """

        def compute_weight(text: bytes) -> tuple[int, int, int]:
            ngram_counts, log_ratio_sum = Counter(), 0
            for n, buckets in self.features.of(text):
                ngram_counts[n] += len(buckets)
                log_ratio_sum += sum(map(self.gains.__getitem__, buckets))
            return (
                ngram_counts[1],
                ngram_counts.total(),
                log_ratio_sum // max(ngram_counts.total(), 1),
            )

        def compute_weights(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(compute_weight, _to_bytes_list(texts))), _WEIGHT_RESULT_TYPE
            )

        return with_struct_fields(
            docs,
            apply_text_udf(
                compute_weights, from_arrow_type(_WEIGHT_RESULT_TYPE), text_or_empty()
            ),
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` % of rows with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("a draw takes from 0 to 100 percent")

    def rank(self, docs: DataFrame, model: ImportanceModel) -> DataFrame:
        """Return ``(doc, n_words, n_features, weight, score, rank)`` per row, by document key.

        The top-scoring rows are sampled and ranked from 1, with ties broken by the smaller
        ``doc_id``; all other ranks are null. The noise depends only on the seed and the id. A null
        id is hashed as the empty string and sorts last in ties. Duplicate rows are ranked
        individually, so they get adjacent ranks. Other columns are ignored, and empty input gives
        an empty result.
        """
        weighted = model.weigh(to_keyed_texts(docs)).drop("text")
        score = F.col("weight") + self._noise(F.col("doc.doc_id"))
        scored = materialize(
            weighted.withColumns(
                {"score": score, "row": F.monotonically_increasing_id()}
            )
        )
        is_eligible = F.col("n_words") >= self.min_words
        sample_size, cutoff = self._quota(scored.where(is_eligible))

        # Sort only rows at or above the cutoff. Row ids let range partitioning split duplicates.
        scored = scored.withColumn("contends", is_eligible & (F.col("score") >= cutoff))
        sort_keys = [
            F.desc("score"),
            F.asc_nulls_last("doc.doc_id"),
            "doc.digest",
            "row",
        ]
        candidates = with_row_number(scored.where("contends"), ["contends"], sort_keys)
        rank = F.when(F.col("position") <= sample_size, F.col("position")).alias("rank")
        all_rows = candidates.unionByName(
            scored.where("NOT contends"), allowMissingColumns=True
        )
        return all_rows.select(*weighted.columns, "score", rank)

    def _noise(self, doc_id: Column) -> Column:
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), doc_id.cast("string")), 256
        )
        uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
        return F.floor(-WEIGHT_SCALE * F.ln(-F.ln(uniform)))

    def _quota(self, eligible_docs: DataFrame) -> tuple[int, int]:
        """Return the sample size and the lowest score in the sample.

        The score histogram is safe to collect: gains are log ratios of 64-bit counts, so there are
        fewer than 120,000 distinct scores.
        """
        histogram = sorted(
            eligible_docs.groupBy("score").count().collect(), reverse=True
        )
        sample_size = remaining = (
            sum(count for _, count in histogram) * self.percent // 100
        )
        for score, count in histogram:
            remaining -= count
            if remaining <= 0:
                return sample_size, score
        return 0, 0


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return the sampled rows of ``docs``, deduplicated but otherwise unchanged."""
    ranked = config.rank(docs, ImportanceModel.fit(docs, target, features))
    sampled_keys = materialize(
        ranked.where("rank IS NOT NULL").select("doc").distinct()
    )
    return select_distinct_documents(docs, sampled_keys)
