"""Compute training-set n-gram counts for every token in a corpus.

The corpus is split into blocks of tokens. Each block pre-aggregates its n-grams and shuffles the
partial counts to shards by n-gram hash. Shards sum the counts and return them in request order, so
no keys need to be shuffled back. Pre-aggregation limits skew: even a very frequent word reaches its
shard only once per block. Nothing is pruned or broadcast; n-grams are identified by 64-bit hashes.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import (
    split_batches,
    to_binary_array,
    flatten_values,
    argsort_hashes,
    sizes_to_offsets,
    find_runs,
    mix64,
)
from maltmatch.llm.documents import text_or_empty
from maltmatch.llm.words import NON_SPACE_LOWER_TABLE, TokenizedWords
from maltmatch.operators.tiles import repartition_round_robin
from maltmatch.workspace import materialize, get_target_partition_count

BLOCK_BYTES = 5_000_000
SHARD_TOKENS = 1_500_000

# Sentinel hashes for the start-of-text marker and the end token.
_START, _END = 1, 2


@dataclass(frozen=True)
class TrainingTotals:
    """The number of documents, tokens and types (distinct tokens) in the training set."""

    documents: int
    tokens: int
    types: int

    @property
    def uniform(self) -> float:
        """The uniform probability of a type, with one extra type for out-of-vocabulary words."""
        return 1 / (self.types + 1)


class Ngrams:
    """The n-grams of one order that end at each token of a block, grouped by hash."""

    def __init__(self, hashes: np.ndarray):
        self._order = argsort_hashes(hashes)
        self.distinct, self._bounds = find_runs(hashes[self._order])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by distinct n-gram."""
        return np.add.reduceat(values[self._order], self._bounds[:-1], dtype=np.int64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct n-gram to one value per token."""
        return self._by_token(values, np.diff(self._bounds))

    def uses_in_own_text(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each token, the count of its n-gram within its own document."""
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            self._order
        ]
        is_run_start = np.diff(doc_indices, prepend=-1) != 0
        is_run_start[self._bounds[:-1]] = True
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(doc_indices))
        return self._by_token(run_lengths, run_lengths)

    def _by_token(self, values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        token_values = np.empty(len(self._order), np.int64)
        token_values[self._order] = np.repeat(values, run_lengths)
        return token_values


class TokenBlock:
    """The tokens of a group of whole documents, decoded from one row of the block table."""

    SCHEMA = (
        "doc_ids array<long>, training array<boolean>, lengths array<long>,"
        " vocabulary binary, codes binary"
    )

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        byte_planes = np.frombuffer(
            zstandard.decompress(row["codes"][0].as_py()), np.uint8
        )
        codes = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
        self._tokens = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")[codes]

    @staticmethod
    def encode(docs: pa.RecordBatch) -> pa.RecordBatch:
        """Encode a batch of ``(doc_id, training, text)`` as one row of the block table."""
        words = TokenizedWords(docs["text"], NON_SPACE_LOWER_TABLE)
        vocabulary, codes = words.hashed()
        codes = np.insert(codes, words.bounds[1:], len(vocabulary)).astype("<u4")
        # Split into byte planes: the high bytes are mostly zero and compress well when contiguous.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        list_offsets = pa.array([0, len(docs)], pa.int32())
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, docs["doc_id"]),
                "training": pa.ListArray.from_arrays(list_offsets, docs["training"]),
                "lengths": pa.ListArray.from_arrays(list_offsets, words.counts + 1),
                "vocabulary": [
                    np.append(vocabulary, np.uint64(_END)).astype("<u8").tobytes()
                ],
                "codes": [zstandard.compress(byte_planes, level=1)],
            }
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def hashes(self, order: int) -> np.ndarray:
        """Hash the n-gram that ends at each token, without crossing document boundaries."""
        hashes = self._tokens
        for _ in range(1, order):
            hashes = mix64(self.preceding(hashes, _START)) + self._tokens
        return hashes

    def ngrams(self, max_order: int) -> Iterator[Ngrams]:
        return (Ngrams(self.hashes(order)) for order in range(1, max_order + 1))


@dataclass(frozen=True)
class CountedCorpus:
    """The materialized blocks of a corpus and the training counts of each block's n-grams."""

    blocks: DataFrame
    block_numbers: int
    answers: DataFrame
    totals: TrainingTotals

    @classmethod
    def of(cls, docs: DataFrame, training: Column, max_order: int) -> "CountedCorpus":
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(TokenBlock.encode, split_batches(batches, limit=BLOCK_BYTES))

        rows = docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(training, F.lit(False)).alias("training"),
            text_or_empty().alias("text"),
        )
        blocks = rows.mapInArrow(encode_blocks, TokenBlock.SCHEMA)
        blocks, block_id_bound = _materialize_with_block_ids(blocks)
        train_docs, train_tokens, total_tokens = (
            blocks.select(F.inline(F.arrays_zip("training", "lengths")))
            .selectExpr(
                "count_if(training)",
                "nvl(sum(IF(training, lengths, 0)), 0)",
                "nvl(sum(lengths), 0)",
            )
            .first()
        )
        n_shards = max(
            total_tokens // SHARD_TOKENS + 1,
            get_target_partition_count(docs.sparkSession),
        )
        # Process one order at a time, highest first, so only one shuffle is on disk at once.
        counts_by_order = [
            materialize(
                _exchange_counts(
                    blocks, order, n_shards, _select_count_dtype(train_tokens)
                ),
                compression="zstd",
            )
            for order in range(max_order, 0, -1)
        ]
        n_types = counts_by_order[-1].agg(F.sum("types")).first()[0] or 0
        counts = functools.reduce(DataFrame.union, counts_by_order).drop("types")
        return cls(
            blocks,
            block_id_bound,
            counts,
            TrainingTotals(train_docs, train_tokens, n_types),
        )

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the training counts of its distinct n-grams, by order."""
        count_dtype = _select_count_dtype(self.totals.tokens)

        def process_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
            shard_counts = shard_counts.sort_by(
                [("order", "ascending"), ("shard", "ascending")]
            )
            counts, offsets = flatten_values(shard_counts["counts"], count_dtype)
            _, order_bounds = find_runs(shard_counts["order"].to_numpy())
            return func(
                TokenBlock(block), np.split(counts, offsets[order_bounds[1:-1]])
            )

        grouped_blocks, grouped_counts = (
            repartition_round_robin(df, "block", self.block_numbers).groupBy("block")
            for df in (self.blocks, self.answers)
        )
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            process_block, schema
        )


def _materialize_with_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the blocks with ids, and return them with an exclusive upper bound on the ids.

    The ids are dense enough for round-robin partitioning to distribute the blocks evenly.
    """
    partition_id = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("long"), 33
    )
    materialized = materialize(
        blocks.withColumns({"task": partition_id, "place": row_index})
    )
    n_partitions, max_rows = materialized.selectExpr(
        "nvl(max(task), 0) + 1", "nvl(max(place), 0) + 1"
    ).first()
    with_ids = materialized.withColumn(
        "block", F.expr(f"int(place * {n_partitions} + task)")
    )
    return with_ids.drop("task", "place"), n_partitions * max_rows


def _select_count_dtype(tokens: int) -> np.dtype:
    """Return the narrowest dtype for counts, which cannot exceed the number of training tokens."""
    return np.min_scalar_type(tokens)


def _exchange_counts(
    blocks: DataFrame, order: int, n_shards: int, count_dtype: np.dtype
) -> DataFrame:
    """Return the training counts of each block's n-grams, with one row per block and shard.

    The ``types`` column sums to the number of distinct n-grams seen in training.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = TokenBlock(row)
            ngrams = Ngrams(block.hashes(order))
            block_counts = ngrams.total(
                np.repeat(block.training, block.lengths)
            ).astype(np.int32)
            # Hashes are range-partitioned, so sorting the results by shard restores hash order.
            shard_ids, bounds = find_runs(
                (ngrams.distinct >> 32) * np.uint64(n_shards) >> 32
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(shard_ids)),
                    "shard": shard_ids.astype(np.int32),
                    "hashes": to_binary_array(ngrams.distinct, bounds),
                    "counts": to_binary_array(block_counts, bounds),
                }
            )

    partial_counts = blocks.mapInArrow(
        emit_partial_counts, "block int, shard int, hashes binary, counts binary"
    )
    by_shard = repartition_round_robin(partial_counts, "shard", n_shards).groupBy(
        "shard"
    )
    total_counts = by_shard.applyInArrow(
        lambda group: _compute_shard_counts(group, count_dtype),
        "block int, shard int, counts binary, types long",
    )
    return total_counts.withColumn("order", F.lit(order))


def _compute_shard_counts(partial_counts: pa.Table, count_dtype: np.dtype) -> pa.Table:
    hashes, bounds = flatten_values(partial_counts["hashes"], np.uint64)
    ngrams = Ngrams(hashes)
    totals = ngrams.total(flatten_values(partial_counts["counts"], np.int32)[0])
    type_counts = np.zeros(len(partial_counts), np.int64)
    type_counts[0] = np.count_nonzero(totals)
    counts = to_binary_array(ngrams.spread(totals).astype(count_dtype), bounds)
    keys = partial_counts.select(["block", "shard"])
    return keys.append_column("counts", counts).append_column("types", [type_counts])
