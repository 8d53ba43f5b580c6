"""All-pairs cosine similarity of beers for one or more rating variants, without partial sums.

With many pairs or sums, shuffling partial sums from every user shard costs far more than shuffling
the rating cells. Beers are instead partitioned into *blocks*, and each task computes all pairs
between two blocks. It accumulates their sums in a bounded array and reads both blocks one user
shard at a time, so each pair is emitted once, fully aggregated. A long user history is split
across tasks by beer.
"""

import functools
import io
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import (
    index_in,
    iter_range_batches,
    find_run_starts,
    to_list_array,
    to_matrix,
)
from maltmatch.operators.tiles import assign_block, repartition_round_robin

# Limits on the sums held per task (8 bytes each) and on the ids and ratings per shard.
MAX_SUMS_PER_TILE = 16_000_000
VALUES_PER_SHARD = 2_000_000

# Roughly this many serialized copies of a cell cost as much as one co-rating's row of sums.
_COPIES_PER_CORATING = 16

_OUTPUT_BATCH_PAIRS = 10_000
_ORDERED_PAIR_EXPRS = ("least(a, b) AS beer_a", "greatest(a, b) AS beer_b")


@dataclass(frozen=True)
class Blocking:
    """Partitioning into beer ``blocks`` and user ``shards``, with ``variants`` ratings per cell."""

    blocks: int
    shards: int
    variants: int

    @classmethod
    def plan(
        cls, cells: DataFrame, variants: int, min_beers: int = 0
    ) -> "Blocking | None":
        """Choose the block and shard counts for materialized ``cells``.

        Return None if there are too few co-ratings for the catalog size, or if the catalog has
        fewer than ``min_beers`` beers.
        """
        user_counts = cells.groupBy("user_id").count()
        n_cells, n_coratings = user_counts.selectExpr(
            "sum(count)", "sum(pow(count, 2)) / 2"
        ).first()
        n_beers = cells.agg(F.approx_count_distinct("beer_id")).first()[0]
        cores = cells.sparkSession.sparkContext.defaultParallelism
        min_blocks = math.ceil(n_beers / math.sqrt(MAX_SUMS_PER_TILE / (3 * variants)))
        blocks = max(min_blocks, math.isqrt(4 * cores))
        if (
            not n_cells
            or n_beers < min_beers
            or blocks * n_cells > _COPIES_PER_CORATING * n_coratings
        ):
            return None
        return cls(
            blocks, math.ceil(n_cells * (2 + variants) / VALUES_PER_SHARD), variants
        )

    def cosines(
        self,
        cells: DataFrame,
        zero_is_absent: bool = False,
        weights: list | None = None,
    ) -> DataFrame:
        """Return ``(beer_a, beer_b, similarity)`` for every co-rated pair of beers.

        If ``weights`` is given, with one row per variant, each variant's rating is the weighted
        average of the scores in ``rating``.
        """
        make_accumulator = functools.partial(
            _PairAccumulator, self.variants, zero_is_absent, weights
        )
        pairs = self._pairs(
            cells,
            make_accumulator,
            _PairAccumulator.cosines,
            "similarity array<double>",
        )
        return pairs.selectExpr(*_ORDERED_PAIR_EXPRS, "similarity")

    def moments(self, cells: DataFrame) -> DataFrame:
        """Return each pair's ``support`` and cosine sums, for cells with a single rating."""
        cells = cells.withColumn("rating", F.array("rating"))
        value_schema = "support long, sum_ab double, sum_aa double, sum_bb double"
        pairs = self._pairs(
            cells,
            functools.partial(_PairAccumulator, 1, False, None),
            _PairAccumulator.moments,
            value_schema,
        )
        square_exprs = (
            "IF(a < b, sum_aa, sum_bb) AS sum_aa",
            "IF(a < b, sum_bb, sum_aa) AS sum_bb",
        )
        return pairs.selectExpr(
            *_ORDERED_PAIR_EXPRS, "support", "sum_ab", *square_exprs
        )

    def _pairs(
        self,
        cells: DataFrame,
        make_accumulator: Callable,
        finalize: Callable,
        value_schema: str,
    ) -> DataFrame:
        """Return unordered beer pairs ``(a, b)`` with the columns that ``finalize`` produces."""
        blocks = self.blocks

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_struct_array())
            for tile, tile_rows in itertools.groupby(
                rows, lambda row: row["tile"].as_py()
            ):
                yield from _multiply_blocks(
                    tile_rows, divmod(tile, blocks), make_accumulator, finalize
                )

        partition_cols = {
            "block": assign_block("beer_id", blocks),
            "shard": assign_block("user_id", self.shards),
        }
        cells = cells.select(
            "user_id", "beer_id", F.col("rating").cast("array<double>")
        )
        cells = cells.withColumns(partition_cols)
        shards = repartition_round_robin(cells, "shard", self.shards).groupBy("shard")
        serialized = shards.applyInArrow(
            _serialize_blocks, "shard long, block long, cells binary"
        )
        # A block's beer list has a null shard, so it sorts before the block's cells.
        block_beers = cells.groupBy("block").agg(
            F.collect_set("beer_id").alias("beers")
        )
        tile_expr = (
            f"int(least(block, other) * {blocks} + greatest(block, other)) AS tile"
        )
        id_type = cells.schema["beer_id"].dataType.simpleString()
        return (
            serialized.unionByName(block_beers, allowMissingColumns=True)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .selectExpr(tile_expr, "shard", "block", "beers", "cells")
            .repartitionById(blocks**2, "tile")
            .sortWithinPartitions("tile", "shard")
            .mapInArrow(process_partition, f"a {id_type}, b {id_type}, {value_schema}")
        )


def _serialize_blocks(cells: pa.Table) -> pa.Table:
    """Serialize a shard's cells into one compressed table per block, sorted by user and beer."""
    user_idx = index_in(cells["user_id"], pc.unique(cells["user_id"])).astype(np.int32)
    cells = cells.append_column("member", [user_idx])
    cells = cells.sort_by(
        [(name, "ascending") for name in ("block", "member", "beer_id")]
    )
    block_ids, rows = cells["block"].to_numpy(), []
    for start, stop in itertools.pairwise(
        [*find_run_starts(block_ids), len(block_ids)]
    ):
        block_cells = cells[start:stop].select(["member", "beer_id", "rating"])
        sink = io.BytesIO()
        feather.write_feather(block_cells, sink, compression="zstd")
        rows.append((cells["shard"][0].as_py(), int(block_ids[start]), sink.getvalue()))
    return pa.table(list(zip(*rows)), names=["shard", "block", "cells"])


def _multiply_blocks(
    rows: Iterator[pa.StructScalar],
    block_ids: tuple[int, int],
    make_accumulator: Callable,
    finalize: Callable,
) -> Iterator[pa.RecordBatch]:
    """Yield the aggregated beer pairs between two blocks. ``rows`` must be sorted by shard."""
    accumulator = None
    for shard, shard_rows in itertools.groupby(rows, lambda row: row["shard"].as_py()):
        by_block = {row["block"].as_py(): row for row in shard_rows}
        if by_block.keys() != set(block_ids):
            continue
        if shard is None:
            accumulator = make_accumulator(
                [by_block[block]["beers"].values.sort() for block in block_ids]
            )
        else:
            buffers = (
                pa.BufferReader(by_block[block]["cells"].as_buffer())
                for block in sorted(by_block)
            )
            accumulator.add([feather.read_table(b, use_threads=False) for b in buffers])
    if accumulator:
        yield from finalize(accumulator)


class _PairAccumulator:
    """Accumulates support and three sums per variant for pairs from two sorted ``beers`` lists."""

    def __init__(
        self,
        variants: int,
        zero_is_absent: bool,
        weights: list | None,
        beers: list[pa.Array],
    ):
        self._zero_is_absent = zero_is_absent
        self._weights = weights
        self._beers, self._width = beers, len(beers[1])
        self._support = np.zeros(len(beers[0]) * self._width, np.int64)
        self._totals = np.zeros((variants, 3, len(self._support)))

    def add(self, blocks: list[pa.Table]) -> None:
        """Accumulate a shard's co-ratings between two blocks, or within a single block."""
        user_indices = [block["member"].to_numpy() for block in blocks]
        codes = [
            index_in(block["beer_id"], beers)
            for block, beers in zip(blocks, self._beers)
        ]
        ratings = [self._ratings(block) for block in blocks]
        starts, ends = (
            user_indices[-1].searchsorted(user_indices[0], side)
            for side in ("left", "right")
        )
        if len(blocks) == 1:
            starts = np.arange(len(starts)) + 1
        for left, right in iter_range_batches(starts, ends - starts):
            pair_idx = codes[0].take(left) * self._width + codes[-1].take(right)
            np.add.at(self._support, pair_idx, 1)
            for totals, left_ratings, right_ratings in zip(
                self._totals, ratings[0], ratings[-1]
            ):
                a = left_ratings.take(left)
                b = right_ratings.take(right)
                with np.errstate(over="ignore", invalid="ignore"):
                    if self._zero_is_absent:
                        a, b = a * (b != 0), b * (a != 0)
                    for total, terms in zip(totals, (a * b, a * a, b * b)):
                        np.add.at(total, pair_idx, terms)

    def _ratings(self, cells: pa.Table) -> np.ndarray:
        """Return the ratings as a matrix with one row per variant and one column per cell."""
        values = to_matrix(cells["rating"]).T.copy()
        if self._weights is None:
            return values
        # Build the array here: ``np.add.at`` is many times slower on data derived from an
        # unpickled array.
        weights = np.array(self._weights, float).T
        with np.errstate(over="ignore", invalid="ignore"):
            return sum(map(np.outer, weights, values)) / weights.sum(axis=0)[:, None]

    def cosines(self) -> Iterator[pa.RecordBatch]:
        for beer_ids, _, totals in self._linked():
            sum_ab, sum_aa, sum_bb = totals.swapaxes(0, 1)
            with np.errstate(all="ignore"):
                divisor = np.sqrt(sum_aa * sum_bb)
                similarity = np.where(divisor == 0, 0.0, sum_ab / divisor)
            yield pa.record_batch(
                [*beer_ids, to_list_array(similarity.T)], ["a", "b", "similarity"]
            )

    def moments(self) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "support", "sum_ab", "sum_aa", "sum_bb"]
        for beer_ids, support, totals in self._linked():
            yield pa.record_batch([*beer_ids, support, *totals[0]], names)

    def _linked(self) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
        """Yield batches of beer ids, support and sums for the pairs with non-zero support."""
        corated_idx = np.flatnonzero(self._support)
        for start in range(0, len(corated_idx), _OUTPUT_BATCH_PAIRS):
            pair_idx = corated_idx[start : start + _OUTPUT_BATCH_PAIRS]
            beer_ids = list(
                map(pa.Array.take, self._beers, np.divmod(pair_idx, self._width))
            )
            yield beer_ids, self._support[pair_idx], self._totals.take(pair_idx, axis=2)
