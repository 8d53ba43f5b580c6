"""Block matrix multiplication over tiles of bounded size, with one group per tile.

Scoring users against a catalog is a matrix product that is immediately reduced to the top N.
A join would create and aggregate a row for every term. With tiling, Spark shuffles only the two
input matrices, and each task multiplies one block of each and keeps the top entries. Neither
side is broadcast, so neither has a size limit.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maltmatch.workspace import get_target_partition_count

# Above this many copies per row, repartition first so that replication runs across all tasks.
_COPIES_PER_TASK = 16


@dataclass(frozen=True)
class Grid:
    """A hash-partitioned grid of ``rows`` left-side blocks by ``columns`` right-side blocks."""

    rows: int
    columns: int

    @classmethod
    def covering(
        cls, left_size: int, right_size: int, block_size: int, min_tiles: int
    ) -> "Grid":
        """Build a grid with blocks within ``block_size`` and at least ``min_tiles`` tiles."""
        rows, columns = (
            max(1, math.ceil(size / block_size)) for size in (left_size, right_size)
        )
        return cls(rows, columns).refined(left_size, right_size, min_tiles)

    def refined(self, left_size: int, right_size: int, min_tiles: int) -> "Grid":
        """Halve the larger blocks, which minimizes replication, until there are enough tiles."""
        rows, columns = self.rows, self.columns
        while rows * columns < min_tiles:
            if left_size / rows >= right_size / columns:
                rows *= 2
            else:
                columns *= 2
        return Grid(rows, columns)

    @property
    def tiles(self) -> int:
        return self.rows * self.columns

    def tile_of(self, left_key: str, right_key: str) -> Column:
        """Return the ID of the single tile that contains both keys."""
        return assign_block(left_key, self.rows) * self.columns + assign_block(
            right_key, self.columns
        )

    def spread_left(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every ``tile`` in its key's grid row."""
        return _replicate_to_tiles(
            df, key, assign_block(key, self.rows) * self.columns, self.columns, stride=1
        )

    def spread_right(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every ``tile`` in its key's grid column."""
        return _replicate_to_tiles(
            df, key, assign_block(key, self.columns), self.rows, stride=self.columns
        )

    def spread_matching(
        self, df: DataFrame, key: str, left_df: DataFrame, left_key: str, on: str
    ) -> DataFrame:
        """Replicate like :meth:`spread_right`, but only to tiles whose left block matches ``on``.

        ``left_df`` is deduplicated first, so even a hot join key matches at most one row per block.
        """
        left_blocks_df = left_df.select(
            on, assign_block(left_key, self.rows).alias("_row")
        ).distinct()
        tile = F.col("_row") * self.columns + assign_block(key, self.columns)
        return df.join(left_blocks_df, on).select(*df.columns, tile.alias("tile"))


def repartition_round_robin(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign zero-based group IDs to partitions round-robin; hashing few groups would be skewed."""
    # New attribute IDs allow two sides derived from the same DataFrame to be cogrouped.
    aliased_df = df.toDF(*df.columns)
    return aliased_df.repartitionById(
        min(n_groups, 8 * get_target_partition_count(df.sparkSession)), group_col
    )


def map_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    n_tiles: int,
    kernel: Callable,
    schema: StructType,
) -> DataFrame:
    """Run ``kernel(left_block, right_block)`` on each ``tile`` that has rows from both sides.

    The kernel takes two Arrow tables and returns its columns in ``schema`` order, or no columns
    for an empty result.
    """
    arrow_schema = to_arrow_schema(schema)

    def run_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        columns = (
            kernel(left_block, right_block)
            if len(left_block) and len(right_block)
            else []
        )
        return (
            pa.table(columns, schema=arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    left_tiles, right_tiles = (
        repartition_round_robin(df, "tile", n_tiles).groupBy("tile")
        for df in (left_df, right_df)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(run_tile, schema)


def assign_block(key: Column | str, n_blocks: int) -> Column:
    """Hash a key to a block index in ``[0, n_blocks)``."""
    return F.pmod(F.xxhash64(key), n_blocks).cast("int")


def _replicate_to_tiles(
    df: DataFrame, key: str, first_tile: Column, n_copies: int, stride: int
) -> DataFrame:
    if n_copies > _COPIES_PER_TASK:
        df = df.repartition(get_target_partition_count(df.sparkSession), key)
    tile_ids = F.sequence(
        first_tile, first_tile + (n_copies - 1) * stride, F.lit(stride)
    )
    return df.withColumn("tile", F.explode(tile_ids))
