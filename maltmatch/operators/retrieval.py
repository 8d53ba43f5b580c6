"""Exact maximum inner product search.

*Queries* and *options* (the candidate items) are DataFrames with a unique key as their first column
and a ``vector`` column. The score of a query-option pair is the inner product of their vectors.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltmatch.functions.arrays import (
    MAX_BATCH_ELEMENTS,
    top_n_per_row,
    index_in,
    to_matrix,
)
from maltmatch.functions.ordering import NUMERIC_ID_ASC, score_sort_key_array
from maltmatch.functions.vectors import dot
from maltmatch.operators.ranking import top_n
from maltmatch.operators.tiles import Grid, repartition_round_robin, map_tiles

# Target tile size: the number of vectors from each side and the number of excluded pairs.
VECTORS_PER_TILE = 50_000
EXCLUSIONS_PER_TILE = 2_000_000


def retrieve_top_n(
    queries: DataFrame,
    options: DataFrame,
    n: int,
    excluded: DataFrame | None = None,
    *,
    variants: int | None = None,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the top ``n`` options per query, with both keys, ``score`` and ``rank``.

    Ties are broken by the lowest option key. ``excluded`` holds the key pairs to leave out. If a
    number of ``variants`` is given, both sides must have a ``variant`` column and only rows of the
    same variant are matched.
    """
    query_key = queries.columns[0]
    option_key = options.columns[0]
    if variants and excluded is not None:
        raise ValueError("exclusions cannot be combined with variants")
    n_grids = variants or 1
    min_tiles = queries.sparkSession.sparkContext.defaultParallelism // n_grids
    if excluded is not None:
        min_tiles = max(min_tiles, excluded.count() // EXCLUSIONS_PER_TILE)
    grid = _plan_grid(
        queries.count() // n_grids,
        options.count() // n_grids,
        n,
        tile_vectors,
        min_tiles,
    )

    left = grid.spread_left(queries, query_key)
    right = grid.spread_right(options, option_key)
    if variants:
        variant_tile = F.col("variant") * grid.tiles + F.col("tile")
        left = left.withColumn("tile", variant_tile)
        right = right.withColumn("tile", variant_tile)
    if excluded is not None:
        exclusions = excluded.select(query_key, option_key).dropna().distinct()
        exclusions = exclusions.withColumn("tile", grid.tile_of(query_key, option_key))
        left = left.unionByName(exclusions, allowMissingColumns=True)

    schema = StructType([queries.schema[query_key], options.schema[option_key]])
    schema = schema.add("score", "double").add("rank", "integer")
    kernel = functools.partial(_top_n_in_tile, seeker=query_key, option=option_key, n=n)
    tile_top_n = map_tiles(left, right, n_grids * grid.tiles, kernel, schema)
    if grid.columns == 1:
        return tile_top_n
    return top_n(
        tile_top_n, [query_key], NUMERIC_ID_ASC.best_first("score", option_key), n
    )


def score_all_pairs(queries: DataFrame, options: DataFrame, n_dims: int) -> DataFrame:
    """Return both keys and the ``score`` of every query-option pair of ``n_dims``-long vectors.

    The result is the full score matrix. It is computed per tile to balance the load across tasks.
    """
    query_key = queries.columns[0]
    option_key = options.columns[0]
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid = Grid.covering(
        queries.count(), options.count(), VECTORS_PER_TILE // 10, parallelism
    )
    left = grid.spread_left(
        queries.selectExpr(query_key, "vector AS sought"), query_key
    )
    right = grid.spread_right(
        options.selectExpr(option_key, "vector AS offered"), option_key
    )
    return (
        repartition_round_robin(left, "tile", grid.tiles)
        .join(repartition_round_robin(right, "tile", grid.tiles).hint("merge"), "tile")
        .select(query_key, option_key, dot("sought", "offered", n_dims).alias("score"))
    )


def _plan_grid(
    n_queries: int, n_options: int, n: int, tile_vectors: int, min_tiles: int
) -> Grid:
    """Size blocks by vector count, then split further, allowing for ``n`` output rows per query."""
    base_grid = Grid.covering(n_queries, n_options, tile_vectors, 1)
    return base_grid.refined(n_queries * (n + 1), n_options, min_tiles)


def _top_n_in_tile(
    left: pa.Table, options: pa.Table, *, seeker: str, option: str, n: int
) -> list:
    """Return the top ``n`` options per query within one tile.

    ``left`` holds the tile's queries and, as rows with a null vector, its excluded pairs.
    ``seeker`` and ``option`` name the query and option key columns.
    """
    queries = left.filter(pc.is_valid(left["vector"]))
    if not len(queries):
        return []
    options = options.sort_by(option)
    query_matrix = to_matrix(queries["vector"])
    option_matrix = to_matrix(options["vector"])

    excluded_indices = np.empty(0, np.intp)
    if len(left) > len(queries):
        row = index_in(left[seeker], queries[seeker])
        column = index_in(left[option], options[option])
        excluded_indices = np.sort(
            (row * len(options) + column)[(row >= 0) & (column >= 0)]
        )

    batch_size = max(1, MAX_BATCH_ELEMENTS // len(options))
    results = []
    for start in range(0, len(queries), batch_size):
        scores = query_matrix[start : start + batch_size] @ option_matrix.T
        offset = start * len(options)
        low, high = np.searchsorted(excluded_indices, [offset, offset + scores.size])
        scores.flat[excluded_indices[low:high] - offset] = np.nan
        rows, columns, ranks = top_n_per_row(score_sort_key_array(scores), n)
        results.append((rows + start, columns, scores[rows, columns], ranks))
    rows, columns, *values = map(np.concatenate, zip(*results))
    return [queries[seeker].take(rows), options[option].take(columns), *values]
