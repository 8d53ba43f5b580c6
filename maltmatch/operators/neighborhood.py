"""Item-based collaborative filtering: score beers by their similarity to those a user has rated.

A beer's score is ``sum(similarity * rating) / sum(similarity)`` over the links from the user's
rated beers. It is undefined if there are no such links or the divisor is zero. See
:mod:`maltmatch.operators.link_product` for the input schemas.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltmatch.functions.arrays import ArrowColumn, index_in, to_matrix
from maltmatch.functions.ordering import (
    STRING_ID_DESC,
    TieBreaker,
    score_sort_key_array,
)
from maltmatch.operators.dense_product import Chunk, DenseProduct
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.link_product import (
    ROWS_PER_TILE,
    UserBatch,
    Tile,
    repartition_by_owner,
    map_product,
    get_owner_columns,
    prepare_product_inputs,
    build_product_schema,
    compute_weighted_scores,
)
from maltmatch.operators.ranking import top_n
from maltmatch.operators.skew import sliced_join
from maltmatch.operators.sparse_product import terms_of
from maltmatch.workspace import materialize

# To limit skew, longer histories are joined to their user's targets in slices of this many rows.
SOURCE_SLICE_SIZE = 128


def compute_top_n_scores(
    histories: DataFrame,
    links: DataFrame,
    n: int,
    *,
    exclude_seen: bool = False,
    ties: TieBreaker = STRING_ID_DESC,
    average: bool = True,
    sparse: bool = False,
    common_links: DataFrame | None = None,
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each user's top ``n`` beers as ``(user_id, beer_id, score, rank)``.

    If ``average`` is false, the score is the unnormalized ``sum(similarity * rating)``. Set
    ``sparse`` when each beer has few links and there are no variants: the result is the same, but
    the cost scales with the number of links instead of the catalog size.

    The output is partitioned by user and sorted by user and rank within each partition.
    """

    def top_n_sparse(history_block: pa.Table, link_block: pa.Table) -> list:
        tile = Tile(history_block, link_block, ties)
        batch_results = []
        coefficients = tile.coefficients()
        similarity = link_block["similarity"].to_numpy()
        for terms in terms_of(tile):
            weights = similarity[terms.links]
            weighted_sum, divisor = (
                terms.total(coef[terms.cells] * weights) for coef in coefficients
            )
            scores = compute_weighted_scores(weighted_sum, divisor, average)
            if exclude_seen:
                scores[terms.seen] = np.nan
            top_idx = terms.best(score_sort_key_array(scores), n)
            batch_results.append(
                (terms.owners[top_idx], terms.targets[top_idx], scores[top_idx])
            )
        return tile.label(batch_results)

    def score_batch(batch: UserBatch) -> list[np.ndarray]:
        scores = batch.scores(average)
        if exclude_seen:
            scores[batch.seen] = np.nan
        return [scores]

    def top_n_dense(tile: Tile) -> list:
        return tile.best(score_batch, n)

    value_ddl = "score double"
    if not sparse:
        return _build_top_n_lists(
            histories, links, common_links, top_n_dense, value_ddl, n, ties, tile_rows
        )
    if "variant" in histories.columns:
        raise ValueError("variants cannot be scored sparsely")
    candidates = map_product(
        histories,
        links,
        top_n_sparse,
        value_ddl,
        n,
        tile_rows,
        common_links,
        gather=True,
    )
    return top_n(candidates, ["user_id"], ties.best_first("score", "beer_id"), n)


def _build_top_n_lists(
    histories: DataFrame,
    links: DataFrame,
    common_links: DataFrame | None,
    top_n_in_tile: Callable[[Tile], list],
    value_ddl: str,
    n: int,
    ties: TieBreaker,
    tile_rows: int,
) -> DataFrame:
    """Run ``top_n_in_tile`` on each tile and merge the results into each owner's top ``n``."""
    histories, links, all_links = prepare_product_inputs(histories, links, common_links)
    value_ddl = f"{value_ddl}, rank int"

    def top_n_in_blocks(history_block: pa.Table, link_block: pa.Table) -> list:
        return top_n_in_tile(Tile(history_block, link_block, ties))

    if product := DenseProduct.plan(histories, all_links, n, tile_rows):
        schema = build_product_schema(histories, links, value_ddl)
        candidates = product.map(product.spread(histories), top_n_in_tile, schema, ties)
        if product.grid.columns == 1:
            return candidates
        candidates = repartition_by_owner(candidates, product.n_results, tile_rows)
    else:
        candidates = map_product(
            histories,
            links,
            top_n_in_blocks,
            value_ddl,
            n,
            tile_rows,
            common_links,
            gather=True,
        )
    owner_cols = get_owner_columns(histories.columns)
    return top_n(
        candidates.drop("rank"), owner_cols, ties.best_first("score", "beer_id"), n
    )


def compute_all_scores(
    histories: DataFrame, links: DataFrame, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Return all scores, with ``n_sources`` (number of contributing links) and a ``seen`` flag."""

    def score_tile(history_block: pa.Table, link_block: pa.Table) -> list:
        tile = Tile(history_block, link_block)
        batch_results = []
        for batch in tile.multiply(count_sources=True):
            seen = np.zeros(batch.divisor.shape, bool)
            seen[batch.seen] = True
            rows, columns = np.nonzero(batch.divisor)
            values = [
                matrix[rows, columns]
                for matrix in (batch.scores(), batch.n_sources, seen)
            ]
            batch_results.append((batch.owners[rows], batch.targets[columns], *values))
        return tile.label(batch_results)

    value_ddl = "score double, n_sources long, seen boolean"
    return map_product(histories, links, score_tile, value_ddl, None, tile_rows)


def compute_top_n_blended_scores(
    histories: DataFrame,
    links: DataFrame,
    profiles: DataFrame,
    model: FactorModel,
    n: int,
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each user's top ``n`` unseen beers by the mean of ``item_score`` and ``factor_score``.

    ``profiles`` maps each ``user_id`` to its ``profile_name`` in ``model``. If one score is
    missing, the other is used alone, so either a history or a profile is sufficient.
    """
    vector_size = model.n_factors + 2
    score_cols = ("item_score", "factor_score", "score")

    def top_n_in_tile(tile: Tile) -> list:
        get_user_vectors = _build_vector_lookup(
            tile.histories["user_id"], tile.histories, "user_id", vector_size
        )
        get_beer_vectors = _build_vector_lookup(
            tile.targets, tile.links, "neighbor_id", vector_size
        )

        def blend_scores(batch: UserBatch) -> list[np.ndarray]:
            item_scores = batch.scores()
            factor_scores = (
                get_user_vectors(batch.owners) @ get_beer_vectors(batch.targets).T
            )
            # fmin and fmax ignore NaN, so if one score is missing the mean equals the other.
            scores = (
                np.fmin(item_scores, factor_scores)
                + np.fmax(item_scores, factor_scores)
            ) / 2
            scores[batch.seen] = np.nan
            return [item_scores, factor_scores, scores]

        return tile.best(blend_scores, n)

    # Pass vectors to the tiles on rows with no source beer; their zero weight affects no score.
    user_vectors = profiles.join(model.profile_vectors(), "profile_name")
    user_vectors = materialize(
        user_vectors.selectExpr("user_id", "0D AS rating", "vector")
    )
    beer_vectors = model.beer_vectors().selectExpr(
        "beer_id AS neighbor_id", "0D AS similarity", "vector"
    )
    histories = histories.unionByName(user_vectors, allowMissingColumns=True)
    value_ddl = ", ".join(f"{name} double" for name in score_cols)
    ranked = _build_top_n_lists(
        histories,
        links,
        beer_vectors,
        top_n_in_tile,
        value_ddl,
        n,
        STRING_ID_DESC,
        tile_rows,
    )
    return ranked.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in score_cols}
    )


def _build_vector_lookup(
    keys: ArrowColumn, table: pa.Table, key_col: str, vector_size: int
) -> Callable:
    """Return a lookup from indices into ``keys`` to their ``vector`` in ``table`` (NaN if missing).

    Each vector is stored once, even if its key is repeated in ``keys``.
    """
    vector_rows = table.filter(pc.is_valid(table["vector"]))
    vectors = np.full((len(vector_rows) + 1, vector_size), np.nan)
    if len(vector_rows):
        vectors[:-1] = to_matrix(vector_rows["vector"])
    vector_idx = index_in(keys, vector_rows[key_col])
    return lambda indices: vectors.take(vector_idx[indices], axis=0)


def join_score_sources(
    targets: DataFrame, ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Join ``(user_id, beer_id)`` targets to the ratings and links that contribute to their scores.

    Adds ``source_beer_id``, ``rating`` and ``similarity``. A join is used because each target needs
    only one link per rated beer, not all of them. Long histories are sliced to limit skew.
    """
    source_ratings = ratings.selectExpr(
        "user_id", "beer_id AS source_beer_id", "rating"
    )
    links = links.selectExpr(
        "beer_id AS source_beer_id", "neighbor_id AS beer_id", "similarity"
    )
    sources = sliced_join(
        source_ratings, targets, "user_id", "source_beer_id", SOURCE_SLICE_SIZE
    )
    return sources.join(links, ["source_beer_id", "beer_id"])


def score_targets(
    targets: DataFrame, ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(user_id, beer_id, score)`` for the given distinct pairs, omitting unscored ones."""
    return (
        join_score_sources(targets.select("user_id", "beer_id"), ratings, links)
        .groupBy("user_id", "beer_id")
        .agg(F.expr("try_divide(sum(similarity * rating), sum(similarity)) AS score"))
        .filter(F.isnotnull("score"))
    )


def compute_candidate_sums(
    candidate_lists: DataFrame,
    histories: DataFrame,
    links: DataFrame,
    depth: int = 1,
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Compute the score numerators and divisors for the ``beers`` in each ``candidate_lists`` row.

    Returns one row per candidate with its ``beer_id``, the other columns of its list, and the
    arrays ``weighted`` and ``divisor``, which are zero-filled if no link matches. ``similarity``
    must be an array without nulls. The output arrays have one element for each of its ``depth``
    elements or, if ``candidate_lists`` and ``histories`` have a ``variant``, only for that variant.
    """
    owner_cols = get_owner_columns(histories.columns)
    passthrough_cols = candidate_lists.drop("beers").columns
    histories = histories.select(*owner_cols, "beer_id", "rating")
    links = links.select("beer_id", "neighbor_id", "similarity")
    product = DenseProduct.plan(histories, links, 1, tile_rows)
    if not product:
        return _compute_sums_by_join(candidate_lists, histories, links, depth)

    def compute_chunk_sums(chunk: Chunk) -> list:
        rows = np.flatnonzero(pc.is_valid(chunk.histories["beers"]))
        if not len(rows):
            return []
        candidates = chunk.histories.select([*passthrough_cols, "beers"]).take(rows)
        lengths = pc.list_value_length(candidates["beers"]).to_numpy()
        sums = chunk.sums_at(
            np.repeat(rows, lengths), pc.list_flatten(candidates["beers"])
        )
        offsets = pa.array(np.append(0, np.cumsum(lengths)) * depth, pa.int32())
        return [
            *candidates.columns,
            *(pa.ListArray.from_arrays(offsets, values.ravel()) for values in sums),
        ]

    def slice_candidate_sums(name: str) -> Column:
        return F.array(
            [F.get(name, F.col("_place") * depth + i) for i in range(depth)]
        ).alias(name)

    tiled = product.spread(
        histories.unionByName(candidate_lists, allowMissingColumns=True)
    )
    tiled = tiled.withColumn("beers", F.filter("beers", product.in_tile))
    sums_schema = StructType.fromDDL("weighted array<double>, divisor array<double>")
    schema = StructType(
        [*tiled.select(*passthrough_cols, "beers").schema, *sums_schema]
    )
    return (
        product.map(tiled, compute_chunk_sums, schema)
        .select("*", F.posexplode("beers").alias("_place", "beer_id"))
        .select(
            *passthrough_cols, "beer_id", *map(slice_candidate_sums, sums_schema.names)
        )
    )


def _compute_sums_by_join(
    candidate_lists: DataFrame, histories: DataFrame, links: DataFrame, depth: int
) -> DataFrame:
    """Implement :func:`compute_candidate_sums` for sparse links, joining candidates to histories."""
    owner_cols = get_owner_columns(histories.columns)
    passthrough_cols = candidate_lists.drop("beers").columns
    candidates = candidate_lists.select(
        *passthrough_cols, F.explode("beers").alias("beer_id")
    )
    similarity_indices = (
        ["user_id.variant"] if "variant" in owner_cols else range(depth)
    )
    sum_templates = {
        "weighted": "sum(similarity[{}] * rating)",
        "divisor": "sum(similarity[{}])",
    }
    agg_exprs = [
        F.array([F.expr(sum_templates[name].format(i)) for i in similarity_indices])
        for name in sum_templates
    ]

    owner_key = F.struct(*owner_cols).alias("user_id")
    targets = candidates.select(owner_key, "beer_id").distinct()
    sums = (
        join_score_sources(
            targets, histories.select(owner_key, "beer_id", "rating"), links
        )
        .groupBy("user_id", "beer_id")
        .agg(
            *[agg_expr.alias(name) for name, agg_expr in zip(sum_templates, agg_exprs)]
        )
        .select("user_id.*", "beer_id", *sum_templates)
    )
    zero_filled = [
        F.nvl(name, F.array_repeat(F.lit(0.0), depth)).alias(name)
        for name in sum_templates
    ]
    return candidates.join(sums, [*owner_cols, "beer_id"], "left").select(
        *passthrough_cols, "beer_id", *zero_filled
    )
