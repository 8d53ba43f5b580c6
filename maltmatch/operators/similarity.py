"""Beer-to-beer similarity over the users who rated both beers.

A *pair* has ``beer_a < beer_b``. A *link* is a directed edge from ``beer_id`` to ``neighbor_id``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.functions.ordering import NUMERIC_ID_ASC
from maltmatch.functions.scores import SCORES, AspectWeights, score_weights
from maltmatch.operators.block_gram import Blocking
from maltmatch.operators.gram import (
    COSINE_POWERS,
    CELLS_PER_SHARD,
    Powers,
    Sharding,
    sum_column_name,
)
from maltmatch.operators.ranking import (
    with_row_number,
    collect_ordered_lists,
    top_n,
    with_group_size,
)
from maltmatch.operators.ratings import MIN_ACTIVE_RATINGS
from maltmatch.workspace import materialize, get_target_partition_count

PAIR_KEY = ("beer_a", "beer_b")

# Histories up to this length are paired within one row; longer ones are sliced across tasks to
# limit skew. Few users exceed it, so looking them up is usually a broadcast join.
HISTORY_SLICE_SIZE = 512

# The co-ratings of a pair of very popular beers are stored in parts of at most about this size.
RATERS_PER_PAIR_PART = 1_000_000

# The sums needed to compute a pair's cosine similarity.
MOMENTS = {
    "sum_ab": "rating_a * rating_b",
    "sum_aa": "rating_a * rating_a",
    "sum_bb": "rating_b * rating_b",
}


def generate_corated_pairs(
    cells: DataFrame,
    values: tuple[str, ...] = ("rating",),
    involving: str | None = None,
    history_slice: int = HISTORY_SLICE_SIZE,
) -> DataFrame:
    """Return one row per user and co-rated pair, with ``values`` suffixed ``_a`` and ``_b``.

    If ``involving`` names a boolean column, only pairs with at least one flagged cell are formed.

    Cells are shuffled once, into the rows of :func:`build_history_tiles`, and paired within each
    row. This avoids skew: a popular beer's pairs are distributed by user and a heavy user's by
    tile. A downstream aggregation by pair is partially aggregated in the same stage. ``cells`` is
    read twice, first only to count cells per user, so it should be materialized.
    """
    fields = [F.col("beer_id").alias("beer"), *values]
    # A cell is paired with those that sort after it, so flagged cells must sort first.
    is_unflagged = (~F.col(involving) if involving else F.lit(False)).alias("follows")
    pairs = (
        build_history_tiles(cells, [is_unflagged, *fields], history_slice)
        .select("*", F.posexplode("cells").alias("place", "a"))
        .filter("NOT a.follows")
        .selectExpr(
            "user_id",
            "across",
            "a",
            "explode(slice(cells, place + 2, size(cells))) AS b",
        )
        .filter("across = (a.slice != b.slice)")
    )
    template = "IF(a.beer < b.beer, {0}.{2}, {1}.{2})" if involving else "{0}.{2}"
    pair_exprs = [
        f"{template.format(side, other, name)} AS {name}_{side}"
        for name in ("beer", *values)
        for side, other in ("ab", "ba")
    ]
    return pairs.selectExpr("user_id", *pair_exprs)


def build_history_tiles(
    cells: DataFrame, fields: Sequence[Column | str], history_slice: int
) -> DataFrame:
    """Return ``(user_id, across, cells)``: sorted, bounded arrays covering all of a user's pairs.

    A history of up to ``history_slice`` cells becomes one array of their ``fields``. A longer one
    is hashed into slices of about that size, with one array per ``slice`` and one, flagged
    ``across``, per pair of slices. History lengths are counted with partial aggregation, so no
    stage collects a long history in one task.
    """
    slice_counts = cells.groupBy("user_id").agg(
        F.ceil(F.count("*") / history_slice).alias("slices")
    )
    heavy_users = materialize(slice_counts.filter("slices > 1"))
    tile_key = ["user_id", "low", "high"]
    return (
        cells.join(heavy_users, "user_id", "left")
        .withColumn("slice", F.expr("pmod(xxhash64(beer_id), nvl(slices, 1))"))
        .withColumn("partner", F.expr("explode(sequence(0L, nvl(slices, 1) - 1))"))
        .select(
            "user_id",
            F.least("slice", "partner").alias("low"),
            F.greatest("slice", "partner").alias("high"),
            F.struct(*fields, "slice").alias("cell"),
        )
        .repartition(get_target_partition_count(cells.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
        .selectExpr("user_id", "low != high AS across", "cells")
    )


def group_pair_ratings(
    cells: DataFrame, part_raters: int = RATERS_PER_PAIR_PART
) -> DataFrame:
    """Return all co-ratings, partitioned by pair and salt (``part``) and sorted by user.

    A pair's support is bounded by the rater count of its rarer beer, so the number of ``parts``
    needed to keep each within ``part_raters`` is known up front. One shuffle then serves both the
    sort and the row count per part, ``part_support``.
    """
    part_counts = count_raters(cells).selectExpr(
        "beer_id", f"ceil(n_raters / {part_raters}) AS parts"
    )
    partition_cols = [*PAIR_KEY, "part"]
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    window = (
        Window.partitionBy(partition_cols).orderBy("user_id").rowsBetween(*full_frame)
    )
    return (
        generate_corated_pairs(cells.join(part_counts, "beer_id"), ("rating", "parts"))
        .withColumn("parts", F.least("parts_a", "parts_b"))
        .select(*PAIR_KEY, "user_id", "rating_a", "rating_b", "parts")
        .withColumn("part", F.pmod(F.xxhash64("user_id"), "parts"))
        .withColumn("part_support", F.count("*").over(window))
    )


def with_pair_support(grouped: DataFrame) -> DataFrame:
    """Replace the part columns of materialized :func:`group_pair_ratings` with pair ``support``."""
    columns = [*PAIR_KEY, "user_id", "rating_a", "rating_b"]
    single_part = grouped.filter("parts = 1").select(*columns, "part_support")
    multi_part = grouped.filter("parts > 1").select(columns)
    return with_group_size(
        multi_part, PAIR_KEY, spread="user_id", name="support"
    ).union(single_part)


def get_first_corated_pair(ratings: DataFrame) -> DataFrame:
    """Return each active user's first two ratings as an ordered pair, possibly of the same beer."""
    return (
        top_n(ratings, ["user_id"], ["seq"], MIN_ACTIVE_RATINGS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.min_by("beer_id", "rank").alias("beer_a"),
            F.max_by("beer_id", "rank").alias("beer_b"),
            F.min_by("rating", "rank").alias("rating_a"),
            F.max_by("rating", "rank").alias("rating_b"),
        )
        .filter(F.col("n_ratings") == MIN_ACTIVE_RATINGS)
        .drop("n_ratings")
    )


def aggregate_pair_moments(
    pairs: DataFrame, powers: Powers = COSINE_POWERS
) -> DataFrame:
    """Aggregate each pair's ``support`` (number of common raters) and moment sums for ``powers``.

    The default ``powers`` produce the ``MOMENTS``.
    """
    sums = [
        F.expr(
            f"sum({' * '.join(['rating_a'] * i + ['rating_b'] * j)}) AS {sum_column_name(i, j)}"
        )
        for i, j in powers
    ]
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("support"), *sums)


def cosine_from_moments(min_divisor: float = 0.0) -> Column:
    """Compute the cosine from a pair's ``MOMENTS``; 0 unless its divisor exceeds ``min_divisor``."""
    return F.expr(_cosine_sql(*MOMENTS, min_divisor))


def _cosine_sql(sum_ab: str, sum_aa: str, sum_bb: str, min_divisor: float = 0.0) -> str:
    divisor = f"sqrt({sum_aa} * {sum_bb})"
    return f"IF({divisor} > {min_divisor!r}D, {sum_ab} / {divisor}, 0D)"


def compute_pair_similarity(pairs: DataFrame, min_divisor: float = 0.0) -> DataFrame:
    """Compute ``(beer_a, beer_b, similarity, support)`` from co-rating rows."""
    similarity = cosine_from_moments(min_divisor).alias("similarity")
    return aggregate_pair_moments(pairs).select(*PAIR_KEY, similarity, "support")


def cosine_similarity(
    cells: DataFrame,
    min_support: int = 1,
    involving: str | None = None,
    min_divisor: float = 0.0,
) -> DataFrame:
    """Compute ``(beer_a, beer_b, similarity, support)`` from :func:`compute_cell_moments`."""
    similarity = cosine_from_moments(min_divisor).alias("similarity")
    return compute_cell_moments(cells, min_support, involving).select(
        *PAIR_KEY, similarity, "support"
    )


def compute_cell_moments(
    cells: DataFrame,
    min_support: int = 1,
    involving: str | None = None,
    shard_cells: int = CELLS_PER_SHARD,
    powers: Powers = COSINE_POWERS,
) -> DataFrame:
    """Compute :func:`aggregate_pair_moments` for pairs with at least ``min_support`` common raters.

    If ``involving`` names a boolean column, a rater counts only if one of their two cells is
    flagged.

    Short histories are multiplied in shards of about ``shard_cells``. Histories long enough to skew
    a shard are sliced by :func:`generate_corated_pairs` instead. Partial sums are then aggregated
    by pair, unless a single shard already produced the totals. ``cells`` is first read to count
    history lengths, so it should be materialized.

    When each of several shards could emit more pairs than it has cells, the cells are shuffled to
    the tasks that own the pairs instead: see :mod:`maltmatch.operators.block_gram`.
    """
    spark = cells.sparkSession
    max_history = 2 * math.isqrt(shard_cells)
    history_lengths = cells.groupBy("user_id").count()
    is_long = F.col("count") > max_history
    n_cells, n_long = history_lengths.agg(
        F.sum(F.when(~is_long, F.col("count"))), F.count_if(is_long)
    ).first()
    sharding = Sharding.covering(
        n_cells or 0, spark.sparkContext.defaultParallelism, shard_cells
    )
    if sharding.shards == 1 and not (n_long or involving):
        return sharding.sums(cells, min_support=min_support, powers=powers)
    if sharding.shards > 1 and not involving and tuple(powers) == COSINE_POWERS:
        if blocking := Blocking.plan(cells, 1, math.isqrt(2 * shard_cells)):
            return blocking.moments(cells).filter(F.col("support") >= min_support)

    if n_long:
        heavy_users = materialize(history_lengths.filter(is_long).select("user_id"))
        short_df, long_df = (
            cells.join(heavy_users, "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        long_sums = aggregate_pair_moments(
            generate_corated_pairs(long_df, involving=involving), powers
        )
        partial_sums = sharding.sums(short_df, involving, powers=powers).unionByName(
            long_sums
        )
    else:
        partial_sums = sharding.sums(cells, involving, powers=powers)
    totals = [
        F.sum(name).alias(name) for name in partial_sums.columns if name not in PAIR_KEY
    ]
    return (
        partial_sums.groupBy(*PAIR_KEY)
        .agg(*totals)
        .filter(F.col("support") >= min_support)
    )


def compute_variant_similarity(
    cells: DataFrame,
    n_variants: int,
    zero_is_absent: bool = False,
    settings: Sequence[AspectWeights] = (),
) -> DataFrame:
    """Compute cosines for materialized cells whose ``rating`` array has one entry per variant.

    ``similarity`` is an array of the same length. Pairs are generated once for all variants.
    With ``zero_is_absent``, a rater counts only in the variants where neither rating is 0.

    If the variants are weighted ratings, pass their weights as ``settings`` and keep the five score
    columns in ``cells``. The scores are then shuffled instead of the ratings, so the shuffle size
    does not grow with the number of settings.
    """
    if blocking := Blocking.plan(cells, n_variants):
        if len(settings) < len(SCORES):
            return blocking.cosines(cells, zero_is_absent)
        weights = [list(score_weights(setting).values()) for setting in settings]
        score_cells = cells.withColumn("rating", F.array(*SCORES))
        return blocking.cosines(score_cells, zero_is_absent, weights)
    squares_sql = (
        "sum({0} * {0} * abs(sign({1})))" if zero_is_absent else "sum({0} * {0})"
    )
    cosines = [
        _cosine_sql(
            f"sum({a} * {b})", squares_sql.format(a, b), squares_sql.format(b, a)
        )
        for a, b in ((f"rating_a[{i}]", f"rating_b[{i}]") for i in range(n_variants))
    ]
    similarity = F.expr(f"array({', '.join(cosines)}) AS similarity")
    return generate_corated_pairs(cells).groupBy(*PAIR_KEY).agg(similarity)


def center_by_user(cells: DataFrame) -> DataFrame:
    """Subtract each user's mean rating from their ratings."""
    means = cells.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return (
        cells.join(means, "user_id")
        .withColumn("rating", F.expr("rating - mean"))
        .drop("mean")
    )


def count_pair_support(interactions: DataFrame) -> DataFrame:
    """Return ``(beer_a, beer_b, support)`` from distinct ``(user_id, beer_id)`` rows."""
    return (
        generate_corated_pairs(interactions, values=())
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("support"))
    )


def count_raters(cells: DataFrame) -> DataFrame:
    """Return ``(beer_id, n_raters)``, materialized so that join planning uses its actual size."""
    return materialize(cells.groupBy("beer_id").agg(F.count("*").alias("n_raters")))


def pairs_to_links(pairs: DataFrame, symmetric: bool = True) -> DataFrame:
    """Convert pairs to links in both directions, or ``beer_a`` to ``beer_b``; drop self-links."""
    link_structs = ["named_struct('beer_id', beer_a, 'neighbor_id', beer_b)"]
    if symmetric:
        link_structs.append("named_struct('beer_id', beer_b, 'neighbor_id', beer_a)")
    value_cols = [name for name in pairs.columns if name not in PAIR_KEY]
    return pairs.filter("beer_a != beer_b").selectExpr(
        f"inline(array({', '.join(link_structs)}))", *value_cols
    )


def select_top_k_links(links: DataFrame, k: int) -> DataFrame:
    """Return each beer's links to its ``k`` most similar neighbours, with their ``rank``."""
    return top_n(
        links, ["beer_id"], NUMERIC_ID_ASC.best_first("similarity", "neighbor_id"), k
    )


def collect_neighbor_lists(links: DataFrame) -> DataFrame:
    """Collect each beer's complete list of ``neighbors``, most similar first."""
    ranked = with_row_number(
        links, ["beer_id"], NUMERIC_ID_ASC.best_first("similarity", "neighbor_id")
    )
    return collect_ordered_lists(
        ranked, "beer_id", ["neighbor_id", "similarity"], "neighbors"
    )


def compute_rater_overlap(interactions: DataFrame) -> DataFrame:
    """Return links between beers that share a rater, with ``support``, ``jaccard`` and ``lift``."""
    rater_counts = count_raters(interactions)
    n_users = interactions.agg(F.count_distinct("user_id").cast("double")).scalar()
    return (
        pairs_to_links(materialize(count_pair_support(interactions)))
        .join(rater_counts, "beer_id")
        .join(rater_counts.toDF("neighbor_id", "n_neighbor"), "neighbor_id")
        .withColumn("jaccard", F.expr("support / (n_raters + n_neighbor - support)"))
        .withColumn(
            "lift", n_users * F.col("support") / F.expr("double(n_raters) * n_neighbor")
        )
        .drop("n_raters", "n_neighbor")
    )
