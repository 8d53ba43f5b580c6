"""Approximate beer-to-beer cosine similarity by adaptively sampling users.

Each user is hashed to a number between 0 and 1, and a sample *fraction* ``f`` selects the users
below ``f``. The fraction a pair needs depends on its number of common raters and on how much they
disagree. Initial fractions are planned from each beer's own ratings. Each pair's standard error is
then estimated from the sample, by the delta method on its fourth moments, and only pairs that miss
the target are resampled with more users. The cost of a popular pair therefore levels off as the
number of users grows.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.operators.gram import COSINE_POWERS, sum_column_name
from maltmatch.operators.ranking import encode_ids
from maltmatch.operators.ratings import CELL_KEY, filter_by_users
from maltmatch.operators.similarity import (
    PAIR_KEY,
    compute_cell_moments,
    cosine_from_moments,
    cosine_similarity,
    pairs_to_links,
)
from maltmatch.operators.training import SEED
from maltmatch.workspace import materialize, release_tables

TOLERANCE = 0.005

# Accept an estimate once this many standard errors fit in the tolerance (about 99% confidence).
Z_SCORE = 2.5

# Inflate planned sample sizes by this factor so that few pairs need a second round.
_OVERSAMPLING_FACTOR = 1.5

# Above this fraction, sampling saves too little to justify its error, so all users are scanned.
_MAX_SAMPLE_FRACTION = 0.5

# Exponents of a pair's two ratings in the moments needed for its cosine and the cosine's variance.
_POWERS = (*COSINE_POWERS, (2, 2), (3, 1), (1, 3), (4, 0), (0, 4))


def estimate_cosine_similarity(
    cells: DataFrame,
    min_support: int = 10,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the cosine of exactly the beer pairs with at least ``min_support`` common raters.

    Returns ``(beer_a, beer_b, approx_similarity, standard_error, n_counted)``. Each estimate uses
    ``n_counted`` common raters, and about 99% are within ``tolerance`` of the exact value. Where
    sampling cannot meet that bound, all raters are used and the standard error is 0. This applies
    to rare beers, pairs with little rater overlap, and ratings with extreme outliers.

    The result depends on ``seed`` but not on row order. ``cells`` should be materialized.
    """
    if tolerance <= 0 or min_support < 1:
        raise ValueError("the tolerance and the minimum support must be positive")
    max_error = tolerance / Z_SCORE
    beers = materialize(_plan_beer_sampling(cells, min_support, max_error))

    n_sampled_beers, full_scan_reach = beers.selectExpr(
        "count_if(fraction < 1)", "sum(IF(fraction = 1, reach, 0))"
    ).first()
    if n_sampled_beers > 1:
        exact = (
            [_compute_exact_pairs(cells, beers, min_support, full_scan_reach)]
            if full_scan_reach
            else []
        )
        user_hash = F.expr(
            f"shiftrightunsigned(xxhash64({seed}L, user_id), 11) / {2**53}"
        )
        hashed_cells = cells.withColumn("draw", user_hash)
        sampled_beers = beers.filter("fraction < 1")
        estimated = _sample_until_converged(
            hashed_cells, sampled_beers, min_support, max_error
        )
    else:
        exact = [
            cosine_similarity(cells.join(beers, "beer_id", "left_semi"), min_support)
        ]
        estimated = []

    parts = [
        *(part.withColumn("standard_error", F.lit(0.0)) for part in exact),
        *estimated,
    ]
    pairs = functools.reduce(DataFrame.unionByName, parts).filter(
        F.col("support") >= min_support
    )
    return pairs.selectExpr(
        *PAIR_KEY,
        "greatest(-1, least(1, similarity)) AS approx_similarity",
        "standard_error",
        "support AS n_counted",
    )


class _Spread(NamedTuple):
    """Sampling variability of a cosine estimate.

    ``variance`` is the sum of the sampled raters' squared influences. ``worst`` is the worst-case
    influence of one additional rater, evaluated at the extremes of both beers' rating ranges.
    Including it guards against understating the error when the sample misses rare outliers.
    """

    variance: Column
    worst: Column

    @classmethod
    def of(
        cls,
        moment: Callable[[int, int], Column],
        range_a: Sequence[str],
        range_b: Sequence[str],
    ) -> "_Spread":
        """Build from the moment sums for ``_POWERS``; null where the cosine's denominator is 0."""
        aa = F.nullifzero(moment(2, 0))
        bb = F.nullifzero(moment(0, 2))
        norm = F.sqrt(aa) * F.sqrt(bb)
        half_cosine = moment(1, 1) / norm / 2

        def influence(a: Column, b: Column) -> Column:
            return F.abs(a * b / norm - half_cosine * (a * a / aa + b * b / bb))

        m22 = moment(2, 2) / aa / bb
        m31_m13 = (moment(3, 1) / aa + moment(1, 3) / bb) / norm
        m40_m04 = moment(4, 0) / aa / aa + moment(0, 4) / bb / bb
        variance = (
            m22
            - 2 * half_cosine * m31_m13
            + half_cosine * half_cosine * (m40_m04 + 2 * m22)
        )
        extremes = itertools.product(map(F.col, range_a), map(F.col, range_b))
        max_influence = F.greatest(*itertools.starmap(influence, extremes))
        return cls(F.greatest(variance, F.lit(0.0)), max_influence)

    def standard_error(self) -> Column:
        return F.sqrt(self.variance + self.worst * self.worst)

    def growth(self, max_error: float) -> Column:
        """Return the sample size multiplier that brings the standard error to ``max_error``."""
        return self.variance / max_error**2 + self.worst / max_error


def _fraction_or_full_scan(fraction: Column) -> Column:
    """Return ``fraction``, or 1 if it is null or exceeds ``_MAX_SAMPLE_FRACTION``."""
    return F.when(fraction <= _MAX_SAMPLE_FRACTION, fraction).otherwise(1.0)


def _plan_beer_sampling(
    cells: DataFrame, min_support: int, max_error: float
) -> DataFrame:
    """Return ``(beer_id, lowest, highest, reach, size, fraction)`` for beers with enough raters.

    ``reach`` is the share of all users who rated the beer. ``size`` is the number of common raters
    required, assuming an independently rated partner with the same reach and rating distribution.
    """
    n_users = cells.agg(F.approx_count_distinct("user_id")).scalar()
    means = [
        F.expr(f"avg({' * '.join(['rating'] * n)}) AS mean_{n}") for n in range(1, 5)
    ]
    range_cols = ("lowest", "highest")
    unit_spread = _Spread.of(
        lambda i, j: F.col(f"mean_{i}") * F.col(f"mean_{j}"), range_cols, range_cols
    )
    return (
        cells.groupBy("beer_id")
        .agg(
            F.count("*").alias("n_raters"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
            F.lit(1.0).alias("mean_0"),
            *means,
        )
        .filter(F.col("n_raters") >= min_support)
        .withColumn("reach", F.col("n_raters") / n_users)
        .withColumn("size", unit_spread.growth(max_error) + min_support)
        .withColumn(
            "fraction",
            _fraction_or_full_scan(
                _OVERSAMPLING_FACTOR * F.expr("size / (n_raters * reach)")
            ),
        )
        .select("beer_id", *range_cols, "reach", "size", "fraction")
    )


def _compute_exact_pairs(
    cells: DataFrame, beers: DataFrame, min_support: int, reach: float
) -> DataFrame:
    """Compute exact cosines for pairs with a full-scan beer, given those beers' total ``reach``."""
    flagged = cells.join(
        beers.selectExpr("beer_id", "fraction = 1 AS whole"), "beer_id"
    )
    if reach <= _MAX_SAMPLE_FRACTION:
        # Most users rated no full-scan beer, so filter them out before grouping histories.
        raters = materialize(flagged.filter("whole").select("user_id"))
        flagged = materialize(filter_by_users(flagged, raters))
    return cosine_similarity(flagged, min_support, involving="whole")


def _sample_until_converged(
    cells: DataFrame, beers: DataFrame, min_support: int, max_error: float
) -> Iterator[DataFrame]:
    """Estimate all pairs of ``beers``, yielding the pairs that converge in each sampling round.

    Each round at least doubles the fraction of every pending pair, and a fraction of 1 is exact,
    so few rounds are needed.
    """
    plan = beers
    sums = materialize(_sample_sums(cells, beers))
    pending = sums.select(*PAIR_KEY)
    if sums.count() < math.comb(beers.count(), 2):
        pending = pending.union(_find_missing_pairs(sums, beers))
    while True:
        pending_sums = pending.select(*PAIR_KEY).join(sums, list(PAIR_KEY), "left")
        estimates = materialize(
            _evaluate_estimates(pending_sums, plan, min_support, max_error)
        )
        release_tables(sums)
        yield estimates.filter("settled").drop("settled", "wanted")
        pending = estimates.filter("NOT settled")
        if pending.isEmpty():
            return
        plan = materialize(
            beers.drop("fraction").join(_assign_sample_fractions(pending), "beer_id")
        )
        sums = materialize(_sample_sums(cells, plan))


def _sample_sums(cells: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each planned pair's ``support`` and moment sums at the larger of its fractions."""
    max_fraction = plan.agg(F.max("fraction")).first()[0]
    planned_cells = cells.filter(F.col("draw") < max_fraction).join(plan, "beer_id")
    sample = planned_cells.selectExpr(*CELL_KEY, "rating", "draw < fraction AS drawn")
    return compute_cell_moments(materialize(sample), involving="drawn", powers=_POWERS)


def _find_missing_pairs(pairs: DataFrame, beers: DataFrame) -> DataFrame:
    """Find pairs of ``beers`` missing from ``pairs``, using gaps in each beer's sorted partners."""
    codes = materialize(encode_ids(beers, "beer_id", "code"))
    side_codes = [codes.toDF(f"beer_{side}", f"code_{side}") for side in "ab"]
    existing = pairs.join(side_codes[0], "beer_a").join(side_codes[1], "beer_b")
    sentinels = side_codes[0].withColumn("code_b", F.lit(codes.count()))
    previous_code = F.lag("code_b").over(Window.partitionBy("beer_a").orderBy("code_b"))
    return (
        sentinels.union(existing.select(sentinels.columns))
        .withColumn("gap_start", F.coalesce(previous_code, "code_a") + 1)
        .filter("gap_start < code_b")
        .selectExpr("beer_a", "explode(sequence(gap_start, code_b - 1)) AS code_b")
        .join(side_codes[1], "code_b")
        .select(*PAIR_KEY)
    )


def _evaluate_estimates(
    sums: DataFrame, plan: DataFrame, min_support: int, max_error: float
) -> DataFrame:
    """Return each pair's estimate, convergence flag ``settled`` and next fraction ``wanted``."""
    for side in "ab":
        plan_cols = [
            f"{name} AS {name}_{side}"
            for name in ("lowest", "highest", "size", "fraction")
        ]
        sums = sums.join(
            plan.selectExpr(f"beer_id AS beer_{side}", *plan_cols), f"beer_{side}"
        )
    ranges = [(f"lowest_{side}", f"highest_{side}") for side in "ab"]
    spread_exprs = _Spread.of(lambda i, j: F.col(sum_column_name(i, j)), *ranges)
    spread = _Spread(*map(F.col, _Spread._fields))

    support = F.zeroifnull("support")
    fraction = F.greatest("fraction_a", "fraction_b")
    error = F.when(fraction == 1, 0.0).otherwise(
        F.sqrt(1 - fraction) * spread.standard_error()
    )
    is_precise = (support >= min_support) & (error <= max_error)
    required_size = F.greatest(support * spread.growth(max_error), "size_a", "size_b")
    growth = F.greatest(
        _OVERSAMPLING_FACTOR * required_size / F.greatest(support, F.lit(1)), F.lit(2.0)
    )
    return sums.withColumns(spread_exprs._asdict()).select(
        *PAIR_KEY,
        cosine_from_moments().alias("similarity"),
        support.alias("support"),
        error.alias("standard_error"),
        ((fraction == 1) | is_precise.eqNullSafe(True)).alias("settled"),
        _fraction_or_full_scan(fraction * growth).alias("wanted"),
    )


def _assign_sample_fractions(pending: DataFrame) -> DataFrame:
    """Return ``(beer_id, fraction)`` so that one beer of each pair meets its ``wanted`` fraction.

    The beer with more pending pairs is chosen, so a beer that has little overlap with all others
    increases only its own fraction.
    """
    links = pairs_to_links(pending)
    degrees = materialize(links.groupBy("beer_id").agg(F.count("*").alias("degree")))
    owns_pair = F.expr("degree > rival OR (degree = rival AND beer_id < neighbor_id)")
    return (
        links.join(degrees, "beer_id")
        .join(degrees.toDF("neighbor_id", "rival"), "neighbor_id")
        .groupBy("beer_id")
        .agg(F.max(F.when(owns_pair, F.col("wanted")).otherwise(0.0)).alias("fraction"))
    )
