"""Approximate aggregations over the ratings that are cheaper than their exact equivalents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.similarity import count_pair_support, count_raters
from maltmatch.workspace import materialize

# A sketch keeps 2 ** 14 hashes: exact up to that count, with a standard error of 0.8% above it.
_SKETCH_BITS = 14


def estimate_distinct_raters(ratings_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``approx_raters`` per beer, plus the overall ``approx_all_raters``.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    The overall count comes from the union of the per-beer sketches and needs no second scan.
    """
    sketches_df = materialize(
        ratings_df.dropna(subset=["user_id", "beer_id"])
        .groupBy("beer_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("raters"),
        )
    )
    total_df = sketches_df.agg(
        F.theta_sketch_estimate(F.theta_union_agg("raters", _SKETCH_BITS))
    )
    return sketches_df.select(
        "beer_id",
        "n_rows",
        F.theta_sketch_estimate("raters").alias("approx_raters"),
        total_df.scalar().alias("approx_all_raters"),
    )


def estimate_rating_quantiles(
    ratings_df: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Return each beer's rating count ``n`` and ``quantiles``, within ``rank_error * n`` ranks."""
    estimates = F.percentile_approx(
        "rating", list(quantiles.values()), round(1 / rank_error)
    )
    summary_df = ratings_df.groupBy("beer_id").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    quantile_cols = [
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select("beer_id", "n", *quantile_cols)


def find_frequent_pairs(
    interactions_df: DataFrame, min_support_fraction: float
) -> DataFrame:
    """Return the beer pairs co-rated by at least ``min_support_fraction`` of all users.

    A pair's support cannot exceed that of either beer, so infrequent beers are pruned before
    pairs are generated (Apriori pruning). The remaining pairs are counted exactly.
    """
    min_support = (
        min_support_fraction
        * interactions_df.agg(F.count_distinct("user_id")).first()[0]
    )
    frequent_beers_df = count_raters(interactions_df).filter(
        F.col("n_raters") >= min_support
    )
    pairs_df = count_pair_support(
        interactions_df.join(frequent_beers_df, "beer_id", "left_semi")
    )
    return pairs_df.filter(F.col("support") >= min_support)
