"""Approximate jobs, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from maltmatch.operators import near_search, sketches
from maltmatch.operators.ratings import get_distinct_interactions
from maltmatch.operators.sampled_cosine import estimate_cosine_similarity
from maltmatch.plans.inputs import InputTables
from maltmatch.plans.serving import LIST_LENGTH
from maltmatch.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Minimum fraction of all users who must have rated both beers for a pair to be frequent.
MIN_PAIR_SUPPORT_FRACTION = 0.004


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per beer and overall in one scan, for sizing and skew detection."""
    return sketches.estimate_distinct_raters(InputTables(spark, data_dir).ratings())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each beer's p10, median and p90 rating, to show how much its raters disagree."""
    return sketches.estimate_rating_quantiles(
        InputTables(spark, data_dir).cells(), QUANTILES
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently co-rated beer pairs without counting every pair."""
    interactions_df = materialize(
        get_distinct_interactions(InputTables(spark, data_dir).ratings())
    )
    pairs_df = sketches.find_frequent_pairs(interactions_df, MIN_PAIR_SUPPORT_FRACTION)
    return pairs_df.withColumnRenamed("support", "approx_support")


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cosine similarity of beer pairs with ten or more common raters.

    To avoid the full pair expansion, a popular pair is estimated from a sample of its raters,
    sized to come within 0.005 of the true value. All other pairs are exact.
    """
    similarities_df = estimate_cosine_similarity(
        InputTables(spark, data_dir).stored_cells()
    )
    return similarities_df.select("beer_a", "beer_b", "approx_similarity")


def approx_top_n_factorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each profile's top ten beers by scoring candidates, not the whole catalog."""
    return near_search.recommend_from_shortlists(
        InputTables(spark, data_dir).stored_model(), LIST_LENGTH
    )


def approx_similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's ten approximate nearest neighbors without comparing all pairs."""
    return near_search.find_similar_profiles(
        InputTables(spark, data_dir).stored_model(), LIST_LENGTH
    )
