"""Analytical reports on beers and users, derived from the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.ordering import DECIMALS
from maltmatch.functions.scores import (
    ASPECTS,
    PREFERENCE_SETTINGS,
    SCORES,
    weighted_rating,
)
from maltmatch.operators.catalog import attach_names
from maltmatch.operators.clustering import cluster_profiles
from maltmatch.operators.popularity import best_by_setting
from maltmatch.operators.ratings import build_score_matrix
from maltmatch.operators.ridge import fit_ridge_by_group
from maltmatch.plans.inputs import InputTables

LEADERBOARD_SIZE = 20

# Minimum ratings for a beer to appear on a leaderboard, or for a user to get suggested weights.
MIN_RATINGS = 5


def beer_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each beer's rater count, mean scores, and rating mean and standard deviation."""
    inputs = InputTables(spark, data_dir)
    ratings = build_score_matrix(inputs.ratings()).withColumn(
        "rating", weighted_rating()
    )
    beer_stats = ratings.groupBy("beer_id").agg(
        F.count("*").alias("n_raters"),
        *[F.avg(score).alias(score) for score in SCORES],
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
    )
    return attach_names(beer_stats, inputs.catalog()).select(
        "beer_id", "beer_name", *beer_stats.columns[1:]
    )


def best_beers_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated beers for each of the 16 preference settings."""
    score_matrix = build_score_matrix(InputTables(spark, data_dir).ratings())
    return best_by_setting(
        score_matrix, PREFERENCE_SETTINGS, LEADERBOARD_SIZE, MIN_RATINGS
    )


def learn_aspect_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each user's overall score on the aspect scores and suggest preference weights.

    Ridge regression shrinks the coefficients toward a uniform prior. An aspect whose coefficient
    exceeds the prior gets weight 2; the others get weight 1.
    """
    uniform_prior = 1 / len(ASPECTS)
    score_matrix = build_score_matrix(InputTables(spark, data_dir).ratings())
    fitted = fit_ridge_by_group(
        score_matrix,
        "user_id",
        ASPECTS,
        "overall",
        F.lit(1.0),
        uniform_prior,
        MIN_RATINGS,
    )
    coefficient_exprs = [
        f"round(solution[{index}], {DECIMALS}) AS c_{name}"
        for index, name in enumerate(ASPECTS)
    ]
    weight_exprs = [
        f"IF(c_{name} > {uniform_prior}D, 2, 1) AS w_{name}" for name in ASPECTS
    ]
    return fitted.selectExpr(
        "user_id", "n_samples AS n", *coefficient_exprs
    ).selectExpr("*", *weight_exprs)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored model's profiles into eight taste segments."""
    return cluster_profiles(InputTables(spark, data_dir).stored_model())
