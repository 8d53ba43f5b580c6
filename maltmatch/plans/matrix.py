"""Jobs that turn the five raw scores into ratings, user histories and a sparse rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.scores import blended_rating, factor_rating, weighted_rating
from maltmatch.operators.graphs import compute_k_core
from maltmatch.operators.ranking import encode_ids, explode_ordered_lists
from maltmatch.operators.ratings import (
    MIN_ACTIVE_RATINGS,
    CELL_KEY,
    filter_active_users,
    collect_user_histories,
    filter_positive_ratings,
    compute_ratings,
    summarize_matrix,
    filter_valid_submissions,
)
from maltmatch.plans.inputs import InputTables
from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import materialize

K_CORE_MIN_DEGREE = 5


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted rating of each valid submission, as used by the neighbourhood jobs."""
    return compute_ratings(InputTables(spark, data_dir).ratings(), weighted_rating())


def blended_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid review's factor-model rating and a variant that includes appearance."""
    return filter_valid_submissions(
        InputTables(spark, data_dir).reviews(), "profile_name"
    ).select(
        "seq",
        "profile_name",
        "beer_id",
        factor_rating().alias("rating_as_written"),
        blended_rating().alias("rating_full"),
    )


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings and rating count of users with the two or more needed to form a pair."""
    return filter_active_users(weighted_ratings(spark, data_dir))


def user_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each user's ordered ratings to ``histories`` and return the exploded rows.

    ``active`` flags users with enough ratings to form a pair. The table is keyed by
    ``(user_id, offset)`` because lists of over 65,536 entries are split across rows.
    """
    histories = collect_user_histories(weighted_ratings(spark, data_dir))
    published = OutputDirectory(spark, out_dir).publish("histories", histories)
    return explode_ordered_lists(published, "user_id", "history").select(
        "user_id",
        F.col("position").cast("int"),
        "beer_id",
        "rating",
        F.col("group_size").alias("n_ratings"),
        (F.col("group_size") >= MIN_ACTIVE_RATINGS).alias("active"),
    )


def encode_rating_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``profile_codes``, ``beer_codes`` and the encoded ``rating_matrix``.

    Codes are contiguous integers for use as array indices. A profile or beer whose ratings were
    all withdrawn keeps its code.
    """
    output = OutputDirectory(spark, out_dir)
    ratings = materialize(InputTables(spark, data_dir).review_cells())
    profile_codes = output.publish(
        "profile_codes", encode_ids(ratings, "profile_name", "profile_code")
    )
    beer_codes = output.publish(
        "beer_codes", encode_ids(ratings, "beer_id", "beer_code")
    )
    matrix = (
        filter_positive_ratings(ratings)
        .join(beer_codes, "beer_id")
        .join(profile_codes, "profile_name")
    )
    columns = ("profile_code", "beer_code", "profile_name", "beer_id", "rating")
    return output.publish("rating_matrix", matrix.select(*columns))


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions, density and global mean of the review matrix."""
    return summarize_matrix(InputTables(spark, data_dir).review_cells())


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core by iteratively removing users and beers with fewer than five ratings."""
    edges = (
        filter_valid_submissions(InputTables(spark, data_dir).ratings())
        .select(*CELL_KEY)
        .distinct()
    )
    return compute_k_core(edges, K_CORE_MIN_DEGREE)
