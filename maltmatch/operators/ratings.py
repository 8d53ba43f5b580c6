"""Build the sparse rating matrix from submitted scores.

A *submission* has a ``seq`` (increasing over time), a user, a ``beer_id`` and five scores. The user
column is ``user_id`` in ratings and ``profile_name`` in reviews. A matrix *cell* is a user's latest
valid rating of a beer. A training *sample* is a cell with a positive rating, since factor models
treat 0 as "not rated".
"""

import functools
import operator
from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.ordering import TOLERANCE
from maltmatch.functions.scores import SCORES, is_finite
from maltmatch.operators.ranking import (
    with_row_number,
    collect_ordered_lists,
    with_group_size,
)
from maltmatch.workspace import materialize

CELL_KEY = ("user_id", "beer_id")

# Minimum number of submissions a user needs to form a rating pair.
MIN_ACTIVE_RATINGS = 2


def filter_valid_submissions(
    submissions: DataFrame,
    user_col: str = "user_id",
    on_invalid: Literal["drop", "error"] = "drop",
) -> DataFrame:
    """Keep submissions with non-null user and beer IDs and five finite scores.

    Invalid rows are dropped or fail the job, depending on ``on_invalid``.
    """
    checks = [F.isnotnull(user_col), F.isnotnull("beer_id"), *map(is_finite, SCORES)]
    is_valid = functools.reduce(operator.and_, checks)
    if on_invalid == "error":
        message = F.concat(
            F.lit("unusable submission at seq "), F.col("seq").cast("string")
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    elif on_invalid != "drop":
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    return submissions.filter(is_valid)


def compute_ratings(
    submissions: DataFrame, rating_expr: Column, user_col: str = "user_id"
) -> DataFrame:
    """Return ``(seq, user_col, beer_id, rating)`` per valid submission, without deduplicating."""
    return filter_valid_submissions(submissions, user_col).select(
        "seq", user_col, "beer_id", rating_expr.alias("rating")
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``seq`` and ``value_cols`` from the latest row for each key.

    Partial aggregation deduplicates rows before the shuffle.
    """
    latest_values = [F.max_by(name, "seq").alias(name) for name in value_cols]
    return df.groupBy(*key_cols).agg(F.max("seq").alias("seq"), *latest_values)


def build_rating_matrix(
    submissions: DataFrame, rating_expr: Column, user_col: str = "user_id"
) -> DataFrame:
    """Return the latest valid rating per user and beer as ``(user_col, beer_id, seq, rating)``."""
    return get_latest_records(
        compute_ratings(submissions, rating_expr, user_col),
        [user_col, "beer_id"],
        ["rating"],
    )


def build_score_matrix(submissions: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Return the latest five scores per user and beer, for jobs using several rating formulas."""
    return get_latest_records(
        filter_valid_submissions(submissions, user_col), [user_col, "beer_id"], SCORES
    )


def filter_positive_ratings(ratings: DataFrame) -> DataFrame:
    """Keep positive, finite ratings. A latest rating of 0 or less thus retracts earlier ones."""
    return ratings.filter((F.col("rating") > 0) & is_finite("rating"))


def get_distinct_interactions(
    submissions: DataFrame, user_col: str = "user_id"
) -> DataFrame:
    """Return distinct ``(user_col, beer_id)`` pairs with their earliest ``seq``, ignoring scores."""
    key_cols = [user_col, "beer_id"]
    return (
        submissions.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min("seq").alias("seq"))
    )


def filter_by_users(
    df: DataFrame, users: DataFrame | Collection, user_col: str = "user_id"
) -> DataFrame:
    """Keep rows for ``users``, given as a collection of values or a DataFrame with ``user_col``."""
    if isinstance(users, DataFrame):
        return df.join(users.select(user_col).distinct(), user_col, "left_semi")
    return df.filter(F.col(user_col).isin(list(users)))


def filter_active_users(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Keep rows for users with at least ``min_ratings``, adding their count as ``n_ratings``."""
    with_counts = with_group_size(ratings, ["user_id"], spread="seq", name="n_ratings")
    return with_counts.filter(F.col("n_ratings") >= min_ratings)


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ``history``: a list of ``(beer_id, rating)`` in submission order."""
    numbered_df = with_row_number(ratings, ["user_id"], ["seq"])
    return collect_ordered_lists(
        numbered_df, "user_id", ["beer_id", "rating"], "history"
    )


def hold_out_latest(
    ratings: DataFrame, user_col: str = "user_id", min_ratings: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return a leave-last-out ``(train, holdout)`` split.

    The holdout contains the latest rating of each user with at least ``min_ratings`` ratings.
    """
    holdout_keys = (
        ratings.groupBy(user_col)
        .agg(F.max("seq").alias("seq"), F.count("*").alias("_cells"))
        .filter(F.col("_cells") >= min_ratings)
    )
    flagged = materialize(ratings.join(holdout_keys, [user_col, "seq"], "left"))
    is_holdout = F.isnotnull("_cells")
    return flagged.filter(~is_holdout).select(ratings.columns), flagged.filter(
        is_holdout
    ).select(ratings.columns)


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with a profile-by-beer matrix's dimensions, density and non-zero mean."""
    return ratings.agg(
        F.count_distinct("profile_name").alias("n_profiles"),
        F.count_distinct("beer_id").alias("n_beers"),
        F.count("*").alias("n_cells"),
        F.count_if(F.col("rating") > 0).alias("n_samples"),
        F.avg(F.nullifzero("rating")).alias("mean_rating"),
    ).withColumn(
        "density", F.expr("try_divide(n_samples, double(n_profiles) * n_beers)")
    )


def with_old_rating(ratings: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """Add ``old_rating`` from ``stored_ratings`` and ``change``: inserted, updated or unchanged."""
    old_ratings = stored_ratings.select(*CELL_KEY, F.col("rating").alias("old_rating"))
    change_type = (
        F.when(F.isnull("old_rating"), "inserted")
        .when(F.abs(F.col("rating") - F.col("old_rating")) > TOLERANCE, "updated")
        .otherwise("unchanged")
    )
    return ratings.join(old_ratings, list(CELL_KEY), "left").withColumn(
        "change", change_type
    )
