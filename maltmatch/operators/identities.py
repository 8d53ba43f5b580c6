"""Identity resolution between review profiles and rating users, and merging of their scores.

An *owner* is keyed by ``side`` and ``id``: either a ``user`` with their id as a string or, if the
name does not match exactly one user, a ``profile`` with its normalized name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.scores import SCORES
from maltmatch.operators.ratings import filter_valid_submissions

OWNER_KEY = ("side", "id")


def normalize_name(name: Column | str = "profile_name") -> Column:
    """Trim surrounding spaces and lowercase a name. Accents and other whitespace are preserved."""
    return F.lower(F.trim(name))


def resolve_profiles(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Map each distinct raw ``profile_name`` in ``reviews`` to its owner.

    ``n_matches`` counts the rows of ``reviewers`` with the same normalized name (``folded_name``).
    A profile resolves to a user only on a unique match, since multiple matches are ambiguous.
    """
    user_lookup = reviewers.groupBy(normalize_name().alias("folded_name")).agg(
        F.count("*").alias("n_matches"), F.min("user_id").alias("user_id")
    )
    raw_names = reviews.select("profile_name").dropna().distinct()
    return (
        raw_names.withColumn("folded_name", normalize_name())
        .join(user_lookup, "folded_name", "left")
        .selectExpr(
            "profile_name",
            "folded_name",
            "IF(n_matches = 1, 'user', 'profile') AS side",
            "IF(n_matches = 1, string(user_id), folded_name) AS id",
            "nvl(n_matches, 0) AS n_matches",
        )
    )


def find_unresolved_names(owners: DataFrame) -> DataFrame:
    """Return each unresolved normalized name with its ``problem`` and number of raw spellings."""
    return (
        owners.filter("n_matches != 1")
        .withColumn("problem", F.expr("IF(n_matches = 0, 'no_user', 'several_users')"))
        .groupBy("folded_name", "problem", "n_matches")
        .agg(F.count("*").alias("n_spellings"))
    )


def merge_scores(
    ratings: DataFrame, reviews: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one row per owner and beer with the five scores, ``n_ratings`` and ``n_reviews``.

    Every valid submission is counted once. Scores come from the latest review, falling back to the
    latest rating; ``seq`` is never compared across the two tables. Duplicates are pre-aggregated
    before any shuffle, and a materialized ``owners`` table lets Spark split the skewed partition of
    a very active profile.
    """
    valid_ratings = filter_valid_submissions(ratings).selectExpr(
        "'user' AS side",
        "string(user_id) AS id",
        "beer_id",
        *SCORES,
        "seq AS rating_seq",
    )
    latest_reviews = (
        filter_valid_submissions(reviews, "profile_name")
        .groupBy("profile_name", "beer_id")
        .agg(
            *[F.max_by(score, "seq").alias(score) for score in SCORES],
            F.max("seq").alias("review_seq"),
            F.count("*").alias("n_reviews"),
        )
        .join(owners.select("profile_name", *OWNER_KEY), "profile_name")
    )
    latest_scores = [
        F.coalesce(F.max_by(score, "review_seq"), F.max_by(score, "rating_seq")).alias(
            score
        )
        for score in SCORES
    ]
    return (
        valid_ratings.unionByName(latest_reviews, allowMissingColumns=True)
        .groupBy(*OWNER_KEY, "beer_id")
        .agg(
            *latest_scores,
            F.count("rating_seq").alias("n_ratings"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
        )
    )
