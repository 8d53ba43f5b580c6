"""Streaming jobs that consume reviews."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.scores import factor_rating
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.online import update_profiles_online
from maltmatch.operators.ranking import top_n
from maltmatch.operators.ratings import (
    filter_positive_ratings,
    compute_ratings,
    filter_valid_submissions,
)
from maltmatch.sources.tables import OutputDirectory
from maltmatch.streaming.job import StreamJob, update_running_totals, deduplicate_stream


def _week_start() -> Column:
    """Return the Monday of a review's week, using dates so the session time zone has no effect."""
    review_date = F.col("review_time").cast("date")
    return F.date_sub(review_date, F.weekday(review_date))


def track_trending_beers(
    reviews: DataFrame, output: OutputDirectory, weeks: int = 4, n: int = 10
) -> StreamJob:
    """Maintain ``weekly_reviews``; the result is the top ``n`` beers per window of ``weeks`` weeks.

    Duplicate reviews count once. Sliding windows start every Monday and are summed from the weekly
    counts, so a review updates one state row rather than one per window.
    """
    dedup_key = ["profile_name", "beer_id", "review_time"]
    weekly_counts = (
        deduplicate_stream(reviews.select(dedup_key).dropna(), dedup_key)
        .groupBy(_week_start().alias("week_start"), "beer_id")
        .agg(F.count("*").alias("n_reviews"))
    )

    def rank_beers(counts: DataFrame) -> DataFrame:
        window_starts = F.array(
            *[F.date_sub("week_start", 7 * offset) for offset in range(weeks)]
        )
        totals = (
            counts.withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "beer_id")
            .agg(F.sum("n_reviews").alias("n_reviews"))
        )
        ranked = top_n(totals, ["window_start"], [F.desc("n_reviews"), "beer_id"], n)
        return ranked.select("window_start", "rank", "beer_id", "n_reviews")

    return StreamJob.upserting(
        "weekly_reviews", output, weekly_counts, ["week_start", "beer_id"], rank_beers
    )


def monitor_model_error(
    reviews: DataFrame, model: FactorModel, output: OutputDirectory
) -> StreamJob:
    """Track the model's weekly prediction error in ``weekly_error`` to show when to retrain."""
    ratings = (
        filter_valid_submissions(reviews, "profile_name")
        .withColumns({"rating": factor_rating(), "week_start": _week_start()})
        .filter("rating != 0 AND week_start IS NOT NULL")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Join per micro-batch so duplicates are pre-aggregated and Spark can split skewed profiles.
        rating_counts = batch.groupBy(
            "week_start", "profile_name", "beer_id", "rating"
        ).count()
        increments = model.predict(rating_counts, "left").selectExpr(
            "week_start",
            "count AS n_reviews",
            "IF(prediction IS NULL, 0, count) AS n_scored",
            "count * abs(rating - prediction) AS absolute",
            "count * pow(rating - prediction, 2) AS squared",
        )
        update_running_totals(
            output.table("weekly_error"), increments, "week_start", batch_id
        )

    def compute_error_metrics(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            "week_start",
            "n_reviews",
            "n_scored",
            "try_divide(absolute, n_scored) AS mae",
            "sqrt(try_divide(squared, n_scored)) AS rmse",
        )

    return StreamJob(
        "weekly_error", output, ratings, write_batch, view=compute_error_metrics
    )


def update_model_online(
    reviews: DataFrame, model: FactorModel, output: OutputDirectory
) -> StreamJob:
    """Update profile biases and factors in ``live_profiles`` with one gradient step per review.

    Beer parameters stay fixed. Within a micro-batch, reviews are applied in ``seq`` order. If a
    review's ``seq`` is at or below the last one applied to its profile, the job fails and the
    batch is not committed.
    """
    live_profiles = output.table("live_profiles")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current = model.profiles.selectExpr(
            "profile_name",
            "0L AS n_updates",
            "bias",
            "factors",
            "bigint(NULL) AS last_seq",
        )
        if live_profiles.exists():
            current = current.join(
                live_profiles.read(), "profile_name", "left_anti"
            ).union(live_profiles.read())
        error_message = F.concat(
            F.lit("reviews arrived out of order for "), "profile_name"
        )
        order_check = F.when(F.expr("first <= last_seq"), F.raise_error(error_message))
        last_seqs = (
            batch.groupBy("profile_name")
            .agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
            .join(current, "profile_name", "left")
            .select(
                "profile_name", order_check.otherwise(F.col("last")).alias("last_seq")
            )
        )
        updated = update_profiles_online(replace(model, profiles=current), batch)
        live_profiles.upsert(
            updated.join(last_seqs, "profile_name"), ["profile_name"], progress=batch_id
        )

    def flatten_factors(profiles: DataFrame) -> DataFrame:
        factor_columns = [f"factors[{i}] AS f{i + 1}" for i in range(model.n_factors)]
        return profiles.selectExpr("profile_name", "n_updates", "bias", *factor_columns)

    ratings = filter_positive_ratings(
        compute_ratings(reviews, factor_rating(), "profile_name")
    )
    return StreamJob(
        "live_profiles", output, ratings, write_batch, view=flatten_factors
    )
