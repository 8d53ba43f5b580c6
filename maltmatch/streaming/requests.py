"""Streaming jobs that consume recommendation requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.ratings import filter_by_users
from maltmatch.sources.tables import OutputDirectory
from maltmatch.streaming.job import StreamJob, deduplicate_stream
from maltmatch.workspace import materialize


def serve_recommendations(
    requests: DataFrame,
    model: FactorModel,
    reviews: DataFrame,
    output: OutputDirectory,
    n: int = 10,
) -> StreamJob:
    """Append the top ``n`` recommendations for each distinct request to ``answers``.

    Beers the profile has already reviewed in ``reviews`` are excluded. Requests for profiles
    missing from the model are written to ``unanswered_requests``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        batch_model = model.for_profiles(batch)
        unmatched = batch.join(batch_model.profiles, "profile_name", "left_anti")
        output.table("unanswered_requests").append(unmatched, batch_id)

        reviewed = filter_by_users(
            reviews.select("profile_name", "beer_id"), batch, "profile_name"
        )
        top_beers = batch_model.best_beers(n, excluded=materialize(reviewed))
        responses = batch.join(top_beers, "profile_name").select(
            "request_id", "rank", "beer_id", "score"
        )
        output.table("answers").append(responses, batch_id)

    return StreamJob(
        "answers", output, deduplicate_stream(requests, ["request_id"]), write_batch
    )


def match_followups(
    requests: DataFrame,
    reviews: DataFrame,
    output: OutputDirectory,
    days: int = 14,
    salts: int = 8,
) -> StreamJob:
    """Append to ``followups`` each review that a profile wrote within ``days`` after a request.

    The stream-stream join key is the profile, a time bucket of ``days`` days and a salt. A request
    is therefore compared only with reviews in its own bucket and the next, and a burst of reviews
    from one profile is spread over ``salts`` partitions.
    """

    def time_bucket(time_col: str) -> Column:
        return F.floor(F.unix_date(F.col(time_col).cast("date")) / days)

    request_bucket = time_bucket("requested_at")
    valid_requests = requests.select(
        "request_id", "profile_name", "requested_at"
    ).dropna()
    salted_requests = (
        deduplicate_stream(valid_requests, ["request_id"])
        .withColumn("period", F.explode(F.array(request_bucket, request_bucket + 1)))
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
    )
    salted_reviews = (
        reviews.select("seq", "profile_name", "beer_id", "review_time")
        .dropna()
        .withColumns(
            {"period": time_bucket("review_time"), "salt": F.pmod(F.hash("seq"), salts)}
        )
    )
    in_window = f"review_time >= requested_at AND review_time < requested_at + INTERVAL {days} DAYS"
    delay = "CAST(review_time - requested_at AS long) AS delay_seconds"
    followups = (
        salted_requests.join(salted_reviews, ["profile_name", "period", "salt"])
        .filter(in_window)
        .selectExpr("request_id", "seq", "beer_id", delay)
    )
    return StreamJob("followups", output, followups, output.table("followups").append)
