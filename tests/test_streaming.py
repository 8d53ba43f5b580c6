"""Test streaming jobs with late data, restarts, and a micro-batch that fails after its last write."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from maltmatch.operators.factor_model import FactorModel
from maltmatch.sources.tables import OutputDirectory
from maltmatch.streaming import ratings, requests, reviews
from maltmatch.streaming.job import (
    FileStreamSource,
    StreamJob,
    deduplicate_before_shuffle,
)
from tests.helpers import assert_same_rows, override_spark_conf
from tests.odd_data import write_table

MONDAY = datetime(2023, 3, 6)


class StreamHarness:
    def __init__(self, spark, base_dir):
        self.folder = base_dir / "inbox"
        self.inbox = FileStreamSource(spark, str(self.folder))
        self.output = OutputDirectory(spark, str(base_dir / "out"))

    def deliver(self, file_name: str, tables: dict[str, list]) -> None:
        for table, rows in tables.items():
            if table == "rating_lines":
                (self.folder / table).mkdir(parents=True, exist_ok=True)
                (self.folder / table / file_name).write_text("\n".join(rows))
            else:
                write_table(self.folder / table, table, rows, file_name)

    def run(
        self,
        make_job: Callable[[FileStreamSource, OutputDirectory], StreamJob],
        first_batch: dict,
        second_batch: dict,
    ):
        """Fail the job after it writes the first batch but before the checkpoint commit, then restart it."""
        self.deliver("first", first_batch)
        job = make_job(self.inbox, self.output)

        def write_then_crash(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, write_batch=write_then_crash).catch_up()
        self.deliver("second", second_batch)
        restarted_job = make_job(self.inbox, self.output)
        restarted_job.catch_up()
        return restarted_job.result()


@pytest.fixture
def harness(spark, tmp_path):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture
def model(spark) -> FactorModel:
    """Return a single-profile model that predicts 4.5, 3.5 and 3 for beers 1, 2 and 3."""
    profiles_df = spark.sql(
        "VALUES ('ann', 0.5D, array(1D)) AS t(profile_name, bias, factors)"
    )
    beers_df = spark.sql(
        "VALUES (1L, 0D, array(1D)), (2L, 0D, array(0D)), (3L, -0.5D, array(0D))"
        " AS t(beer_id, bias, factors)"
    )
    return FactorModel(3.0, profiles_df, beers_df, n_factors=1)


def rating(seq, user, beer, score):
    return (seq, *[score] * 5, user, beer)


def make_review(seq, profile, beer, score=4.0, time=MONDAY):
    return (seq, beer, None, profile, 2 * score, 0.0, 0.0, 0.0, 0.0, time)


def make_request(request_id, profile):
    return (request_id, MONDAY, None, profile, 1, 1, 1, 1)


def test_rating_lines_are_ingested_and_aggregated_exactly_once(harness):
    totals_df = harness.run(
        lambda source, output: ratings.ingest_rating_lines(
            source.rating_lines(), output
        ),
        {"rating_lines": ["4,4,4,4,4,1,7", "cut", "1,1,1,1,1,1,8"]},
        {"rating_lines": ["2,2,2,2,2,1,7\r", "", "5,5,5,5,5,1,07"]},
    )
    assert_same_rows(totals_df, [("7", 2, 3.0), ("07", 1, 5.0), ("8", 1, 1.0)])
    assert harness.output.table("ratings").read().count() == 4
    assert harness.output.table("ratings_quarantine").read().count() == 2


def test_late_rating_is_counted_but_does_not_overwrite_newer_rating(harness):
    cells_df = harness.run(
        lambda source, output: ratings.maintain_rating_matrix(source.ratings(), output),
        {"beer_ratings": [rating(5, 1, 1, 4.0), rating(6, 1, 2, 4.0)]},
        {
            "beer_ratings": [
                rating(2, 1, 1, 1.0),
                rating(7, 1, 2, 0.0),
                rating(8, 1, 2, None),
            ]
        },
    )
    assert_same_rows(cells_df, [(1, 1, 5, 4.0, 2), (1, 2, 7, 0.0, 2)])


def test_superseded_rating_is_retracted_from_similarity(harness):
    pairs_df = harness.run(
        lambda source, output: ratings.maintain_similarity(source.ratings(), output),
        {
            "beer_ratings": [
                rating(5, 1, 1, 3.0),
                rating(6, 1, 2, 1.0),
                rating(7, 2, 1, 4.0),
            ]
        },
        {
            "beer_ratings": [
                rating(1, 1, 1, 5.0),
                rating(8, 1, 2, 4.0),
                rating(9, 2, 2, 3.0),
            ]
        },
    )
    assert_same_rows(pairs_df, [(1, 2, 24 / 25, 2)])


def test_duplicate_requests_are_served_once(spark, harness, model):
    reviewed_df = spark.sql("VALUES ('ann', 1L) AS t(profile_name, beer_id)")
    recommendations_df = harness.run(
        lambda source, output: requests.serve_recommendations(
            source.requests(), model, reviewed_df, output
        ),
        {
            "rec_requests": [
                make_request(1, "ann"),
                make_request(1, "ann"),
                make_request(2, "Ann"),
            ]
        },
        {
            "rec_requests": [
                make_request(1, "ann"),
                make_request(3, "ann"),
                make_request(4, None),
            ]
        },
    )
    assert_same_rows(
        recommendations_df,
        [(1, 1, 2, 3.5), (1, 2, 3, 3.0), (3, 1, 2, 3.5), (3, 2, 3, 3.0)],
    )
    unanswered_df = harness.output.table("unanswered_requests").read()
    assert_same_rows(unanswered_df.select("request_id"), [(2,), (4,)])


def test_followups_match_regardless_of_arrival_order(harness):
    window_end = MONDAY + timedelta(days=14)
    epsilon = timedelta(microseconds=1)
    followups_df = harness.run(
        lambda source, output: requests.match_followups(
            source.requests(), source.reviews(), output
        ),
        {
            "rec_requests": [make_request(1, "ann")],
            "beer_reviews": [
                make_review(1, "ann", 7),
                make_review(2, "bo", 7),
                make_review(3, "bo", None),
            ],
        },
        {
            "rec_requests": [make_request(1, "ann"), make_request(2, "bo")],
            "beer_reviews": [
                make_review(seq, "ann", 8, time=time)
                for seq, time in enumerate(
                    [window_end - epsilon, window_end, MONDAY - epsilon, None], 4
                )
            ],
        },
    )
    assert_same_rows(
        followups_df, [(1, 1, 7, 0), (2, 2, 7, 0), (1, 4, 8, 14 * 86400 - 1)]
    )


def test_trending_counts_late_reviews_by_event_time_and_ignores_duplicates(harness):
    late_review = make_review(4, "bo", 8, time=MONDAY - timedelta(seconds=1))
    trending_df = harness.run(
        lambda source, output: reviews.track_trending_beers(
            source.reviews(), output, weeks=2, n=1
        ),
        {"beer_reviews": [make_review(1, "ann", 7), make_review(2, "ann", 8)]},
        {
            "beer_reviews": [
                make_review(3, "ann", 7),
                late_review,
                make_review(5, None, 7),
            ]
        },
    )
    assert_same_rows(
        trending_df,
        [
            (date(2023, 2, 20), 1, 8, 1),
            (date(2023, 2, 27), 1, 8, 2),
            (date(2023, 3, 6), 1, 7, 1),
        ],
    )


def test_hot_key_is_deduplicated_per_partition_before_shuffle(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 > 0 THEN id END AS request_id"
    )
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        key_expr, "'x' AS profile_name"
    )
    deduplicated_df = deduplicate_before_shuffle(skewed_df, ["request_id"])
    assert deduplicated_df.filter("request_id = -1").count() == 3
    assert_same_rows(deduplicated_df.distinct(), skewed_df.distinct().toArrow())


def test_weekly_error_accumulates_across_batches(harness, model):
    next_week = MONDAY + timedelta(days=8)
    weekly_error_df = harness.run(
        lambda source, output: reviews.monitor_model_error(
            source.reviews(), model, output
        ),
        {
            "beer_reviews": [
                make_review(1, "ann", 1, 1.5),
                make_review(2, "bo", 1, time=next_week),
            ]
        },
        {
            "beer_reviews": [
                make_review(3, "ann", 3, 4.0),
                make_review(4, "ann", 2, 0.0),
                make_review(5, "ann", 9),
            ]
        },
    )
    assert_same_rows(
        weekly_error_df,
        [(date(2023, 3, 6), 3, 2, 2.0, 5**0.5), (date(2023, 3, 13), 1, 0, None, None)],
    )


def test_each_review_updates_its_profile_exactly_once(harness, model):
    profiles_df = harness.run(
        lambda source, output: reviews.update_model_online(
            source.reviews(), model, output
        ),
        {"beer_reviews": [make_review(1, "bo", 1, 4.0), make_review(2, "ann", 2, 3.5)]},
        {
            "beer_reviews": [
                make_review(3, "bo", 2, 3.02),
                make_review(4, "bo", 9),
                make_review(5, "cy", 1, -1.0),
            ]
        },
    )
    assert_same_rows(
        profiles_df, [("ann", 1, 0.4999, 0.9998), ("bo", 2, 0.019996, 0.019996)]
    )


def test_out_of_order_reviews_fail_job_without_updating_model(harness, model):
    harness.deliver("first", {"beer_reviews": [make_review(5, "bo", 1)]})
    job = reviews.update_model_online(harness.inbox.reviews(), model, harness.output)
    job.catch_up()
    snapshot = job.result().toArrow()
    harness.deliver(
        "second", {"beer_reviews": [make_review(4, "bo", 2), make_review(6, "bo", 3)]}
    )
    with pytest.raises(StreamingQueryException, match="out of order for bo"):
        job.catch_up()
    assert_same_rows(job.result(), snapshot)


def test_running_job_picks_up_new_files(harness):
    harness.deliver("first", {"beer_ratings": [rating(1, 1, 1, 4.0)]})
    job = ratings.maintain_rating_matrix(harness.inbox.ratings(), harness.output)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_table(harness.folder, "beer_ratings", [rating(2, 1, 1, 2.0)], "second")
        (harness.folder / "second.parquet").rename(
            harness.folder / "beer_ratings/second.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(1, 1, 2, 2.0, 2)])
