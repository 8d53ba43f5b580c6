import math

import pytest
from pyspark.errors import SparkRuntimeException

from maltmatch.functions.scores import (
    AspectWeights,
    blended_rating,
    factor_rating,
    weighted_rating,
)
from maltmatch.operators.ratings import (
    filter_active_users,
    hold_out_latest,
    filter_positive_ratings,
    build_rating_matrix,
    filter_by_users,
    filter_valid_submissions,
)
from maltmatch.plans import ingest, matrix
from maltmatch.sources.dataset import SCHEMAS, rename_review_columns
from maltmatch.sources.tables import Table
from tests.helpers import assert_same_rows, get_executed_plan, override_spark_conf

ZERO_WEIGHTS = AspectWeights(aroma=0, appearance=0, palate=0, taste=0)


def create_submissions_df(spark, *rows):
    """Create a submissions DataFrame from ``(user_id, beer_id, score)`` tuples, assigning ``seq`` in input order."""
    records = [
        (seq, *[score] * 5, user_id, beer_id)
        for seq, (user_id, beer_id, score) in enumerate(rows)
    ]
    return spark.createDataFrame(records, SCHEMAS["beer_ratings"])


def test_rating_formulas(spark):
    df = spark.createDataFrame(
        [(1, 4.0, 3.0, 1.0, 4.0, 5.0, 1, 1)], SCHEMAS["beer_ratings"]
    )
    rating_exprs = (
        weighted_rating(),
        weighted_rating(ZERO_WEIGHTS),
        blended_rating(),
        factor_rating(),
    )
    assert tuple(df.select(*rating_exprs).first()) == pytest.approx(
        (3.5, 4, 3.5, 2 + 19 / 14)
    )


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_negative_or_non_finite_weights(weight):
    with pytest.raises(ValueError, match="weights"):
        AspectWeights(aroma=weight, appearance=1, palate=1, taste=1)


def test_blended_rating_rejects_all_zero_weights_and_unknown_omitted_aspects():
    with pytest.raises(ValueError, match="positive weight"):
        blended_rating(ZERO_WEIGHTS)
    with pytest.raises(ValueError, match="colour"):
        blended_rating(omit=["colour"])


def test_invalid_submissions_are_dropped_or_raise_in_error_mode(spark):
    df = create_submissions_df(
        spark, (1, 1, 4.0), (1, 2, math.nan), (None, 1, 4.0), (1, 3, -math.inf)
    )
    assert (
        filter_valid_submissions(df).count()
        == filter_valid_submissions(df.filter("seq = 0"), on_invalid="error").count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="unusable submission at seq"):
        filter_valid_submissions(df, on_invalid="error").collect()


def test_rename_review_columns_reports_missing_column(spark):
    reviews_df = spark.createDataFrame([], SCHEMAS["beer_reviews"]).drop("review_taste")
    with pytest.raises(ValueError, match="review_taste"):
        rename_review_columns(reviews_df)


def test_latest_zero_rating_removes_prior_rating_but_invalid_rating_is_ignored(spark):
    df = create_submissions_df(
        spark, (1, 1, 4.0), (1, 1, 0.0), (1, 2, 3.0), (1, 2, None), (1, 3, -1.0)
    )
    assert_same_rows(
        filter_positive_ratings(build_rating_matrix(df, weighted_rating())),
        [(1, 2, 2, 3.0)],
    )


def test_active_user_filter_counts_rows_not_distinct_beers(spark):
    df = create_submissions_df(spark, (1, 1, 4.0), (1, 1, 2.0), (2, 1, 3.0))
    assert_same_rows(
        filter_active_users(df).select("seq", "n_ratings"), [(0, 2), (1, 2)]
    )


def test_holds_out_latest_rating_only_for_users_with_enough_ratings(spark):
    df = create_submissions_df(
        spark, (1, 5, 4.0), (2, 5, 3.0), (1, 6, 2.0), (1, 5, 1.0)
    )
    train_df, holdout_df = hold_out_latest(build_rating_matrix(df, weighted_rating()))
    assert_same_rows(holdout_df, [(1, 5, 3, 1.0)])
    assert_same_rows(train_df, [(1, 6, 2, 2.0), (2, 5, 1, 3.0)])


def test_merge_new_ratings_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = ingest.merge_new_ratings(spark, odd_dir, str(tmp_path))
    second_run_df = ingest.merge_new_ratings(spark, odd_dir, str(tmp_path))
    assert {row.change for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.change for row in second_run_df.collect()} == {"unchanged"}
    rating_cols = ("user_id", "beer_id", "rating")
    assert_same_rows(
        second_run_df.select(*rating_cols), first_run_df.select(*rating_cols).toArrow()
    )
    quarantine_df = Table(spark, f"{tmp_path}/delivery_quarantine").read()
    assert not quarantine_df.filter("reason = 'user_id_not_integer'").isEmpty()


def test_scans_apply_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        user_filter_plan = get_executed_plan(
            filter_by_users(matrix.weighted_ratings(spark, odd_dir), [7])
        )
        catalog_plan = get_executed_plan(ingest.catalog_from_reviews(spark, odd_dir))
    assert "EqualTo(user_id,7)" in user_filter_plan
    assert (
        "ReadSchema: struct<seq:bigint,beerid:bigint,beer_name:string>" in catalog_plan
    )
