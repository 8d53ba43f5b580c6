"""Data quality checks to run before the expensive jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.scores import SCORES
from maltmatch.operators.requests import request_status
from maltmatch.plans.inputs import InputTables

# Predicates counted for each score column. Spark orders NaN above infinity.
_SCORE_QUALITY_CHECKS = {
    "n_not_finite": "abs({0}) >= double('inf')",
    "n_zero": "{0} = 0",
    "n_negative": "{0} < 0 AND {0} > double('-inf')",
    "n_above_five": "{0} > 5 AND {0} < double('inf')",
}


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged request references a known user and has valid weights."""
    inputs = InputTables(spark, data_dir)
    return request_status(inputs.requests(), inputs.ratings(), inputs.reviews())


def audit_rating_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite, zero and out-of-range values per source and field."""
    inputs = InputTables(spark, data_dir)
    ratings_audit = _audit_submissions(inputs.ratings(), "beer_ratings", "user_id")
    return ratings_audit.union(
        _audit_submissions(inputs.reviews(), "beer_reviews", "profile_name")
    )


def _audit_submissions(submissions: DataFrame, source: str, user: str) -> DataFrame:
    """Compute all quality metrics in a single scan, then explode them into one row per field."""

    def build_metrics_expr(field: str, column: str) -> str:
        check_exprs = [
            (
                f"count_if({predicate.format(column)}) AS {name}"
                if column in SCORES
                else f"0L AS {name}"
            )
            for name, predicate in _SCORE_QUALITY_CHECKS.items()
        ]
        return (
            f"struct('{source}' AS source, '{field}' AS field, count(*) AS n_rows,"
            f" count_if({column} IS NULL) AS n_null, {', '.join(check_exprs)})"
        )

    field_to_column = {
        "user": user,
        "beer": "beer_id",
        **{score: score for score in SCORES},
    }
    metrics_sql = ", ".join(
        build_metrics_expr(field, column) for field, column in field_to_column.items()
    )
    return submissions.agg(F.expr(f"array({metrics_sql}) AS report")).select(
        F.inline("report")
    )
