"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from maltmatch.functions.scores import SCORES

SCHEMAS = {
    "beer_ratings": (
        "seq long, overall double, aroma double, appearance double, palate double, taste double,"
        " user_id long, beer_id long"
    ),
    "beer_reviews": (
        "seq long, beerid long, beer_name string, review_profilename string,"
        " review_overall double, review_aroma double, review_appearance double,"
        " review_palate double, review_taste double, review_time timestamp_ntz"
    ),
    "rating_lines": "seq long, line string",
    "catalog_lines": "seq long, line string",
    "reviewers": "user_id long, profile_name string",
    "rec_requests": (
        "request_id long, requested_at timestamp_ntz, user_id long, profile_name string,"
        " w_aroma int, w_appearance int, w_palate int, w_taste int"
    ),
    "user_factors": "profile_name string, bias double, factors array<double>",
    "beer_factors": "beer_id long, bias double, factors array<double>",
}

# Required review columns, mapped from source name to internal name.
REVIEW_COLUMNS = {
    "beerid": "beer_id",
    "beer_name": "beer_name",
    "review_profilename": "profile_name",
    **{f"review_{score}": score for score in SCORES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def rename_review_columns(reviews: DataFrame) -> DataFrame:
    """Rename source review columns to their internal names; raise if a required one is missing."""
    if missing := [name for name in REVIEW_COLUMNS if name not in reviews.columns]:
        raise ValueError(f"reviews lack the columns {', '.join(missing)}")
    return reviews.withColumnsRenamed(REVIEW_COLUMNS)
