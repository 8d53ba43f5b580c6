"""Reader for catalog files: headerless CSV with beer id and beer name columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.labels import first_matching_label
from maltmatch.functions.text import (
    parse_csv_fields,
    null_if_empty,
    parse_integer,
    strip_trailing_cr,
)
from maltmatch.sources.lines import read_lines


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, then parse and validate with :func:`parse_catalog_lines`."""
    return parse_catalog_lines(read_lines(spark, path))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``beer_id``, ``beer_name`` and a rejection ``reason`` (null if valid).

    An empty or missing name becomes null, and fields after the name are ignored.
    """
    rejection_reason = first_matching_label(
        {
            "blank_line": F.col("line").isin("", "\r"),
            "broken_quoting": F.isnull("fields"),
            "bad_beer_id": F.isnull("beer_id"),
        }
    )
    return (
        lines.withColumn("fields", parse_csv_fields(strip_trailing_cr(F.col("line"))))
        .withColumn("beer_id", parse_integer(F.get("fields", 0)))
        .withColumn("beer_name", null_if_empty(F.get("fields", 1)))
        .withColumn("reason", rejection_reason)
        .drop("fields")
    )
