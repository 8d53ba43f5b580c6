"""Read rating files: headerless, unquoted CSV with five scores, a user id and a beer id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.labels import first_matching_label
from maltmatch.functions.scores import SCORES
from maltmatch.functions.text import null_if_empty, parse_decimal, strip_trailing_cr
from maltmatch.sources.lines import read_lines

ID_COLUMNS = ("user_id", "beer_id")

# The seven columns of a rating line in file order, mapped to their parsers.
RATING_SCHEMA = {
    **dict.fromkeys(SCORES, parse_decimal),
    **dict.fromkeys(ID_COLUMNS, null_if_empty),
}


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, then parse and validate with :func:`parse_rating_lines`."""
    return parse_rating_lines(read_lines(spark, path))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the seven rating columns and a rejection ``reason`` (null if valid).

    Extra fields are ignored and ids remain unmodified strings. Supports streaming DataFrames.
    """
    fields = F.col("fields")
    columns = {
        name: parse(F.get(fields, index))
        for index, (name, parse) in enumerate(RATING_SCHEMA.items())
    }
    reason = first_matching_label(
        {
            "blank_line": F.col("line").isin("", "\r"),
            "too_few_fields": F.size(fields) < len(RATING_SCHEMA),
            **{f"bad_{name}": F.isnull(name) for name in RATING_SCHEMA},
        }
    )
    return (
        lines.withColumn("fields", F.split(strip_trailing_cr(F.col("line")), ","))
        .withColumns(columns)
        .withColumn("reason", reason)
        .drop("fields")
    )


def with_integer_ids(validated: DataFrame) -> DataFrame:
    """Cast string ids to long for storage, rejecting rows whose ids are not 1 to 18 digits."""
    id_checks = {name: F.col(name).rlike(r"\A[0-9]{1,18}\z") for name in ID_COLUMNS}
    reason = first_matching_label(
        {f"{name}_not_integer": ~is_valid for name, is_valid in id_checks.items()}
    )
    return validated.withColumn("reason", F.coalesce("reason", reason)).withColumns(
        {name: F.col(name).try_cast("long") for name in ID_COLUMNS}
    )
