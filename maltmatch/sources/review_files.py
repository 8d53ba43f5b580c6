"""Read review files: Latin-1 CSV with per-file headers and multiline quoted fields.

Spark's CSV reader applies one column order to all files and reads each multiline file in a single
task. This module instead reads lines in parallel splits and assembles them into records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltmatch.functions.labels import first_matching_label
from maltmatch.functions.scores import SCORES
from maltmatch.functions.text import (
    parse_csv_fields,
    null_if_empty,
    parse_decimal,
    parse_integer,
)
from maltmatch.sources.csv_records import assemble_records
from maltmatch.sources.dataset import REVIEW_COLUMNS
from maltmatch.sources.lines import read_lines
from maltmatch.workspace import materialize

ENCODING = "ISO-8859-1"

_PARSERS = {
    "beer_id": parse_integer,
    "beer_name": null_if_empty,
    "profile_name": null_if_empty,
    **dict.fromkeys(SCORES, parse_decimal),
}


class ReviewReadResult(NamedTuple):
    """Parsed review records, and the files rejected for missing required columns.

    ``records`` has ``file``, a 1-based ``record_no``, the raw ``line``, the review columns and a
    rejection ``reason`` (null if valid). ``rejected_files`` has ``file`` and ``missing_columns``;
    those files contribute no records.
    """

    records: DataFrame
    rejected_files: DataFrame


def read_review_files(spark: SparkSession, path: str) -> ReviewReadResult:
    """Read and validate all review files under ``path``, resolving columns by header name."""
    header_rows, records = (
        df.withColumn("fields", parse_csv_fields(F.col("line")))
        for df in assemble_records(read_lines(spark, path, ENCODING))
    )

    header_names = F.coalesce("fields", F.array())
    headers = materialize(
        header_rows.select(
            "file",
            F.size(header_names).alias("width"),
            F.array_except(F.lit(list(REVIEW_COLUMNS)), header_names).alias(
                "missing_columns"
            ),
            *[
                (F.array_position(header_names, source_name).cast("int") - 1).alias(
                    f"{name}_at"
                )
                for source_name, name in REVIEW_COLUMNS.items()
            ],
        )
    )
    has_all_columns = F.size("missing_columns") == 0

    columns = {
        name: parse(F.get("fields", f"{name}_at")) for name, parse in _PARSERS.items()
    }
    reason = first_matching_label(
        {
            "broken_quoting": F.isnull("fields"),
            "wrong_field_count": F.size("fields") != F.col("width"),
            **{
                f"bad_{name}": F.isnull(name) for name in columns if name != "beer_name"
            },
        }
    )
    validated = (
        records.join(headers.filter(has_all_columns), "file")
        .withColumns(columns)
        .select("file", "record_no", "line", *columns, reason.alias("reason"))
    )
    return ReviewReadResult(
        validated, headers.filter(~has_all_columns).select("file", "missing_columns")
    )
