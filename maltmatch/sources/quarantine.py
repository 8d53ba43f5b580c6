"""Split validated input into valid and rejected rows based on its ``reason`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import cached

_PROVENANCE_COLUMNS = ("seq", "file", "record_no")


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows, without the raw ``line`` and ``reason`` columns."""
    return validated.filter("reason IS NULL").drop("line", "reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows. Parsed lines keep only their provenance, raw text and reason."""
    invalid = validated.filter("reason IS NOT NULL")
    if "line" not in invalid.columns:
        return invalid
    return invalid.select(
        *[name for name in _PROVENANCE_COLUMNS if name in invalid.columns],
        "line",
        "reason",
    )


def publish_with_quarantine(
    validated: DataFrame, output: OutputDirectory, name: str
) -> DataFrame:
    """Publish valid rows to ``name`` and the rest to ``{name}_quarantine``; return valid rows."""
    if "line" in validated.columns:
        validated = validated.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )
    with cached(validated):
        output.publish(f"{name}_quarantine", rejected(validated))
        return output.publish(name, get_valid_rows(validated))
