"""Export a single user's ranked list to a plain text file."""

import csv
import io

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from maltmatch.filesystem import HadoopPath
from maltmatch.functions.ordering import DECIMALS


def write_scored_list(ranked: DataFrame, path: str) -> None:
    """Write beer names and scores to ``path`` as CSV in rank order, overwriting the file."""
    buffer = io.StringIO()
    csv_rows = [
        (_format_beer_name(row), round(row.score, DECIMALS))
        for row in _collect_single_list(ranked)
    ]
    csv.writer(buffer, lineterminator="\n").writerows(csv_rows)
    HadoopPath(ranked.sparkSession, path).write_text(buffer.getvalue())


def write_name_list(ranked: DataFrame, path: str) -> None:
    """Write one beer name per line to ``path`` in rank order, overwriting the file."""
    text = "".join(
        f"{_format_beer_name(row)}\n" for row in _collect_single_list(ranked)
    )
    HadoopPath(ranked.sparkSession, path).write_text(text)


def _collect_single_list(ranked: DataFrame) -> list[Row]:
    """Collect rows in rank order. At most one per rank reaches the driver, even for many lists."""
    entry = F.first(F.struct(*ranked.columns)).alias("entry")
    rank_rows = (
        ranked.groupBy("rank").agg(F.count("*").alias("entries"), entry).collect()
    )
    if any(row.entries > 1 for row in rank_rows):
        raise ValueError("a text export holds one short list; publish a table for more")
    return [row.entry for row in sorted(rank_rows)]


def _format_beer_name(row: Row) -> str:
    """Return the beer name on a single line, falling back to its id if the name is missing."""
    return (
        " ".join(row.beer_name.splitlines()) if row.beer_name else f"beer {row.beer_id}"
    )
