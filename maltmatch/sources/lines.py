"""Read text files as lines with a sort key that preserves file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a file, directory or glob as ``(seq, line)``. Only a line feed ends a line.

    ``seq`` is ``(file, split, row)`` and sorts by file path, then by position in the file. Large
    files are still read in parallel splits, and the values are stable across task retries.
    """
    line = F.col("value")
    if encoding != "UTF-8":
        line = F.decode(line.cast("binary"), encoding)
    seq = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, lineSep="\n").select(
        seq.alias("seq"), line.alias("line")
    )
