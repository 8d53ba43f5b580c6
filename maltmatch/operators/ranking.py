"""Skew-tolerant ranking, row numbering and counting within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.workspace import materialize, get_target_partition_count

ENTRIES_PER_PAGE = 65_536


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in column ``name``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task limits every group
    to ``n`` rows before the shuffle, so a hot key does not overload a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= n)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window function would sort each group in a single task. Instead, range partitioning
    distributes the sorted rows evenly, splitting large groups if needed, and the window runs on
    just one count per group and partition. ``order_by`` must be unique within a group.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("_count").over(group_window.orderBy("_slice"))
    offsets = (
        sorted_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_count"), F.max("_row").alias("_last"))
        .select(
            *group_cols,
            "_slice",
            (cumulative_count - F.col("_last")).alias("_shift"),
            F.sum("_count").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return sorted_df.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, position, "group_size"
    )


def collect_ordered_lists(
    numbered_df: DataFrame,
    group_col: str,
    fields: Sequence[str],
    name: str,
    page_entries: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Collect the output of :func:`with_row_number` into one ordered list per group.

    Lists longer than ``page_entries`` are paginated across multiple rows; ``offset`` is the number
    of entries in the preceding pages.
    """
    offset = F.expr(f"position - 1 - (position - 1) % {page_entries}").alias("offset")
    entries = F.sort_array(
        F.collect_list(F.struct("position", F.struct(*fields).alias("entry")))
    )
    return numbered_df.groupBy(group_col, "group_size", offset).agg(
        entries["entry"].alias(name)
    )


def explode_ordered_lists(df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Explode lists into numbered rows; the inverse of :func:`collect_ordered_lists`."""
    entries = df.select(
        group_col, "group_size", "offset", F.posexplode(name).alias("index", "entry")
    )
    return entries.select(
        group_col, F.expr("offset + index + 1 AS position"), "entry.*", "group_size"
    )


def with_group_size(
    df: DataFrame, group_cols: Sequence[str], spread: str, name: str
) -> DataFrame:
    """Add the size of each row's group, salting on a hash of column ``spread`` to avoid skew."""
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread), get_target_partition_count(df.sparkSession))
    )
    sizes = (
        salted.groupBy(*group_cols, "_salt")
        .count()
        .select(
            *group_cols,
            "_salt",
            F.sum("count").over(Window.partitionBy(*group_cols)).alias(name),
        )
    )
    return salted.join(sizes.hint("merge"), [*group_cols, "_salt"]).select(
        *df.columns, name
    )


def encode_ids(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """Map the distinct non-null values of ``id_col``, in ascending order, to codes 0, 1, ..."""
    keys = df.select(id_col).dropna().distinct().withColumn("domain", F.lit(id_col))
    numbered_df = with_row_number(keys, ["domain"], [id_col])
    return numbered_df.select(id_col, (F.col("position") - 1).alias(code_col))
