"""Skew-resistant joins that keep partitions balanced when a hot key holds many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.workspace import materialize, get_target_partition_count


def _with_salt(df: DataFrame, spread: Column | str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread), get_target_partition_count(df.sparkSession))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, salting the join keys by a hash of ``spread``.

    A row of ``lookup_df`` is replicated only to the salts that occur with its key, so rare keys
    add no overhead. ``df`` is read twice.
    """
    salted_df = _with_salt(df, spread)
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def sliced_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    spread: str,
    rows_per_slice: int,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each hot key's ``left_df`` rows into slices.

    A slice has about ``rows_per_slice`` rows, assigned by a hash of ``spread``, and a copy of the
    key's ``right_df`` rows. Keys are counted by partial aggregation and only the hot keys are
    joined back, so no stage gathers all of a key's rows in one task. Each side is then shuffled
    once, by key and slice.
    """
    slice_counts_df = left_df.groupBy(join_key).agg(
        F.ceil(F.count("*") / rows_per_slice).alias("_slices")
    )
    hot_keys_df = materialize(slice_counts_df.filter("_slices > 1"))

    def partition_by_slice(df: DataFrame, slice_sql: str) -> DataFrame:
        sliced_df = df.join(hot_keys_df, join_key, "left").selectExpr(
            *df.columns, f"{slice_sql} AS _slice"
        )
        return sliced_df.repartition(
            get_target_partition_count(left_df.sparkSession), join_key, "_slice"
        )

    sliced_left_df = partition_by_slice(
        left_df, f"pmod(xxhash64({spread}), nvl(_slices, 1))"
    )
    sliced_right_df = partition_by_slice(
        right_df, "explode(sequence(0L, nvl(_slices, 1) - 1))"
    )
    return sliced_left_df.join(
        sliced_right_df.hint("merge"), [join_key, "_slice"]
    ).drop("_slice")


def with_group_minimum(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    spread: Column | str,
    name: str,
) -> DataFrame:
    """Add each group's minimum ``value`` as column ``name``, salting groups by ``spread``."""
    salted_df = _with_salt(df, spread)
    group_min_df = (
        salted_df.groupBy(*group_cols, "_salt")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*group_cols)))
    )
    return salted_df.join(group_min_df, [*group_cols, "_salt"]).select(
        *df.columns, name
    )
