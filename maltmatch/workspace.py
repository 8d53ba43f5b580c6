"""Shared scratch storage for intermediate results that must survive executor loss."""

import functools
import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from maltmatch.filesystem import TempDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Delete a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Split skewed join partitions even if doing so introduces an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_current_scratch_scope: ContextVar[TempDirectory | None] = ContextVar(
    "scratch_scope", default=None
)
_tables = weakref.WeakKeyDictionary[DataFrame, tuple[TempDirectory, str]]()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, valid until the :func:`scratch_scope` or application ends."""
    return f"{_get_scratch_root(spark).path}/{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> TempDirectory:
    return _current_scratch_scope.get() or _get_application_scratch_root(
        spark, get_shared_dir(spark)
    )


@functools.cache
def _get_application_scratch_root(spark: SparkSession, parent: str) -> TempDirectory:
    return TempDirectory(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Useful in long-running applications."""
    scope_dir = TempDirectory(spark, get_shared_dir(spark))
    token = _current_scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also replaces Catalyst's size
    estimate with the actual size, so a downstream join broadcasts the table only if it really is
    small, and can otherwise split skewed partitions.
    """
    return _write_scratch_table(rows, _get_scratch_root(rows.sparkSession), compression)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``compute``, :func:`materialize` its result and delete its intermediate tables."""
    outer_root = _get_scratch_root(spark)
    with scratch_scope(spark):
        return _write_scratch_table(compute(), outer_root)


def _write_scratch_table(
    rows: DataFrame, root: TempDirectory, compression: str | None = None
) -> DataFrame:
    spark, name = rows.sparkSession, uuid.uuid4().hex
    with default_spark_conf(spark, _SHUFFLE_CLEANUP_CONF | SKEW_JOIN_CONF):
        rows.write.parquet(f"{root.path}/{name}", compression=compression)
    table = spark.read.schema(rows.schema).parquet(f"{root.path}/{name}")
    _tables[table] = root, name
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        root, name = _tables.pop(table)
        root.remove_child(name)


@contextmanager
def default_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding keys already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block that reads them several times."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is much larger than its input.

    Spark would size such a stage from its input alone. Use one partition per core, or the
    configured number of shuffle partitions if that is higher.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
