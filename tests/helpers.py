"""Test helpers for running DuckDB queries, comparing results and inspecting Spark plans."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from maltmatch.plans.inputs_sql import CELLS_CTE, REVIEWS_CTE
from tests.odd_data import TABLE_SCHEMAS

# Force small inputs to span multiple partitions and Arrow batches.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

FACTOR_COLUMNS = [f"f{i}" for i in range(1, 7)]


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def load_rating_cells(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {CELLS_CTE} FROM cells").to_pandas()


def load_samples(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {REVIEWS_CTE} FROM samples").to_pandas()


def load_factor_table(data_dir: str, name: str) -> dict:
    """Load a factor table as a dict mapping each key to a ``[bias, *factors]`` array."""
    rows = read_pandas(data_dir, name).itertuples(index=False)
    return {key: np.array([bias, *factors]) for key, bias, factors in rows}


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | list[tuple], tolerance=2e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats within ``tolerance``."""
    actual = actual_df.toArrow()
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_list(field.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right))
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                left, right, tolerance, tolerance, err_msg=field.name
            )
        elif not left.equals(right):
            mismatch_index = next(i for i in range(len(left)) if left[i] != right[i])
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} instead of {expected_row}"
            )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> str:
    """Assert the plan has no Cartesian or nested loop joins or row-at-a-time UDFs, and return it."""
    plan = get_executed_plan(df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan
    return plan


@contextmanager
def check_write_plans() -> Iterator[list[str]]:
    """Validate and collect the plan of each Parquet write in the block.

    Plans are checked at write time because a materialized result only shows a file scan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(assert_scalable_plan(writer._df))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield plans


class Traffic(NamedTuple):
    """Row counts for a query's output (``rows``) and for each of its ``shuffles``."""

    rows: int
    shuffles: list[float]

    @classmethod
    def of(cls, df: DataFrame) -> "Traffic":
        """Run a query and read the row counts from its final plan."""
        row_count = len(df.toArrow())
        sql_utils = df.sparkSession._jvm.PythonSQLUtils
        plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
        shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
        return cls(row_count, list(map(float, shuffle_row_counts)))

    @property
    def peak(self) -> float:
        return max([self.rows, *self.shuffles])


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Run a query and return its total uncompressed shuffle size in bytes."""
    df.toArrow()
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", plan)
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


@contextmanager
def capture_write_metrics() -> Iterator[list[Traffic]]:
    """Collect :class:`Traffic` metrics for each Parquet write in the block."""
    metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, *args, **options) -> None:
        metrics.append(Traffic.of(writer._df))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield metrics


def measure_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = to_pandas(df.selectExpr("*", "spark_partition_id() AS task")).task
    return partition_ids.value_counts(normalize=True).max()


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: dict[str, object]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
