"""Compute digests of values that are split across multiple rows."""

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(df: DataFrame, key: str) -> DataFrame:
    """Aggregate the ``parts`` rows of each ``key``, numbered from 0 by ``part``, into one row.

    Every other string column is replaced by the SHA-256 of its parts in order, and the remaining
    columns are summed; none may be null. SHA-256 must be computed sequentially, so the parts of a
    long value are streamed through one task without being held in memory together. ``df`` is
    scanned twice.
    """
    values_df = df.drop(key, "part", "parts")
    string_cols = [name for name, dtype in values_df.dtypes if dtype == "string"]
    sum_cols = [name for name in values_df.columns if name not in string_cols]
    single_part_df = df.where("parts = 1").select(key, *values_df.columns)
    single_part_df = single_part_df.withColumns(
        {name: F.sha2(name, 256) for name in string_cols}
    )
    schema = to_arrow_schema(single_part_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        ):
            if row["part"] == 0:
                hashers, totals = {
                    name: hashlib.sha256() for name in string_cols
                }, Counter()
            totals.update({name: row[name] for name in sum_cols})
            for name in string_cols:
                hashers[name].update(row[name])
            if row["part"] == row["parts"] - 1:
                digests = {name: hashers[name].hexdigest() for name in string_cols}
                yield pa.RecordBatch.from_pylist(
                    [{key: row[key], **totals, **digests}], schema
                )

    multi_part_df = df.where("parts > 1").withColumns(
        {n: F.col(n).cast("binary") for n in string_cols}
    )
    sorted_df = multi_part_df.repartition(key).sortWithinPartitions(key, "part")
    return single_part_df.union(
        sorted_df.mapInArrow(digest_partition, single_part_df.schema)
    )
