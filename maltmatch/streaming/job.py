"""Shared sources, helpers and runner for streaming jobs.

A job checkpoints Spark's offsets and state in its output directory, next to its tables, and commits
each micro-batch id atomically with the rows it writes. Restarting on the same directory therefore
gives exactly-once results, regardless of where the job stopped.

No job sets a watermark, because arbitrarily late rows must still be counted. State therefore grows
with the number of distinct keys; on a cluster, use the RocksDB state store, as
:func:`maltmatch.session.create_session` does.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from maltmatch.sources.dataset import SCHEMAS, rename_review_columns
from maltmatch.sources.tables import OutputDirectory, Table
from maltmatch.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class FileStreamSource:
    """Streams files from a landing directory with one subdirectory per table.

    Files are processed oldest first. A backlog is split into micro-batches of about ``batch_bytes``.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 64 * 2**30

    def rating_lines(self) -> DataFrame:
        """Stream raw rating text files as ``(file, line)``."""
        text = self._reader().text(f"{self.folder}/rating_lines", lineSep="\n")
        return text.selectExpr("_metadata.file_path AS file", "value AS line")

    def ratings(self) -> DataFrame:
        return self._parquet("beer_ratings")

    def reviews(self) -> DataFrame:
        return rename_review_columns(self._parquet("beer_reviews"))

    def requests(self) -> DataFrame:
        return self._parquet("rec_requests")

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)

    def _parquet(self, table: str) -> DataFrame:
        return self._reader().schema(SCHEMAS[table]).parquet(f"{self.folder}/{table}")


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key``, no matter how often or how late duplicates arrive."""
    return deduplicate_before_shuffle(df, key).dropDuplicates(list(key))


def deduplicate_before_shuffle(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key`` within each Arrow batch, on the map side.

    Spark deduplicates a stream only after the shuffle, so without this step every duplicate of a
    hot key would be sent to the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def update_running_totals(
    totals: Table, increments: DataFrame, key: str, batch_id: int
) -> None:
    """Sum each non-key column of ``increments`` by ``key`` and add it to the ``totals`` table."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name != key]
    updates = increments.groupBy(key).agg(*sums)
    if totals.exists():
        updates = materialize(updates)
        existing = totals.read().join(updates, key, "left_semi")
        updates = updates.unionByName(existing).groupBy(key).agg(*sums)
    totals.upsert(updates, [key], progress=batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``write_batch`` commits micro-batches of ``rows`` to table ``name``.

    If ``write_batch`` writes several tables, it must write ``name`` last, because that commit marks
    the micro-batch as complete. ``view`` transforms the stored table into the job's result.
    """

    name: str
    output: OutputDirectory
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    view: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def upserting(
        cls,
        name: str,
        output: OutputDirectory,
        aggregate: DataFrame,
        key: Sequence[str],
        view=None,
    ) -> "StreamJob":
        """Create a job that upserts the updated groups of a streaming ``aggregate``."""

        def write_batch(updates: DataFrame, batch_id: int) -> None:
            output.table(name).upsert(updates, key, progress=batch_id)

        return cls(name, output, aggregate, write_batch, "update", view)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def result(self) -> DataFrame:
        """Return the job's result as of its last committed micro-batch."""
        stored = self.output.table(self.name).read()
        return self.view(stored) if self.view else stored

    def _writer(self) -> DataStreamWriter:
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.output.folder}/{self.name}_checkpoint"
            )
            .foreachBatch(self._commit)
        )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.table(self.name).has_reached(batch_id):
            # A replayed batch needs no write, but must still run so stateful operators commit.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession):
            self.write_batch(batch, batch_id)
