"""Parquet tables with atomic, manifest-based commits.

Every write goes to a new directory and then commits a small manifest listing the directories that
make up the table. As a result, a failed job leaves the previous version readable, a table can be
overwritten from its own rows, and an upsert writes only the changed rows. A table supports one
writer at a time. This module never deletes files; see :meth:`Table.unused_folders`.
"""

import bisect
import functools
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltmatch.filesystem import HadoopPath
from maltmatch.workspace import SKEW_JOIN_CONF, default_spark_conf, new_scratch_path

# Maximum number of upserts to merge on read before the table is compacted.
MAX_PENDING_UPSERTS = 16

_MANIFESTS = "_manifests"
_DATA_DIR_PREFIX = "rows-"


@dataclass
class _Manifest:
    version: int = 0
    progress: int | None = None
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    # An append lists only its own directory; the table also includes every base since this version.
    appended_to: int = 0

    def has_reached(self, progress: int | None) -> bool:
        return (
            progress is not None
            and self.progress is not None
            and self.progress >= progress
        )


class Table:
    """A versioned Parquet table stored under ``path``.

    A write can record a ``progress`` marker, such as a micro-batch id or an epoch, in the same
    commit as its rows. The write is skipped if the table has already reached that marker, which
    makes replays after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def progress(self) -> int | None:
        """Return the most recently committed progress marker, if any."""
        return self._manifest().progress

    def has_reached(self, progress: int) -> bool:
        return self._manifest().has_reached(progress)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last ``before`` a marker. Later writes are not seen."""
        manifest = self._manifest(before)
        if not manifest.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        base = self._scan(schema, self._base_folders(manifest))
        if not manifest.upserts:
            return base

        change_schema = StructType(list(schema)).add("_deleted", "boolean")
        changes = functools.reduce(
            DataFrame.union,
            [
                self._scan(change_schema, [folder]).withColumn("_order", F.lit(order))
                for order, folder in enumerate(manifest.upserts)
            ],
        )
        unchanged = base.join(changes, manifest.key, "left_anti").select(base.columns)
        if len(manifest.upserts) > 1:
            newest_first = Window.partitionBy(*manifest.key).orderBy(F.desc("_order"))
            recency_rank = F.row_number().over(newest_first)
            changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
        return unchanged.union(changes.filter("NOT _deleted").select(base.columns))

    def replace(self, rows: DataFrame, progress: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return its contents."""
        manifest = self._manifest()
        if not manifest.has_reached(progress):
            manifest.schema = rows.schema.jsonValue()
            manifest.base, manifest.upserts, manifest.appended_to = (
                [self._write(rows)],
                [],
                0,
            )
            self._commit(manifest, progress)
        return self.read()

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Append ``rows`` to an unkeyed table."""
        manifest = self._manifest()
        if manifest.upserts:
            raise ValueError(
                f"{self.path} is kept by upserts and cannot be appended to"
            )
        if not manifest.has_reached(progress):
            manifest.schema = manifest.schema or rows.schema.jsonValue()
            manifest.appended_to = manifest.appended_to or manifest.version
            manifest.base = [self._write(rows)]
            self._commit(manifest, progress)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        progress: int | None = None,
    ) -> None:
        """Upsert ``rows`` on ``key`` and delete the keys in ``deleted``.

        Keys must be non-null and unique within a call.
        """
        manifest = self._manifest()
        if not manifest.version:
            self.replace(rows, progress)
        elif not manifest.has_reached(progress):
            changes = rows.withColumn("_deleted", F.lit(False))
            if deleted is not None:
                tombstones = deleted.select(*key, F.lit(True).alias("_deleted"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            manifest.key = list(key)
            manifest.upserts.append(self._write(changes))
            self._commit(manifest, progress)
            if len(manifest.upserts) > MAX_PENDING_UPSERTS:
                self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single directory to speed up reads."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories of superseded or aborted writes. Delete only when no job is running."""
        manifest = self._manifest()
        referenced = {*self._base_folders(manifest), *manifest.upserts}
        names = HadoopPath(self.spark, self.path).children()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith(_DATA_DIR_PREFIX) and n not in referenced
        ]

    def _base_folders(self, manifest: _Manifest) -> list[str]:
        prior_versions = range(
            manifest.appended_to or manifest.version, manifest.version
        )
        manifests = [*map(self._load, prior_versions), manifest]
        return list(dict.fromkeys(folder for m in manifests for folder in m.base))

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _write(self, rows: DataFrame) -> str:
        folder = f"{_DATA_DIR_PREFIX}{uuid.uuid4().hex}"
        with default_spark_conf(rows.sparkSession, SKEW_JOIN_CONF):
            rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def _manifest_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{_MANIFESTS}/{version:012d}.json")

    def _load(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._manifest_file(version).read_text()))

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest(self, before: int | None = None) -> _Manifest:
        for version in range(self._latest_version(), 0, -1):
            manifest = self._load(version)
            if not manifest.has_reached(before):
                return manifest
        return _Manifest()

    def _commit(self, manifest: _Manifest, progress: int | None) -> None:
        manifest.version += 1
        if progress is not None:
            manifest.progress = progress
        self._manifest_file(manifest.version).create_whole(json.dumps(asdict(manifest)))


class OutputDirectory:
    """The directory where a job publishes its tables. Defaults to a scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return its contents."""
        return self.table(name).replace(rows)
