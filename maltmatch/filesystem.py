"""Small-file and directory utilities for any Hadoop file system (local, HDFS, S3, ...)."""

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, for manifests and small exports rather than bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._fs, self._path = _resolve(spark, path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_whole(self, text: str) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        parent_dir = posixpath.dirname(self._text)
        temp_file = HadoopPath(self._spark, f"{parent_dir}/draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)


class TempDirectory:
    """A temporary directory under ``parent``, deleted on application exit if not removed first."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/maltmatch-{uuid.uuid4().hex}"
        self._fs, self._created = _resolve(spark, self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove(self) -> None:
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)

    def remove_child(self, name: str) -> None:
        self._fs.delete(_resolve(self._spark, f"{self.path}/{name}")[1], True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
