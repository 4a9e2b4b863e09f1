"""Directory listings, marker files and small control files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Handles metadata only, never row data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _entry(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._entry(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, or an empty list if this directory is missing."""
        entries = self._files.listStatus(self._entry("")) if self.has("") else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._entry(name))

    def write_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(json.dumps(value).encode() + b"\n"))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self.path}/{name} was already written by another run"
            )

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class VersionedState:
    """An append-only store for a small JSON value. Each version is written to its own numbered directory."""

    _FILE = "value.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> Any:
        """Return the latest fully written value, or ``None`` if there is none."""
        for version in reversed(self._folder.subfolders()):
            if self._folder.has(f"{version}/{self._FILE}"):
                return self._folder.read_json(f"{version}/{self._FILE}")
        return None

    def append(self, value: Any) -> None:
        self._folder.write_json(
            f"{int(max(self._folder.subfolders(), default=0)) + 1:08d}/{self._FILE}",
            value,
        )


def input_urls(df: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file of ``df``, reusing the file listing that Spark holds in the JVM.

    The ``binaryFile`` source is unsuitable here because it skips zero-byte files.
    """
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("url")
