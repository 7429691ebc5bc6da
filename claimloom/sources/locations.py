"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder, identified by any path or URI that Spark's readers accept."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._handle)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths, relative to this folder, that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._handle)
        if not statuses:
            return []
        jvm = self._spark._jvm
        depth = pattern.count("/") + 1
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM to avoid a Py4J round trip per path.
        joined_paths = _to_scala_seq(self._spark, paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def entry_count(self) -> int:
        """Return the number of files and folders directly under this folder."""
        return len(self._file_system.listStatus(self._handle))

    def as_pattern(self) -> str:
        """Return this path with glob characters escaped, for readers that expand globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def read_text(self) -> str:
        """Read the whole file as a string. Intended for small files."""
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename this fully written file or folder to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise FileExistsError(
                f"Could not publish {target.path}: is another job writing it?"
            )


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")
        if self.exists() or not self._file_system.mkdirs(self._handle):
            raise OSError(f"Could not make the new folder {self.path}.")
        self._file_system.deleteOnExit(self._handle)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._handle, True)
        self._file_system.cancelDeleteOnExit(self._handle)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file URLs in a ``value`` column, without copying them to Python."""
    spark = scan.sparkSession
    urls = _to_scala_seq(spark, scan._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, string_encoder).toDF(), spark
    )


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )
