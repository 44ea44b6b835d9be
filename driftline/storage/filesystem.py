"""Filesystem operations that Spark's readers and writers do not provide, for any path that Spark can access."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Check whether the path is on the local filesystem, as opposed to HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern. A missing folder is treated as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def get_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file paths in the column ``value``. The paths never leave the JVM."""
    spark = scan.sparkSession
    paths = getattr(spark._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class FolderTracker:
    """Tracks the folders created by a job run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def add(self, folder: str) -> None:
        """Register a folder that this run has just created."""
        self._made.add(folder)

    def keep_only(self, retained_folders: Collection[str]) -> None:
        for folder in self._made.difference(retained_folders):
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    staging_path = f"{path}.{uuid4().hex}.tmp"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, staging_path, path)
