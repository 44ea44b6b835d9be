"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftline.schemas import TABLE_SCHEMAS
from driftline.settings import (
    LIVE_TRIGGER,
    MILLISECOND,
    TriggerSettings,
    duration_micros,
)
from driftline.storage import filesystem
from driftline.storage.snapshots import current

_UNLIMITED_FILE_AGE = "10000000 days"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir``, using its declared schema if it has one."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, using its latest published snapshot if it has one."""
    return spark.read.load(current(spark, path), "parquet", schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    trigger: TriggerSettings = LIVE_TRIGGER,
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    path = current(spark, path)
    if filesystem.is_file(spark, path):
        # Spark only streams folders and glob patterns, so wrap the file name in a glob that matches just that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(trigger))
        .parquet(path)
    )


def file_stream_options(trigger: TriggerSettings) -> dict[str, bool | int | str]:
    """Build the options for a file stream that watches a folder recursively."""
    # By default, Spark silently skips files more than a week older than the newest one.
    max_age_ms = (
        duration_micros(trigger.max_file_age or _UNLIMITED_FILE_AGE) // MILLISECOND
    )
    rate_limit = {"maxFilesPerTrigger": trigger.max_files} if trigger.max_files else {}
    return {"recursiveFileLookup": True, "maxFileAge": f"{max_age_ms}ms"} | rate_limit
