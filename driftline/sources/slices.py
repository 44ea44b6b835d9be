"""Lossless storage of tables as CSV files with headers, partitioned by time slice."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftline.functions.clock import floor_time, to_utc_clock
from driftline.functions.fields import decode_text, encode_text
from driftline.operators.cleaning import filter_not_null
from driftline.session import default_conf, default_partition_count
from driftline.settings import LIVE_TRIGGER, SECOND, TriggerSettings, duration_micros
from driftline.sources.tables import file_stream_options
from driftline.storage import filesystem
from driftline.storage.snapshots import current, publishing, write_partitioned

# Spark's CSV writer drops microseconds by default. Files are kept small enough to be read whole.
CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "maxRecordsPerFile": 100_000,
}

_COLUMN_MANIFEST_FILE = "_COLUMNS"
_SLICE = "slice"
_SLICE_FORMAT = "yyyyMMdd'T'HHmmssX"


def export_time_slices(
    df: DataFrame, folder: str, slice_length: str = "1 minute", ts_column: str = "ts"
) -> None:
    """Overwrite the folder's export with ``df``, in partitions such as ``slice=20240306T143000Z``.

    Rows with a NULL timestamp are dropped. No file spans two slices; large slices are written by multiple tasks.
    """
    with publishing(df.sparkSession, folder) as snapshot:
        write_time_slices(df, snapshot, slice_length, ts_column)


def write_time_slices(
    df: DataFrame, path: str, slice_length: str, ts_column: str
) -> None:
    """Write ``df`` to a new folder, partitioned by time slice, along with a column manifest."""
    slice_micros = duration_micros(slice_length)
    if slice_micros % SECOND:
        raise ValueError(f"a slice must last whole seconds, got {slice_length!r}")
    slice_start = to_utc_clock(floor_time(ts_column, slice_micros)).cast("string")
    encoded_columns = {name: encode_text(name) for name in _text_columns(df.schema)}
    sliced_df = filter_not_null(df, ts_column).withColumns(
        {
            **encoded_columns,
            _SLICE: F.concat(F.translate(slice_start, " -:", "T"), F.lit("Z")),
        }
    )
    write_partitioned(sliced_df, path, _SLICE, "csv", header=True, **CSV_OPTIONS)
    write_column_manifest(df.sparkSession, path, df.schema)


def write_column_manifest(spark: SparkSession, path: str, schema: StructType) -> None:
    filesystem.write_text(
        spark, f"{path}/{_COLUMN_MANIFEST_FILE}", ",".join(schema.names)
    )


def copy_column_manifest(spark: SparkSession, source: str, target: str) -> None:
    manifest = filesystem.read_text(
        spark, f"{current(spark, source)}/{_COLUMN_MANIFEST_FILE}"
    )
    filesystem.write_text(spark, f"{target}/{_COLUMN_MANIFEST_FILE}", manifest)


def has_matching_manifest(spark: SparkSession, folder: str, schema: StructType) -> bool:
    """Check whether the folder has a manifest that matches the column names of ``schema``."""
    manifest_path = f"{current(spark, folder)}/{_COLUMN_MANIFEST_FILE}"
    has_manifest = not filesystem.is_file(spark, folder) and filesystem.exists(
        spark, manifest_path
    )
    return has_manifest and filesystem.read_text(spark, manifest_path) == ",".join(
        schema.names
    )


def list_slices(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each slice's path to its start time in epoch microseconds."""
    snapshot = current(spark, folder)
    names = filesystem.list_names(spark, snapshot, f"{_SLICE}=*")
    start_times = (
        int(datetime.fromisoformat(name.partition("=")[2]).timestamp()) * SECOND
        for name in names
    )
    return {f"{snapshot}/{name}": start for name, start in zip(names, start_times)}


def stream_time_slices(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    trigger: TriggerSettings = LIVE_TRIGGER,
) -> DataFrame:
    """Stream rows from arriving slices using ``schema``. Fails on a malformed line or mismatched header."""
    reader = spark.readStream.schema(schema).options(**file_stream_options(trigger))
    df = reader.csv(
        current(spark, folder),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )
    return df.withColumns({name: decode_text(name) for name in _text_columns(schema)})


def read_time_slices(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the exported rows using ``schema``, adding the ``slice_start`` of each row's partition."""
    df = _read_slices(spark, folder, schema)
    decoded_columns = {name: decode_text(name) for name in _text_columns(schema)}
    return df.withColumns(
        {**decoded_columns, "slice_start": F.to_timestamp(_SLICE, _SLICE_FORMAT)}
    ).drop(_SLICE)


def _read_slices(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows without decoding, including the slice partition column. Fails on a malformed line."""
    reader = spark.read.schema(StructType([*schema, StructField(_SLICE, StringType())]))
    # By default, partition discovery launches one task per folder just to list it.
    with default_conf(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                default_partition_count(spark)
            )
        },
    ):
        return reader.csv(current(spark, folder), header=True, mode="FAILFAST")


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
