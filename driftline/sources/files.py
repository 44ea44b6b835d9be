"""Read folders of small text files as a table with one row per file (:data:`driftline.schemas.FILE_SCHEMA`).

Raw exports, feed files and result files are validated per file and per line, which requires reading each file
whole. A folder and its Parquet archive produce the same table, so every reader accepts either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.fields import decode_text
from driftline.schemas import FILE_SCHEMA
from driftline.settings import LIVE_TRIGGER, TriggerSettings
from driftline.sources.tables import read_table, stream_table, file_stream_options
from driftline.storage import filesystem
from driftline.storage.snapshots import current

# The symbol is derived from the file name (SYMBOL_ohlc.csv) or parent folder (SYMBOL/ or symbol=SYMBOL/). Files in a
# time slice (slice=.../) and shared result files (shared=.../) contain multiple symbols, so their symbol is NULL.
_EXPORT_SUFFIX = "_ohlc.csv"
_SYMBOL_PARTITION_PREFIX = "symbol="
_MULTI_SYMBOL_PARTITION_PATTERN = "^(slice|shared)="


def read_files(
    spark: SparkSession, path: str, with_empty: bool = False, missing_ok: bool = False
) -> DataFrame:
    """Read the files under a folder, or those archived in a ``.parquet`` table.

    If a stream writes to the folder, only committed files are read. Spark scans skip zero-byte files;
    ``with_empty`` adds them from the folder listing, with a NULL modification time. With ``missing_ok``, a
    missing folder is treated as empty.
    """
    if _is_archive(path):
        return read_table(spark, path, FILE_SCHEMA)
    paths = (
        []
        if missing_ok and not filesystem.exists(spark, path)
        else [current(spark, path)]
    )
    scan = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    files = _with_file_metadata(scan)
    if with_empty:
        # Normalize the join key: a URI without a host is file:///a in the listing but file:/a in the scan.
        normalized_path = _url_decode(
            F.replace("value", F.lit(":///"), F.lit(":/"))
        ).alias("file_path")
        listed_files = filesystem.get_input_files(scan).select(normalized_path)
        files = files.join(listed_files, "file_path", "full").fillna({"content": ""})
    return _with_symbol(files)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_files`, but omit ``content`` and avoid opening a folder's files. A missing folder is empty."""
    if _is_archive(path):
        return read_table(spark, path, FILE_SCHEMA).drop("content")
    paths = [current(spark, path)] if filesystem.exists(spark, path) else []
    scan = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return _with_symbol(_with_file_metadata(scan.withColumn("value", F.lit("")))).drop(
        "content"
    )


def stream_files(
    spark: SparkSession, path: str, trigger: TriggerSettings = LIVE_TRIGGER
) -> DataFrame:
    """Stream files as they arrive, with the same schema as :func:`read_files`."""
    if _is_archive(path):
        return stream_table(spark, path, FILE_SCHEMA, trigger)
    # Match only *.csv: a file still being copied has another suffix and may be gone by the time a task opens it.
    reader = spark.readStream.options(**file_stream_options(trigger))
    return _with_symbol(
        _with_file_metadata(
            reader.text(current(spark, path), wholetext=True, pathGlobFilter="*.csv")
        )
    )


def is_csv(prefix: str = "") -> Column:
    """Check whether the file name matches ``prefix*.csv``."""
    file_name = F.substring_index("file_path", "/", -1)
    return file_name.startswith(prefix) & file_name.endswith(".csv")


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    return scan.select(
        _url_decode(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _with_symbol(files: DataFrame) -> DataFrame:
    path_segments = F.split("file_path", "/")
    file_name = F.element_at(path_segments, -1)
    folder = F.element_at(path_segments, -2)
    symbol = (
        F.when(
            file_name.endswith(_EXPORT_SUFFIX),
            F.substring_index(file_name, _EXPORT_SUFFIX, 1),
        )
        .when(
            folder.startswith(_SYMBOL_PARTITION_PREFIX),
            decode_text(_url_decode(F.substring_index(folder, "=", -1))),
        )
        .when(~folder.rlike(_MULTI_SYMBOL_PARTITION_PATTERN), folder)
    )
    return files.withColumn("symbol", symbol).select(*FILE_SCHEMA.names)
