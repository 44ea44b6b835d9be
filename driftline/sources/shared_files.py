"""Result files shared by multiple symbols.

A result line has nine fields and no symbol. Partitioning by symbol would create one file per symbol in every
micro-batch and restrict which symbol names are valid. Instead, each batch is written as a few files sorted by symbol,
plus an index that maps each symbol to its files and line ranges::

    batch=7/shared=FILE/part-....csv
    batch=7/_index/symbols/part-....parquet     (shared, symbol, first_line, line_count)
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.clock import floor_micros
from driftline.schemas import RESULT_LINE_SCHEMA
from driftline.settings import DAY
from driftline.sources.slices import CSV_OPTIONS
from driftline.storage import filesystem
from driftline.storage.snapshots import current, drafting

# Target number of lines per file, regardless of how many symbols the batch contains.
LINES_PER_FILE = 10_000

_INDEX_PATH = "_index/symbols"
_INDEX_SCHEMA = "shared string, symbol string, first_line int, line_count int"


def write_batch(windows: DataFrame, folder: str, batch_id: int) -> None:
    """Atomically append a batch of windows to the folder, unless it is empty or already committed."""
    spark = windows.sparkSession
    path = f"{folder}/batch={batch_id}"
    windows = windows.select("symbol", *RESULT_LINE_SCHEMA.names).persist()
    try:
        if (count := windows.count()) and not filesystem.exists(spark, path):
            assigned_windows = _place(windows, math.ceil(count / LINES_PER_FILE))
            line_range_aggs = F.min("line").alias("first_line"), F.count("*").cast(
                "int"
            ).alias("line_count")
            with drafting(spark, path) as staging_path:
                lines = assigned_windows.sortWithinPartitions("shared", "line").drop(
                    "symbol", "line"
                )
                lines.write.partitionBy("shared").options(**CSV_OPTIONS).csv(
                    staging_path
                )
                assigned_windows.groupBy("shared", "symbol").agg(
                    *line_range_aggs
                ).write.parquet(f"{staging_path}/{_INDEX_PATH}")
    finally:
        windows.unpersist()


def _place(windows: DataFrame, n_buckets: int) -> DataFrame:
    """Assign each window a ``shared`` file and ``line`` number. The assignment depends only on the windows' keys."""
    max_records = CSV_OPTIONS["maxRecordsPerFile"]
    bucket = F.pmod(
        F.xxhash64("symbol", floor_micros("window_end", DAY)), F.lit(n_buckets)
    ).cast("int")
    bucketed_windows = windows.withColumn("lane", bucket).repartitionById(
        n_buckets, "lane"
    )
    row_index = (
        F.row_number().over(Window.partitionBy("lane").orderBy("symbol", "window_end"))
        - 1
    )
    file_id = F.concat_ws(
        "-", F.lit(uuid4().hex), "lane", F.floor(row_index / max_records)
    ).alias("shared")
    return bucketed_windows.select(
        file_id, (row_index % max_records + 1).alias("line"), *windows.columns
    )


def split_by_symbol(files: DataFrame, folder: str) -> DataFrame:
    """Split each shared file in a folder's ``files`` into one row per symbol, containing only that symbol's lines."""
    spark = files.sparkSession
    batch_glob = f"{current(spark, folder)}/batch=*"
    is_indexed = not filesystem.is_file(spark, folder) and filesystem.glob_exists(
        spark, f"{batch_glob}/{_INDEX_PATH}"
    )
    return _split_shared_files(files, [batch_glob] if is_indexed else [])


def split_batch_by_symbol(files: DataFrame) -> DataFrame:
    """Like :func:`split_by_symbol`, but for a micro-batch. Reads only the indexes in its files' batch folders."""
    batch_paths = files.filter(F.col("symbol").isNull()).select(
        F.regexp_extract("file_path", "(.*)/shared=", 1)
    )
    return _split_shared_files(
        files, [path for (path,) in batch_paths.distinct().collect() if path]
    )


def _split_shared_files(files: DataFrame, batches: Sequence[str]) -> DataFrame:
    if not batches:
        return files
    file_id = F.regexp_extract("file_path", "/shared=([^/]+)/[^/]+$", 1)
    indexed_files = files.withColumn("shared", file_id).join(
        _read_line_ranges(files.sparkSession, batches), "shared", "left"
    )
    per_symbol_columns = [
        name for name in ("symbol", "content") if name in files.columns
    ]

    def split_by_ranges(lines: Column) -> Column:
        def extract_range(line_range: Column) -> Column:
            text = F.array_join(
                F.slice(lines, line_range.first_line, line_range.line_count), "\n"
            )
            return F.struct(line_range.symbol.alias("symbol"), text.alias("content"))

        return F.transform("stretches", extract_range)

    if "content" in per_symbol_columns:
        segments = F.transform(F.array(F.split("content", "\n")), split_by_ranges)[0]
    else:
        segments = F.transform(
            "stretches", lambda line_range: F.struct(line_range.symbol.alias("symbol"))
        )
    segments = F.when(
        F.col("stretches").isNull(), F.array(F.struct(*per_symbol_columns))
    ).otherwise(segments)
    return indexed_files.select("file_path", "modified_at", F.inline(segments)).select(
        *files.columns
    )


def _read_line_ranges(spark: SparkSession, batches: Sequence[str]) -> DataFrame:
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        *(f"{batch}/{_INDEX_PATH}" for batch in batches)
    )
    line_ranges = F.collect_list(F.struct("symbol", "first_line", "line_count"))
    return index.groupBy("shared").agg(line_ranges.alias("stretches"))
