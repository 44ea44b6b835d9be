"""Source for the watched folder of bar files. Each file has a header followed by seven fields per line.

Vendor feeds have one folder per symbol. Prepared feeds are partitioned by time slice instead, which keeps the
file count independent of the number of symbols; their lines include the symbol as an eighth field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.fields import decode_text, split_lines_with_time, parse_fields
from driftline.schemas import FEED_HEADER, FEED_LINE_SCHEMA
from driftline.settings import LIVE_TRIGGER, TriggerSettings
from driftline.sources.files import is_csv, read_files, stream_files
from driftline.sources.slices import export_time_slices, write_time_slices
from driftline.storage import filesystem
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import current, drafting

LINE_COUNTS_METRIC = "feed lines"

_APPEND_PREFIX = "added-"
_HIGH_WATER_MARK_PATH = "_state/newest"


def parse_feed_lines(files: DataFrame) -> DataFrame:
    """Parse every non-empty line after the header of the ``*.csv`` files.

    ``status`` is ``ok``, ``wrong_width`` or ``bad_time``. Only ``ok`` lines have typed values, and fields that fail
    to parse are NULL. ``line_text`` holds the raw line.
    """
    fields = F.col("fields")
    field_count = len(FEED_LINE_SCHEMA)
    is_valid = F.col("status") == "ok"
    status = (
        F.when(
            F.size(fields)
            != F.when(F.col("symbol").isNull(), field_count + 1).otherwise(field_count),
            "wrong_width",
        )
        .when(F.col("time").isNull(), "bad_time")
        .otherwise("ok")
    )
    return (
        files.filter(is_csv())
        .select(
            "file_path", "symbol", F.inline(split_lines_with_time("content", skip=1))
        )
        .withColumn("status", status)
        .select(
            "file_path",
            "line_no",
            F.coalesce("symbol", decode_text(F.get(fields, field_count))).alias(
                "symbol"
            ),
            "status",
            F.when(is_valid, F.col("time")).alias("ts"),
            *parse_fields(F.when(is_valid, fields), FEED_LINE_SCHEMA)[1:],
            F.array_join(fields, ",").alias("line_text"),
        )
    )


def select_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the valid bars from :func:`parse_feed_lines`, with their source file and line number."""
    return lines.filter(F.col("status") == "ok").drop("status", "line_text")


def select_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from :func:`parse_feed_lines`, with their raw text and rejection reason."""
    return lines.filter(F.col("status") != "ok").drop(*FEED_LINE_SCHEMA.names)


def read_bar_stream(
    spark: SparkSession, path: str, trigger: TriggerSettings = LIVE_TRIGGER
) -> DataFrame:
    """Stream bars from a feed folder. Malformed lines are counted and skipped."""
    return select_valid_bars(
        observe_line_counts(parse_feed_lines(stream_files(spark, path, trigger)))
    )


def observe_line_counts(lines: DataFrame) -> DataFrame:
    """Report each micro-batch's total and malformed line counts as :data:`LINE_COUNTS_METRIC`."""
    return lines.observe(
        LINE_COUNTS_METRIC,
        F.count("*").alias("lines"),
        F.count_if(F.col("status") != "ok").alias("bad"),
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid bars currently in a feed folder."""
    return select_valid_bars(parse_feed_lines(read_files(spark, path)))


def write_feed(bars: DataFrame, folder: str, slice_length: str = "1 hour") -> None:
    """Overwrite the folder's feed with ``bars``."""
    export_time_slices(to_feed_lines(bars), folder, slice_length, FEED_HEADER[0])


def append_to_feed(bars: DataFrame, folder: str, slice_length: str = "1 hour") -> int:
    """Append the ``bars`` that are newer than their symbol's high-water mark and return the number appended.

    The bars are committed atomically as a new folder that a running stream picks up. That folder also stores each
    symbol's latest timestamp, hidden from readers, so the next append need not scan the feed. Concurrent writers
    are not supported.
    """
    spark = bars.sparkSession
    filesystem.make_folder(spark, folder)
    feed_path = current(spark, folder)
    append_folders = filesystem.list_names(spark, feed_path, f"{_APPEND_PREFIX}*")
    if append_folders:
        high_water_marks = spark.read.parquet(
            f"{feed_path}/{append_folders[-1]}/{_HIGH_WATER_MARK_PATH}"
        )
    else:
        high_water_marks = (
            read_feed(spark, feed_path)
            .groupBy("symbol")
            .agg(F.max("ts").alias("newest"))
        )
    new_bars = materialize(
        bars.join(high_water_marks, "symbol", "left").filter(
            "newest IS NULL OR ts > newest"
        )
    )
    if count := new_bars.count():
        append_id = (
            int(append_folders[-1].removeprefix(_APPEND_PREFIX)) + 1
            if append_folders
            else 1
        )
        with drafting(
            spark, f"{feed_path}/{_APPEND_PREFIX}{append_id:08d}"
        ) as staging_path:
            write_time_slices(
                to_feed_lines(new_bars), staging_path, slice_length, FEED_HEADER[0]
            )
            timestamps = high_water_marks.union(new_bars.select("symbol", "ts"))
            timestamps.groupBy("symbol").agg(
                F.max("newest").alias("newest")
            ).write.parquet(f"{staging_path}/{_HIGH_WATER_MARK_PATH}")
    return count


def to_feed_lines(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of a prepared feed, renamed to match its header, plus any ``extra_columns``."""
    return bars.select(*FEED_LINE_SCHEMA.names, "symbol", *extra_columns).toDF(
        *FEED_HEADER, "Symbol", *extra_columns
    )
