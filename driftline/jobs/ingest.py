"""Ingestion jobs that build, prepare, validate and store bars."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.clock import shift_time, utc_date
from driftline.functions.numeric import is_positive
from driftline.operators.actions import (
    action_timeline,
    adjust_bars,
    find_invalid_actions,
)
from driftline.operators.bars import ohlcv_bars
from driftline.operators.cleaning import fill_adj_close, final_bars, get_latest_versions
from driftline.operators.quality import with_bar_verdict
from driftline.schemas import (
    CORPORATE_ACTION_SCHEMA,
    BAR_SCHEMA,
    RAW_LINE_SCHEMA,
    TICK_SCHEMA,
    WATCHLIST_SCHEMA,
)
from driftline.settings import DAY
from driftline.sources.exports import (
    RAW_COLUMN_ORDER,
    audit_exports,
    dedupe_exported_bars,
    normalize_bars,
    read_raw_bars,
    raise_if_all_rejected,
)
from driftline.sources.feed import append_to_feed, write_feed
from driftline.sources.files import read_files
from driftline.sources.slices import export_time_slices, read_time_slices
from driftline.sources.tables import read_table
from driftline.storage.keyed_table import KeyedTable
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import publish_table, publishing

log = logging.getLogger(__name__)

_BAR_KEY = ["symbol", "ts"]
_BAR_VALUE_COLUMNS = [name for name in RAW_LINE_SCHEMA.names if name != "ts"]


def acquire_bars(
    spark: SparkSession,
    ticks: str,
    output: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    interval: str = "1 minute",
    period: str = "5 days",
    feed: str | None = None,
) -> DataFrame:
    """Aggregate the latest period's trades into OHLCV bars and write them as CSV, partitioned by date.

    ``symbols`` and ``watchlist`` each filter the symbols included. If ``feed`` is set, the bars are also written there
    for the streaming jobs. A rerun overwrites the previous output.
    """
    trades_df = read_table(spark, ticks, TICK_SCHEMA)
    if symbols:
        trades_df = trades_df.filter(F.col("symbol").isin(*symbols))
    bars_df = ohlcv_bars(
        trades_df,
        interval,
        period,
        read_table(spark, watchlist, WATCHLIST_SCHEMA) if watchlist else None,
    )
    export_time_slices(bars_df, output, "1 day")
    exported_df = read_time_slices(spark, output, bars_df.schema).drop("slice_start")
    if feed:
        write_feed(fill_adj_close(exported_df), feed)
    return exported_df


def check_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Audit raw exports before loading: report each file's column order, valid and rejected lines, and time range."""
    return audit_exports(read_files(spark, exports, with_empty=True))


def prepare_feed(
    spark: SparkSession,
    exports: str,
    output: str,
    slice_length: str = "1 hour",
    columns: Sequence[str] = RAW_COLUMN_ORDER,
) -> DataFrame:
    """Normalize raw exports and write them to the feed directory read by the streaming jobs.

    ``exports`` may also be the output of ``acquire_bars``. A rerun overwrites the previous feed, unless every line is
    rejected. Returns the written bars with their source file and line number.
    """
    files_df = read_files(spark, exports)
    bars_df = normalize_bars(files_df, columns).drop("modified_at")
    raise_if_all_rejected(files_df, bars_df)
    write_feed(bars_df, output, slice_length)
    return bars_df


def extend_feed(
    spark: SparkSession, exports: str, feed: str, dates: Sequence[str] = ()
) -> DataFrame:
    """Append only the new bars from overlapping downloads to a feed. Safe to run while a stream is reading the feed.

    Files modified on the same UTC date form one delivery. ``dates`` selects deliveries as YYYY-MM-DD; by default all
    are processed, oldest first. Reprocessing is idempotent. Returns the added and skipped bar counts per delivery.
    """
    files_df = read_files(spark, exports)
    report_rows = []
    for day in sorted(map(date.fromisoformat, dates)) or download_dates(files_df):
        day_start = F.lit(datetime.combine(day, time(), UTC))
        delivery_df = files_df.filter(
            (F.col("modified_at") >= day_start)
            & (F.col("modified_at") < shift_time(day_start, DAY))
        )
        bars_df = materialize(dedupe_exported_bars(normalize_bars(delivery_df)))
        bar_count = bars_df.count()
        added_count = append_to_feed(bars_df, feed)
        log.log(
            logging.INFO if bar_count else logging.ERROR,
            "%s: added %d of %d usable bars",
            day,
            added_count,
            bar_count,
        )
        report_rows.append((day, added_count, bar_count - added_count))
    return spark.createDataFrame(
        report_rows, "delivery date, added long, left_out long"
    )


def download_dates(files_df: DataFrame) -> list[date]:
    """Return the files' distinct UTC modification dates in ascending order."""
    return sorted(
        day for (day,) in files_df.select(utc_date("modified_at")).distinct().collect()
    )


def adjust_history(
    spark: SparkSession, bars: str, actions: str, output: str, report: str
) -> DataFrame:
    """Adjust the bar history for splits and dividends and write it as a bar table that every detector can read.

    The source bars are not modified, so a rerun never applies an adjustment twice. Invalid actions go to ``report``.
    """
    bars_df = read_table(spark, bars, BAR_SCHEMA)
    timeline_df = materialize(
        action_timeline(
            final_bars(bars_df), read_table(spark, actions, CORPORATE_ACTION_SCHEMA)
        )
    )
    if count := publish_table(find_invalid_actions(timeline_df), report).count():
        log.warning(
            "%d actions have an unusable ratio or dividend; see %s", count, report
        )
    return publish_table(
        adjust_bars(
            get_latest_versions(bars_df.filter(is_positive("close"))), timeline_df
        ),
        output,
    )


def export_bars(
    spark: SparkSession, bars: str, output: str, slice_length: str = "1 minute"
) -> DataFrame:
    """Export a bar table losslessly to time-sliced CSV files and return the data read back from them."""
    bars_df = read_table(spark, bars, BAR_SCHEMA)
    export_time_slices(bars_df, output, slice_length)
    return read_time_slices(spark, output, BAR_SCHEMA)


def validate_bars(
    spark: SparkSession, bars: str, watchlist: str, output: str
) -> DataFrame:
    """Split input bars into accepted and quarantine partitions, keeping all columns and adding a ``verdict``.

    Both are written in one pass and published together, as ``shelf=accepted`` and ``shelf=quarantine``.
    """
    validated_df = with_bar_verdict(
        read_table(spark, bars, BAR_SCHEMA),
        read_table(spark, watchlist, WATCHLIST_SCHEMA),
    )
    partition_value = F.when(F.col("verdict") == "ok", "accepted").otherwise(
        "quarantine"
    )
    with publishing(spark, output) as snapshot:
        validated_df.withColumn("shelf", partition_value).write.parquet(
            snapshot, partitionBy="shelf"
        )
    return read_table(spark, output, validated_df.schema)


def bar_history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the history table: one bar per symbol and timestamp, partitioned by UTC date."""
    return KeyedTable(spark, folder, _BAR_KEY, utc_date("ts"))


def load_history(spark: SparkSession, bars: str, history: str) -> DataFrame:
    """Overwrite the history table with the latest version of each input bar."""
    table = bar_history_table(spark, history)
    table.replace(
        get_latest_versions(read_table(spark, bars, BAR_SCHEMA)).select(
            *_BAR_KEY, *_BAR_VALUE_COLUMNS
        )
    )
    return table.read()


def merge_exports(spark: SparkSession, exports: str, history: str) -> DataFrame:
    """Upsert overlapping downloads into the history table, rewriting only the date partitions that change.

    Returns the merged history with each bar's ``outcome``: inserted, updated, unchanged, or kept (not in the exports).
    """
    table = bar_history_table(spark, history)
    updates_df = materialize(
        dedupe_exported_bars(read_raw_bars(spark, exports)).select(
            *_BAR_KEY, *_BAR_VALUE_COLUMNS
        )
    )
    existing_df = table.read_near(updates_df).select(
        *_BAR_KEY, F.struct(*_BAR_VALUE_COLUMNS).alias("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*_BAR_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    diff_df = updates_df.join(existing_df, _BAR_KEY, "left").withColumn(
        "outcome", outcome
    )
    table.merge(
        diff_df.filter(F.col("outcome") != "unchanged").select(*updates_df.columns)
    )
    return (
        table.read()
        .join(diff_df.select(*_BAR_KEY, "outcome"), _BAR_KEY, "left")
        .fillna({"outcome": "kept"})
    )
