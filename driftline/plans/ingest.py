"""Queries for bar ingestion, preparation and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.jobs import ingest
from driftline.operators import bars, cleaning, quality, sketches
from driftline.schemas import FEED_LINE_SCHEMA
from driftline.sources.tables import load_table, table_path
from driftline.storage.scratch import make_scratch_folder


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five days of trades into one-minute OHLCV bars for watchlist symbols and write them as CSV."""
    ticks_path = table_path(data_dir, "ticks")
    watchlist_path = table_path(data_dir, "watchlist")
    return ingest.acquire_bars(
        spark, ticks_path, make_scratch_folder(spark), watchlist=watchlist_path
    )


def prepare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bars from all raw exports and write them to a feed directory."""
    return ingest.prepare_feed(
        spark, table_path(data_dir, "raw_exports"), make_scratch_folder(spark)
    )


def audit_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw export's column order, valid and rejected line counts, duplicate timestamps and time range."""
    return ingest.check_exports(spark, table_path(data_dir, "raw_exports"))


def export_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the bars losslessly through CSV files split into one-minute slices."""
    exported_df = ingest.export_bars(
        spark, table_path(data_dir, "bars"), make_scratch_folder(spark)
    )
    return exported_df.select(
        "bar_id", "slice_start", "symbol", *FEED_LINE_SCHEMA.names
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the input bars into accepted and quarantine tables and return each bar's validation result."""
    paths = table_path(data_dir, "bars"), table_path(data_dir, "watchlist")
    return ingest.validate_bars(spark, *paths, make_scratch_folder(spark)).select(
        "bar_id", "symbol", "ts", "verdict"
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent or corrected bars, keeping the latest version and filling missing adjusted closes."""
    return cleaning.deduplicate_bar_versions(
        load_table(spark, data_dir, "bars").drop("received_at")
    )


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping downloads into the bar history and return every bar with its merge outcome."""
    history_path = make_scratch_folder(spark)
    ingest.load_history(spark, table_path(data_dir, "bars"), history_path)
    return ingest.merge_exports(
        spark, table_path(data_dir, "raw_exports"), history_path
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each symbol's bars."""
    return bars.bar_gaps(load_table(spark, data_dir, "bars"))


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align closes to a regular one-minute grid, forward-filling for up to four minutes."""
    return bars.fill_bar_gaps(load_table(spark, data_dir, "bars"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars to five-minute, hourly and daily bars."""
    return bars.resample_bars(load_table(spark, data_dir, "bars"))


def reconcile_ticks_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades with vendor bars for every symbol and minute present in either source."""
    return quality.reconcile_ticks_bars(
        load_table(spark, data_dir, "ticks"), load_table(spark, data_dir, "bars")
    )


def late_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars each allowed-lateness setting would drop, based on recorded arrival times."""
    return quality.late_allowance_sweep(load_table(spark, data_dir, "bars"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trade arrival latency per venue and hour."""
    return sketches.estimate_feed_delay(load_table(spark, data_dir, "ticks"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for more than 1% of a day's trade feed."""
    return sketches.find_frequent_symbols(load_table(spark, data_dir, "ticks"))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the bar history for splits and dividends so they are not flagged as anomalies."""
    paths = (table_path(data_dir, name) for name in ("bars", "corporate_actions"))
    adjusted_df = ingest.adjust_history(
        spark, *paths, make_scratch_folder(spark), report=make_scratch_folder(spark)
    )
    ohlcv_exprs = (
        f"{name} AS adj_{name}" for name in ("open", "high", "low", "close", "volume")
    )
    return adjusted_df.selectExpr(
        "symbol", "ts", "split_factor", "price_factor", *ohlcv_exprs
    )
