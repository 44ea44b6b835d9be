"""Batch jobs that run the detectors on historical data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.clock import (
    floor_micros,
    floor_to_multiple,
    micros_between,
    utc_date,
)
from driftline.functions.signals import WAITING_MESSAGE, trend_signal
from driftline.operators import profiles as by_profile
from driftline.operators.detectors import detect_combined
from driftline.operators.ordering import get_latest_rows
from driftline.operators.windows import flatten_window, group_by_sliding_window
from driftline.schemas import BAR_SCHEMA, PROFILE_SCHEMA, WATCHLIST_SCHEMA
from driftline.session import repartition_by_keys
from driftline.settings import (
    BARS,
    DEFAULTS,
    FINAL_BARS,
    DetectorSettings,
    duration_micros,
)
from driftline.sources.exports import dedupe_exported_bars, read_raw_bars
from driftline.sources.feed import read_feed, write_feed
from driftline.sources.files import read_files
from driftline.sources.results import read_committed_results, write_results
from driftline.sources.tables import read_table
from driftline.storage.keyed_table import KeyedTable
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import publish_table

log = logging.getLogger(__name__)

_WINDOW_KEY = ["symbol", "window_end"]


def detect_history(
    spark: SparkSession, bars: str, output: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run all three detectors on a bar table and write every window. A rerun overwrites the previous output."""
    return publish_table(
        detect_combined(read_table(spark, bars, BAR_SCHEMA), BARS, settings), output
    )


def detect_by_profile(
    spark: SparkSession, bars: str, watchlist: str, profiles: str, report: str
) -> DataFrame:
    """Run the detectors with each watchlist symbol's profile, and write the skipped symbols to ``report``."""
    watchlist_df = read_table(spark, watchlist, WATCHLIST_SCHEMA)
    profiles_df = read_table(spark, profiles, PROFILE_SCHEMA)
    _report_problems(
        by_profile.find_skipped_symbols(watchlist_df, profiles_df),
        report,
        "symbols have a missing or unusable profile",
    )
    return by_profile.detect_by_profile(
        read_table(spark, bars, BAR_SCHEMA), watchlist_df, profiles_df
    )


def sweep_profiles(
    spark: SparkSession, bars: str, profiles: str, report: str
) -> DataFrame:
    """Compare the flag rates of valid profiles over the full history, and write the invalid profiles to ``report``."""
    profiles_df = read_table(spark, profiles, PROFILE_SCHEMA)
    _report_problems(
        by_profile.find_invalid_profiles(profiles_df), report, "profiles are unusable"
    )
    return by_profile.profile_sweep(read_table(spark, bars, BAR_SCHEMA), profiles_df)


def _report_problems(problems_df: DataFrame, path: str, message: str) -> None:
    if count := publish_table(problems_df, path).count():
        log.warning("%d %s; see %s", count, message, path)


def window_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the window table, which supports upserts: one row per symbol and window, partitioned by UTC date."""
    return KeyedTable(spark, folder, _WINDOW_KEY, utc_date("window_end"))


def store_punctual_windows(
    spark: SparkSession,
    bars: str,
    windows: str,
    late_after: str = "3 minutes",
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Initialize a window table from bars received within ``late_after`` of their event time, as a stream would see them."""
    table = window_table(spark, windows)
    on_time_df = read_table(spark, bars, BAR_SCHEMA).filter(
        micros_between("ts", "received_at") <= duration_micros(late_after)
    )
    table.replace(detect_combined(on_time_df, BARS, settings))
    return table.read()


def backfill_late_windows(
    spark: SparkSession,
    bars: str,
    windows: str,
    late_after: str = "3 minutes",
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Recompute only the windows that contain a late bar and upsert them into the window table.

    Returns the backfilled windows with their ``late_count`` and their previous EWMA and z-score.
    """
    table = window_table(spark, windows)
    bars_df = read_table(spark, bars, BAR_SCHEMA)
    late_df = bars_df.filter(
        micros_between("ts", "received_at") > duration_micros(late_after)
    )
    affected_df = flatten_window(
        group_by_sliding_window(late_df, BARS, settings).agg(
            F.count("*").alias("late_count")
        )
    )

    # Prune to nearby time buckets: a bar can share a window only with late bars less than one window length away.
    length = settings.length_micros
    ts_us = F.unix_micros("ts")
    buckets = F.sequence(
        floor_to_multiple(ts_us - length + 1, length),
        floor_to_multiple(ts_us + length - 1, length),
        F.lit(length),
    )
    buckets_df = late_df.select("symbol", F.explode(buckets).alias("stretch"))
    nearby_bars_df = bars_df.withColumn("stretch", floor_micros("ts", length)).join(
        repartition_by_keys(buckets_df, "symbol", "stretch").distinct(),
        ["symbol", "stretch"],
        "left_semi",
    )
    recomputed_df = repartition_by_keys(
        detect_combined(nearby_bars_df, BARS, settings), *_WINDOW_KEY
    )
    backfill_df = materialize(
        recomputed_df.join(affected_df.drop("window_start"), _WINDOW_KEY)
    )

    previous_df = table.read_near(backfill_df).selectExpr(
        *_WINDOW_KEY, "ewma AS old_ewma", "z_score AS old_z_score"
    )
    table.merge(backfill_df.drop("late_count"))
    return backfill_df.join(
        repartition_by_keys(previous_df, *_WINDOW_KEY), _WINDOW_KEY, "left"
    ).select(
        *_WINDOW_KEY,
        "value_count",
        "late_count",
        "latest_close",
        "ewma",
        "z_score",
        "old_ewma",
        "old_z_score",
    )


def exports_to_suggestions(
    spark: SparkSession,
    exports: str,
    feed: str,
    results: str,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline in batch mode: build a feed from raw exports, run the detectors and return each symbol's trend.

    Each stage reads the previous stage's output, and a rerun overwrites both directories. Like the streaming job, it
    writes only finalized windows: those that end at least the watermark delay before their symbol's last bar.
    """
    write_feed(dedupe_exported_bars(read_raw_bars(spark, exports)), feed)

    bars_df = materialize(read_feed(spark, feed).select(*FINAL_BARS.columns))
    # Materialize first: Spark splits a skewed symbol's partition when joining a stored table, but not an aggregate.
    symbol_stats_df = materialize(
        bars_df.groupBy("symbol").agg(
            F.count("*").alias("bar_count"), F.max("ts").alias("last_ts")
        )
    )
    windows_df = detect_combined(bars_df, FINAL_BARS, settings).join(
        symbol_stats_df, "symbol"
    )
    write_results(
        windows_df.filter(
            micros_between("window_end", "last_ts") >= settings.delay_micros
        ),
        results,
    )

    latest_df = get_latest_rows(read_committed_results(spark, results)).withColumn(
        "trend", trend_signal("latest_close", "ewma")
    )
    return (
        read_files(spark, exports, with_empty=True)
        .select("symbol")
        .dropna()
        .distinct()
        .join(symbol_stats_df, "symbol", "full")
        .join(latest_df, "symbol", "left")
        .fillna({"bar_count": 0, "trend": WAITING_MESSAGE})
        .select(
            "symbol",
            "bar_count",
            "window_end",
            "latest_close",
            "ewma",
            "z_score",
            "trend",
        )
    )
