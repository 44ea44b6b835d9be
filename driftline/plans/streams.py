"""Queries that replay historical data through the streaming jobs and return each job's final output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.clock import floor_micros, shift_time
from driftline.jobs import flow, ingest, learn, live
from driftline.settings import DAY, HOUR
from driftline.sources.files import read_files
from driftline.sources.tables import load_table, table_path
from driftline.storage.scratch import make_scratch_folder
from driftline.streaming.replay import (
    Replay,
    JobLauncher,
    replay_as_slices,
    replay_by,
    replay_feed,
    replay_in_time_order,
)

log = logging.getLogger(__name__)

_DAILY_CUTOFF = 15 * HOUR
_SCORED_WINDOW_COLUMNS = (
    "symbol",
    "window_start",
    "window_end",
    "value_count",
    "latest_close",
    "ewma",
    "z_score",
)
_PARQUET_IO_OPTIONS = {"source_format": "parquet", "output_format": "parquet"}


def read_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar feed files, parsing each line or marking it as malformed."""
    return _run(
        _archived_feed_replay(spark, data_dir),
        live.ingest_feed,
        quarantine=make_scratch_folder(spark),
    ).drop("line_text")


def stream_detect_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: apply all three detectors to the bar feed and append finalized windows as CSV."""
    return _run(
        replay_feed(spark, table_path(data_dir, "feed_files")), live.watch_combined
    )


def stream_restart_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the combined detector mid-stream, recovering open windows from the checkpoint."""
    replay = replay_in_time_order(spark, data_dir, ["bars"])
    job = replay.run_with_restarts(
        _bind_scratch_paths(spark, live.watch_combined, **_PARQUET_IO_OPTIONS)
    )
    return job.read().drop("value_count")


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined detector on bars in arrival order, in daily batches with a 15:00 UTC cutoff."""
    arrival_day = floor_micros(shift_time("received_at", -_DAILY_CUTOFF), DAY)
    replay = replay_by([load_table(spark, data_dir, "bars")], arrival_day)
    job = replay.run(
        _bind_scratch_paths(spark, live.watch_combined, **_PARQUET_IO_OPTIONS)
    )
    log.warning("%d changes to closed windows were dropped as late", job.dropped_late)
    return job.read().select(*_SCORED_WINDOW_COLUMNS)


def stream_detect_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming z-score detector's latest update for each window."""
    return _run_detector_stream(spark, data_dir, "zscore")


def stream_detect_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming Bollinger detector's latest update for each window."""
    return _run_detector_stream(spark, data_dir, "bollinger")


def stream_detect_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming EWMA's latest update for each window."""
    return _run_detector_stream(spark, data_dir, "ewma")


def stream_growing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new bars from each day's downloads to a running detector's feed and return the scored windows."""
    exports_path = table_path(data_dir, "raw_exports")
    feed_path = make_scratch_folder(spark)
    with _bind_scratch_paths(spark, live.watch_by_symbol)(feed_path) as detector:
        for day in ingest.download_dates(read_files(spark, exports_path)):
            ingest.extend_feed(spark, exports_path, feed_path, [day.isoformat()])
            detector.catch_up()
    return detector.read().select(*_SCORED_WINDOW_COLUMNS)


def stream_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay exported bars through the detectors and return the windows updated by each daily batch."""
    replay, batch_starts = replay_as_slices(
        load_table(spark, data_dir, "bars"), _DAILY_CUTOFF
    )
    updates_df = replay.run(
        _bind_scratch_paths(spark, live.watch, detector="combined", every_report=True)
    ).read()
    batch_start = F.timestamp_micros(
        F.lit(batch_starts).cast("array<long>")[F.col("revision")]
    )
    return updates_df.select(
        batch_start.alias("delivery_start"),
        *_SCORED_WINDOW_COLUMNS,
        "upper_band",
        "lower_band",
    )


def trades_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (trades, raw bars, feed, stream, results) and return the dashboard chart data."""
    paths = (table_path(data_dir, name) for name in ("ticks", "watchlist"))
    return flow.trades_to_dashboard(spark, *paths, make_scratch_folder(spark))


def stream_series_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's running EWMA as bars arrive."""
    return _run(replay_in_time_order(spark, data_dir, ["bars"]), live.track_series_ewma)


def stream_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each bar where the price crosses its running EWMA."""
    return _run(
        replay_in_time_order(spark, data_dir, ["bars"]), live.track_trend_changes
    )


def stream_score_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream against per-symbol baselines of one-minute price changes fitted on the bar history."""
    models_path = make_scratch_folder(spark)
    learn.learn_moves(spark, table_path(data_dir, "bars"), models_path)
    return _run(
        _archived_feed_replay(spark, data_dir), live.score_feed, models=models_path
    )


def stream_latest_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest suggestions as result files arrive."""
    replay = replay_in_time_order(spark, data_dir, ["result_files"], ts="modified_at")
    return _run(replay, live.keep_suggestions).select(
        "symbol", "window_end", "latest_close", "message"
    )


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a trade feed with redelivered records and write the valid trades to a table."""
    replay = replay_in_time_order(spark, data_dir, ["ticks"], ts="received_at")
    return _run(replay, live.land_ticks, quarantine=make_scratch_folder(spark)).drop(
        "trade_date", "half_hour"
    )


def stream_upsert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trade windows, including open ones, into a table as trades arrive."""
    return _run(replay_in_time_order(spark, data_dir, ["ticks"]), live.keep_windows)


def stream_ticks_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars and then into window indicators in a single stream."""
    windows_df = _run(
        replay_in_time_order(spark, data_dir, ["ticks"]), live.ticks_to_indicators
    )
    return windows_df.drop("is_z_anomaly", "is_band_anomaly")


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit anomaly alerts, rate-limited to one per symbol every 15 minutes."""
    return _run(replay_in_time_order(spark, data_dir, ["ticks"]), live.send_alerts)


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning whenever a symbol has no trades for more than five minutes."""
    return _run(replay_in_time_order(spark, data_dir, ["ticks"]), live.report_silences)


def stream_ticks_outside_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced outside their one-minute bar's range using a stream-stream join."""
    return _run(
        replay_in_time_order(spark, data_dir, ["ticks", "bars"]),
        live.report_ticks_outside_bar,
    )


def _run_detector_stream(
    spark: SparkSession, data_dir: str, detector: str
) -> DataFrame:
    return _run(
        replay_in_time_order(spark, data_dir, ["bars"]),
        live.watch,
        detector=detector,
        source_format="parquet",
    )


def _archived_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Build a replay that reads the archived feed in place, since stateless jobs do not need it split into batches."""
    return Replay(spark, [table_path(data_dir, "feed_files")])


def _bind_scratch_paths(
    spark: SparkSession, job: JobLauncher, **options: str | bool
) -> JobLauncher:
    scratch_dir = make_scratch_folder(spark)
    return partial(
        job,
        spark,
        output=f"{scratch_dir}/output",
        checkpoint=f"{scratch_dir}/checkpoint",
        **options,
    )


def _run(replay: Replay, job: JobLauncher, **options: str | bool) -> DataFrame:
    return replay.run(_bind_scratch_paths(replay.spark, job, **options)).read()
