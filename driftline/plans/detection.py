"""Batch queries that run the anomaly detectors and their underlying operators over full tables."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from driftline.functions.clock import from_utc_clock, to_utc_clock
from driftline.jobs import detect
from driftline.operators import detectors, scores, smoothing, windows
from driftline.plans.inputs import (
    compute_bar_scores,
    load_final_bars,
    load_trades,
    load_trades_by_minute,
    compute_trade_indicators,
)
from driftline.settings import (
    BARS,
    FINAL_BARS,
    TICKS,
    WINDOWS,
    DetectorSettings,
    Series,
)
from driftline.sources.tables import load_table, table_path
from driftline.storage.scratch import materialize, make_scratch_folder

_EVENTS = Series(value="value", tiebreak=("event_id",), block="1 minute")
_BOUNDS = ("window_start", "window_end")


def detect_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors over the full bar history and write a result table."""
    return detect.detect_history(
        spark, table_path(data_dir, "bars"), make_scratch_folder(spark)
    )


def detect_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the z-score detector over the full bar history."""
    return detectors.detect_zscore(load_table(spark, data_dir, "bars"), BARS)


def detect_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bollinger detector over the full bar history."""
    return detectors.detect_bollinger(load_table(spark, data_dir, "bars"), BARS)


def detect_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window EWMA over the full bar history."""
    return detectors.detect_ewma(load_table(spark, data_dir, "bars"), BARS)


def detect_combined_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors directly on trades, where windows have enough samples to trigger anomaly flags."""
    return detectors.detect_combined(load_trades_by_minute(spark, data_dir), TICKS)


def detect_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detectors on a non-price metric: event values keyed by event type, in five-hour windows."""
    keyed_series = replace(_EVENTS, keys=("event_type",), block="10 minutes")
    settings = DetectorSettings(length="5 hours", slide="1 hour")
    return _with_utc_bounds(
        detectors.detect_combined(_load_events(spark, data_dir), keyed_series, settings)
    )


def detect_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the detectors and the running EWMA to all events as a single unkeyed series."""
    detections_df = materialize(
        detectors.detect_combined(_load_events(spark, data_dir), _EVENTS).drop(
            "value_count"
        )
    )
    return _with_utc_bounds(
        smoothing.series_ewma(detections_df, replace(WINDOWS, keys=()))
    )


def detect_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detectors with the window, smoothing and thresholds from each watchlist symbol's profile."""
    paths = (
        table_path(data_dir, name)
        for name in ("bars", "watchlist", "detector_profiles")
    )
    return detect.detect_by_profile(spark, *paths, report=make_scratch_folder(spark))


def profile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the two anomaly flags fire and agree for each valid detector profile."""
    paths = (table_path(data_dir, name) for name in ("bars", "detector_profiles"))
    return detect.sweep_profiles(spark, *paths, report=make_scratch_folder(spark))


def backfill_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored windows affected by late bars and return their old and new values."""
    bars_path = table_path(data_dir, "bars")
    windows_path = make_scratch_folder(spark)
    detect.store_punctual_windows(spark, bars_path, windows_path)
    return detect.backfill_late_windows(spark, bars_path, windows_path)


def exports_to_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (raw exports, feed, results, suggestions) and return one trend per symbol."""
    exports_path = table_path(data_dir, "raw_exports")
    scratch_dir = make_scratch_folder(spark)
    return detect.exports_to_suggestions(
        spark, exports_path, f"{scratch_dir}/feed", f"{scratch_dir}/results"
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average, standard deviation, latest close and ordered closes for each bar window."""
    return windows.window_contents(load_table(spark, data_dir, "bars"), BARS).drop(
        "ewma"
    )


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom indicator, maximum drawdown, to each bar window."""
    return windows.window_apply(
        load_table(spark, data_dir, "bars"), BARS, _max_drawdown, "largest_fall"
    )


def series_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running EWMA over each symbol's full bar history."""
    return smoothing.series_ewma(load_final_bars(spark, data_dir), FINAL_BARS)


def series_ewma_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track long-term drift with a running EWMA (alpha = 0.001) over all trades."""
    smoothed_df = smoothing.series_ewma(
        load_trades(spark, data_dir), TICKS, alpha=0.001
    )
    return smoothed_df.select("tick_id", "symbol", "ts", "price", "series_ewma")


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, band signal, alert and suggestion text for each trade window."""
    signals_df = detectors.with_z_signals(compute_trade_indicators(spark, data_dir))
    return signals_df.select(
        "symbol", "window_end", "trend", "band", "alert", "message"
    )


def trailing_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's z-score against the preceding 20 bars."""
    return scores.trailing_zscore(load_final_bars(spark, data_dir), FINAL_BARS)


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the robust z-score of each window's last trade against the window median."""
    return scores.robust_zscore(load_trades_by_minute(spark, data_dir), TICKS).drop(
        "window_start"
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume in each 15-minute interval with the symbol's time-of-day baseline."""
    return scores.detect_volume_anomalies(load_table(spark, data_dir, "bars"))


def volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's Bollinger band width with that of the preceding hour."""
    return scores.volatility_spikes(compute_bar_scores(spark, data_dir))


def ticks_against_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade with the Bollinger bands of its symbol's latest completed window."""
    return scores.ticks_against_bands(
        load_table(spark, data_dir, "ticks"), compute_bar_scores(spark, data_dir)
    )


def _max_drawdown(closes: np.ndarray) -> float:
    return (np.maximum.accumulate(closes) - closes).max()


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = load_table(spark, data_dir, "events")
    is_timestamp_ntz = isinstance(events_df.schema["ts"].dataType, TimestampNTZType)
    return (
        events_df.withColumn("ts", from_utc_clock("ts"))
        if is_timestamp_ntz
        else events_df
    )


def _with_utc_bounds(detections_df: DataFrame) -> DataFrame:
    return detections_df.withColumns({bound: to_utc_clock(bound) for bound in _BOUNDS})
