"""EWMA, z-score and Bollinger detectors. Each takes a batch or streaming DataFrame and returns one row per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.indicators import (
    band_anomaly,
    bollinger_bands,
    z_anomaly,
    z_score,
)
from driftline.functions.numeric import TOLERANCE
from driftline.functions.signals import (
    band_signal,
    signal_message,
    trend_signal,
    z_alert,
    z_side,
)
from driftline.operators.windows import window_stats
from driftline.settings import DEFAULTS, DetectorSettings, Series

_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
_Z_SCORE_COLUMNS = ("z_score", "is_z_anomaly")
_BAND_COLUMNS = ("upper_band", "lower_band", "is_band_anomaly")


def with_indicators(
    stats: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Add the z-score, Bollinger bands and their anomaly flags to window statistics."""
    upper, lower = bollinger_bands("mean_close", "stddev_close", settings.k)
    indicators = {
        "z_score": z_score("latest_close", "mean_close", "stddev_close"),
        "upper_band": upper,
        "lower_band": lower,
    }
    flags = {
        "is_z_anomaly": z_anomaly("z_score", settings.threshold),
        "is_band_anomaly": band_anomaly("latest_close", "upper_band", "lower_band"),
    }
    return stats.withColumns(indicators).withColumns(flags)


def window_indicators(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute all statistics, indicators and anomaly flags for each window."""
    return with_indicators(window_stats(rows, series, settings), settings)


def window_scores(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute :func:`window_indicators` without the EWMA, the most expensive indicator."""
    return with_indicators(
        window_stats(rows, series, settings, with_ewma=False), settings
    )


def detect_combined(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the EWMA, z-score and Bollinger detectors in a single pass."""
    windows = window_indicators(rows, series, settings)
    return windows.select(
        *series.keys,
        *_WINDOW_BOUND_COLUMNS,
        "value_count",
        "latest_close",
        "ewma",
        *_Z_SCORE_COLUMNS,
        *_BAND_COLUMNS,
    )


def detect_zscore(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute the z-score of each window's latest value and flag anomalies."""
    return window_scores(rows, series, settings).select(
        *series.keys, *_WINDOW_BOUND_COLUMNS, "latest_close", *_Z_SCORE_COLUMNS
    )


def detect_bollinger(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute each window's Bollinger bands and flag whether its latest value breaches them."""
    return window_scores(rows, series, settings).select(
        *series.keys, *_WINDOW_BOUND_COLUMNS, "latest_close", *_BAND_COLUMNS
    )


def detect_ewma(
    rows: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Compute each window's EWMA, seeded with the window's first value."""
    return window_stats(rows, series, settings).select(
        *series.keys, *_WINDOW_BOUND_COLUMNS, "ewma"
    )


def filter_anomalies(windows: DataFrame) -> DataFrame:
    """Keep windows flagged by the z-score or Bollinger detector."""
    return windows.filter(F.col("is_z_anomaly") | F.col("is_band_anomaly"))


def with_signals(
    windows: DataFrame,
    threshold: float = DEFAULTS.threshold,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``trend``, ``band``, ``alert`` and a summary ``message`` to the combined detector's output."""
    signals = {
        "trend": trend_signal("latest_close", "ewma", tolerance),
        "band": band_signal("latest_close", "upper_band", "is_band_anomaly", tolerance),
        "alert": z_alert("z_score", threshold, tolerance),
    }
    return windows.withColumns(signals).withColumn(
        "message", signal_message("trend", "band", "alert")
    )


def with_z_signals(
    windows: DataFrame, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Apply :func:`with_signals`, deriving ``band`` from the z-score so it matches ``alert`` at any price level."""
    signals = with_signals(windows, threshold).withColumn(
        "band", z_side("z_score", threshold)
    )
    return signals.withColumn("message", signal_message("trend", "band", "alert"))
