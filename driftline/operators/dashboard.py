"""Build the dashboard tables: chart series and current suggestions.

``results`` are stored result records with their source metadata, as read by :mod:`driftline.sources.results`. Their
numeric values are compared exactly as stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import floor_time
from driftline.functions.signals import WAITING_MESSAGE, trend_signal
from driftline.operators.cleaning import filter_valid_rows
from driftline.operators.detectors import with_signals
from driftline.operators.ordering import (
    dedupe_keep_last,
    get_latest_rows,
    sort_by_window,
)
from driftline.operators.smoothing import series_ewma
from driftline.schemas import LINE_VERSION_COLUMNS
from driftline.session import repartition_by_keys
from driftline.settings import DEFAULTS, WINDOWS, Series, duration_micros
from driftline.storage.scratch import materialize

STORED_WINDOWS = replace(WINDOWS, tiebreak=LINE_VERSION_COLUMNS)


def deduplicate_windows(results: DataFrame) -> DataFrame:
    """Keep the most recently written record per symbol and window, removing duplicates from reruns."""
    return dedupe_keep_last(
        repartition_by_keys(results, "symbol", "window_end"),
        ["symbol", "window_end"],
        LINE_VERSION_COLUMNS,
    )


def chart_series(results: DataFrame, alpha: float = DEFAULTS.alpha) -> DataFrame:
    """Return each symbol's close, running EWMA, bands and anomaly markers, sorted for plotting."""
    marker = F.when(
        F.col("is_z_anomaly") | F.col("is_band_anomaly"), F.col("latest_close")
    ).alias("anomaly_close")
    points = deduplicate_windows(results).select(
        "symbol", "window_end", "latest_close", "upper_band", "lower_band", marker
    )
    return _with_running_ewma(points, alpha).select(
        "symbol",
        "window_end",
        "latest_close",
        "series_ewma",
        "upper_band",
        "lower_band",
        "anomaly_close",
    )


def chart_with_trend(results: DataFrame, alpha: float = DEFAULTS.alpha) -> DataFrame:
    """Return each window's close, window and running EWMAs, bands and trend, sorted for plotting."""
    points = deduplicate_windows(results).select(
        "symbol", "window_end", "latest_close", "ewma", "upper_band", "lower_band"
    )
    trend = trend_signal("latest_close", "ewma").alias("trend")
    return _with_running_ewma(points, alpha).select(
        "symbol",
        "window_end",
        "latest_close",
        "ewma",
        "series_ewma",
        "upper_band",
        "lower_band",
        trend,
    )


def ewma_comparison(results: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Return each close with its window EWMA and a slower full-history EWMA, sorted for plotting."""
    points = deduplicate_windows(results).select(
        "symbol",
        "window_start",
        "window_end",
        "latest_close",
        F.col("ewma").alias("window_ewma"),
    )
    return _with_running_ewma(points, alpha)


def _with_running_ewma(points: DataFrame, alpha: float) -> DataFrame:
    # The running EWMA reads its input twice, so materialize the points to avoid parsing the files again.
    return sort_by_window(series_ewma(materialize(points), WINDOWS, alpha))


def latest_suggestion(
    results: DataFrame, universe: DataFrame | None = None
) -> DataFrame:
    """Each symbol's suggestion from its newest window. Symbols of ``universe`` without one are waiting for data."""
    suggestions = with_signals(
        get_latest_rows(results, STORED_WINDOWS), tolerance=0
    ).select("symbol", "window_end", "latest_close", "ewma", "z_score", "message")
    if universe is None:
        return suggestions
    return suggestions.join(universe.select("symbol"), "symbol", "full").fillna(
        {"message": WAITING_MESSAGE}
    )


def suggestion_with_sources(results: DataFrame) -> DataFrame:
    """Return each symbol's latest suggestion with the number of source files and lines read."""
    symbol_summary = results.groupBy("symbol").agg(
        F.count_distinct("file_path").cast("int").alias("files_read"),
        F.count("*").alias("lines_read"),
        F.max_by(
            F.struct(*results.drop("symbol").columns), F.struct(*STORED_WINDOWS.order)
        ).alias("line"),
    )
    latest_records = symbol_summary.select(
        "symbol", "files_read", "lines_read", "line.*"
    )
    return with_signals(latest_records, tolerance=0).select(
        "symbol", "files_read", "lines_read", "window_end", "message"
    )


def chart_downsample(
    df: DataFrame, series: Series, bucket: str = "15 minutes"
) -> DataFrame:
    """Downsample a series to the first, last, lowest and highest point of each bucket, preserving spikes.

    Ties go to the earliest point. Duplicate rows do not affect the result, so the input need not be deduplicated.
    """
    point = F.struct(*series.order)
    value = F.col(series.value)
    point_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_low": F.min(F.struct(value, point.alias("point")))["point"],
        "is_high": F.min(F.struct(-value, point.alias("point")))["point"],
    }
    return (
        filter_valid_rows(df, series)
        .groupBy(
            *series.keys,
            floor_time(series.ts, duration_micros(bucket)).alias("bucket_start"),
        )
        .agg(*(expr.alias(name) for name, expr in point_aggs.items()))
        .withColumn("_point", F.explode(F.array_distinct(F.array(*point_aggs))))
        .withColumns({name: F.col("_point") == F.col(name) for name in point_aggs})
        .select(*series.keys, "bucket_start", "_point.*", *point_aggs)
    )
