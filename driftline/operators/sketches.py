"""Approximate aggregations. Sketches are built per partition, and only the sketches are shuffled and merged."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_latest
from driftline.functions.clock import floor_time, micros_between, utc_date
from driftline.operators.blocks import running_frame
from driftline.operators.cleaning import filter_not_null
from driftline.operators.reports import with_trade_date
from driftline.operators.windows import flatten_window, group_by_sliding_window
from driftline.settings import (
    DEFAULTS,
    HOUR,
    SECOND,
    DetectorSettings,
    Series,
    duration_micros,
)

# 2 ** 14 registers keep the standard error of distinct counts under 1%.
_HLL_PRECISION = 14


def estimate_zscore_quantiles(windows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily z-score quantiles across all symbols. The relative rank error is at most ``1 / accuracy``."""
    quantiles = {
        "z_p01": 0.01,
        "z_p05": 0.05,
        "z_p50": 0.5,
        "z_p95": 0.95,
        "z_p99": 0.99,
    }
    by_date = with_trade_date(filter_not_null(windows, "z_score")).groupBy("trade_date")
    return _aggregate_quantiles(
        by_date, "z_score", quantiles, accuracy, F.count("*").alias("scored_windows")
    )


def estimate_quantile_bands(
    df: DataFrame,
    series: Series,
    length: str = "1 hour",
    slide: str = "15 minutes",
    tail_fraction: float = 0.025,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate distribution-free bands that exclude ``tail_fraction`` of a window's values on each side."""
    quantiles = {
        "lower_band": tail_fraction,
        "middle_band": 0.5,
        "upper_band": 1 - tail_fraction,
    }
    exact_aggs = [
        F.count("*").alias("value_count"),
        window_latest(series).alias("latest_close"),
    ]
    windows = group_by_sliding_window(
        df, series, DetectorSettings(length=length, slide=slide)
    )
    lower = F.col("lower_band")
    upper = F.col("upper_band")
    return flatten_window(
        _aggregate_quantiles(windows, series.value, quantiles, accuracy, *exact_aggs)
    ).withColumn(
        "is_band_anomaly",
        (lower < upper) & ~F.col("latest_close").between(lower, upper),
    )


def estimate_feed_delay(
    ticks: DataFrame, allowed_lateness: str = DEFAULTS.delay, accuracy: int = 10_000
) -> DataFrame:
    """Estimate arrival delay quantiles in seconds per venue and hour, and count trades exceeding ``allowed_lateness``."""
    delay = micros_between("ts", "received_at")
    by_venue_hour = (
        filter_not_null(ticks, "ts")
        .select("tick_id", "venue", "ts", "received_at")
        .distinct()
        .groupBy(
            F.coalesce("venue", F.lit("unknown")).alias("venue"),
            floor_time("ts", HOUR).alias("hour_start"),
        )
    )
    is_late = delay > duration_micros(allowed_lateness, allow_zero=True)
    exact_aggs = [
        F.count("*").alias("tick_count"),
        F.count_if(is_late).alias("late_count"),
    ]
    quantiles = {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}
    return _aggregate_quantiles(
        by_venue_hour, delay / SECOND, quantiles, accuracy, *exact_aggs
    )


def count_anomalous_symbols(windows: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of symbols with a z-score anomaly, using hourly HLL sketches."""
    sketch = F.hll_sketch_agg(
        F.xxhash64("symbol"), _HLL_PRECISION
    )  # Hash first: the sketch ignores empty strings.
    hourly_sketches = (
        windows.filter("is_z_anomaly")
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("flagged_windows"), sketch.alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        running_frame(Window.orderBy("hour_start"))
    )
    return hourly_sketches.select(
        "hour_start",
        "flagged_windows",
        F.hll_sketch_estimate("sketch").alias("symbols_in_hour"),
        F.hll_sketch_estimate(cumulative_sketch).alias("symbols_so_far"),
    )


def find_frequent_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Find symbols with more than ``share`` of a date's trades in a single pass, counting replayed duplicates.

    The frequent-items sketch has an error below ``share / 4``, so the result includes every symbol above ``share``
    and none below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, got {share}")
    cutoff = 0.75 * share
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(40 / share)
    return (
        filter_not_null(ticks, "symbol", "ts")
        .groupBy(utc_date("ts").alias("trade_date"))
        .agg(
            F.count("*").alias("day_ticks"),
            F.expr(f"approx_top_k(symbol, {top_k}, {max_tracked})").alias("busiest"),
        )
        .select("trade_date", "day_ticks", F.inline("busiest"))
        .filter(F.col("count") > cutoff * F.col("day_ticks"))
        .select(
            "trade_date",
            F.col("item").alias("symbol"),
            "day_ticks",
            F.col("count").alias("estimated_ticks"),
        )
    )


def _aggregate_quantiles(
    grouped: GroupedData,
    value_col: Column | str,
    quantiles: Mapping[str, float],
    accuracy: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute one named column per quantile from a single sketch, along with ``extra_aggs``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), accuracy
    ).alias("_estimates")
    quantile_cols = {
        name: F.col("_estimates")[index] for index, name in enumerate(quantiles)
    }
    return (
        grouped.agg(*extra_aggs, estimates)
        .withColumns(quantile_cols)
        .drop("_estimates")
    )
