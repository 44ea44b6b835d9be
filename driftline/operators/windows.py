"""Sliding event-time windows over batch and streaming DataFrames.

Windows are half-open and start at multiples of the slide since the Unix epoch. Partial windows are emitted and empty
ones are not. Rows without a key, a timestamp or a finite value are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from driftline.functions.aggregates import (
    window_latest,
    window_mean,
    window_stddev,
    window_values,
)
from driftline.functions.clock import floor_micros
from driftline.functions.indicators import window_ewma
from driftline.operators import panes
from driftline.operators.cleaning import filter_valid_rows
from driftline.settings import DEFAULTS, DetectorSettings, Series


def ensure_watermark(
    df: DataFrame, series: Series, delay: str = DEFAULTS.delay
) -> DataFrame:
    """Add a watermark of ``delay`` to a stream. Batch DataFrames and watermarked streams are returned unchanged."""
    if not df.isStreaming or "spark.watermarkDelayMs" in df.schema[series.ts].metadata:
        return df
    return df.withWatermark(series.ts, delay)


def group_by_sliding_window(
    df: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> GroupedData:
    """Group valid rows by series keys and sliding window."""
    watermarked = ensure_watermark(
        filter_valid_rows(df, series), series, settings.delay
    )
    if (
        df.isStreaming
        and series.block_micros
        >= panes.WINDOW_LENGTHS_PER_BUCKET * settings.length_micros
    ):
        # Co-locate adjacent rows of a sparse series so each window is pre-aggregated before it reaches the state store.
        watermarked = watermarked.repartition(
            *series.keys, floor_micros(series.ts, series.block_micros)
        )
    return watermarked.groupBy(
        *series.keys, F.window(series.ts, settings.length, settings.slide)
    )


def flatten_window(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    index = windows.columns.index("window")
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return windows.select(
        *windows.columns[:index], *bounds, *windows.columns[index + 1 :]
    )


def stat_aggregates(series: Series, alpha: float) -> list[Column]:
    """Return the aggregate expressions for :func:`window_stats`. Spark keeps no state for unused aggregates."""
    return [
        F.count("*").alias("value_count"),
        window_mean(series).alias("mean_close"),
        window_stddev(series).alias("stddev_close"),
        window_latest(series).alias("latest_close"),
        window_ewma(window_values(series), alpha).alias("ewma"),
    ]


def window_stats(
    df: DataFrame,
    series: Series,
    settings: DetectorSettings = DEFAULTS,
    with_ewma: bool = True,
) -> DataFrame:
    """Compute the statistics used by all detectors, one row per series and window.

    Returns the keys, ``window_start``, ``window_end``, ``value_count``, ``mean_close``, ``stddev_close``,
    ``latest_close`` and, if ``with_ewma`` is true, ``ewma``, the only statistic that requires sorted values.

    In batch mode, memory use is independent of the number of values per window. Sparse series such as bars need one
    shuffle. Series whose blocks are too short for that, such as trades, are first pre-aggregated into pane summaries.
    """
    length = settings.length_micros
    slide = settings.slide_micros
    alpha = settings.alpha
    block_micros = series.block_micros
    if df.isStreaming:
        stats = flatten_window(
            group_by_sliding_window(df, series, settings).agg(
                *stat_aggregates(series, alpha)
            )
        )
    elif block_micros < panes.WINDOW_LENGTHS_PER_BUCKET * length:
        summaries = panes.summarise_panes(
            df,
            series,
            math.gcd(length, slide, block_micros),
            alpha if with_ewma else None,
        )
        stats = panes.stats_from_panes(summaries, series.keys, length, slide, alpha)
    elif with_ewma:
        stats = panes.stats_from_rows(df, series, length, slide, alpha)
    else:
        stats = panes.moments_from_rows(df, series, length, slide, settings.min_periods)
    return _filter_min_periods(stats if with_ewma else stats.drop("ewma"), settings)


def window_contents(
    df: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the :func:`window_stats` columns plus ``closes``, the window's values in event order.

    Each output row holds all the values of its window, so aggregate trades into bars first.
    """
    aggregates = [
        *stat_aggregates(series, settings.alpha),
        window_values(series).alias("closes"),
    ]
    if df.isStreaming:
        return _filter_min_periods(
            flatten_window(
                group_by_sliding_window(df, series, settings).agg(*aggregates)
            ),
            settings,
        )
    length = settings.length_micros
    group_keys = panes.window_group_keys(series.keys)
    windows = (
        panes.assign_series_windows(df, series, length, settings.slide_micros)
        .groupBy(*group_keys)
        .agg(*aggregates)
    )
    return _filter_min_periods(
        windows.select(
            *series.keys,
            *panes.window_bounds(length),
            *windows.drop(*group_keys).columns,
        ),
        settings,
    )


def window_apply(
    df: DataFrame,
    series: Series,
    func: Callable[[np.ndarray], Any],
    output: str,
    return_type: DataType | str = "double",
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Compute a custom indicator by calling ``func`` on a NumPy array of each window's values in event order.

    The result is stored in the ``output`` column as ``return_type``. Windows are sent to Python in Arrow batches.
    """

    @F.pandas_udf(return_type)
    def indicator_udf(windows: pd.Series) -> pd.Series:
        return windows.map(func)

    return window_contents(df, series, settings).select(
        *series.keys,
        "window_start",
        "window_end",
        "value_count",
        indicator_udf("closes").alias(output),
    )


def _filter_min_periods(stats: DataFrame, settings: DetectorSettings) -> DataFrame:
    return (
        stats.where(F.col("value_count") >= settings.min_periods)
        if settings.min_periods > 1
        else stats
    )
