"""Filter out invalid rows and deduplicate replayed trades and resent bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import floor_micros
from driftline.functions.numeric import is_finite, is_positive
from driftline.session import repartition_by_keys
from driftline.settings import TICKS, Series

_BAR_KEY = ("symbol", "ts")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of ``columns`` is NULL. Unlike ``dropna``, the filter is pushed down to Parquet scans."""
    return df.filter(
        reduce(Column.__and__, (F.col(name).isNotNull() for name in columns))
    )


def filter_valid_rows(df: DataFrame, series: Series) -> DataFrame:
    """Keep rows with non-null keys, a non-null timestamp and a finite value."""
    return filter_not_null(df, *series.keys, series.ts).filter(is_finite(series.value))


def filter_priced_rows(df: DataFrame, series: Series) -> DataFrame:
    """Keep rows with non-null keys, a non-null timestamp and a finite positive value."""
    return filter_not_null(df, *series.keys, series.ts).filter(
        is_positive(series.value)
    )


def deduplicate_ticks(ticks: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct trades with valid prices, selecting the series columns and ``extra_cols``.

    Replays produce exact duplicates, so partial aggregation collapses any number of them before the shuffle.
    """
    return (
        filter_priced_rows(ticks, TICKS).select(*TICKS.columns, *extra_cols).distinct()
    )


def deduplicate_ticks_by_pane(
    ticks: DataFrame, pane_micros: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`deduplicate_ticks`, but partitioned so grouping by symbol and :func:`pane_start` needs no reshuffle."""
    start = floor_micros("ts", pane_micros).alias(_pane_column_name(pane_micros))
    trades = filter_priced_rows(ticks, TICKS).select(*TICKS.columns, *extra_cols, start)
    return repartition_by_keys(
        trades, "symbol", _pane_column_name(pane_micros)
    ).distinct()


def pane_start(df: DataFrame, series: Series, pane_micros: int) -> Column:
    """Return the start of each row's pane of ``pane_micros`` microseconds, reusing the pane column if present."""
    return (
        F.col(_pane_column_name(pane_micros))
        if _pane_column_name(pane_micros) in df.columns
        else floor_micros(series.ts, pane_micros)
    )


def _pane_column_name(pane_micros: int) -> str:
    return f"_pane_of_{pane_micros}"


def get_latest_versions(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the bar with the highest ``bar_id`` per symbol and timestamp, plus ``extra_aggs`` over all versions."""
    latest_cols = [
        F.max_by(name, "bar_id").alias(name)
        for name in bars.columns
        if name not in _BAR_KEY
    ]
    return (
        filter_not_null(bars, *_BAR_KEY)
        .groupBy(*_BAR_KEY)
        .agg(*latest_cols, *extra_aggs)
    )


def final_bars(bars: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``symbol``, ``ts``, ``close`` and ``extra_cols`` of each bar's latest version with a finite positive close."""
    return get_latest_versions(
        bars.filter(is_positive("close")).select(
            *_BAR_KEY, "bar_id", "close", *extra_cols
        )
    ).drop("bar_id")


def fill_adj_close(bars: DataFrame) -> DataFrame:
    """Fall back to ``close`` where ``adj_close`` is NULL or the column is missing."""
    existing_cols = ["adj_close"] if "adj_close" in bars.columns else []
    return bars.withColumn("adj_close", F.coalesce(*existing_cols, "close"))


def deduplicate_bar_versions(bars: DataFrame) -> DataFrame:
    """Return each bar's latest version, even if invalid, with its version count and whether its close changed."""
    version_count = F.count("*")
    is_partially_null = F.count("close").between(1, version_count - 1)
    close_changed = is_partially_null | ~F.min("close").eqNullSafe(F.max("close"))
    return fill_adj_close(
        get_latest_versions(
            bars, version_count.alias("versions"), close_changed.alias("close_changed")
        )
    )
