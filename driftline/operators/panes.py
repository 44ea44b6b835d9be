"""Partitioning and aggregation for sliding windows over batch DataFrames.

Time is divided at two levels. A *pane* is an interval with no window boundary inside it, so a dense series can be
pre-aggregated to one summary per pane. A *time bucket* is a range of consecutive windows of one series, computed by
a single task. Rows are shuffled to their buckets before being exploded into windows, so the per-window copies are
never shuffled.

All durations are in microseconds. They may be expressions over the keys, giving each series its own length and slide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from driftline.functions.aggregates import window_mean, window_stddev
from driftline.functions.clock import floor_to_multiple
from driftline.functions.numeric import Operand, as_column
from driftline.operators.blocks import unbounded_frame
from driftline.operators.cleaning import pane_start, filter_valid_rows
from driftline.operators.summaries import (
    merge_summaries,
    summarise,
    summarise_moments,
    summary_statistics,
)
from driftline.session import estimate_partition_count
from driftline.settings import Series

PANE = "_pane"
LENGTH = "_length"
SLIDE = "_slide"

# Bucket size in window lengths. Rows near a bucket boundary go to two tasks, so about one in twelve is shuffled twice.
WINDOW_LENGTHS_PER_BUCKET = 12

_ID_BITS_PER_CHUNK = 20
_LAST_CHUNK = 2**62

_MIN_PERIODS = "_fewest"
_CHUNK = "_piece"
_START = "_start"
_TIME_BUCKET = "_stretch"


def summarise_panes(
    df: DataFrame, series: Series, pane_size: int, alpha: Operand | None
) -> DataFrame:
    """Summarise each series by pane. The EWMA is omitted if ``alpha`` is None."""
    pane_rows = filter_valid_rows(df, series).withColumn(
        PANE, pane_start(df, series, pane_size)
    )
    chunked_rows = pane_rows.withColumn(_CHUNK, _pane_chunk_id(df, series))
    group_keys = [PANE, *series.keys, _CHUNK]
    return (
        summarise_moments(chunked_rows, series, group_keys)
        if alpha is None
        else summarise(chunked_rows, series, group_keys, alpha)
    )


def _pane_chunk_id(df: DataFrame, series: Series) -> Column:
    """Return an order-preserving chunk ID that splits the rows at a pane's start timestamp by ID range.

    All versions of a resent bar share that timestamp, so partitioning by time cannot separate them.
    """
    if not series.tiebreak or not isinstance(
        df.schema[series.tiebreak[0]].dataType, LongType
    ):
        return F.lit(_LAST_CHUNK)
    id_range = F.shiftright(series.tiebreak[0], _ID_BITS_PER_CHUNK)
    return F.when(F.unix_micros(series.ts) == F.col(PANE), id_range).otherwise(
        _LAST_CHUNK
    )


def stats_from_panes(
    panes: DataFrame,
    keys: Sequence[str],
    length: Operand,
    slide: Operand,
    alpha: Operand,
) -> DataFrame:
    """Compute window statistics by merging the output of :func:`summarise_panes`."""
    windowed_panes = assign_windows(panes, keys, F.col(PANE), length, slide)
    summaries = merge_summaries(
        windowed_panes, window_group_keys(keys), [PANE, _CHUNK], alpha
    )
    return summaries.select(*keys, *window_bounds(length), *summary_statistics())


def stats_from_rows(
    df: DataFrame, series: Series, length: Operand, slide: Operand, alpha: Operand
) -> DataFrame:
    """Compute window statistics for a sparse series in a single shuffle."""
    summaries = summarise(
        assign_series_windows(df, series, length, slide),
        series,
        window_group_keys(series.keys),
        alpha,
    )
    return summaries.select(*series.keys, *window_bounds(length), *summary_statistics())


def moments_from_rows(
    df: DataFrame, series: Series, length: Operand, slide: Operand, min_periods: Operand
) -> DataFrame:
    """Compute :func:`stats_from_rows` without the EWMA, for windows with at least ``min_periods`` values.

    Rows are numbered once before being exploded, so the exploded rows can be hash-aggregated without a sort.
    """
    valid_rows = filter_valid_rows(df, series).select(*series.columns)
    bucketed_rows, window_starts = _assign_time_buckets(
        valid_rows,
        series.keys,
        F.unix_micros(series.ts),
        length,
        slide,
        WINDOW_LENGTHS_PER_BUCKET,
    )
    bucket_window = Window.partitionBy(*series.keys, _TIME_BUCKET).orderBy(
        *series.order
    )
    windowed_rows = (
        bucketed_rows.withColumns(
            {
                "_place": F.row_number().over(bucket_window),
                "_rows": F.count("*").over(unbounded_frame(bucket_window)),
            }
        )
        .filter(F.col("_rows") >= as_column(min_periods))
        .withColumn(_START, F.explode(window_starts))
    )
    return _aggregate_moments(windowed_rows, series, length, min_periods)


def moments_for_window_specs(
    df: DataFrame,
    series: Series,
    window_specs: Sequence[tuple[int, int, int]],
    lengths: int = WINDOW_LENGTHS_PER_BUCKET,
) -> DataFrame:
    """Compute :func:`moments_from_rows` for each ``(length, slide, min_periods)``, keyed by ``LENGTH`` and ``SLIDE``.

    All specs share time buckets sized for the longest window, so the input is shuffled and sorted only once.
    """
    ts_micros = F.col("_at")
    bucket_start = F.col(_TIME_BUCKET)
    max_length = max((length for length, _, _ in window_specs), default=1)
    bucket_size = F.lit(max_length * lengths).cast("long")
    valid_rows = filter_valid_rows(df, series).select(
        *series.columns, F.unix_micros(series.ts).alias("_at")
    )
    bucket_starts = F.explode(
        F.sequence(
            floor_to_multiple(ts_micros - max_length + 1, bucket_size),
            floor_to_multiple(ts_micros, bucket_size),
            bucket_size,
        )
    )
    num_partitions = estimate_partition_count(df, copies=len(window_specs))
    bucketed_rows = valid_rows.withColumn(_TIME_BUCKET, bucket_starts).repartition(
        num_partitions, *series.keys, bucket_start
    )

    # A row in a window of n values has at least n // 2 neighbours on one side. Prune other rows before exploding.
    bucket_window = Window.partitionBy(*series.keys, _TIME_BUCKET).orderBy(
        *series.order
    )
    neighbour_distances = {
        f"_reach_{offset}": F.least(
            ts_micros - F.lag(ts_micros, offset).over(bucket_window),
            F.lead(ts_micros, offset).over(bucket_window) - ts_micros,
        )
        for offset in sorted({min_periods // 2 for _, _, min_periods in window_specs})
    }
    numbered_rows = bucketed_rows.withColumns(
        {"_place": F.row_number().over(bucket_window), **neighbour_distances}
    )
    spec_schema = (
        f"struct<{LENGTH} long, {SLIDE} long, {_MIN_PERIODS} long, _reach long>"
    )
    spec_array = F.array(
        *(
            F.struct(*map(F.lit, spec), f"_reach_{spec[2] // 2}").cast(spec_schema)
            for spec in window_specs
        )
    )
    rows_with_specs = numbered_rows.select(
        "*", F.inline(spec_array.cast(f"array<{spec_schema}>"))
    )

    length, slide = F.col(LENGTH), F.col(SLIDE)
    first_start = (
        floor_to_multiple(F.greatest(ts_micros - length, bucket_start - 1), slide)
        + slide
    )
    last_start = floor_to_multiple(
        F.least(ts_micros, bucket_start + bucket_size - 1), slide
    )
    candidate_rows = rows_with_specs.filter(
        (F.col("_reach") < length) & (first_start <= last_start)
    )
    windowed_rows = candidate_rows.withColumn(
        _START, F.explode(F.sequence(first_start, last_start, slide))
    )
    return _aggregate_moments(
        windowed_rows,
        replace(series, keys=(*series.keys, LENGTH, SLIDE, _MIN_PERIODS)),
        LENGTH,
        _MIN_PERIODS,
    )


def _aggregate_moments(
    windowed_rows: DataFrame, series: Series, length: Operand, min_periods: Operand
) -> DataFrame:
    return (
        windowed_rows.groupBy(*window_group_keys(series.keys))
        .agg(
            F.count("*").alias("value_count"),
            window_mean(series).alias("mean_close"),
            window_stddev(series).alias("stddev_close"),
            F.max_by(series.value, "_place").alias("latest_close"),
        )
        .filter(F.col("value_count") >= as_column(min_periods))
        .select(
            *series.keys,
            *window_bounds(length),
            "value_count",
            "mean_close",
            "stddev_close",
            "latest_close",
        )
    )


def assign_series_windows(
    df: DataFrame, series: Series, length: Operand, slide: Operand
) -> DataFrame:
    """Apply :func:`assign_windows` to the valid rows of a series, selecting only the series columns."""
    valid_rows = filter_valid_rows(df, series).select(*series.columns)
    return assign_windows(
        valid_rows, series.keys, F.unix_micros(series.ts), length, slide
    )


def assign_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts_micros: Column,
    length: Operand,
    slide: Operand,
    lengths: int = WINDOW_LENGTHS_PER_BUCKET,
) -> DataFrame:
    """Explode each row into one row per window containing ``ts_micros``.

    Grouping the result by :func:`window_group_keys` needs no further shuffle.
    """
    bucketed_rows, window_starts = _assign_time_buckets(
        df, keys, ts_micros, length, slide, lengths
    )
    return bucketed_rows.withColumn(_START, F.explode(window_starts))


def window_group_keys(keys: Sequence[str]) -> list[str]:
    """Return the columns that identify a window in the output of :func:`assign_windows`."""
    return [_START, *keys, _TIME_BUCKET]


def window_bounds(length: Operand) -> list[Column]:
    """Return ``window_start`` and ``window_end`` expressions for the output of :func:`assign_windows`."""
    return [
        F.timestamp_micros(_START).alias("window_start"),
        F.timestamp_micros(F.col(_START) + as_column(length)).alias("window_end"),
    ]


def _assign_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    ts_micros: Column,
    length: Operand,
    slide: Operand,
    lengths: int,
) -> tuple[DataFrame, Column]:
    """Shuffle rows to the buckets where their windows start. Also return each row's window starts within its bucket."""
    length = as_column(length).cast("long")
    slide = as_column(slide).cast("long")
    bucket_size = floor_to_multiple(length * lengths, slide)
    first_start = floor_to_multiple(ts_micros - length, slide) + slide
    last_start = floor_to_multiple(ts_micros, slide)
    bucket_starts = F.sequence(
        floor_to_multiple(first_start, bucket_size),
        floor_to_multiple(last_start, bucket_size),
        bucket_size,
    )
    bucket_start = F.col(_TIME_BUCKET)
    # Set the partition count explicitly, as Spark would base it on the data size before rows are exploded into windows.
    bucketed_rows = df.withColumn(_TIME_BUCKET, F.explode(bucket_starts)).repartition(
        estimate_partition_count(df), *keys, bucket_start
    )
    return bucketed_rows, F.sequence(
        F.greatest(first_start, bucket_start),
        F.least(last_start, bucket_start + bucket_size - slide),
        slide,
    )
