"""Apply window functions to a series without processing the whole series in one task.

A series is partitioned into blocks. Rows near the end of a block are replicated to the next block, where they are
used only as lookback history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import floor_micros, floor_to_multiple
from driftline.operators.cleaning import filter_not_null
from driftline.session import repartition_by_keys
from driftline.settings import Series

BLOCK = "_block"

_ROWS_PER_BLOCK = 4096
_MIN_LOOKBACKS_PER_BLOCK = 4

ColumnBuilder = Callable[[WindowSpec], dict[str, Column]]


def partition_by_block(df: DataFrame, series: Series) -> DataFrame:
    """Drop rows with a NULL key or timestamp, add the ``BLOCK`` column, and repartition by series keys and block.

    Callers aggregate the blocks and join the results back. Spark reuses this shuffle for both only if the join
    adds no NULL check to one side, which is why the column is made non-nullable.
    """
    block = F.coalesce(floor_micros(series.ts, series.block_micros), F.lit(0))
    return repartition_by_keys(
        filter_not_null(df, *series.keys, series.ts).withColumn(BLOCK, block),
        *series.keys,
        BLOCK,
    )


def block_window(series: Series) -> WindowSpec:
    """Return a window partitioned by series keys and block, in event order."""
    return Window.partitionBy(*series.keys, BLOCK).orderBy(*series.order)


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows. Keeping the ordering lets Spark compute it in the same pass as other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_sums(
    df: DataFrame, series: Series, exprs: dict[str, Column]
) -> DataFrame:
    """Add a running sum over the series for each named expression. Only block totals are combined in a single task."""
    block_keys = [*series.keys, BLOCK]
    partitioned = partition_by_block(df, series)
    block_totals = partitioned.groupBy(*block_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    prior_blocks_window = preceding_frame(
        Window.partitionBy(*series.keys).orderBy(BLOCK)
    )
    block_offsets = block_totals.select(
        *block_keys,
        *(F.sum(name).over(prior_blocks_window).alias(name) for name in exprs),
    )
    running_window = running_frame(block_window(series))
    sums = (
        (F.coalesce(name, F.lit(0)) + F.sum(expr).over(running_window)).alias(name)
        for name, expr in exprs.items()
    )
    return partitioned.join(block_offsets, block_keys).select(*df.columns, *sums)


def with_time_lookback(
    df: DataFrame, series: Series, lookback_micros: int, build_columns: ColumnBuilder
) -> DataFrame:
    """Add window columns that look back at most ``lookback_micros`` microseconds.

    ``build_columns`` receives a window ordered by time in microseconds and should bound it with ``rangeBetween``.
    """
    indexed = df.withColumn("_at", F.unix_micros(series.ts))
    return _apply_block_lookback(
        indexed, series.keys, series.block_micros, lookback_micros, build_columns
    )


def with_row_lookback(
    df: DataFrame, series: Series, lookback_rows: int, build_columns: ColumnBuilder
) -> DataFrame:
    """Add window columns that look back at most ``lookback_rows`` rows, regardless of elapsed time.

    ``build_columns`` receives a window in event order and should bound it with ``rowsBetween``.
    """
    indexed = with_running_sums(df, series, {"_at": F.lit(1)})
    return _apply_block_lookback(
        indexed, series.keys, _ROWS_PER_BLOCK, lookback_rows, build_columns
    )


def _apply_block_lookback(
    df: DataFrame,
    keys: Sequence[str],
    block_size: int,
    lookback: int,
    build_columns: ColumnBuilder,
) -> DataFrame:
    position = F.col("_at")
    block_size = max(block_size, _MIN_LOOKBACKS_PER_BLOCK * lookback)
    blocks = F.sequence(
        floor_to_multiple(position, block_size),
        floor_to_multiple(position + lookback, block_size),
        F.lit(block_size),
    )
    partitioned = repartition_by_keys(
        df.withColumn(BLOCK, F.explode(blocks)), *keys, BLOCK
    )
    windowed = partitioned.withColumns(
        build_columns(Window.partitionBy(*keys, BLOCK).orderBy(position))
    )
    return windowed.filter(position >= F.col(BLOCK)).drop("_at", BLOCK)
