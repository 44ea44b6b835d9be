"""Gaps-and-islands detection: maximal runs of consecutive rows that share a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import micros_between
from driftline.operators.blocks import BLOCK, partition_by_block, running_frame
from driftline.settings import Series


def label_runs(
    df: DataFrame, series: Series, label_col: str, max_gap: int | None = None
) -> DataFrame:
    """Return one row per run of consecutive rows in a series with the same ``label_col`` value.

    A gap of more than ``max_gap`` microseconds starts a new run. Timestamps must be unique within a series.
    Returns the keys, the label, ``first_ts``, ``last_ts``, ``row_count``, ``first_value``, ``last_value``,
    ``least_value`` and ``greatest_value``.

    Runs are first computed per block. Only the first and last run of a block can extend into an adjacent block, so
    only those are shuffled to a single partition per series.
    """
    block_keys = [*series.keys, BLOCK]
    block_window = Window.partitionBy(*block_keys).orderBy("first_ts")
    single_row_runs = partition_by_block(df, series).select(
        *block_keys,
        label_col,
        *(F.col(series.ts).alias(name) for name in ("first_ts", "last_ts")),
        F.lit(1).alias("row_count"),
        *(
            F.col(series.value).alias(f"{prefix}_value")
            for prefix in ("first", "last", "least", "greatest")
        ),
    )
    is_boundary = (
        F.lag("first_ts").over(block_window).isNull()
        | F.lead("first_ts").over(block_window).isNull()
    )
    marked = single_row_runs.withColumns(
        {
            "_at_edge": is_boundary,
            "_goes_on": _continues_run(block_window, label_col, max_gap),
        }
    )
    block_runs = _merge_partial_runs(marked, block_keys, label_col).withColumn(
        "_inside", F.when(~F.col("_at_edge"), F.col(BLOCK))
    )

    merge_keys = [*series.keys, "_inside"]
    merge_window = Window.partitionBy(*merge_keys).orderBy("first_ts")
    crosses_boundary = _continues_run(merge_window, label_col, max_gap) & (
        F.col(BLOCK) != F.lag(BLOCK).over(merge_window)
    )
    return _merge_partial_runs(
        block_runs.withColumn("_goes_on", crosses_boundary), merge_keys, label_col
    ).drop("_inside", "_at_edge")


def _continues_run(
    window_spec: WindowSpec, label_col: str, max_gap: int | None
) -> Column:
    same_label = F.col(label_col) == F.lag(label_col).over(window_spec)
    if max_gap is None:
        return same_label
    return same_label & (
        micros_between(F.lag("last_ts").over(window_spec), "first_ts") <= max_gap
    )


def _merge_partial_runs(
    partial_runs: DataFrame, group_keys: Sequence[str], label_col: str
) -> DataFrame:
    starts_run = ~F.col("_goes_on").eqNullSafe(True)
    run_id = F.count_if(starts_run).over(
        running_frame(Window.partitionBy(*group_keys).orderBy("first_ts"))
    )
    return (
        partial_runs.withColumn("_run", run_id)
        .groupBy(*group_keys, label_col, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("row_count"),
            F.min_by("first_value", "first_ts").alias("first_value"),
            F.max_by("last_value", "last_ts").alias("last_value"),
            F.min("least_value").alias("least_value"),
            F.max("greatest_value").alias("greatest_value"),
            F.max("_at_edge").alias("_at_edge"),
        )
        .drop("_run")
    )
