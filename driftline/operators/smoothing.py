"""Running EWMA over an entire series, computed in parallel.

The recurrence is linear, so it is solved in three steps: summarise each block, propagate the EWMA across the
summaries, and resume each block from its opening EWMA. Rows are shuffled once, by series and block; only the
summaries of a series are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.clock import floor_to_multiple
from driftline.functions.numeric import Operand, as_column
from driftline.operators.blocks import (
    BLOCK,
    block_window,
    preceding_frame,
    partition_by_block,
    running_frame,
    unbounded_frame,
)
from driftline.operators.summaries import summarise
from driftline.settings import DEFAULTS, Series, check_alpha

# Orders of magnitude that the weights of a running sum may span before the sum is rescaled.
_SCALE_DIGITS = 100


def series_ewma(
    df: DataFrame, series: Series, alpha: float = DEFAULTS.alpha
) -> DataFrame:
    """Add ``series_ewma``, the EWMA of each series up to and including the current row.

    The EWMA is seeded with the first value, updates once per value regardless of elapsed time, and never resets.
    Rows with a NULL value carry the previous EWMA forward. Rows with a NULL key or timestamp are dropped.
    """
    return resume_ewma(df, series, alpha).drop("values_seen")


def resume_ewma(
    df: DataFrame, series: Series, alpha: float, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add :func:`series_ewma` and ``values_seen``, the number of values included in the EWMA.

    ``initial_state`` optionally provides both columns for each series as of just before its first row in ``df``.
    """
    check_alpha(alpha)
    block_keys = [*series.keys, BLOCK]
    partitioned = partition_by_block(df, series)
    summaries = summarise(partitioned, series, block_keys, alpha)
    if initial_state is not None:
        # For later blocks, the initial state is equivalent to a segment whose values all equal its EWMA.
        state_exprs = [
            "values_seen AS _size",
            "series_ewma AS _first",
            "series_ewma AS _last",
            "0D AS _trail",
        ]
        summaries = summaries.unionByName(
            initial_state.select(*series.keys, *map(F.expr, state_exprs)),
            allowMissingColumns=True,
        )
    opening_state = propagate_ewma(summaries, series.keys, [BLOCK], alpha).select(
        *block_keys, "opening_ewma", "values_before", F.col("_size").alias("_steps")
    )

    value = F.col(series.value)
    window_spec = block_window(series)
    previous = F.coalesce(
        F.last(value, ignorenulls=True).over(preceding_frame(window_spec)),
        F.col("opening_ewma"),
    )
    with_steps = partitioned.join(opening_state, block_keys).withColumns(
        {
            "_step": F.count(value).over(running_frame(window_spec)),
            "_previous": previous,
        }
    )
    with_sum = _with_decayed_sum(
        with_steps,
        block_keys,
        (1 - alpha) * (value - F.col("_previous")),
        F.lit(1.0 - alpha),
    )
    return with_sum.select(
        *df.columns,
        (F.coalesce(value, F.col("_previous")) - F.col("_sum")).alias("series_ewma"),
        (F.col("values_before") + F.col("_step")).alias("values_seen"),
    )


def propagate_ewma(
    summaries: DataFrame, keys: Sequence[str], order_by: Sequence[str], alpha: Operand
) -> DataFrame:
    """Add the running EWMA before and after each of a series' consecutive summaries.

    ``opening_ewma`` covers the ``values_before`` values that precede the summary, and is NULL if there are none.
    ``closing_ewma`` also includes the summary's own values.
    """
    decay = 1.0 - as_column(alpha)
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    with_steps = summaries.withColumns(
        {
            "_step": F.sum("_size").over(running_frame(window_spec)),
            "_steps": F.sum("_size").over(unbounded_frame(window_spec)),
            "_previous": F.last("_last", ignorenulls=True).over(
                preceding_frame(window_spec)
            ),
        }
    )
    boundary_delta = F.coalesce(F.col("_first") - F.col("_previous"), F.lit(0.0))
    with_sum = _with_decayed_sum(
        with_steps,
        keys,
        F.col("_trail") + boundary_delta * F.pow(decay, "_size"),
        decay,
    )
    closing_ewma = F.coalesce("_last", "_previous") - F.col("_sum")
    values_before = F.col("_step") - F.col("_size")
    with_closing = with_sum.select(
        *summaries.columns,
        closing_ewma.alias("closing_ewma"),
        values_before.alias("values_before"),
    )
    return with_closing.withColumn(
        "opening_ewma", F.lag("closing_ewma").over(window_spec)
    )


def _with_decayed_sum(
    df: DataFrame, group_keys: Sequence[str], term: Column, decay: Column
) -> DataFrame:
    """Add ``_sum``, the running sum of ``term`` per group, with each term multiplied by ``decay`` per elapsed step.

    ``_step`` is the row's step and ``_steps`` is the group's last step. A plain running sum gives the result if terms
    are scaled up by ``decay ** -step`` and the total is scaled back down. To avoid overflow, the scale resets at evenly
    spaced anchors, each of which also includes the terms since the previous anchor. Older terms have weights below
    1e-100, which the sequential recurrence would also lose in double precision.
    """
    step = F.col("_step")
    digits_per_step = F.greatest(
        F.coalesce(-F.log10(decay), F.lit(_SCALE_DIGITS)), F.lit(1e-15)
    )
    anchor_interval = F.floor(_SCALE_DIGITS / digits_per_step)
    current_anchor = floor_to_multiple(step, anchor_interval)
    anchors = F.sequence(
        current_anchor,
        F.least(current_anchor + anchor_interval, F.col("_steps")),
        anchor_interval,
    )

    steps_since_anchor = step - F.col("_anchor")
    scaled = F.coalesce(term, F.lit(0.0)) * F.pow(decay, -steps_since_anchor)
    total = F.sum(scaled).over(Window.partitionBy(*group_keys, "_anchor").orderBy(step))
    with_anchors = df.withColumn("_anchor", F.explode(anchors))
    return with_anchors.withColumn(
        "_sum", total * F.pow(decay, steps_since_anchor)
    ).filter(steps_since_anchor >= 0)
