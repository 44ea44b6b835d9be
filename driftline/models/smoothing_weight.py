"""Tune each symbol's EWMA smoothing factor by one-step-ahead prediction error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.clock import floor_to_multiple
from driftline.functions.numeric import exceeds
from driftline.operators.blocks import BLOCK, block_window, partition_by_block
from driftline.operators.smoothing import propagate_ewma
from driftline.settings import DEFAULTS, FINAL_BARS, check_alpha

ALPHA_GRID = tuple(step / 20 for step in range(1, 21))

_DAILY_BLOCK_SERIES = replace(FINAL_BARS, block="1 day")
_ROWS_PER_CHUNK = 1024


def fit_ewma_alpha(
    bars: DataFrame, alphas: Sequence[float] = ALPHA_GRID, min_bars: int = 30
) -> DataFrame:
    """Return the alpha with the lowest one-step-ahead RMSE per symbol, along with the RMSE of the default alpha.

    Expects final bars. Each chunk of a series is evaluated independently for every alpha, as if the EWMA started at
    that chunk. The errors are linear in the EWMA carried over from the previous chunk, so three sums are enough to
    correct them afterwards and the bars are read only once.
    """
    candidates = sorted({float(alpha) for alpha in (*alphas, DEFAULTS.alpha)})
    for alpha in candidates:
        check_alpha(alpha)
    chunks = (
        partition_by_block(bars, _DAILY_BLOCK_SERIES)
        .withColumn(
            "piece",
            floor_to_multiple(
                F.row_number().over(block_window(_DAILY_BLOCK_SERIES)), _ROWS_PER_CHUNK
            ),
        )
        .groupBy("symbol", BLOCK, "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "close")))["close"].alias(
                "closes"
            )
        )
        .withColumns(
            {
                "_size": F.size("closes"),
                "_first": F.get("closes", 0),
                "_last": F.element_at("closes", -1),
            }
        )
        .withColumn("alpha", F.explode(F.lit(candidates)))
        .withColumn("trial", _evaluate_alpha(F.col("closes"), F.col("alpha")))
        .select(
            "symbol", "alpha", BLOCK, "piece", "_size", "_first", "_last", "trial.*"
        )
        .withColumn("_trail", F.col("_last") - F.col("level"))
    )
    initial_error = F.coalesce(F.col("_first") - F.col("opening_ewma"), F.lit(0.0))
    squared_error = F.col("squares") + initial_error * (
        2 * F.col("cross") + initial_error * F.col("weights")
    )
    rmse, alpha = F.col("rmse"), F.col("alpha")
    best_alpha = F.when(~exceeds(rmse, "least_rmse"), alpha)
    return (
        propagate_ewma(chunks, ["symbol", "alpha"], [BLOCK, "piece"], alpha)
        .groupBy("symbol", "alpha")
        .agg(
            F.sum("_size").alias("bar_count"),
            F.greatest(F.sum(squared_error), F.lit(0.0)).alias("error"),
        )
        .filter(F.col("bar_count") >= min_bars)
        .withColumn(
            "rmse", F.sqrt(F.try_divide(F.col("error"), F.col("bar_count") - 1))
        )
        .withColumn("least_rmse", F.min(rmse).over(Window.partitionBy("symbol")))
        .groupBy("symbol", "bar_count")
        .agg(
            F.min(best_alpha).alias("best_alpha"),
            F.min_by(rmse, best_alpha).alias("best_rmse"),
            F.max(F.when(alpha == DEFAULTS.alpha, rmse)).alias("default_rmse"),
        )
    )


def _evaluate_alpha(closes: Column, alpha: Column) -> Column:
    """Compute the EWMA and its error sums over one chunk, initialised with the chunk's first close.

    ``weight`` is the fraction of the initial error that remains at each step. The sums are of the squared errors,
    of each error times that weight, and of the squared weights.
    """

    def update_state(acc: Column, close: Column) -> Column:
        error = close - acc.level
        return F.struct(
            (acc.level + alpha * error).alias("level"),
            (acc.weight * (1 - alpha)).alias("weight"),
            (acc.squares + error * error).alias("squares"),
            (acc.cross + error * acc.weight).alias("cross"),
            (acc.weights + acc.weight * acc.weight).alias("weights"),
        )

    sums = (F.lit(0.0).alias(name) for name in ("squares", "cross", "weights"))
    return F.aggregate(
        closes,
        F.struct(F.get(closes, 0).alias("level"), F.lit(1.0).alias("weight"), *sums),
        update_state,
    )
