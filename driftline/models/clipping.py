"""Robust price baselines computed by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.numeric import TOLERANCE, exceeds
from driftline.operators.sizing import ROWS_PER_TASK, apply_by_group_size
from driftline.storage.scratch import IterationMaterializer, materialize

_GROUP_KEY = ["symbol", "trade_date"]
_RESULT_COLUMNS = [
    *_GROUP_KEY,
    "rounds",
    "kept_count",
    "removed_count",
    "mean_price",
    "stddev_price",
]


def sigma_clipped_baseline(
    ticks: DataFrame, sigmas: float = 3.0, levels_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Iteratively drop prices beyond ``sigmas`` standard deviations per symbol and UTC date, until convergence.

    Expects deduplicated trades. They are pre-aggregated by price, which leaves few rows even for the busiest symbol.
    Groups with up to ``levels_per_task`` distinct prices are clipped in a single task; larger groups use iterative
    distributed aggregation. Both paths produce the same result.
    """
    if not sigmas >= 1:
        raise ValueError(
            f"sigmas must be at least 1, or every price could be removed; got {sigmas}"
        )
    return apply_by_group_size(
        ticks.groupBy("symbol", utc_date("ts").alias("trade_date"), "price").agg(
            F.count("*").alias("weight")
        ),
        _GROUP_KEY,
        levels_per_task,
        small=lambda price_levels: _clip_in_memory(price_levels, sigmas),
        large=lambda price_levels: _clip_distributed(price_levels, sigmas),
    )


def _clip_in_memory(price_levels: DataFrame, sigmas: float) -> DataFrame:
    @F.pandas_udf(
        "rounds int, kept_count long, removed_count long, mean_price double, stddev_price double"
    )
    def clip(prices: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*group, sigmas) for group in zip(prices, weights)],
            columns=_RESULT_COLUMNS[len(_GROUP_KEY) :],
        )

    groups = price_levels.groupBy(*_GROUP_KEY).agg(
        F.sort_array(F.collect_list(F.struct("price", "weight"))).alias("levels")
    )
    return groups.select(
        *_GROUP_KEY, clip("levels.price", "levels.weight").alias("clipped")
    ).select(*_GROUP_KEY, "clipped.*")


def _sigma_clip(
    prices: np.ndarray, weights: np.ndarray, sigmas: float
) -> tuple[int, int, int, float, float | None]:
    total_count, iteration = weights.sum(), 0
    while True:
        kept_count = weights.sum()
        mean = prices[0] + (prices - prices[0]) @ weights / kept_count
        stddev = np.sqrt((prices - mean) ** 2 @ weights / max(kept_count - 1, 1))
        is_inlier = np.abs(prices - mean) - sigmas * stddev <= TOLERANCE
        if is_inlier.all():
            return (
                iteration,
                kept_count,
                total_count - kept_count,
                mean,
                stddev if kept_count > 1 else None,
            )
        prices = prices[is_inlier]
        weights = weights[is_inlier]
        iteration = iteration + 1


def _clip_distributed(price_levels: DataFrame, sigmas: float) -> DataFrame:
    price = F.col("price")
    weight = F.col("weight")
    mean = F.col("mean_price")
    is_outlier = exceeds(F.abs(price - mean), sigmas * F.col("stddev_price"))
    totals = price_levels.groupBy(*_GROUP_KEY).agg(F.sum(weight).alias("total"))
    converged = []
    materializer = IterationMaterializer(price_levels.sparkSession)
    for iteration in count():
        means = price_levels.groupBy(*_GROUP_KEY).agg(
            (F.sum(weight * price) / F.sum(weight)).alias("mean_price")
        )
        moments = materialize(
            price_levels.join(means, _GROUP_KEY)
            .groupBy(*_GROUP_KEY, mean)
            .agg(
                F.sum(weight).alias("kept_count"),
                F.sqrt(
                    F.try_divide(F.sum(weight * (price - mean) ** 2), F.sum(weight) - 1)
                ).alias("stddev_price"),
                F.max_by(price, F.abs(price - mean)).alias("price"),
            )
        )
        converged.append(
            moments.where(~is_outlier.eqNullSafe(True)).withColumn(
                "rounds", F.lit(iteration)
            )
        )
        pending = moments.where(is_outlier).drop("price")
        if pending.isEmpty():
            break
        price_levels = materializer.store(
            price_levels.join(pending, _GROUP_KEY)
            .where(~is_outlier)
            .select(*price_levels.columns)
        )
    results = reduce(DataFrame.unionByName, converged).join(totals, _GROUP_KEY)
    return results.withColumn(
        "removed_count", F.col("total") - F.col("kept_count")
    ).select(*_RESULT_COLUMNS)
