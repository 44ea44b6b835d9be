"""Unsupervised anomaly detection on price and volume paths, using principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.clock import floor_time, micros_between
from driftline.functions.numeric import TOLERANCE, is_non_negative, log_ratio
from driftline.operators.ordering import top_n_per_group
from driftline.settings import duration_micros

_PATH_COLUMNS = ("price_path", "volume_path")

# A symbol's return scale is at least one basis point, so that it stays usable when prices are constant.
_MIN_RETURN_SCALE = 0.0001


@dataclass(frozen=True)
class ShapeModel:
    """The mean path and the whitened principal components, each divided by the standard deviation along it."""

    mean: list[float]
    axes: list[list[float]]


def period_paths(
    bars: DataFrame, period: str = "30 minutes", steps: int = 6
) -> DataFrame:
    """Build two paths of ``steps`` points per symbol and period, normalised to be comparable across symbols.

    Expects final bars with volume. ``price_path`` is the return since the period's first close, divided by the
    symbol's return scale and asinh-transformed so that a bad print cannot dominate. ``volume_path`` is the square
    root of each step's share of the per-bar volume. Missing bars are a feed problem rather than a market anomaly,
    so an empty step forward-fills the close and uses the period's mean volume. Every period gets a row.
    """
    period_micros = duration_micros(period)
    period_window = Window.partitionBy("symbol", "period_start").orderBy("ts")
    returns = bars.withColumn(
        "period_start", floor_time("ts", period_micros)
    ).withColumns(
        {
            "step": F.floor(
                micros_between("period_start", "ts") * steps / period_micros
            ),
            "move": log_ratio("close", F.lag("close").over(period_window)),
            "volume": F.when(is_non_negative("volume"), F.col("volume")),
        }
    )

    def aggregate_by_step(
        column: str, aggregate: Callable[[Column], Column], default: Column
    ) -> Column:
        step_values = (
            aggregate(F.when(F.col("step") == step, F.col(column)))
            for step in range(steps)
        )
        return F.array(*(F.coalesce(value, default) for value in step_values)).alias(
            f"{column}s"
        )

    periods = returns.groupBy("symbol", "period_start").agg(
        F.count("*").alias("bar_count"),
        aggregate_by_step("move", F.sum, F.lit(0.0)),
        aggregate_by_step("volume", F.avg, F.avg("volume")),
        F.avg(F.ln(F.abs("move") + _MIN_RETURN_SCALE)).alias("log_move"),
    )
    scales = periods.groupBy("symbol").agg(
        F.exp(F.avg("log_move")).alias("typical_move")
    )
    scale = F.coalesce("typical_move", F.lit(_MIN_RETURN_SCALE)) * F.sqrt("bar_count")
    cum_returns = accumulate(F.col("moves")[step] for step in range(steps))
    total_volume = sum(F.col("volumes")[step] for step in range(steps))
    proportions = F.transform(
        "volumes",
        lambda volume: F.coalesce(F.try_divide(volume, total_volume), F.lit(1 / steps)),
    )
    return periods.join(scales, "symbol").select(
        "symbol",
        "period_start",
        "bar_count",
        F.array(*(F.asinh(cum_return / scale) for cum_return in cum_returns)).alias(
            "price_path"
        ),
        F.transform(proportions, lambda proportion: F.sqrt(proportion)).alias(
            "volume_path"
        ),
    )


def fit_shapes(paths: DataFrame, ridge: float = 0.001) -> ShapeModel:
    """Fit weighted PCA on all paths, computing their moments in a single aggregation.

    Each path is weighted by its number of returns, so the many sparse periods do not bias the model towards flat
    paths. ``ridge`` is added to every variance so that low-variance directions cannot dominate the score.
    """
    paths = paths.filter(F.col("bar_count") > 1)
    sample = paths.select(F.size(F.concat(*_PATH_COLUMNS))).first()
    if sample is None:
        return ShapeModel([], [])
    n_features, vector = sample[0], F.col("point")
    upper_indices = list(combinations_with_replacement(range(n_features), 2))

    def weighted_mean(term: Column) -> Column:
        return F.sum(term * F.col("weight")) / F.sum("weight")

    mean, products = (
        paths.select(
            F.concat(*_PATH_COLUMNS).alias("point"),
            (F.col("bar_count") - 1).alias("weight"),
        )
        .agg(
            F.array(*(weighted_mean(vector[index]) for index in range(n_features))),
            F.array(
                *(
                    weighted_mean(vector[row] * vector[column])
                    for row, column in upper_indices
                )
            ),
        )
        .first()
    )
    moments = np.zeros((n_features, n_features))
    moments[tuple(zip(*upper_indices))] = products
    variances, components = np.linalg.eigh(moments - np.outer(mean, mean), UPLO="U")
    return ShapeModel(
        mean,
        (components / np.sqrt(np.maximum(variances, TOLERANCE) + ridge)).T.tolist(),
    )


def score_shapes(paths: DataFrame, model: ShapeModel) -> DataFrame:
    """Add ``shape_score``, the regularised Mahalanobis distance from the mean path.

    A single-bar period cannot be scored. Its score is NULL, and ``status`` records the reason.
    """
    axes = F.lit(model.axes).cast("array<array<double>>")

    def array_sum(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def squared_projection(axis: Column) -> Column:
        return (
            array_sum(
                F.zip_with("_offset", axis, lambda offset, weight: offset * weight)
            )
            ** 2
        )

    offset = F.zip_with(
        F.concat(*_PATH_COLUMNS),
        F.lit(model.mean).cast("array<double>"),
        lambda value, mean: value - mean,
    )
    score = F.sqrt(array_sum(F.transform(axes, squared_projection)))
    is_scorable = F.col("bar_count") > 1
    score_columns = {
        "status": F.when(is_scorable, "scored").otherwise("single bar"),
        "shape_score": F.when(is_scorable, score),
    }
    return (
        paths.withColumn("_offset", offset).withColumns(score_columns).drop("_offset")
    )


def with_top_ranks(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Return all periods, with a rank in ``place`` for the ``top_n`` highest scores and NULL for the rest."""
    period_key = ["symbol", "period_start"]
    top_periods = top_n_per_group(
        scored.filter(F.col("shape_score").isNotNull()),
        [],
        [F.desc("shape_score"), *period_key],
        top_n,
    )
    ranked = scored.join(top_periods.select(*period_key, "place"), period_key, "left")
    return ranked.select(
        "place", *period_key, "bar_count", "status", "shape_score", *_PATH_COLUMNS
    )
