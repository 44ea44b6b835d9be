"""Low, normal and high volatility regimes, fitted across all symbols by k-means on log volatility."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import floor_time
from driftline.functions.numeric import TOLERANCE, exceeds
from driftline.operators.returns import compute_minute_returns
from driftline.settings import check_positive, duration_micros

_NUM_BINS = 1024
_CONVERGENCE_TOLERANCE = 0.001


def period_volatility(
    bars: DataFrame, period: str = "15 minutes", min_returns: int = 5
) -> DataFrame:
    """Compute the RMS one-minute return of final bars per period, skipping periods with too few or all-zero returns."""
    log_return = F.col("log_return")
    return (
        compute_minute_returns(bars)
        .groupBy(
            "symbol", floor_time("ts", duration_micros(period)).alias("period_start")
        )
        .agg(
            F.sqrt(F.avg(log_return * log_return)).alias("volatility"),
            (
                (F.count("*") >= min_returns) & exceeds(F.max(F.abs(log_return)), 0.0)
            ).alias("measurable"),
        )
        .filter("measurable")
        .drop("measurable")
    )


def fit_regimes(periods: DataFrame, regimes: int = 3) -> list[float]:
    """Return ascending ``ln(volatility)`` centroids; fewer than ``regimes`` if there are too few distinct values.

    In one dimension, optimal clusters are intervals. They are solved exactly on a fixed-size histogram, which avoids
    random initialisation and poor local optima. Lloyd's algorithm then refines the centroids on the full data.
    """
    check_positive(regimes=regimes)
    log_vol = F.ln("volatility")
    global_min, global_max = periods.agg(F.min(log_vol), F.max(log_vol)).first()
    if global_min == global_max:
        return [] if global_min is None else [global_min]
    bins = periods.groupBy(
        F.floor((log_vol - global_min) / (global_max - global_min) * _NUM_BINS)
    ).agg(F.avg(log_vol), F.count("*"))
    _, means, weights = np.array(sorted(bins.collect())).T
    centroids = _compute_optimal_centroids(means, weights, min(regimes, len(means)))
    while True:
        clusters = (
            periods.groupBy(_nearest_regime(centroids))
            .agg(F.avg(log_vol), F.min(log_vol), F.max(log_vol))
            .collect()
        )
        new_centroids = sorted(mean for _, mean, _, _ in clusters)
        _, mean, cluster_min, cluster_max = max(
            clusters, key=lambda cluster: cluster[3] - cluster[2]
        )
        if len(new_centroids) < regimes and cluster_max - cluster_min > TOLERANCE:
            # Split the widest cluster: distinct values that shared a bin can still form a missing regime.
            new_centroids = sorted({*new_centroids, cluster_min, cluster_max} - {mean})
        elif len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids


def label_regimes(periods: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Add each period's nearest centroid (``centre``) and its ``regime`` index, where 0 is the lowest volatility."""
    labelled = periods.withColumn("regime", _nearest_regime(centroids))
    return labelled.withColumn(
        "centre", F.get(F.lit(list(centroids)).cast("array<double>"), "regime")
    )


def _nearest_regime(centroids: Sequence[float]) -> Column:
    boundaries = F.lit(
        [(lower + upper) / 2 for lower, upper in pairwise(centroids)]
    ).cast("array<double>")
    return F.size(
        F.filter(boundaries, lambda boundary: boundary < F.ln("volatility"))
    ).alias("regime")


def _compute_optimal_centroids(
    values: np.ndarray, weights: np.ndarray, n_clusters: int
) -> list[float]:
    """Solve weighted 1-D k-means on sorted values by dynamic programming and return the ``n_clusters`` centroids."""
    cum_weight, cum_sum = (
        np.concatenate([[0.0], np.cumsum(terms)])
        for terms in (weights, weights * values)
    )
    sizes = cum_weight[None, :] - cum_weight[:, None]
    # Minimising the within-cluster sum of squares is equivalent to maximising the total of sum ** 2 / size.
    scores = np.where(
        sizes > 0,
        (cum_sum[None, :] - cum_sum[:, None]) ** 2 / np.maximum(sizes, 1),
        -np.inf,
    )
    best_scores, backpointers = scores[0], []
    for _ in range(n_clusters - 1):
        candidates = best_scores[:, None] + scores
        best_scores = candidates.max(axis=0)
        backpointers.append(candidates.argmax(axis=0))
    splits = [len(values)]
    for start in reversed(backpointers):
        splits.insert(0, start[splits[0]])
    return [
        float((cum_sum[stop] - cum_sum[start]) / sizes[start, stop])
        for start, stop in pairwise([0, *splits])
    ]
