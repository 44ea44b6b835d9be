"""Minimum covariance determinant (MCD) estimation for any number of groups, each fitted on all of its rows.

Implements the concentration algorithm of Rousseeuw and Van Driessen (1999). Each covariance is regularized by adding
the identity, as in Boudt et al. (2020), so it stays invertible when a feature is constant in most rows. Each
concentration step (C-step) is one pass over the rows: moments are aggregated by group and by shell (a narrow distance
bin) before the shuffle, and the innermost shells give the next estimate. A group's rows are never sorted or collected.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.salting import (
    join_broadcast_or_salted,
    salt_column,
    collect_salts,
)
from driftline.storage.scratch import IterationMaterializer

_SHELLS_PER_LOG_UNIT = 64
_MODEL_SCHEMA = "model long, used long, start int, center array<double>, whitener array<double>, log_det double, gain double"


def fit_mcd(
    vectors: DataFrame,
    dimensions: int,
    support: float = 0.6,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit the vectors ``x`` of each ``model``; return the ``center`` and ``whitener`` for :func:`squared_distance`.

    The estimate uses the ``support`` fraction of a model's vectors whose covariance has the smallest determinant. The
    search runs from two initializations, the median and the sample mean and covariance, and keeps the better result. It
    stops once no log-determinant decreases by more than ``tolerance``. Scale the vectors so that a difference of one
    is negligible.
    """
    if not 0.5 <= support < 1 or max_steps < 1:
        raise ValueError(
            "support must be at least 0.5 and below 1, and max_steps positive"
        )
    salt = salt_column("x")
    materializer = IterationMaterializer(vectors.sparkSession)
    # Rounding limits the number of distinct values the exact median must hold in memory.
    medians = F.array(
        *(F.median(F.round(F.col("x")[axis], 1)) for axis in range(dimensions))
    )
    models = vectors.groupBy("model").agg(
        collect_salts(salt).alias("used"), medians.alias("center")
    )
    # A zero whitening matrix makes all distances equal, so the first step yields the sample mean and covariance.
    whiteners = [
        F.lit((scale * np.eye(dimensions)).ravel().tolist()) for scale in (1, 0)
    ]
    initializations = F.posexplode(F.array(*whiteners)).alias("start", "whitener")
    models = materializer.store(
        models.select("*", initializations, F.lit(math.inf).alias("log_det"))
    )
    n_models = models.count()

    def run_c_step(shells: pa.Table) -> pa.Table:
        return _estimate_from_shells(shells, dimensions, support)

    terms = ["1D", *(f"x[{axis}]" for axis in range(dimensions))]
    moments = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    shell = F.floor(F.log1p(squared_distance(dimensions)) * _SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    for _ in range(max_steps):
        joined = join_broadcast_or_salted(
            vectors, models.withColumn("salts", F.col("used")), n_models, "model", salt
        )
        shells = joined.groupBy("model", "used", "start", "log_det", shell).agg(
            F.expr(f"array({moments}) AS moments")
        )
        models = materializer.store(
            shells.groupBy("model", "start").applyInArrow(run_c_step, _MODEL_SCHEMA)
        )
        if models.filter(F.col("gain") > tolerance).isEmpty():
            break
    best = F.min(F.struct("log_det", "start", "center", "whitener")).alias("best")
    return (
        models.groupBy("model")
        .agg(best)
        .select("model", "best.center", "best.whitener")
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center``, given a lower triangular ``whitener``."""
    rows = (
        " + ".join(
            f"whitener[{row * dimensions + axis}] * (x[{axis}] - center[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({row}, 2)" for row in rows))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty method, which treats the cube root as normal."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _estimate_from_shells(
    shells: pa.Table, dimensions: int, support: float
) -> pa.Table:
    """Estimate one model from its innermost shells. The shell at the support cutoff is weighted proportionally."""
    shells = shells.sort_by("shell")
    moments = (
        shells["moments"].combine_chunks().flatten().to_numpy().reshape(len(shells), -1)
    )
    counts = moments[:, 0]
    weights = np.clip((support * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)
    moment_matrix = np.zeros((dimensions + 1, dimensions + 1))
    moment_matrix[np.triu_indices_from(moment_matrix)] = (
        weights @ moments / (weights @ counts)
    )
    moment_matrix += np.triu(moment_matrix, 1).T
    center = moment_matrix[0, 1:]

    # Consistency correction: a truncated normal sample underestimates the covariance by a known factor.
    squared_radius = chi_square_quantile(support, dimensions)
    correction = support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (squared_radius / (dimensions + 2)) ** (1 / 3)
    )
    cholesky_factor = np.linalg.cholesky(
        correction * (moment_matrix[1:, 1:] - np.outer(center, center))
        + np.eye(dimensions)
    )
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
    fitted = {
        "center": [center],
        "whitener": [np.linalg.inv(cholesky_factor).ravel()],
        "log_det": [log_det],
    }
    keys = {name: shells[name][:1] for name in ("model", "used", "start")}
    return pa.table(keys | fitted | {"gain": [shells["log_det"][0].as_py() - log_det]})
