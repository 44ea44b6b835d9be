"""EWMA, z-score and Bollinger Band indicators and their anomaly flags. NULL means undefined for the window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numeric import TOLERANCE, Operand, as_column, exceeds, ratio
from driftline.settings import DEFAULTS


def window_ewma(values: Operand, alpha: Operand = DEFAULTS.alpha) -> Column:
    """Return the EWMA of an ordered array, seeded with its first value, or NULL for an empty array.

    Each step adds a fraction of the difference, so a constant price accumulates no floating-point error.
    """
    values, alpha = as_column(values), as_column(alpha)
    return F.aggregate(values, F.get(values, 0), lambda acc, x: acc + alpha * (x - acc))


def z_score(value: Operand, mean: Operand, stddev: Operand) -> Column:
    """Return the signed distance from the mean in standard deviations, or NULL with fewer than two distinct values."""
    return ratio(as_column(value) - as_column(mean), stddev)


def z_anomaly(
    z: Operand, threshold: Operand = DEFAULTS.threshold, tolerance: float = TOLERANCE
) -> Column:
    """Check whether the absolute z-score strictly exceeds the threshold."""
    return exceeds(F.abs(as_column(z)), threshold, tolerance)


def bollinger_bands(
    mean: Operand, stddev: Operand, k: Operand = DEFAULTS.k
) -> tuple[Column, Column]:
    """Return the upper and lower bands, ``k`` standard deviations from the mean."""
    half_width = as_column(k) * as_column(stddev)
    return as_column(mean) + half_width, as_column(mean) - half_width


def band_anomaly(value: Operand, upper: Operand, lower: Operand) -> Column:
    """Check whether a value is strictly outside its bands. Zero-width bands never flag an anomaly."""
    return exceeds(upper, lower) & (exceeds(value, upper) | exceeds(lower, value))
