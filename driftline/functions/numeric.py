"""Predicates and helpers for floating-point columns that may contain NULL, NaN, infinities and rounding error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values within this absolute tolerance are treated as equal, so flags don't depend on Spark's summation order.
TOLERANCE = 1e-9

Operand = Column | str | float


def as_column(operand: Operand) -> Column:
    """Convert a Column, column name or literal to a Column."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def is_finite(value: Operand) -> Column:
    """Return true for a finite number and false otherwise, never NULL. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(as_column(value)) < math.inf, F.lit(False))


def is_positive(value: Operand) -> Column:
    """Return true for a finite, positive number and false otherwise."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def is_non_negative(value: Operand) -> Column:
    """Return true for a finite, non-negative number and false otherwise."""
    value = as_column(value)
    return value.isNotNull() & (value >= 0) & (value < math.inf)


def exceeds(value: Operand, limit: Operand, tolerance: float = TOLERANCE) -> Column:
    """Check whether ``value`` exceeds ``limit`` by more than ``tolerance``. Returns NULL if either operand is NULL."""
    return as_column(value) - as_column(limit) > tolerance


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient, or NULL if the denominator is within ``TOLERANCE`` of zero."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(F.abs(denominator) > TOLERANCE, denominator)


def log_ratio(numerator: Operand, denominator: Operand) -> Column:
    """Compute ``ln(numerator / denominator)``, the log return between two prices. Returns NULL where undefined."""
    return F.ln(F.try_divide(as_column(numerator), as_column(denominator)))


def varies(value: Operand) -> Column:
    """Aggregate function: check whether the group's values differ by more than ``TOLERANCE``."""
    return exceeds(F.max(value), F.min(value))


def correlation(x: Operand, y: Operand) -> Column:
    """Aggregate function: Pearson correlation, clamped to [-1, 1]. NULL for a constant input, where ``corr`` would fail."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
