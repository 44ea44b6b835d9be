"""Aggregate expressions for a series. "First" and "latest" refer to event order, not arrival order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.settings import Series


def window_stddev(series: Series) -> Column:
    """Return the sample standard deviation (divisor n - 1), or NULL for a single value."""
    return F.stddev_samp(series.value)


def window_mean(series: Series) -> Column:
    """Return the arithmetic mean. If all values are equal, return that exact value to avoid floating-point error."""
    return F.when(window_stddev(series) == 0, F.min(series.value)).otherwise(
        F.avg(series.value)
    )


def window_first(series: Series) -> Column:
    return F.min(F.struct(*series.order))[series.value]


def window_latest(series: Series) -> Column:
    return F.max(F.struct(*series.order))[series.value]


def window_values(series: Series) -> Column:
    """Collect all values in event order. Unlike the other aggregates, its memory use grows with the group size."""
    return F.sort_array(F.collect_list(F.struct(*series.order)))[series.value]
