"""Fixed-size summaries of a stretch of a series that merge into the summary of a longer stretch.

Because summaries merge, a window or a whole history is built from pieces that different tasks made, and no list
of values is ever held. A summary is six columns:

============  ===============================================================
``_size``     how many values the stretch has
``_first``    its first value
``_last``     its last value
``_offsets``  the sum of ``value - _last``
``_squares``  the sum of ``(value - _last) ** 2``
``_trail``    ``_last`` minus the EWMA that starts at the stretch's first value
============  ===============================================================

Taken relative to the last value, the sums stay small next to the price level and are exactly zero for a flat price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_latest, window_mean
from driftline.functions.numeric import Operand, as_column
from driftline.settings import Series

# An EWMA trails the price by the sum of all price changes, each decayed once for every value from there on.
# ``_depth`` counts those values, and ``_shift`` is a piece's last value relative to that of the whole stretch.
_VALUE_AGG_EXPRS = {
    "_size": "count(_last)",
    "_first": "max(CASE WHEN _before IS NULL THEN _last END)",
    "_last": "max(_newest)",
    "_offsets": "sum(_shift)",
    "_squares": "sum(_shift * _shift)",
    "_trail": "coalesce(sum((_last - _before) * pow(_decay, _depth)), 0)",
}
_SUMMARY_MERGE_EXPRS = {
    "_size": "sum(_size)",
    "_first": "max(CASE WHEN _before IS NULL THEN _first END)",
    "_last": "max(_newest)",
    "_offsets": "sum(_offsets + _size * _shift)",
    "_squares": "sum(_squares + _shift * (2 * _offsets + _size * _shift))",
    "_trail": "sum(_trail * pow(_decay, _depth - _size) + coalesce(_first - _before, 0) * pow(_decay, _depth))",
}
_MOMENT_EXPRS = {
    "_size": "_size",
    "_first": "double(NULL)",
    "_last": "_last",
    "_offsets": "_size * _shift",
    "_squares": "_size * (_variance + _shift * _shift)",
    "_trail": "double(NULL)",
}
_STATISTIC_EXPRS = {
    "value_count": "_size",
    "mean_close": "_last + try_divide(_offsets, _size)",
    "stddev_close": "sqrt(try_divide(greatest(_squares - try_divide(_offsets * _offsets, _size), 0), _size - 1))",
    "latest_close": "_last",
    "ewma": "_last - _trail",
}


def summarise(
    rows: DataFrame, series: Series, group: Sequence[str], alpha: Operand
) -> DataFrame:
    """One summary for each ``group`` of a series' rows. Rows without a value add nothing."""
    value = F.col(series.value)
    order = [F.when(value.isNotNull(), F.col(series.ts)), *series.tiebreak, "_last"]
    return _merge(
        rows.withColumn("_last", value), F.lit(1), group, order, alpha, _VALUE_AGG_EXPRS
    )


def summarise_moments(
    rows: DataFrame, series: Series, group: Sequence[str]
) -> DataFrame:
    """:func:`summarise` with NULL for the two columns that only the EWMA needs.

    The others do not depend on order, so every task combines its own rows before the shuffle however large a group is.
    """
    moments = rows.groupBy(*group).agg(
        F.count(series.value).alias("_size"),
        window_latest(series).alias("_last"),
        (window_mean(series) - window_latest(series)).alias("_shift"),
        F.var_pop(series.value).alias("_variance"),
    )
    return moments.select(*group, *_aliased_exprs(_MOMENT_EXPRS))


def merge_summaries(
    summaries: DataFrame, group: Sequence[str], order: Sequence[str], alpha: Operand
) -> DataFrame:
    """One summary for each ``group`` of summaries whose stretches follow each other in ``order``."""
    return _merge(summaries, F.col("_size"), group, order, alpha, _SUMMARY_MERGE_EXPRS)


def summary_statistics() -> list[Column]:
    """``value_count``, ``mean_close``, ``stddev_close``, ``latest_close`` and ``ewma`` of a summary."""
    return _aliased_exprs(_STATISTIC_EXPRS)


def _merge(
    pieces: DataFrame,
    size: Column,
    group: Sequence[str],
    order: Sequence[Column | str],
    alpha: Operand,
    formulas: dict[str, str],
) -> DataFrame:
    keys = {f"_order_{index}": as_column(key) for index, key in enumerate(order)}
    newest_first = Window.partitionBy(*group).orderBy(*map(F.desc, keys))
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumns(keys).withColumns(
        {
            "_newest": F.first("_last").over(so_far),
            "_depth": F.sum(size).over(so_far),
            "_before": F.lead("_last").over(newest_first),
        }
    )
    weighed = placed.withColumns(
        {"_shift": F.expr("_last - _newest"), "_decay": 1.0 - as_column(alpha)}
    )
    return weighed.groupBy(*group).agg(*_aliased_exprs(formulas))


def _aliased_exprs(formulas: dict[str, str]) -> list[Column]:
    return [F.expr(f"{formula} AS {name}") for name, formula in formulas.items()]
