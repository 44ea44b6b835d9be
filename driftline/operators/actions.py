"""Adjust bars for splits and dividends.

Adjustment factors are computed on a timeline with one row per symbol and date, then joined to the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.numeric import is_finite, is_non_negative, is_positive
from driftline.operators.blocks import preceding_frame, running_frame
from driftline.operators.cleaning import filter_not_null
from driftline.operators.ordering import dedupe_keep_last


def action_timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Combine each symbol's final-bar dates and effective corporate actions, adding ``ratio`` and price ``discount``.

    The latest action per symbol and ex-date is used, unless it is dated after the latest bar. Dividends are measured
    relative to ``price``: the previous close, adjusted for any splits since.
    """
    daily_closes = bars.groupBy("symbol", utc_date("ts").alias("date")).agg(
        F.max_by("close", "ts").alias("close")
    )
    latest_actions = dedupe_keep_last(
        filter_not_null(actions, "symbol", "ex_date"),
        ["symbol", "ex_date"],
        ["action_id"],
    )
    effective_actions = latest_actions.filter(
        F.col("ex_date") <= daily_closes.agg(F.max("date")).scalar()
    ).withColumn("date", F.col("ex_date"))

    # Sort each action before the bars on its ex-date, since their prices already reflect it.
    order_cols = ["date", F.col("ex_date").isNull()]
    timeline = daily_closes.unionByName(
        effective_actions, allowMissingColumns=True
    ).withColumns(
        {
            "ratio": F.when(is_positive("split_ratio"), F.col("split_ratio")).otherwise(
                1.0
            ),
            "closes_seen": F.count("close").over(
                running_frame(Window.partitionBy("symbol").orderBy(*order_cols))
            ),
        }
    )
    since_close_window = preceding_frame(
        Window.partitionBy("symbol", "closes_seen").orderBy(*order_cols)
    )
    price = F.try_divide(
        F.max("close").over(since_close_window),
        F.product("ratio").over(since_close_window),
    )
    is_valid_dividend = is_positive("dividend") & (F.col("dividend") < F.col("price"))
    discount = F.when(
        is_valid_dividend, 1 - F.col("dividend") / F.col("price")
    ).otherwise(1.0)
    return (
        timeline.withColumn("price", price)
        .withColumn("discount", discount)
        .drop("close", "closes_seen")
    )


def find_invalid_actions(timeline: DataFrame) -> DataFrame:
    """Return the effective actions whose split ratio or dividend was ignored as invalid."""
    is_dividend_too_large = (F.col("dividend") >= F.col("price")).eqNullSafe(True)
    error_flags = {
        "bad_ratio": F.col("split_ratio").isNotNull() & ~is_positive("split_ratio"),
        "bad_dividend": F.col("dividend").isNotNull()
        & (~is_non_negative("dividend") | is_dividend_too_large),
    }
    invalid_actions = timeline.withColumns(error_flags).filter(
        "bad_ratio OR bad_dividend"
    )
    return invalid_actions.select(
        "action_id", "symbol", "ex_date", "split_ratio", "dividend", *error_flags
    )


def adjust_bars(bars: DataFrame, timeline: DataFrame) -> DataFrame:
    """Back-adjust prices by ``price_factor`` and volume by ``split_factor``. Non-finite values become NULL."""
    later_actions_window = running_frame(
        Window.partitionBy("symbol").orderBy(
            F.desc("date"), F.col("ex_date").isNotNull()
        )
    )
    split_factor = F.product("ratio").over(later_actions_window)
    factors = timeline.withColumns(
        {
            "split_factor": split_factor,
            "price_factor": F.try_divide(
                F.product("discount").over(later_actions_window), split_factor
            ),
        }
    )
    daily_factors = factors.filter(F.col("ex_date").isNull()).select(
        "symbol", "date", "split_factor", "price_factor"
    )

    def apply_factor(name: str, factor: str) -> Column:
        value = F.col(name) * F.col(factor)
        return F.when(is_finite(value), value)

    prices = {
        name: apply_factor(name, "price_factor")
        for name in ("open", "high", "low", "close")
    }
    adjusted_cols = prices | {
        "adj_close": prices["close"],
        "volume": apply_factor("volume", "split_factor"),
    }
    bars_with_factors = bars.withColumn("date", utc_date("ts")).join(
        daily_factors, ["symbol", "date"]
    )
    return bars_with_factors.withColumns(adjusted_cols).drop("date")
