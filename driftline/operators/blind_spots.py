"""Detect cases that the windowed detectors miss or misclassify: stale prices, overnight gaps and bad prints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.numeric import exceeds, log_ratio
from driftline.operators.blocks import with_row_lookback
from driftline.operators.runs import label_runs
from driftline.settings import FINAL_BARS, TICKS, check_positive


def stuck_prices(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive final bars with the same close.

    A constant-price window has no z-score and no band to breach, so the detectors cannot distinguish a stale feed
    from a quiet market.
    """
    runs = label_runs(bars, FINAL_BARS, "close").filter(F.col("row_count") >= min_bars)
    return runs.select(
        "symbol", "first_ts", "last_ts", "close", F.col("row_count").alias("bar_count")
    )


def overnight_gaps(bars: DataFrame) -> DataFrame:
    """Compute the log return from each symbol's last final bar of a UTC date to the first of its next trading date.

    No detector window covers the overnight gap. ``leaves_range`` is true if the first close is outside the previous
    trading date's range of closes.
    """
    daily_stats = bars.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.min_by("close", "ts").alias("first_close"),
        F.max_by("close", "ts").alias("close"),
        F.min("close").alias("low"),
        F.max("close").alias("high"),
    )
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        daily_stats.withColumns(
            {
                f"previous_{name}": F.lag(name).over(date_window)
                for name in ("close", "low", "high")
            }
        )
        .filter(F.col("previous_close").isNotNull())
        .select(
            "symbol",
            "trade_date",
            "previous_close",
            "first_close",
            log_ratio("first_close", "previous_close").alias("gap"),
            (
                ~F.col("first_close").between(
                    F.col("previous_low"), F.col("previous_high")
                )
            ).alias("leaves_range"),
        )
    )


def bad_prints(trades: DataFrame, jump: float = 0.01) -> DataFrame:
    """Find trades whose log price differs from both neighbours by over ``jump``, while those agree within ``jump / 2``.

    Expects deduplicated trades. These spikes are reporting errors, but they trigger an anomaly flag and then widen
    the bands.
    """
    check_positive(jump=jump)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "suspect": F.lag(F.struct(*TICKS.order)).over(window),
            "previous_price": F.lag("price", 2).over(window),
        }

    def prices_differ(left_col: str, right_col: str, threshold: float) -> Column:
        return exceeds(F.abs(log_ratio(left_col, right_col)), threshold)

    return (
        with_row_lookback(trades, TICKS, 2, build_lag_columns)
        .selectExpr(
            "suspect.tick_id",
            "symbol",
            "suspect.ts",
            "suspect.price",
            "previous_price",
            "price AS next_price",
        )
        .filter(
            prices_differ("price", "previous_price", jump)
            & prices_differ("price", "next_price", jump)
        )
        .filter(~prices_differ("previous_price", "next_price", jump / 2))
    )
