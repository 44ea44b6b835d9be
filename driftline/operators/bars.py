"""Build bars from trades, resample them, and detect and fill gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_first, window_latest
from driftline.functions.clock import (
    floor_micros,
    floor_time,
    floor_to_multiple,
    micros_between,
    shift_time,
    utc_date,
)
from driftline.functions.numeric import is_finite, is_non_negative
from driftline.operators.cleaning import (
    deduplicate_ticks_by_pane,
    final_bars,
    pane_start,
    filter_priced_rows,
    filter_valid_rows,
)
from driftline.session import repartition_by_keys
from driftline.settings import BARS, DAY, MINUTE, TICKS, check_positive, duration_micros


def ohlcv_bars(
    ticks: DataFrame,
    interval: str = "1 minute",
    period: str | None = "5 days",
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Compute open, high, low, close, volume and trade count for every interval in which a symbol traded.

    Args:
        period: Number of most recent UTC dates with trades to include, or None for all.
        symbols: A table whose ``symbol`` column lists the symbols to keep, or None for all.
    """
    trades = filter_priced_rows(ticks, TICKS)
    if symbols is not None:
        trades = trades.join(symbols.select("symbol"), "symbol", "left_semi")
    if period is not None:
        days, remainder = divmod(duration_micros(period), DAY)
        if remainder:
            raise ValueError(f"period must be a whole number of days, got {period!r}")
        latest_days = (
            trades.select(floor_micros("ts", DAY).alias("day"))
            .distinct()
            .orderBy(F.desc("day"))
            .limit(days)
        )
        # Use a literal cutoff so the filter is pushed down and the scan can skip older files.
        trades = trades.filter(
            F.col("ts")
            >= F.timestamp_micros(F.lit(latest_days.agg(F.min("day")).first()[0] or 0))
        )
    return (
        _group_by_interval(trades, duration_micros(interval))
        .agg(
            window_first(TICKS).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            window_latest(TICKS).alias("close"),
            F.coalesce(F.sum(F.col("shares").cast("double")), F.lit(0.0)).alias(
                "volume"
            ),
            F.count("*").alias("tick_count"),
        )
        .withColumn("_start", F.timestamp_micros("_start"))
        .withColumnRenamed("_start", "ts")
    )


def session_vwap(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's running VWAP within the UTC date, and the close-to-VWAP ratio, for every traded minute.

    Trades are pre-aggregated by minute, so the running sums cover at most 1,440 rows regardless of trade count.
    """
    shares = F.col("shares").cast("double")
    minute_bars = _group_by_interval(ticks.filter(F.col("shares") > 0), MINUTE).agg(
        window_latest(TICKS).alias("latest_close"),
        F.count("*").alias("ticks"),
        F.sum(F.col("price") * shares).alias("turnover"),
        F.sum(shares).alias("volume"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    partitioned = repartition_by_keys(
        minute_bars.withColumn("_day", floor_to_multiple("_start", DAY)),
        "symbol",
        "_day",
    )
    day_window = Window.partitionBy("symbol", "_day").orderBy("_start")
    raw_vwap = F.sum("turnover").over(day_window) / F.sum("volume").over(day_window)
    # Clamp to the running low and high so rounding error cannot shift the VWAP when all prices are equal.
    vwap = F.least(
        F.greatest(raw_vwap, F.min("low").over(day_window)),
        F.max("high").over(day_window),
    )
    running_cols = F.sum("ticks").over(day_window).alias("tick_count"), vwap.alias(
        "vwap"
    )
    vwap_by_minute = partitioned.select(
        "symbol",
        F.timestamp_micros("_start").alias("ts"),
        "latest_close",
        *running_cols,
    )
    return vwap_by_minute.withColumn(
        "drift_ratio", F.col("latest_close") / F.col("vwap")
    )


def _group_by_interval(ticks: DataFrame, interval_micros: int) -> GroupedData:
    """Deduplicate trades with valid prices and group them by symbol and interval ``_start`` in a single shuffle."""
    trades = deduplicate_ticks_by_pane(ticks, interval_micros, ["shares"])
    return trades.groupBy(
        "symbol", pane_start(trades, TICKS, interval_micros).alias("_start")
    )


def resample_bars(
    bars: DataFrame, interval_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample the final bars to each of the given intervals, aligned to UTC midnight. Invalid values are skipped."""
    check_positive(interval_minutes=min(interval_minutes))
    start = floor_time("ts", F.col("interval_minutes").cast("long") * MINUTE)
    return (
        final_bars(bars, ["open", "high", "low", "volume"])
        .withColumn("interval_minutes", F.explode(F.lit(sorted(set(interval_minutes)))))
        .groupBy("symbol", "interval_minutes", start.alias("_start"))
        .agg(
            F.min_by("open", F.when(is_finite("open"), F.col("ts"))).alias("open"),
            F.max(F.when(is_finite("high"), F.col("high"))).alias("high"),
            F.min(F.when(is_finite("low"), F.col("low"))).alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum(
                F.when(is_non_negative("volume"), F.col("volume")).otherwise(0.0)
            ).alias("volume"),
            F.count("*").alias("bar_count"),
        )
        .withColumnRenamed("_start", "ts")
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing minutes between consecutive valid bars of the same symbol and UTC date."""
    observed_minutes = (
        filter_valid_rows(bars, BARS)
        .select("symbol", floor_time("ts", MINUTE).alias("minute"))
        .distinct()
    )
    return (
        observed_minutes.withColumn("step", _minutes_to_next_bar())
        .filter(F.col("step") > 1)
        .select(
            "symbol",
            shift_time("minute", MINUTE).alias("gap_start"),
            shift_time("minute", F.col("step") * MINUTE).alias("gap_end"),
            (F.col("step") - 1).cast("int").alias("missing_minutes"),
        )
    )


def fill_bar_gaps(bars: DataFrame, stale_minutes: int = 5) -> DataFrame:
    """Forward-fill closes on a one-minute grid until they are ``stale_minutes`` old.

    Nothing is filled after a symbol's last bar of the UTC date.
    """
    check_positive(stale_minutes=stale_minutes)
    closes = (
        filter_valid_rows(bars, BARS)
        .groupBy("symbol", floor_time("ts", MINUTE).alias("minute"))
        .agg(window_latest(BARS).alias("close"))
        .withColumn(
            "reach",
            F.least(F.coalesce(_minutes_to_next_bar(), F.lit(1)), F.lit(stale_minutes)),
        )
    )
    return closes.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    ).select(
        "symbol",
        shift_time("minute", F.col("age") * MINUTE).alias("ts"),
        "close",
        F.col("age").cast("int").alias("age_minutes"),
    )


def _minutes_to_next_bar() -> Column:
    """Return the minutes to the symbol's next ``minute`` on the same date. Partitions hold at most 1,440 rows."""
    next_minute = F.lead("minute").over(
        Window.partitionBy("symbol", utc_date("minute")).orderBy("minute")
    )
    return (micros_between("minute", next_minute) / MINUTE).cast("long")
