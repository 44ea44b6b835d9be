"""Streaming operators for trades, with state bounded by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_latest
from driftline.functions.clock import floor_micros, shift_time
from driftline.functions.numeric import is_finite
from driftline.operators.cleaning import filter_not_null, filter_priced_rows
from driftline.operators.detectors import with_indicators
from driftline.operators.windows import (
    flatten_window,
    stat_aggregates,
    ensure_watermark,
)
from driftline.settings import (
    DEFAULTS,
    FINAL_BARS,
    MINUTE,
    TICKS,
    DetectorSettings,
    check_positive,
)


def drop_duplicate_ticks(ticks: DataFrame, delay: str = DEFAULTS.delay) -> DataFrame:
    """Deduplicate trades. The key includes the timestamp so Spark can evict state once the watermark passes."""
    return ensure_watermark(ticks, TICKS, delay).dropDuplicates(["tick_id", "ts"])


def clean_trade_stream(ticks: DataFrame, delay: str = DEFAULTS.delay) -> DataFrame:
    """Return deduplicated priced trades, filtering first so that invalid rows cannot advance the watermark."""
    return drop_duplicate_ticks(
        filter_priced_rows(ticks, TICKS).select(*TICKS.columns), delay
    )


def compute_bar_indicators(
    ticks: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Aggregate trades into one-minute closes and run the detectors on them, using two chained aggregations.

    Each window holds one value per minute regardless of trade volume. Duplicate trades cannot change a close, so
    no deduplication state is needed.
    """
    if settings.length_micros % MINUTE or settings.slide_micros % MINUTE:
        raise ValueError(
            "windows over one-minute bars must last and slide by whole minutes"
        )
    bars = (
        ensure_watermark(filter_priced_rows(ticks, TICKS), TICKS, settings.delay)
        .groupBy("symbol", F.window("ts", "1 minute"))
        .agg(window_latest(TICKS).alias("close"))
        .withColumn("ts", F.col("window.start"))
    )
    stats = bars.groupBy(
        "symbol", F.window("window", settings.length, settings.slide)
    ).agg(*stat_aggregates(FINAL_BARS, settings.alpha))
    return with_indicators(flatten_window(stats), settings).filter(
        F.col("value_count") >= settings.min_periods
    )


def extract_heartbeats(ticks: DataFrame, delay: str = DEFAULTS.delay) -> DataFrame:
    """Return the symbol and timestamp of each deduplicated trade where both are non-null, regardless of price."""
    return drop_duplicate_ticks(
        filter_not_null(ticks, "symbol", "ts").select("symbol", "ts", "tick_id"), delay
    ).drop("tick_id")


def union_ticks_and_ranges(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Union priced trades with bars that have a valid range. ``price`` is null for the bars."""
    return (
        filter_priced_rows(ticks, TICKS)
        .select(*TICKS.columns)
        .unionByName(_select_bar_ranges(bars), allowMissingColumns=True)
    )


def _select_bar_ranges(bars: DataFrame) -> DataFrame:
    has_range = is_finite("low") & is_finite("high") & (F.col("low") <= F.col("high"))
    return (
        filter_not_null(bars, "symbol", "ts")
        .filter(has_range)
        .select("bar_id", "symbol", "ts", "low", "high")
    )


def find_ticks_outside_bar(
    ticks: DataFrame, bars: DataFrame, delay: str = DEFAULTS.delay, salts: int = 4
) -> DataFrame:
    """Join each trade to every version of the bar that covers it, keeping those priced outside the bar's range.

    The join key includes the minute, which distributes a skewed symbol across the cluster and avoids comparing each
    trade with all of its symbol's buffered bars. A bar that is not minute-aligned is exploded into both minutes.
    Each minute's trades are also salted into ``salts`` buckets, with its bars replicated to every bucket.
    """
    check_positive(salts=salts)
    bar_minutes = F.array(
        floor_micros("ts", MINUTE), floor_micros(shift_time("ts", MINUTE - 1), MINUTE)
    )
    ranges = (
        _select_bar_ranges(bars)
        .select(
            "bar_id",
            F.col("symbol").alias("bar_symbol"),
            F.col("ts").alias("bar_ts"),
            F.explode(F.array_distinct(bar_minutes)).alias("bar_minute"),
            "low",
            "high",
        )
        .withColumn("bar_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .withWatermark("bar_ts", delay)
    )
    join_condition = F.expr(
        "symbol = bar_symbol AND minute = bar_minute AND ts >= bar_ts AND ts < bar_ts + INTERVAL 1 MINUTE"
    )
    is_above = F.col("price") > F.col("high")
    is_below = F.col("price") < F.col("low")
    side = F.when(is_above, "above").otherwise("below").alias("side")
    return (
        clean_trade_stream(ticks, delay)
        .withColumns(
            {
                "minute": floor_micros("ts", MINUTE),
                "salt": F.pmod(F.hash("tick_id"), F.lit(salts)),
            }
        )
        .join(
            ranges,
            join_condition
            & (F.col("salt") == F.col("bar_salt"))
            & (is_above | is_below),
        )
        .select("tick_id", "bar_id", "symbol", "ts", "price", "low", "high", side)
    )
