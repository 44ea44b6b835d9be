"""Data quality checks for the feeds: row validation, reconciliation, staleness and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_latest
from driftline.functions.clock import (
    floor_micros,
    floor_time,
    floor_to_multiple,
    micros_between,
    utc_date,
)
from driftline.functions.numeric import is_finite, is_non_negative, is_positive
from driftline.functions.signals import WAITING_MESSAGE
from driftline.operators.cleaning import (
    deduplicate_ticks,
    get_latest_versions,
    filter_valid_rows,
)
from driftline.settings import (
    BARS,
    DAY,
    DEFAULTS,
    MINUTE,
    SECOND,
    TICKS,
    Series,
    duration_micros,
)
from driftline.storage.scratch import materialize


def with_bar_verdict(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each bar fails, or ``ok``."""
    low, high = F.col("low"), F.col("high")
    in_range = (
        is_finite(low)
        & is_finite(high)
        & F.col("open").between(low, high)
        & F.col("close").between(low, high)
    )
    verdict = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("_followed").isNull(), "unknown_symbol")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("ts") != floor_time("ts", MINUTE), "off_minute")
        .when(~is_positive("close"), "bad_close")
        .when(~in_range.eqNullSafe(True), "bad_range")
        .when(~is_non_negative("volume"), "bad_volume")
        .otherwise("ok")
    )
    watchlist_symbols = watchlist.select("symbol", F.lit(True).alias("_followed"))
    return bars.join(watchlist_symbols, "symbol", "left").select(
        *bars.columns, verdict.alias("verdict")
    )


def tick_validation_error() -> Column:
    """Return a tick's first validation error, or NULL if it is valid."""
    return (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("ts").isNull(), "no_time")
        .when(~is_positive("price"), "bad_price")
    )


def reconcile_ticks_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile each minute's ticks with the vendor bar to distinguish feed errors from market moves."""
    minute = floor_time("ts", MINUTE)
    tick_stats = (
        deduplicate_ticks(ticks)
        .groupBy("symbol", minute.alias("minute"))
        .agg(
            F.count("*").alias("tick_count"),
            window_latest(TICKS).alias("tick_close"),
            F.min("price").alias("tick_low"),
            F.max("price").alias("tick_high"),
        )
        .withColumnRenamed("minute", "ts")
    )
    vendor_bars = get_latest_versions(
        filter_valid_rows(bars, BARS).withColumn("ts", minute)
    )
    status = (
        F.when(F.col("close").isNull(), "no_bar")
        .when(F.col("tick_count").isNull(), "no_ticks")
        .when(~(is_finite("low") & is_finite("high")), "no_range")
        .when(
            (F.col("tick_low") < F.col("low")) | (F.col("tick_high") > F.col("high")),
            "outside_range",
        )
        .otherwise("agrees")
    )
    return tick_stats.join(vendor_bars, ["symbol", "ts"], "full").select(
        "symbol",
        "ts",
        F.coalesce("tick_count", F.lit(0)).alias("tick_count"),
        "tick_close",
        F.col("close").alias("bar_close"),
        status.alias("status"),
    )


def signal_status(
    df: DataFrame,
    universe: DataFrame,
    series: Series = BARS,
    stale_after: str = DEFAULTS.length,
) -> DataFrame:
    """Whether the signals of each series in ``universe`` are current, stale or still waiting for data.

    Age is measured from the newest row of any series, so the answer is the same on a live feed and on its archive.
    """
    valid_rows = filter_valid_rows(df, series)
    latest_values = valid_rows.groupBy(*series.keys).agg(
        F.max(series.ts).alias("last_ts"), window_latest(series).alias("last_close")
    )
    max_event_time = valid_rows.agg(F.max(series.ts)).scalar()
    latest_with_age = latest_values.withColumn(
        "age", micros_between("last_ts", max_event_time)
    )
    status = (
        F.when(F.col("age").isNull(), WAITING_MESSAGE)
        .when(F.col("age") < duration_micros(stale_after), "current")
        .otherwise("stale")
    )
    age_seconds = F.floor(F.col("age") / SECOND).alias("age_seconds")
    universe_with_age = universe.select(*series.keys).join(
        latest_with_age, list(series.keys), "left"
    )
    return universe_with_age.select(
        *series.keys, status.alias("status"), "last_ts", "last_close", age_seconds
    )


def late_allowance_sweep(
    bars: DataFrame,
    allowance_minutes: Sequence[int] = (0, 1, 2, 5, 10, 30),
    window_minutes: int = 5,
) -> DataFrame:
    """Count the bars per date that a streaming query would drop for each allowed lateness.

    A bar's watermark is the maximum event time received before it (``front``) minus the allowed lateness. The bar
    is dropped from any window that ends at or before the watermark. Windows slide by one minute.
    """
    arrivals = materialize(
        filter_valid_rows(bars, BARS)
        .groupBy(
            F.unix_micros("received_at").alias("at"),
            floor_micros("ts", MINUTE).alias("minute"),
        )
        .count()
    )
    minutes_late = F.coalesce(
        (F.col("front") - F.col("minute")) / MINUTE, F.lit(0)
    ).cast("long")
    lateness_counts = (
        _with_max_event_time(arrivals, (SECOND, DAY))
        .groupBy(
            utc_date(F.timestamp_micros("minute")).alias("trade_date"),
            minutes_late.alias("behind"),
        )
        .agg(F.sum("count").alias("bars"))
    )
    bar_count = F.col("bars")
    missed_windows = F.least(
        F.greatest(F.col("behind") - F.col("allowance_minutes"), F.lit(0)),
        F.lit(window_minutes),
    )
    return (
        lateness_counts.withColumn(
            "allowance_minutes", F.explode(F.lit(sorted(set(allowance_minutes))))
        )
        .groupBy("trade_date", "allowance_minutes")
        .agg(
            F.sum(bar_count).alias("bar_count"),
            F.sum(
                F.when(
                    missed_windows.between(1, window_minutes - 1), bar_count
                ).otherwise(0)
            ).alias("partly_lost"),
            F.sum(
                F.when(missed_windows == window_minutes, bar_count).otherwise(0)
            ).alias("wholly_lost"),
            F.sum(missed_windows * bar_count).alias("missed_windows"),
        )
    )


def _with_max_event_time(arrivals: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Add ``front``, the maximum event time (``minute``) over all rows with an earlier arrival time (``at``).

    The running maximum is computed within each arrival-time bucket, then recursively across the bucket maxima.
    Only one row per top-level bucket passes through the single-partition window.
    """
    preceding_window = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    if not bucket_sizes:
        return arrivals.withColumn("front", F.max("minute").over(preceding_window))
    bucketed_arrivals = arrivals.withColumn(
        "span", floor_to_multiple("at", bucket_sizes[0])
    )
    bucket_maxima = bucketed_arrivals.groupBy(F.col("span").alias("at")).agg(
        F.max("minute").alias("minute")
    )
    prior_maxima = _with_max_event_time(bucket_maxima, bucket_sizes[1:]).select(
        F.col("at").alias("span"), F.col("front").alias("inherited")
    )
    max_event_time = F.greatest(
        F.col("inherited"), F.max("minute").over(preceding_window.partitionBy("span"))
    )
    return bucketed_arrivals.join(prior_maxima, "span").select(
        *arrivals.columns, max_event_time.alias("front")
    )
