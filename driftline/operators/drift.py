"""Drift detection: trend runs, day-over-day price and return drift, and CUSUM alarms.

All operators expect one bar per symbol and timestamp, as returned by :func:`driftline.operators.cleaning.final_bars`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.numeric import exceeds, log_ratio, varies
from driftline.functions.signals import trend_signal
from driftline.operators.blocks import BLOCK, partition_by_block, running_frame
from driftline.operators.returns import compute_minute_returns
from driftline.operators.runs import label_runs
from driftline.operators.smoothing import propagate_ewma, series_ewma
from driftline.operators.summaries import summarise
from driftline.settings import DEFAULTS, FINAL_BARS, check_alpha, check_positive
from driftline.storage.scratch import materialize


def trend_runs(
    bars: DataFrame, alpha: float = DEFAULTS.alpha, min_bars: int = 5
) -> DataFrame:
    """Find runs of at least ``min_bars`` bars where the close stays above its running EWMA, or stays at or below it."""
    trends = series_ewma(bars, FINAL_BARS, alpha).withColumn(
        "trend", trend_signal("close", "series_ewma")
    )
    return (
        label_runs(trends, FINAL_BARS, "trend")
        .filter(F.col("row_count") >= min_bars)
        .select(
            "symbol",
            "first_ts",
            "last_ts",
            "trend",
            F.col("row_count").alias("bar_count"),
            (F.col("last_value") - F.col("first_value")).alias("price_change"),
        )
    )


def compute_daily_drift(
    bars: DataFrame, alpha: float = DEFAULTS.alpha, drift_threshold: float = 0.001
) -> DataFrame:
    """Compute the day-over-day relative change in each symbol's closing EWMA, with its direction and streak length."""
    check_alpha(alpha)
    block_summaries = summarise(
        partition_by_block(bars, FINAL_BARS), FINAL_BARS, ["symbol", BLOCK], alpha
    )
    daily_ewma = (
        propagate_ewma(block_summaries, ["symbol"], [BLOCK], alpha)
        .groupBy("symbol", utc_date(F.timestamp_micros(BLOCK)).alias("trade_date"))
        .agg(F.max_by("closing_ewma", BLOCK).alias("closing_ewma"))
    )
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    drift, day_index = F.col("drift"), F.col("_day")
    relative_change = (
        F.try_divide(F.col("closing_ewma"), F.lag("closing_ewma").over(date_window)) - 1
    )
    direction = (
        F.when(exceeds(drift, drift_threshold), "up")
        .when(exceeds(-drift_threshold, drift), "down")
        .when(drift.isNotNull(), "stable")
    )
    return (
        daily_ewma.withColumns(
            {"drift": relative_change, "_day": F.row_number().over(date_window)}
        )
        .withColumn("direction", direction)
        .withColumn(
            "_turn",
            F.when(
                ~F.col("direction").eqNullSafe(F.lag("direction").over(date_window)),
                day_index,
            ),
        )
        .withColumn(
            "streak", day_index - F.max("_turn").over(running_frame(date_window)) + 1
        )
        .drop("_day", "_turn")
    )


def cusum_drift(bars: DataFrame, slack: float = 0.5, limit: float = 4.0) -> DataFrame:
    """Return two-sided CUSUM alarms for each symbol's returns within a UTC date (Page, 1954).

    Returns are scaled by that date's sample standard deviation. Each sum accumulates the scaled return in its
    direction minus ``slack``. When either exceeds ``limit``, an alarm is emitted and both are reset. The resets
    require a sequential fold over the bars of each symbol and date.
    """
    check_positive(limit=limit)
    intraday_window = Window.partitionBy("symbol", "trade_date").orderBy("ts")
    returns_by_date = (
        bars.withColumn("trade_date", utc_date("ts"))
        .withColumn("move", log_ratio("close", F.lag("close").over(intraday_window)))
        .filter(F.col("move").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "move"))).alias("moves"),
            F.stddev_samp("move").alias("deviation"),
            varies("move").alias("varies"),
        )
        .filter("varies")
    )
    zero = F.lit(0.0)

    def build_state(upper_sum: Column, lower_sum: Column, alarms: Column) -> Column:
        return F.struct(
            upper_sum.alias("up"), lower_sum.alias("down"), alarms.alias("alarms")
        )

    def update_state(state: Column, bar: Column) -> Column:
        scaled_return = bar.move / F.col("deviation")
        upper_sum = F.greatest(zero, state.up + scaled_return - slack)
        lower_sum = F.greatest(zero, state.down - scaled_return - slack)
        direction = F.when(upper_sum > lower_sum, "up").otherwise("down")
        statistic = F.greatest(upper_sum, lower_sum)
        alarm = F.struct(
            bar.ts.alias("ts"),
            direction.alias("direction"),
            statistic.alias("statistic"),
        )
        reset_state = build_state(zero, zero, F.array_append(state.alarms, alarm))
        return F.when(exceeds(statistic, limit), reset_state).otherwise(
            build_state(upper_sum, lower_sum, state.alarms)
        )

    empty_alarms = F.array().cast(
        "array<struct<ts: timestamp, direction: string, statistic: double>>"
    )
    return returns_by_date.select(
        "symbol",
        F.inline(
            F.aggregate(
                "moves", build_state(zero, zero, empty_alarms), update_state
            ).alarms
        ),
    )


def return_distribution_drift(
    bars: DataFrame, ks_coefficient: float = 1.358, min_returns: int = 30
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each symbol's one-minute returns on consecutive trade dates.

    ``ks_coefficient`` scales the critical value; the default gives a 5% significance level. ``is_drift`` is NULL if
    either date has fewer than ``min_returns`` returns. Each return is sorted twice: once for its own date's
    comparison and once as the next date's baseline.
    """
    day_keys = ["symbol", "trade_date"]
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    rounded_return = F.round("log_return", 9).alias("move")
    return_counts = materialize(
        compute_minute_returns(bars)
        .groupBy("symbol", utc_date("ts").alias("trade_date"), rounded_return)
        .count()
    )
    daily_counts = return_counts.groupBy(*day_keys).agg(
        F.sum("count").alias("return_count")
    )
    daily_counts = daily_counts.withColumns(
        {
            "baseline_date": F.lag("trade_date").over(date_window),
            "baseline_count": F.lag("return_count").over(date_window),
            "next_date": F.lead("trade_date").over(date_window),
        }
    )
    frequency = F.col("count") / F.col("return_count")
    signed_frequencies = F.stack(
        F.lit(2), "trade_date", frequency, "next_date", -frequency
    ).alias("trade_date", "share")
    cdf_diff = F.abs(F.sum("share").over(Window.partitionBy(*day_keys).orderBy("move")))
    cdf_diffs = (
        return_counts.join(daily_counts, day_keys)
        .select("symbol", "move", signed_frequencies)
        .dropna()
        .withColumn("gap", cdf_diff)
    )
    distances = cdf_diffs.groupBy(*day_keys).agg(
        F.least(F.max("gap"), F.lit(1.0)).alias("gap")
    )

    n = F.col("return_count")
    m = F.col("baseline_count")
    distance = F.when(m.isNotNull(), F.col("gap"))
    is_drift = F.when(
        (n >= min_returns) & (m >= min_returns),
        exceeds(distance, ks_coefficient * F.sqrt(1 / n + 1 / m)),
    )
    return (
        daily_counts.join(distances, day_keys)
        .withColumns({"distance": distance, "is_drift": is_drift})
        .drop("next_date", "gap")
    )
