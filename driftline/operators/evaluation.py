"""Signal evaluation: backtesting, post-alert mean reversion, and precision and recall against analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.aggregates import window_latest
from driftline.functions.clock import floor_time, shift_time, utc_date
from driftline.functions.indicators import window_ewma, z_anomaly, z_score
from driftline.functions.numeric import exceeds, log_ratio
from driftline.operators.blocks import (
    preceding_frame,
    with_time_lookback,
    running_frame,
)
from driftline.operators.cleaning import filter_not_null, filter_priced_rows
from driftline.settings import (
    DEFAULTS,
    FINAL_BARS,
    MINUTE,
    TICKS,
    DetectorSettings,
    check_positive,
)


def with_trailing_indicators(
    bars: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Add ``ewma`` and ``z_score`` to each final bar, computed over a trailing window that includes the bar."""

    def build_indicators(time_window: WindowSpec) -> dict[str, Column]:
        trailing_window = time_window.rangeBetween(
            1 - settings.length_micros, Window.currentRow
        )
        return {
            "_closes": F.collect_list("close").over(trailing_window),
            "z_score": z_score(
                "close",
                F.avg("close").over(trailing_window),
                F.stddev_samp("close").over(trailing_window),
            ),
        }

    scored_bars = with_time_lookback(
        bars, FINAL_BARS, settings.length_micros, build_indicators
    )
    return scored_bars.withColumn("ewma", window_ewma("_closes", settings.alpha)).drop(
        "_closes"
    )


def signal_backtest(
    bars: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Backtest going long on bullish bars and short on bearish bars, comparing log returns with buy-and-hold.

    No position is held overnight. Each date is aggregated to its return, peak, trough and intraday drawdown, which
    is enough to compute the exact maximum drawdown over the full history.
    """
    zero = F.lit(0.0)
    strategy_return = F.col("gain")
    cumulative_return = F.col("total")
    intraday_window = Window.partitionBy("symbol", "trade_date").orderBy("ts")
    daily_stats = (
        with_trailing_indicators(bars, settings)
        .withColumn("trade_date", utc_date("ts"))
        .withColumn("move", log_ratio(F.lead("close").over(intraday_window), "close"))
        .filter(F.col("move").isNotNull())
        .withColumn(
            "gain",
            F.when(exceeds("close", "ewma"), F.col("move")).otherwise(-F.col("move")),
        )
        .withColumn(
            "total", F.sum(strategy_return).over(running_frame(intraday_window))
        )
        .withColumn(
            "fall",
            F.max(cumulative_return).over(running_frame(intraday_window))
            - cumulative_return,
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(exceeds(strategy_return, zero)).alias("wins"),
            F.sum(strategy_return).alias("gain"),
            F.sum("move").alias("move"),
            F.max(cumulative_return).alias("peak"),
            F.min(cumulative_return).alias("trough"),
            F.max("fall").alias("fall"),
        )
    )
    prior_days_window = preceding_frame(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    opening_return = F.col("opening")
    prior_peak = F.greatest(
        F.max(opening_return + F.col("peak")).over(prior_days_window), zero
    )
    return (
        daily_stats.withColumn(
            "opening", F.coalesce(F.sum(strategy_return).over(prior_days_window), zero)
        )
        .withColumn(
            "fall",
            F.greatest(F.col("fall"), prior_peak - opening_return - F.col("trough")),
        )
        .groupBy("symbol")
        .agg(
            F.sum("steps").alias("step_count"),
            F.sum("wins").alias("winning_steps"),
            F.sum(strategy_return).alias("strategy_return"),
            F.sum("move").alias("hold_return"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def reversion_after_alert(
    windows: DataFrame, ticks: DataFrame, horizon_minutes: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Return the last price within each horizon after a z-score alert, and whether it reverted to the window mean.

    Windows must end on minute boundaries. Alerts are joined to per-minute closing prices rather than raw ticks.
    """
    check_positive(horizon_minutes=min(horizon_minutes))
    minute_closes = (
        filter_priced_rows(ticks, TICKS)
        .groupBy("symbol", floor_time("ts", MINUTE).alias("minute"))
        .agg(window_latest(TICKS).alias("price"))
    )
    alert_columns = ["symbol", "window_end", "z_score", "latest_close", "mean_close"]
    minute_offset = F.col("wait")
    outcomes = [
        F.struct(
            F.lit(horizon).alias("horizon_minutes"),
            F.max_by(
                "price",
                F.when(
                    (minute_offset < horizon) & F.col("price").isNotNull(),
                    minute_offset,
                ),
            ).alias("later_price"),
        )
        for horizon in horizon_minutes
    ]
    still_deviates = exceeds(
        F.signum("z_score") * (F.col("later_price") - F.col("mean_close")), 0.0
    )
    return (
        windows.filter("is_z_anomaly")
        .select(
            *alert_columns,
            F.explode(F.sequence(F.lit(0), F.lit(max(horizon_minutes) - 1))).alias(
                "wait"
            ),
        )
        .withColumn(
            "minute", shift_time("window_end", minute_offset.cast("long") * MINUTE)
        )
        .join(minute_closes, ["symbol", "minute"], "left")
        .groupBy(*alert_columns)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*alert_columns, F.inline("outcomes"))
        .select(
            "symbol",
            "window_end",
            "horizon_minutes",
            "z_score",
            "later_price",
            (F.col("later_price") / F.col("latest_close") - 1).alias("later_return"),
            (~still_deviates).alias("reverted"),
        )
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null analyst verdict for each symbol and timestamp as ``label``."""
    labelled_reviews = filter_not_null(reviews, "is_anomaly")
    return labelled_reviews.groupBy("symbol", "ts").agg(
        F.max_by("is_anomaly", "review_id").alias("label")
    )


def evaluate_thresholds(
    scores: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = (1.0, 1.25, 1.5, 1.75, 2.0),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each ``z_score`` threshold against analyst labels."""
    label = F.col("label")

    def build_confusion_matrix(threshold: float) -> Column:
        is_flagged = F.coalesce(z_anomaly("z_score", threshold), F.lit(False))
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_flagged & label).alias("true_positives"),
            F.count_if(is_flagged & ~label).alias("false_positives"),
            F.count_if(~is_flagged & label).alias("false_negatives"),
            F.count_if(~is_flagged & ~label).alias("true_negatives"),
        )

    true_positives = F.col("true_positives")
    return (
        scores.join(get_latest_labels(reviews), ["symbol", "ts"])
        .agg(F.array(*map(build_confusion_matrix, thresholds)).alias("counts"))
        .select(F.inline("counts"))
        .withColumn(
            "precision_rate",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )
