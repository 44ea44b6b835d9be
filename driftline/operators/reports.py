"""Anomaly reports built from detector windows, by symbol, sector and market.

Each report takes the detectors' per-symbol windows with a ``z_score`` column. A window is assigned to the UTC date
of its start.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.indicators import z_anomaly
from driftline.functions.numeric import exceeds
from driftline.functions.signals import OVERBOUGHT, UNDERVALUED, z_side
from driftline.operators.ordering import top_n_per_group
from driftline.operators.runs import label_runs
from driftline.settings import DEFAULTS, WINDOWS, DetectorSettings


def with_trade_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("trade_date", utc_date("window_start"))


def merge_anomaly_episodes(
    windows: DataFrame, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Merge consecutive windows flagged on the same side, so that one market event is reported once."""
    flagged = windows.filter(z_anomaly("z_score", settings.threshold)).select(
        "symbol",
        "window_end",
        "z_score",
        z_side("z_score", settings.threshold).alias("side"),
    )
    episodes = label_runs(
        flagged,
        replace(WINDOWS, value="z_score"),
        "side",
        max_gap=settings.slide_micros,
    )
    peak = F.when(F.col("side") == OVERBOUGHT, F.col("greatest_value")).otherwise(
        F.col("least_value")
    )
    return episodes.select(
        "symbol",
        F.col("first_ts").alias("first_window_end"),
        F.col("last_ts").alias("last_window_end"),
        "side",
        F.col("row_count").alias("window_count"),
        peak.alias("peak_z"),
    )


def rank_top_anomalies(
    windows: DataFrame, top_n: int = 20, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Return the ``top_n`` symbols by anomaly strength for each date, each with its strongest window.

    Strength is ``abs(z)`` rounded to six decimals, so that floating-point error does not affect the ranking.
    """
    flagged = with_trade_date(windows.filter(z_anomaly("z_score", threshold)))
    with_strength = flagged.withColumn("strength", F.round(F.abs("z_score"), 6))
    strongest = top_n_per_group(
        with_strength, ["symbol", "trade_date"], [F.desc("strength"), "window_end"], 1
    )
    ranked = top_n_per_group(
        strongest, ["trade_date"], [F.desc("strength"), "symbol"], top_n
    )
    return ranked.select(
        "trade_date", "place", "symbol", "window_end", "latest_close", "z_score"
    )


def build_anomaly_rollup(
    windows: DataFrame, watchlist: DataFrame, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Count scored and flagged windows by sector and date, with subtotals for each and a grand total."""
    daily_counts = (
        with_trade_date(windows.filter(F.col("z_score").isNotNull()))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(z_anomaly("z_score", threshold)).alias("flagged"),
        )
    )
    grain = F.get(
        F.lit(["sector_date", "sector", "date", "all"]), F.grouping_id().cast("int")
    )
    return (
        daily_counts.join(watchlist.select("symbol", "sector"), "symbol", "left")
        .fillna({"sector": "unknown"})
        .cube("sector", "trade_date")
        .agg(
            grain.alias("grain"),
            F.sum("scored").alias("scored_windows"),
            F.sum("flagged").alias("flagged_windows"),
            F.count_distinct(F.when(F.col("flagged") > 0, F.col("symbol"))).alias(
                "flagged_symbols"
            ),
        )
        .select(
            "grain",
            "sector",
            "trade_date",
            "scored_windows",
            "flagged_windows",
            "flagged_symbols",
        )
        .withColumn("flag_rate", F.col("flagged_windows") / F.col("scored_windows"))
    )


def market_breadth(
    windows: DataFrame,
    threshold: float = DEFAULTS.threshold,
    min_symbols: int = 3,
    min_share: float = 0.1,
) -> DataFrame:
    """Count bullish and flagged symbols at each window end.

    A move is market-wide if one side has at least ``min_symbols`` symbols and ``min_share`` of those with a z-score.
    """
    counts = windows.groupBy("window_end").agg(
        F.count("*").alias("symbol_count"),
        _bullish_count(),
        F.count("z_score").alias("scored"),
        *_anomaly_counts_by_side(threshold),
    )
    max_side_count = F.greatest(OVERBOUGHT, UNDERVALUED)
    return counts.withColumn(
        "is_market_wide",
        (max_side_count >= min_symbols)
        & ~exceeds(min_share * F.col("scored"), max_side_count),
    )


def daily_detector_report(
    windows: DataFrame,
    threshold: float = DEFAULTS.threshold,
    near_threshold: float = 1.5,
) -> DataFrame:
    """Count the windows that were bullish, near a band or outside the bands for each symbol and date."""
    near_band = z_anomaly("z_score", near_threshold) & ~z_anomaly("z_score", threshold)
    return (
        with_trade_date(windows)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("window_count"),
            _bullish_count(),
            F.count_if(near_band).alias("near_band"),
            *_anomaly_counts_by_side(threshold),
            F.max(F.abs("z_score")).alias("max_abs_z"),
        )
    )


def _bullish_count() -> Column:
    return F.count_if(exceeds("latest_close", "ewma")).alias("bullish")


def _anomaly_counts_by_side(threshold: float) -> list[Column]:
    return [
        F.count_if(z_side("z_score", threshold) == side).alias(side)
        for side in (OVERBOUGHT, UNDERVALUED)
    ]
