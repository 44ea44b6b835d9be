"""Reports on anomalies, drift and signal performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import (
    bars,
    blind_spots,
    change_points,
    clusters,
    drift,
    evaluation,
    peers,
    reports,
    sketches,
)
from driftline.plans.inputs import (
    load_final_bars,
    load_trades,
    compute_trade_scores,
    compute_trade_indicators,
)
from driftline.settings import TICKS
from driftline.sources.tables import load_table


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged windows into episodes, so that one market event is reported once."""
    return reports.merge_anomaly_episodes(compute_trade_scores(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 symbols by anomaly strength for each day."""
    return reports.rank_top_anomalies(compute_trade_scores(spark, data_dir))


def anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by sector and day, with subtotals and a grand total."""
    return reports.build_anomaly_rollup(
        compute_trade_scores(spark, data_dir), load_table(spark, data_dir, "watchlist")
    )


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols linked, directly or transitively, by repeatedly co-occurring anomalies."""
    return clusters.anomaly_clusters(
        compute_trade_scores(spark, data_dir), load_table(spark, data_dir, "watchlist")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bullish and flagged symbols per minute to distinguish market-wide moves from isolated ones."""
    return reports.market_breadth(compute_trade_indicators(spark, data_dir))


def daily_detector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows that were bullish, near a band or outside the bands for each symbol and day."""
    return reports.daily_detector_report(compute_trade_indicators(spark, data_dir))


def approx_zscore_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily market-wide z-score quantiles for validating the alert threshold."""
    return sketches.estimate_zscore_quantiles(compute_trade_scores(spark, data_dir))


def approx_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour price bands from approximate quantiles, without assuming normally distributed prices."""
    return sketches.estimate_quantile_bands(load_trades(spark, data_dir), TICKS)


def approx_anomalous_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct counts of symbols with an anomaly."""
    return sketches.count_anomalous_symbols(compute_trade_scores(spark, data_dir))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars on the same side of the running EWMA."""
    return drift.trend_runs(load_final_bars(spark, data_dir))


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day drift in each symbol's smoothed price and its streak length in days."""
    return drift.compute_daily_drift(load_final_bars(spark, data_dir))


def cusum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms where small moves in one direction accumulate into sustained drift."""
    return drift.cusum_drift(load_final_bars(spark, data_dir))


def return_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each symbol's one-minute return distribution from its previous trading day."""
    return drift.return_distribution_drift(load_final_bars(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running intraday volume-weighted average price and the price's deviation from it."""
    return bars.session_vwap(load_table(spark, data_dir, "ticks"))


def drift_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's day into segments with distinct price levels to identify when drift began."""
    return change_points.drift_change_points(load_final_bars(spark, data_dir))


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between symbols in each peer group."""
    return peers.peer_correlation(
        load_final_bars(spark, data_dir), load_table(spark, data_dir, "watchlist")
    )


def sector_adjusted_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one-minute returns net of the sector return, so that only symbol-specific moves are flagged."""
    return peers.sector_adjusted_moves(
        load_final_bars(spark, data_dir), load_table(spark, data_dir, "watchlist")
    )


def stuck_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale prices: runs of ten or more bars with the same close, which detectors treat as low volatility."""
    return blind_spots.stuck_prices(load_final_bars(spark, data_dir))


def overnight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap from each day's last close to the next day's first, which no window covers."""
    return blind_spots.overnight_gaps(load_final_bars(spark, data_dir))


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far from both adjacent trades: reporting errors that could be mistaken for anomalies."""
    return blind_spots.bad_prints(load_trades(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the buy and short signals against a buy-and-hold baseline."""
    return evaluation.signal_backtest(load_final_bars(spark, data_dir))


def reversion_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the price had reverted to its mean one, five and fifteen minutes after each alert."""
    return evaluation.reversion_after_alert(
        compute_trade_scores(spark, data_dir), load_table(spark, data_dir, "ticks")
    )


def threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the z-score flag against analyst labels at five thresholds."""
    scores = evaluation.with_trailing_indicators(load_final_bars(spark, data_dir))
    return evaluation.evaluate_thresholds(
        scores, load_table(spark, data_dir, "anomaly_reviews")
    )
