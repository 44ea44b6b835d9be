"""Input DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.cleaning import (
    deduplicate_ticks,
    deduplicate_ticks_by_pane,
    final_bars,
)
from driftline.operators.detectors import window_indicators, window_scores
from driftline.settings import BARS, MINUTE, TICKS
from driftline.sources.tables import load_table


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated trades that have a price."""
    return deduplicate_ticks(load_table(spark, data_dir, "ticks"))


def load_trades_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated trades that have a price, ready for aggregation by symbol and minute."""
    return deduplicate_ticks_by_pane(load_table(spark, data_dir, "ticks"), MINUTE)


def load_final_bars(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the latest priced version of each bar, including ``extra_columns``."""
    return final_bars(load_table(spark, data_dir, "bars"), extra_columns)


def compute_trade_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all default indicators for each trade window."""
    return window_indicators(load_trades_by_minute(spark, data_dir), TICKS)


def compute_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score and Bollinger bands for each trade window."""
    return window_scores(load_trades_by_minute(spark, data_dir), TICKS)


def compute_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score and Bollinger bands for each bar window, without deduplicating the bars."""
    return window_scores(load_table(spark, data_dir, "bars"), BARS)
