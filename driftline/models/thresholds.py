"""Fit alert thresholds to each symbol's historical z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.indicators import z_anomaly
from driftline.operators.blocks import running_frame, unbounded_frame
from driftline.operators.cleaning import filter_not_null
from driftline.settings import DEFAULTS

_BINS_PER_UNIT = 16


def fit_thresholds(
    windows: DataFrame,
    percentile: int = 99,
    min_windows: int = 100,
    default: float = DEFAULTS.threshold,
) -> DataFrame:
    """Return each symbol's exact ``percentile`` of ``abs(z_score)`` as ``threshold``, with its ``train_windows`` count.

    Symbols with fewer than ``min_windows`` windows fall back to the default. A histogram locates the bin containing
    the target rank, so only that bin is sorted.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )
    abs_z_scores = filter_not_null(windows, "z_score").select(
        "symbol", F.abs("z_score").alias("size")
    )
    binned = abs_z_scores.withColumn("bin", F.floor(F.col("size") * _BINS_PER_UNIT))
    bin_window = Window.partitionBy("symbol").orderBy("bin")
    preceding_count = F.sum("count").over(running_frame(bin_window)) - F.col("count")
    total_count = F.sum("count").over(unbounded_frame(bin_window))
    target_bins = (
        binned.groupBy("symbol", "bin")
        .count()
        .withColumns(
            {
                "train_windows": total_count,
                "rank": F.ceil(total_count * percentile / 100) - preceding_count,
            }
        )
        .filter(F.col("rank").between(1, F.col("count")))
    )
    threshold = F.when(F.col("train_windows") >= min_windows, F.col("size")).otherwise(
        default
    )
    return (
        binned.join(target_bins, ["symbol", "bin"])
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("symbol", "bin").orderBy("size")),
        )
        .filter(F.col("place") == F.col("rank"))
        .select("symbol", "train_windows", threshold.alias("threshold"))
    )


def evaluate_thresholds(
    windows: DataFrame, thresholds: DataFrame, default: float = DEFAULTS.threshold
) -> DataFrame:
    """Count the ``windows`` flagged per symbol by its fitted threshold and by the default threshold."""
    return (
        thresholds.join(
            _count_anomalies(windows, thresholds, default), "symbol", "full"
        )
        .fillna(
            {
                "threshold": default,
                "train_windows": 0,
                "test_windows": 0,
                "test_flags": 0,
                "default_flags": 0,
            }
        )
        .select(
            "symbol",
            "train_windows",
            "test_windows",
            "threshold",
            "test_flags",
            "default_flags",
        )
    )


def _count_anomalies(
    windows: DataFrame, thresholds: DataFrame, default: float
) -> DataFrame:
    return (
        filter_not_null(windows, "z_score")
        .join(thresholds, "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("test_windows"),
            F.count_if(
                z_anomaly("z_score", F.coalesce("threshold", F.lit(default)))
            ).alias("test_flags"),
            F.count_if(z_anomaly("z_score", default)).alias("default_flags"),
        )
    )
