"""Detect change points in each symbol's intraday price level using binary segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.numeric import TOLERANCE, exceeds, varies
from driftline.operators.blocks import with_running_sums
from driftline.operators.sizing import ROWS_PER_TASK, apply_by_group_size
from driftline.settings import Series, check_positive
from driftline.storage.scratch import IterationMaterializer

_SYMBOL_DATE_KEY = ["symbol", "trade_date"]
_DENSE_DAY_SERIES = Series(keys=tuple(_SYMBOL_DATE_KEY), block="1 minute")


def drift_change_points(
    bars: DataFrame,
    min_bars: int = 10,
    min_gain: float = 0.05,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Segment the final bars of each symbol and UTC date, returning one row per segment.

    A segment is split at the point that most reduces its sum of squared errors (SSE) around the mean, with ties going
    to the earliest point. A split must leave at least ``min_bars`` on each side and reduce the SSE by more than
    ``min_gain`` times the whole date's SSE.

    Groups of up to ``rows_per_task`` bars are segmented in a single task, larger ones iteratively across the cluster.
    """
    check_positive(min_bars=min_bars, min_gain=min_gain)
    return apply_by_group_size(
        bars.select("symbol", "ts", "close", utc_date("ts").alias("trade_date")),
        _SYMBOL_DATE_KEY,
        rows_per_task,
        small=lambda df: _segment_in_memory(df, min_bars, min_gain),
        large=lambda df: _segment_distributed(df, min_bars, min_gain),
    )


def _segment_in_memory(bars: DataFrame, min_bars: int, min_gain: float) -> DataFrame:
    @F.pandas_udf("array<struct<start: int, size: int, mean: double>>")
    def find_segments(closes_by_day: pd.Series) -> pd.Series:
        return closes_by_day.map(
            lambda closes: _find_segments(closes, min_bars, min_gain)
        )

    start, size = F.col("start"), F.col("size")
    return (
        bars.groupBy(*_SYMBOL_DATE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("day"))
        .select(
            "symbol",
            F.col("day.ts").alias("times"),
            F.inline(find_segments("day.close")),
        )
        .select(
            "symbol",
            F.get("times", start).alias("first_ts"),
            F.get("times", start + size - 1).alias("last_ts"),
            size.cast("long").alias("bar_count"),
            F.col("mean").alias("mean_close"),
        )
    )


def _find_segments(closes: np.ndarray, min_size: int, min_gain: float) -> list[dict]:
    day_cost = closes.var() * len(closes)
    segments, pending = [], [(0, len(closes))]
    while pending:
        start, stop = pending.pop()
        segment = closes[start:stop]
        split_index = _find_best_split(segment, day_cost, min_size, min_gain)
        if split_index is None:
            segments.append(
                {"start": start, "size": len(segment), "mean": segment.mean()}
            )
        else:
            pending += [(start + split_index, stop), (start, start + split_index)]
    return segments


def _find_best_split(
    closes: np.ndarray, day_cost: float, min_size: int, min_gain: float
) -> int | None:
    """Return the number of values left of the best split, or None if no valid split exceeds ``min_gain``."""
    size = len(closes)
    if size < 2 * min_size or np.ptp(closes) <= TOLERANCE:
        return None
    left_sizes = np.arange(min_size, size - min_size + 1)
    cusum = np.cumsum(closes - closes.mean())[left_sizes - 1]
    gains = cusum**2 * size / left_sizes / (size - left_sizes) / day_cost
    if gains.max() - min_gain <= TOLERANCE:
        return None
    return int(left_sizes[np.argmax(gains >= gains.max() - TOLERANCE)])


def _segment_distributed(bars: DataFrame, min_bars: int, min_gain: float) -> DataFrame:
    """Iteratively apply each segment's best split. Every split must exceed ``min_gain``, which bounds the iterations."""
    cost = F.when(varies("close"), F.var_pop("close") * F.count("*"))
    bars_with_stats = bars.join(
        bars.groupBy(*_SYMBOL_DATE_KEY).agg(
            F.avg("close").alias("mean"), cost.alias("day_cost")
        ),
        _SYMBOL_DATE_KEY,
    )
    centred = bars_with_stats.withColumns(
        {"offset": F.col("close") - F.col("mean"), "start": F.lit(0).cast("long")}
    )
    segmented = with_running_sums(
        centred, _DENSE_DAY_SERIES, {"place": F.lit(1), "total": F.col("offset")}
    )
    segment_keys = [*_SYMBOL_DATE_KEY, "start"]
    bar_materializer = IterationMaterializer(bars.sparkSession)
    split_materializer = IterationMaterializer(bars.sparkSession)
    while True:
        segmented = bar_materializer.store(segmented)
        splits = split_materializer.store(
            _find_best_splits(segmented, segment_keys, min_bars, min_gain)
        )
        if splits.isEmpty():
            break
        start = F.when(F.col("place") > F.col("cut"), F.col("cut")).otherwise(
            F.col("start")
        )
        segmented = (
            segmented.join(splits, segment_keys, "left")
            .withColumn("start", start)
            .drop("cut")
        )
    segment_stats = segmented.groupBy(*segment_keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("bar_count"),
        F.avg("close").alias("mean_close"),
    )
    return segment_stats.drop("trade_date", "start")


def _find_best_splits(
    df: DataFrame, segment_keys: list[str], min_bars: int, min_gain: float
) -> DataFrame:
    """Return each segment's best split above ``min_gain``. ``cut`` is the ``place`` of the last bar before it."""
    segment_stats = df.groupBy(*segment_keys).agg(
        F.count("*").alias("size"),
        F.avg("offset").alias("level"),
        F.min_by(F.col("total") - F.col("offset"), "place").alias("total_before"),
    )
    size = F.col("size")
    left_size = F.col("place") - F.col("start")
    cusum = F.col("total") - F.col("total_before") - left_size * F.col("level")
    gain = F.try_divide(
        cusum * cusum * size, F.col("day_cost") * left_size * (size - left_size)
    )
    gains = (
        df.join(segment_stats, segment_keys)
        .where(left_size.between(min_bars, size - min_bars))
        .withColumn("gain", gain)
    )
    best_gains = (
        gains.groupBy(*segment_keys)
        .agg(F.max("gain").alias("best"))
        .where(exceeds("best", min_gain))
    )
    return (
        gains.join(best_gains, segment_keys)
        .where(~exceeds("best", "gain"))
        .groupBy(*segment_keys)
        .agg(F.min("place").alias("cut"))
    )
