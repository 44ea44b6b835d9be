"""Additional detectors for anomalies that the windowed z-score misses."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import floor_to_multiple, utc_date
from driftline.functions.indicators import band_anomaly, z_anomaly, z_score
from driftline.functions.numeric import exceeds, is_non_negative, ratio
from driftline.operators.blocks import (
    preceding_frame,
    with_time_lookback,
    with_row_lookback,
    running_frame,
    unbounded_frame,
)
from driftline.operators.cleaning import (
    deduplicate_ticks_by_pane,
    final_bars,
    pane_start,
    filter_valid_rows,
)
from driftline.operators.panes import (
    PANE,
    assign_windows,
    window_bounds,
    window_group_keys,
)
from driftline.session import repartition_by_keys
from driftline.settings import (
    DAY,
    DEFAULTS,
    TICKS,
    WINDOWS,
    DetectorSettings,
    Series,
    check_positive,
    duration_micros,
)

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_STDDEV = 0.6745


def trailing_zscore(
    df: DataFrame,
    series: Series,
    history: int = 20,
    threshold: float = DEFAULTS.threshold,
) -> DataFrame:
    """Score each value against the preceding ``history`` values, so an outlier cannot distort its own baseline."""
    check_positive(history=history, threshold=threshold)

    def compute_baseline(window_spec: WindowSpec) -> dict[str, Column]:
        baseline_window = window_spec.rowsBetween(-history, -1)
        has_full_history = F.count(series.value).over(baseline_window) == history
        return {
            "baseline_mean": F.when(
                has_full_history, F.avg(series.value).over(baseline_window)
            ),
            "_stddev": F.stddev_samp(series.value).over(baseline_window),
        }

    return (
        with_row_lookback(
            filter_valid_rows(df, series), series, history, compute_baseline
        )
        .withColumn("z_score", z_score(series.value, "baseline_mean", "_stddev"))
        .withColumn("is_anomaly", z_anomaly("z_score", threshold))
        .drop("_stddev")
    )


def robust_zscore(
    df: DataFrame, series: Series, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Score each window's latest value using the exact median and median absolute deviation (MAD).

    Both are robust to bad prints. Rows are pre-aggregated into value counts per pane before window assignment. The
    medians use sorts, which can spill to disk, so no window has to fit in memory.
    """
    length = settings.length_micros
    slide = settings.slide_micros
    value = F.col(series.value)
    order_key = F.struct(series.ts, *series.tiebreak)
    value_counts = (
        filter_valid_rows(df, series)
        .withColumn(
            PANE, pane_start(df, series, math.gcd(length, slide, series.block_micros))
        )
        .groupBy(series.value, PANE, *series.keys)
        .agg(F.count("*").alias("_weight"), F.max(order_key).alias("_last_seen"))
        .select(*series.keys, PANE, series.value, "_weight", "_last_seen.*")
    )
    group_keys = window_group_keys(series.keys)
    assigned = assign_windows(
        value_counts, series.keys, F.col(PANE), length, slide, lengths=2
    )
    by_value = _mark_median_rows(assigned, group_keys, series.value)
    with_median = by_value.withColumn(
        "median_price", F.avg("_middle").over(Window.partitionBy(*group_keys))
    )
    deviations = with_median.withColumn(
        "_distance", F.abs(value - F.col("median_price"))
    )
    by_deviation = _mark_median_rows(deviations, group_keys, "_distance")
    windows = by_deviation.groupBy(*group_keys).agg(
        F.max_by(value, order_key).alias("latest_close"),
        F.max("median_price").alias("median_price"),
        F.avg("_middle").alias("mad"),
    )
    return (
        windows.select(
            *series.keys, *window_bounds(length), "latest_close", "median_price", "mad"
        )
        .withColumn(
            "robust_z", _MAD_PER_STDDEV * z_score("latest_close", "median_price", "mad")
        )
        .withColumn("is_anomaly", z_anomaly("robust_z", settings.threshold))
    )


def _mark_median_rows(
    value_counts: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Set ``_middle`` to ``value_col`` in the one or two rows at each group's weighted median, and NULL elsewhere."""
    window_spec = Window.partitionBy(*group_keys).orderBy(value_col)
    cumulative_weight = F.sum("_weight").over(running_frame(window_spec))
    total_weight = F.sum("_weight").over(unbounded_frame(window_spec))
    is_median = (2 * cumulative_weight >= total_weight) & (
        2 * (cumulative_weight - F.col("_weight")) <= total_weight
    )
    return value_counts.withColumn("_middle", F.when(is_median, F.col(value_col)))


def detect_volume_anomalies(
    bars: DataFrame,
    exchange_timezone: str = "America/New_York",
    slot_duration: str = "15 minutes",
    surge_threshold: float = 3.0,
    min_days: int = 2,
) -> DataFrame:
    """Compare each time slot's volume with its average over all earlier dates, in the exchange's time zone."""
    local_ts = F.from_utc_timestamp("ts", exchange_timezone)
    slot_of_day = F.floor(
        F.pmod(F.unix_micros(local_ts), F.lit(DAY)) / duration_micros(slot_duration)
    ).cast("int")
    slot_volumes = (
        final_bars(bars, ["volume"])
        .filter(is_non_negative("volume"))
        .groupBy(
            "symbol", utc_date(local_ts).alias("trade_date"), slot_of_day.alias("slot")
        )
        .agg(F.sum("volume").alias("volume"))
    )
    baseline_window = preceding_frame(
        Window.partitionBy("symbol", "slot").orderBy("trade_date")
    )
    return (
        slot_volumes.withColumn(
            "usual_volume",
            F.when(
                F.count("*").over(baseline_window) >= min_days,
                F.avg("volume").over(baseline_window),
            ),
        )
        .withColumn("volume_ratio", ratio("volume", "usual_volume"))
        .withColumn("is_surge", exceeds("volume_ratio", surge_threshold))
    )


def volatility_spikes(
    windows: DataFrame,
    history: str = "1 hour",
    gap: str = DEFAULTS.length,
    min_windows: int = 10,
    spike_threshold: float = 3.0,
) -> DataFrame:
    """Compare each window's band width with the average for windows ending ``gap`` to ``history`` earlier.

    The gap excludes the window's own values from its baseline.
    """
    lookback_micros = duration_micros(history)

    def compute_baseline_width(time_window: WindowSpec) -> dict[str, Column]:
        baseline_window = time_window.rangeBetween(
            -lookback_micros, -duration_micros(gap)
        )
        return {
            "usual_width": F.when(
                F.count("*").over(baseline_window) >= min_windows,
                F.avg("band_width").over(baseline_window),
            )
        }

    width = (F.col("upper_band") - F.col("lower_band")).alias("band_width")
    widths = windows.filter(F.col("upper_band").isNotNull()).select(
        "symbol", "window_end", width
    )
    return (
        with_time_lookback(widths, WINDOWS, lookback_micros, compute_baseline_width)
        .withColumn("width_ratio", ratio("band_width", "usual_width"))
        .withColumn("is_spike", exceeds("width_ratio", spike_threshold))
    )


def ticks_against_bands(
    ticks: DataFrame, windows: DataFrame, slide: str = DEFAULTS.slide
) -> DataFrame:
    """Classify each trade against its symbol's latest completed bands from the same UTC date.

    Windows must end on multiples of ``slide``. The as-of lookup runs once per symbol and slide interval, and its
    result is equi-joined to the trades. This partitions a high-volume symbol by time to limit skew.
    """
    slide_micros = duration_micros(slide)
    deduplicated = deduplicate_ticks_by_pane(ticks, slide_micros)
    trades = deduplicated.select(
        *TICKS.columns, pane_start(deduplicated, TICKS, slide_micros).alias("slot")
    )
    band_struct = F.struct("window_end", "upper_band", "lower_band").alias("offer")
    band_updates = windows.filter(F.col("upper_band").isNotNull()).select(
        "symbol", F.unix_micros("window_end").alias("slot"), band_struct
    )
    lookup_keys = trades.select("symbol", "slot").distinct()
    timeline = band_updates.unionByName(
        lookup_keys, allowMissingColumns=True
    ).withColumns(
        {"asks": F.col("offer").isNull(), "day": floor_to_multiple("slot", DAY)}
    )
    day_window = running_frame(
        Window.partitionBy("symbol", "day").orderBy("slot", "asks")
    )
    as_of_bands = (
        repartition_by_keys(timeline, "symbol", "day")
        .withColumn("bands", F.last("offer", ignorenulls=True).over(day_window))
        .filter("asks")
        .select("symbol", "slot", "bands.*")
    )
    is_outside = band_anomaly("price", "upper_band", "lower_band")
    side = F.when(F.col("price") > F.col("upper_band"), "above").otherwise("below")
    placement = F.when(is_outside, side).when(~is_outside, "inside").alias("placement")
    trades_with_bands = trades.join(as_of_bands, ["symbol", "slot"], "left")
    return trades_with_bands.select(
        "tick_id",
        "symbol",
        "price",
        "window_end",
        "upper_band",
        "lower_band",
        placement,
    )
