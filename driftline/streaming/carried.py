"""Stateful time series transforms that persist a small per-symbol state table between micro-batches.

Spark's built-in keyed state would pass all of a symbol's rows to a single Python call. Each micro-batch runs through
the batch operators instead, which distribute a skewed symbol across the cluster and stay in the JVM.

Rows may be unordered within a micro-batch. State updates cannot be undone, so a bar that is not newer than all of its
symbol's bars in earlier micro-batches is quarantined and counted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftline.functions.clock import (
    floor_micros,
    floor_to_multiple,
    micros_between,
    shift_time,
)
from driftline.functions.signals import trend_signal
from driftline.operators.blocks import preceding_frame
from driftline.operators.cleaning import final_bars, filter_valid_rows
from driftline.operators.detectors import detect_combined
from driftline.operators.ordering import get_latest_rows
from driftline.operators.runs import label_runs
from driftline.operators.smoothing import resume_ewma
from driftline.schemas import RESULT_LINE_SCHEMA
from driftline.settings import (
    BARS,
    DEFAULTS,
    FINAL_BARS,
    MILLISECOND,
    MINUTE,
    DetectorSettings,
    check_alpha,
    check_positive,
    duration_micros,
)
from driftline.storage.filesystem import FolderTracker
from driftline.storage.snapshots import write_once
from driftline.streaming.trades import find_ticks_outside_bar

log = logging.getLogger(__name__)

_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class StatefulTransform:
    """Maps a micro-batch and the previous state to output rows and the next state.

    Attributes:
        advance: Takes the micro-batch and the state. Its result is cached and passed to ``output`` and ``remember``.
        output: Selects the rows to append.
        remember: Also takes the previous state, and returns the next state.
    """

    output_schema: str
    state_schema: str
    advance: Callable[[DataFrame, DataFrame], DataFrame]
    output: Callable[[DataFrame], DataFrame]
    remember: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class LateRowSink:
    """Quarantine folder and per-batch counts for rows at or before their symbol's ``ts`` in the state."""

    folder: str
    counts: list[int] = field(default_factory=list)


def stateful_sink(
    df: DataFrame,
    transform: StatefulTransform,
    output: str,
    state_folder: str,
    late_sink: LateRowSink | None = None,
) -> DataStreamWriter:
    """Return a writer that appends each micro-batch's rows to ``output`` in a ``batch=N`` folder, exactly once.

    The state after each batch also gets a folder. Only the latest two are read again, so the writer deletes the
    older ones it created. A retried batch starts from the same state and writes only what is missing.
    """
    state_tracker = FolderTracker(df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_path, next_path = (
            f"{state_folder}/batch={version}" for version in (batch_id - 1, batch_id)
        )
        state = batch_df.sparkSession.read.schema(transform.state_schema).parquet(
            *([prev_path] if batch_id else [])
        )
        if late_sink and batch_id:
            batch_df = _quarantine_late(batch_df, state, late_sink, batch_id)
        transformed = transform.advance(batch_df, state).persist()
        try:
            write_once(transform.output(transformed), f"{output}/batch={batch_id}")
            if write_once(transform.remember(transformed, state), next_path):
                state_tracker.add(next_path)
        finally:
            transformed.unpersist()
        state_tracker.keep_only([prev_path, next_path])

    return df.writeStream.foreachBatch(process_batch)


def _quarantine_late(
    batch_df: DataFrame, state: DataFrame, late_sink: LateRowSink, batch_id: int
) -> DataFrame:
    """Write late rows to the quarantine folder and return the remaining rows."""
    joined = batch_df.join(
        state.groupBy("symbol").agg(F.max("ts").alias("symbol_was_at")),
        "symbol",
        "left",
    )
    is_late = (F.col("ts") <= F.col("symbol_was_at")).eqNullSafe(True)
    if late_count := joined.filter(is_late).count():
        write_once(joined.filter(is_late), f"{late_sink.folder}/batch={batch_id}")
        late_sink.counts.append(late_count)
        log.warning(
            "batch %d put %d late rows in %s", batch_id, late_count, late_sink.folder
        )
    return joined.filter(~is_late).select(*batch_df.columns)


def running_ewma_transform(alpha: float = DEFAULTS.alpha) -> StatefulTransform:
    """Build a transform that adds the symbol's running ``series_ewma`` and ``bars_seen`` count to each valid bar."""
    check_alpha(alpha)

    def advance(bars: DataFrame, state: DataFrame) -> DataFrame:
        return resume_ewma(
            filter_valid_rows(bars, BARS).select("bar_id", "symbol", "ts", "close"),
            BARS,
            alpha,
            state,
        )

    def update_state(smoothed: DataFrame, state: DataFrame) -> DataFrame:
        latest_aggs = (
            F.max_by(name, "values_seen").alias(name)
            for name in ("ts", "series_ewma", "values_seen")
        )
        return (
            smoothed.select(*state.columns)
            .union(state)
            .groupBy("symbol")
            .agg(*latest_aggs)
        )

    return StatefulTransform(
        output_schema="bar_id long, symbol string, ts timestamp, close double, series_ewma double, bars_seen long",
        state_schema="symbol string, ts timestamp, series_ewma double, values_seen long",
        advance=advance,
        output=lambda smoothed: smoothed.withColumnRenamed("values_seen", "bars_seen"),
        remember=update_state,
    )


def trend_change_transform(alpha: float = DEFAULTS.alpha) -> StatefulTransform:
    """Build a transform that emits final bars whose close crosses the running EWMA, with the previous trend's length."""
    check_alpha(alpha)
    run_schema = "symbol string, ts timestamp, trend string"
    return StatefulTransform(
        output_schema=f"{run_schema}, close double, series_ewma double, previous_run_bars long",
        state_schema=f"{run_schema}, series_ewma double, values_seen long, run_start long",
        advance=partial(_compute_trend_runs, alpha=alpha),
        output=_run_starts,
        remember=lambda runs, _state: _open_runs(runs),
    )


def finalized_window_transform(
    settings: DetectorSettings = DEFAULTS,
) -> StatefulTransform:
    """Build a transform that runs the combined detector with a per-symbol watermark instead of a global one.

    This suits feeds where symbols lag each other by days. The state holds the bars that are still in an open window.
    """
    state_schema = "symbol string, ts timestamp, close double"

    def advance(bars: DataFrame, state: DataFrame) -> DataFrame:
        new_bars = filter_valid_rows(bars, FINAL_BARS).select(*state.columns)
        combined = state.withColumn("seen", F.col("ts")).unionByName(
            new_bars, allowMissingColumns=True
        )
        # None of a symbol's windows ends before its first bar, so use that timestamp when it has no state.
        prev_watermark = F.coalesce(
            shift_time(F.max("seen"), -settings.delay_micros), F.min("ts")
        ).alias("closed_before")
        watermark = shift_time(F.max("ts"), -settings.delay_micros).alias("closed")
        return combined.join(
            combined.groupBy("symbol").agg(prev_watermark, watermark), "symbol"
        )

    def compute_output(bars: DataFrame) -> DataFrame:
        windows = detect_combined(
            bars,
            replace(FINAL_BARS, keys=("symbol", "closed_before", "closed")),
            settings,
        )
        return windows.filter(
            "window_end > closed_before AND window_end <= closed"
        ).drop("closed_before", "closed")

    def update_state(bars: DataFrame, state: DataFrame) -> DataFrame:
        return bars.filter(
            micros_between("ts", "closed") < settings.length_micros
        ).select(*state.columns)

    return StatefulTransform(
        f"symbol string, value_count long, {RESULT_LINE_SCHEMA.toDDL()}",
        state_schema,
        advance,
        compute_output,
        update_state,
    )


def feed_gap_transform(
    min_gap: str = DEFAULTS.length, delay: str = DEFAULTS.delay
) -> StatefulTransform:
    """Build a transform that sessionizes each symbol's trades, splitting on gaps longer than ``min_gap``.

    A session is emitted as one row once any symbol trades at least ``min_gap`` plus ``delay`` after its end, with
    microsecond precision. Trades are pre-aggregated by symbol into ``min_gap`` buckets, which cannot contain a gap.
    """
    session_schema = (
        "symbol string, active_from timestamp, silent_from timestamp, tick_count long"
    )
    gap_micros = duration_micros(min_gap)
    timeout_micros = gap_micros + duration_micros(delay, allow_zero=True)

    def advance(ticks: DataFrame, state: DataFrame) -> DataFrame:
        buckets = ticks.groupBy(
            "symbol", floor_micros("ts", gap_micros).alias("interval")
        )
        partial_sessions = state.union(
            buckets.agg(F.min("ts"), F.max("ts"), F.count("*")).drop("interval")
        )
        window = Window.partitionBy("symbol").orderBy("active_from", "silent_from")
        is_start = (
            micros_between(
                F.max("silent_from").over(preceding_frame(window)), "active_from"
            )
            > gap_micros
        )
        numbered = partial_sessions.withColumn("opens", is_start).withColumn(
            "number", F.count_if("opens").over(window)
        )
        session_aggs = F.min("active_from"), F.max("silent_from"), F.sum("tick_count")
        return (
            numbered.groupBy("symbol", "number")
            .agg(*session_aggs)
            .drop("number")
            .toDF(*state.columns)
        )

    def is_closed(sessions: DataFrame) -> Column:
        latest_micros = (
            sessions.agg(F.max(F.unix_micros("silent_from"))).first()[0] or 0
        )
        return F.unix_micros("silent_from") <= latest_micros - timeout_micros

    return StatefulTransform(
        output_schema=session_schema,
        state_schema=session_schema,
        advance=advance,
        output=lambda sessions: sessions.filter(is_closed(sessions)),
        remember=lambda sessions, _state: sessions.filter(~is_closed(sessions)),
    )


def outside_bar_transform(
    delay: str, salts: int, late_counts: list[int]
) -> StatefulTransform:
    """Build a transform that emits each trade-bar pair priced outside the bar's range, once both have arrived.

    The input comes from :func:`~driftline.streaming.trades.union_ticks_and_ranges`; the state buffers rows that can
    still match. As in Spark's stream-stream joins, the watermark trails the slower stream by ``delay``, and late rows
    are dropped from the second micro-batch after the one that advanced it. Their counts are appended to ``late_counts``.
    """
    check_positive(salts=salts)
    delay_micros = duration_micros(delay, allow_zero=True)
    base_schema = "tick_id long, bar_id long, symbol string, ts timestamp, price double, low double, high double"
    ts_micros = F.unix_micros("ts")
    is_trade = F.col("price").isNotNull()
    is_new = F.col("is_new")
    is_late = F.col("is_late")

    def compute_watermark(condition: Column) -> Column:
        max_times = (
            F.max(F.when(condition & side, ts_micros)) for side in (is_trade, ~is_trade)
        )
        slower_time = F.least(
            *(F.coalesce(time, F.lit(_MIN_TIMESTAMP)) for time in max_times)
        )
        return floor_to_multiple(slower_time, MILLISECOND) - delay_micros

    def advance(batch_df: DataFrame, state: DataFrame) -> DataFrame:
        late_cutoff, eviction_cutoff = state.agg(
            compute_watermark(~is_new), compute_watermark(F.lit(True))
        ).first()
        buffered = state.withColumn("is_new", F.lit(False))
        combined = buffered.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        return combined.withColumns(
            {
                "is_late": is_new & (ts_micros <= late_cutoff),
                "is_open": ts_micros > eviction_cutoff - MINUTE,
            }
        )

    def compute_output(df: DataFrame) -> DataFrame:
        late_count, earliest_micros = df.agg(
            F.count_if(is_late), F.min(F.when(is_new & ~is_late, ts_micros))
        ).first()
        if late_count:
            late_counts.append(late_count)
            log.warning("%d trades and bars were dropped as late", late_count)
        recent = df.filter(
            ~is_late
            & (
                F.col("ts")
                > F.timestamp_micros(F.lit(earliest_micros).cast("long") - MINUTE)
            )
        )
        bars = recent.filter(~is_trade)
        buffered = recent.filter(is_trade & ~is_new)
        incoming = recent.filter(is_trade & is_new)
        buffered_keys = buffered.select(
            F.col("tick_id").alias("known_id"), F.col("ts").alias("known_ts")
        )
        # A row newer than all buffered trades can neither duplicate nor cover one, so it skips the join with them.
        is_newer = (
            ts_micros
            > buffered.agg(F.coalesce(F.max(ts_micros), F.lit(_MIN_TIMESTAMP))).first()[
                0
            ]
        )
        unseen = incoming.filter(~is_newer).join(
            buffered_keys, F.expr("tick_id <=> known_id AND ts = known_ts"), "left_anti"
        )
        new_trade_matches = find_ticks_outside_bar(
            incoming.filter(is_newer).union(unseen), bars, delay, salts
        )
        return new_trade_matches.union(
            find_ticks_outside_bar(
                buffered, bars.filter(is_new & ~is_newer), delay, salts
            )
        )

    def update_state(df: DataFrame, state: DataFrame) -> DataFrame:
        return df.filter(F.col("is_open") & ~is_late).select(*state.columns)

    return StatefulTransform(
        f"{base_schema}, side string",
        f"{base_schema}, is_new boolean",
        advance,
        compute_output,
        update_state,
    )


def _compute_trend_runs(bars: DataFrame, state: DataFrame, alpha: float) -> DataFrame:
    """Group new bars into trend runs. Each symbol's state is prepended as one bar representing its open run."""
    trends = resume_ewma(final_bars(bars), FINAL_BARS, alpha, state).withColumns(
        {
            "trend": trend_signal("close", "series_ewma"),
            "run_start": F.col("values_seen"),
        }
    )
    combined = trends.unionByName(state, allowMissingColumns=True).withColumn(
        "bar", F.struct("close", "series_ewma", "values_seen", "run_start")
    )
    return label_runs(combined, replace(FINAL_BARS, value="bar"), "trend").select(
        "symbol",
        F.col("first_ts").alias("ts"),
        "trend",
        *(f"first_value.{name}" for name in ("close", "series_ewma", "run_start")),
        F.col("last_value").alias("last"),
    )


def _run_starts(runs: DataFrame) -> DataFrame:
    """Return the first bar of each run that follows another, with the previous run's length."""
    end = F.col("last.values_seen") + 1
    prev_runs = runs.select(
        "symbol",
        end.alias("run_start"),
        (end - F.col("run_start")).alias("previous_run_bars"),
    )
    return runs.join(prev_runs, ["symbol", "run_start"]).drop("run_start", "last")


def _open_runs(runs: DataFrame) -> DataFrame:
    latest_runs = get_latest_rows(runs, FINAL_BARS)
    return latest_runs.select(
        "symbol", "ts", "trend", "last.series_ewma", "last.values_seen", "run_start"
    )
