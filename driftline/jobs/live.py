"""Streaming jobs.

Each job starts its queries and returns them as a :class:`~driftline.streaming.runner.RunningJob`. Queries run until
stopped or, with ``pace=ONCE_TRIGGER``, until all available input is processed. A job restarted with the same
``checkpoint`` directory resumes without losing or duplicating rows.

A checkpoint rejects a source that has since been replaced by a rerun, because its rows would be counted twice.

``feed`` is a directory of bar files (see :mod:`driftline.sources.feed`). ``bars`` and ``ticks`` are Parquet directories.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.functions.clock import floor_micros
from driftline.models.baselines import score_returns
from driftline.operators import detectors
from driftline.operators.dashboard import STORED_WINDOWS
from driftline.operators.ordering import dedupe_keep_last, get_latest_rows
from driftline.schemas import BAR_SCHEMA, TICK_SCHEMA
from driftline.session import repartition_by_keys
from driftline.settings import (
    BARS,
    DEFAULTS,
    FEED_BARS,
    LIVE_TRIGGER,
    TICKS,
    DetectorSettings,
    TriggerSettings,
    Series,
    duration_micros,
)
from driftline.sources.feed import (
    select_malformed_lines,
    observe_line_counts,
    parse_feed_lines,
    select_valid_bars,
    read_bar_stream,
)
from driftline.sources.files import stream_files
from driftline.sources.results import (
    keep_well_formed,
    read_committed_results,
    explode_result_lines,
    result_sink,
)
from driftline.sources.shared_files import split_batch_by_symbol
from driftline.sources.slices import has_matching_manifest, stream_time_slices
from driftline.sources.tables import read_table, stream_table
from driftline.storage import filesystem
from driftline.storage.keyed_table import KeyedTable
from driftline.storage.snapshots import write_once
from driftline.streaming import carried, trades
from driftline.streaming.cooldown import apply_alert_cooldown
from driftline.streaming.landing import land_batch
from driftline.streaming.pins import pin_setting, pin_source
from driftline.streaming.runner import (
    RunningJob,
    append_sink,
    update_sink,
    run_checkpointed,
    console_sink,
)

SUGGESTION_REFRESH = "10 seconds"

# Number of refreshes a read of a live table can span before the files it started reading may be deleted.
RETAINED_VERSIONS = 60

Format = Literal["csv", "parquet"]

_DETECTORS = {
    "zscore": detectors.detect_zscore,
    "bollinger": detectors.detect_bollinger,
    "ewma": detectors.detect_ewma,
    "combined": detectors.detect_combined,
}
_WINDOW_KEY = ["symbol", "window_end"]


def ingest_feed(
    spark: SparkSession,
    feed: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Append valid feed lines to a bar table, and quarantine malformed lines with their text and rejection reason."""
    lines = parse_feed_lines(
        stream_files(spark, pin_source(spark, feed, checkpoint), pace)
    )
    valid_df = select_valid_bars(observe_line_counts(lines))
    malformed_df = select_malformed_lines(lines)
    queries = [
        run_checkpointed(
            spark, append_sink(valid_df, output), f"{checkpoint}/bars", pace
        ),
        run_checkpointed(
            spark,
            append_sink(malformed_df, quarantine),
            f"{checkpoint}/quarantine",
            pace,
        ),
    ]

    def read_output() -> DataFrame:
        accepted_df = read_table(spark, output, valid_df.schema).withColumn(
            "status", F.lit("ok")
        )
        combined_df = accepted_df.unionByName(
            read_table(spark, quarantine, malformed_df.schema), allowMissingColumns=True
        )
        return combined_df.select(*lines.columns)

    return RunningJob(queries, read_output)


def watch_combined(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    source_format: Format = "csv",
    output_format: Format = "csv",
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Run all three detectors on a bar stream and append each finalized window to ``output`` exactly once.

    A CSV source is a feed or a directory written by ``export_bars``. CSV output is the input to the dashboard jobs.
    """
    windows = detectors.detect_combined(
        *_open_bar_stream(spark, source, source_format, checkpoint, pace), settings
    )
    if output_format == "parquet":
        return _start_append_job(windows, output, checkpoint, pace)
    query = run_checkpointed(spark, result_sink(windows, output), checkpoint, pace)
    return RunningJob([query], lambda: read_committed_results(spark, output))


def watch_by_symbol(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Run all three detectors on a streaming feed, finalizing windows by each symbol's own event time."""
    bars = read_bar_stream(spark, pin_source(spark, feed, checkpoint), pace)
    return _start_bar_recurrence(
        bars,
        carried.finalized_window_transform(settings),
        output,
        checkpoint,
        quarantine,
        pace,
    )


def watch(
    spark: SparkSession,
    source: str,
    detector: Literal["zscore", "bollinger", "ewma", "combined"],
    checkpoint: str,
    output: str | None = None,
    source_format: Format = "csv",
    every_report: bool = False,
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Run one detector on a bar stream and emit an update whenever new bars change a window.

    Updates are printed in full, or appended to ``output`` exactly once with an increasing ``revision``. Reading the
    job then returns each window's latest revision, or all revisions if ``every_report`` is set.
    """
    windows = _DETECTORS[detector](
        *_open_bar_stream(spark, source, source_format, checkpoint, pace), settings
    )
    if output is None:
        return RunningJob(
            [
                run_checkpointed(
                    spark, console_sink(windows), checkpoint, pace, holds_rows=False
                )
            ],
            None,
        )

    def write_revision(batch_df: DataFrame, batch_id: int) -> None:
        write_once(batch_df, f"{output}/revision={batch_id}")

    def read_output() -> DataFrame:
        revisions = read_table(spark, output, _with_revision(windows, 0).schema)
        if every_report:
            return revisions
        return dedupe_keep_last(
            repartition_by_keys(revisions, *_WINDOW_KEY), _WINDOW_KEY, ["revision"]
        ).drop("revision")

    filesystem.make_folder(spark, output)
    query = run_checkpointed(
        spark, update_sink(windows, write_revision), checkpoint, pace, holds_rows=False
    )
    return RunningJob([query], read_output)


def track_series_ewma(
    spark: SparkSession,
    bars: str,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    alpha: float = DEFAULTS.alpha,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Append each incoming bar with its symbol's running EWMA, without rereading historical data."""
    bar_stream = _open_table_stream(spark, bars, BAR_SCHEMA, checkpoint, pace)
    return _start_bar_recurrence(
        bar_stream,
        carried.running_ewma_transform(alpha),
        output,
        checkpoint,
        quarantine,
        pace,
    )


def track_trend_changes(
    spark: SparkSession,
    bars: str,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    alpha: float = DEFAULTS.alpha,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Append an event whenever a symbol's close crosses its running EWMA."""
    bar_stream = _open_table_stream(spark, bars, BAR_SCHEMA, checkpoint, pace)
    return _start_bar_recurrence(
        bar_stream,
        carried.trend_change_transform(alpha),
        output,
        checkpoint,
        quarantine,
        pace,
    )


def score_feed(
    spark: SparkSession,
    feed: str,
    models: str,
    output: str,
    checkpoint: str,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Score each incoming bar's return against the baselines published by ``learn_moves`` as of job startup."""
    bars = read_bar_stream(spark, pin_source(spark, feed, checkpoint), pace)
    scored_df = score_returns(bars, read_table(spark, models))
    output_df = scored_df.select(
        "file_path", "line_no", "symbol", "ts", "z_score", "is_anomaly"
    )
    return _start_append_job(output_df, output, checkpoint, pace)


def keep_suggestions(
    spark: SparkSession,
    results: str,
    output: str,
    checkpoint: str,
    buckets: int = 8,
    kept_versions: int = RETAINED_VERSIONS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Upsert each symbol's latest suggestion into a table as new result files arrive.

    The trigger interval is ten seconds unless ``pace`` overrides it. An older window never overwrites a newer one.
    Each micro-batch rewrites the buckets containing a changed symbol; ``buckets`` is fixed once the table exists.
    """
    table = KeyedTable(
        spark,
        output,
        ["symbol"],
        F.pmod(F.xxhash64("symbol"), F.lit(buckets)),
        kept_versions,
    )
    pin_setting(
        spark,
        f"{output}/_buckets",
        str(buckets),
        f"{output} was started with another number of buckets",
    )
    file_stream = stream_files(spark, pin_source(spark, results, checkpoint), pace)

    def build_suggestions(files_df: DataFrame) -> DataFrame:
        return detectors.with_signals(
            explode_result_lines(keep_well_formed(files_df)), tolerance=0
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(
            get_latest_rows(
                build_suggestions(split_batch_by_symbol(batch_df)), STORED_WINDOWS
            ),
            STORED_WINDOWS.order,
        )

    pace = replace(pace, interval=pace.interval or SUGGESTION_REFRESH)
    query = run_checkpointed(
        spark, update_sink(file_stream, upsert_batch), checkpoint, pace
    )
    return RunningJob(
        [query], lambda: table.read(build_suggestions(file_stream).schema)
    )


def land_ticks(
    spark: SparkSession,
    ticks: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Store each valid trade exactly once, even if late or duplicated, and quarantine the rest with a reason."""
    for folder in (output, quarantine):
        filesystem.make_folder(spark, folder)
    tick_stream = _open_table_stream(spark, ticks, TICK_SCHEMA, checkpoint, pace)
    writer = update_sink(
        tick_stream,
        lambda batch_df, _batch_id: land_batch(batch_df, output, quarantine),
    )
    return RunningJob(
        [run_checkpointed(spark, writer, checkpoint, pace)],
        lambda: read_table(spark, output, TICK_SCHEMA),
    )


def keep_windows(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    partition_length: str = "1 hour",
    kept_versions: int = RETAINED_VERSIONS,
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Upsert windowed trade aggregates into a table, including windows that are still open.

    Each partition spans ``partition_length``. A micro-batch rewrites only the partitions containing a changed window.
    """
    partition_expr = floor_micros("window_end", duration_micros(partition_length))
    table = KeyedTable(spark, output, _WINDOW_KEY, partition_expr, kept_versions)
    windows = _stream_trade_windows(spark, ticks, checkpoint, settings, pace).select(
        "symbol",
        "window_start",
        "window_end",
        "value_count",
        F.col("mean_close").alias("mean_price"),
        "latest_close",
        "z_score",
        "is_z_anomaly",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_with_revision(batch_df, batch_id))

    query = run_checkpointed(
        spark, update_sink(windows, upsert_batch), checkpoint, pace, holds_rows=False
    )
    return RunningJob([query], lambda: table.read(_with_revision(windows, 0).schema))


def ticks_to_indicators(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Aggregate trades into one-minute bars, compute indicators, and append each finalized window exactly once."""
    windows = trades.compute_bar_indicators(
        _open_table_stream(spark, ticks, TICK_SCHEMA, checkpoint, pace), settings
    )
    indicators = windows.withColumnRenamed("value_count", "bar_count").drop(
        "mean_close", "stddev_close"
    )
    return _start_append_job(indicators, output, checkpoint, pace)


def send_alerts(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    wait: str = "15 minutes",
    settings: DetectorSettings = DEFAULTS,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Append alerts for anomalous trade windows, with a per-symbol cooldown of ``wait``.

    Spark does not support custom state after an aggregation in the same query. One query therefore stages the flagged
    windows under ``checkpoint``, and a second reads them in whole micro-batches, which preserves their order.
    """
    staging_path = f"{checkpoint}/flagged_windows"
    windows = _stream_trade_windows(spark, ticks, checkpoint, settings, pace)
    anomalies = windows.filter("is_z_anomaly").select(
        *_WINDOW_KEY, "latest_close", "z_score"
    )
    staging_query = run_checkpointed(
        spark, append_sink(anomalies, staging_path), f"{checkpoint}/flagging", pace
    )
    if pace.once:
        staging_query.awaitTermination()
    alerts = apply_alert_cooldown(
        stream_table(spark, staging_path, anomalies.schema), wait
    )
    alert_query = run_checkpointed(
        spark, append_sink(alerts, output), f"{checkpoint}/alerting", pace
    )
    return RunningJob(
        [staging_query, alert_query], lambda: read_table(spark, output, alerts.schema)
    )


def report_silences(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    quiet: str = DEFAULTS.length,
    delay: str = DEFAULTS.delay,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Append a warning when a symbol has no trades for longer than ``quiet``, since its detectors then emit nothing."""
    tick_stream = _open_table_stream(spark, ticks, TICK_SCHEMA, checkpoint, pace)
    return _start_recurrence_job(
        trades.extract_heartbeats(tick_stream, delay),
        carried.feed_gap_transform(quiet, delay),
        output,
        checkpoint,
        pace,
    )


def report_ticks_outside_bar(
    spark: SparkSession,
    ticks: str,
    bars: str,
    output: str,
    checkpoint: str,
    delay: str = DEFAULTS.delay,
    salts: int = 4,
    pace: TriggerSettings = LIVE_TRIGGER,
) -> RunningJob:
    """Join the trade and bar streams and append each trade priced outside the range of its one-minute bar."""
    bar_stream = stream_table(
        spark, pin_source(spark, bars, checkpoint, "bars"), BAR_SCHEMA, pace
    )
    combined_stream = trades.union_ticks_and_ranges(
        _open_table_stream(spark, ticks, TICK_SCHEMA, checkpoint, pace), bar_stream
    )
    late_counts: list[int] = []
    transform = carried.outside_bar_transform(delay, salts, late_counts)
    pin_setting(
        spark,
        f"{checkpoint}/salts",
        str(salts),
        f"{checkpoint} was started with another number of salts",
    )
    job = _start_recurrence_job(combined_stream, transform, output, checkpoint, pace)
    return RunningJob(job.queries, job.read, late_counts)


def _open_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    checkpoint: str,
    pace: TriggerSettings,
) -> DataFrame:
    return stream_table(spark, pin_source(spark, path, checkpoint), schema, pace)


def _open_bar_stream(
    spark: SparkSession,
    source: str,
    source_format: Format,
    checkpoint: str,
    pace: TriggerSettings,
) -> tuple[DataFrame, Series]:
    path = pin_source(spark, source, checkpoint)
    if source_format == "parquet":
        return stream_table(spark, path, BAR_SCHEMA, pace), BARS
    if has_matching_manifest(spark, path, BAR_SCHEMA):
        return stream_time_slices(spark, path, BAR_SCHEMA, pace), BARS
    return read_bar_stream(spark, path, pace), FEED_BARS


def _start_bar_recurrence(
    bars: DataFrame,
    transform: carried.StatefulTransform,
    output: str,
    checkpoint: str,
    quarantine: str | None,
    pace: TriggerSettings,
) -> RunningJob:
    """Start a stateful transform over bars, writing late rows to ``quarantine`` (default: ``<checkpoint>/late``)."""
    return _start_recurrence_job(
        bars,
        transform,
        output,
        checkpoint,
        pace,
        carried.LateRowSink(quarantine or f"{checkpoint}/late"),
    )


def _start_recurrence_job(
    rows: DataFrame,
    transform: carried.StatefulTransform,
    output: str,
    checkpoint: str,
    pace: TriggerSettings,
    late_sink: carried.LateRowSink | None = None,
) -> RunningJob:
    spark = rows.sparkSession
    writer = carried.stateful_sink(
        rows, transform, output, f"{checkpoint}/carried", late_sink
    )
    filesystem.make_folder(spark, output)
    query = run_checkpointed(spark, writer, checkpoint, pace, holds_rows=False)

    def read_output() -> DataFrame:
        return read_table(spark, output, transform.output_schema).drop("batch")

    return RunningJob([query], read_output, late_sink.counts if late_sink else None)


def _stream_trade_windows(
    spark: SparkSession,
    ticks: str,
    checkpoint: str,
    settings: DetectorSettings,
    pace: TriggerSettings,
) -> DataFrame:
    clean_ticks = trades.clean_trade_stream(
        _open_table_stream(spark, ticks, TICK_SCHEMA, checkpoint, pace), settings.delay
    )
    return detectors.window_scores(clean_ticks, TICKS, settings)


def _with_revision(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("revision", F.lit(batch_id).cast("long"))


def _start_append_job(
    rows: DataFrame, output: str, checkpoint: str, pace: TriggerSettings
) -> RunningJob:
    spark = rows.sparkSession
    query = run_checkpointed(spark, append_sink(rows, output), checkpoint, pace)
    return RunningJob([query], lambda: read_table(spark, output, rows.schema))
