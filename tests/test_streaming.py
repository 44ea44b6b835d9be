"""Tests for streaming jobs: late data, restarts, retries and state management."""

import json
import os
import re
import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pytest import approx

from driftline.jobs import dashboard, flow, learn, live
from driftline.operators.detectors import detect_combined, with_signals
from driftline.plans import streams
from driftline.plans.catalog import load_reference_sql
from driftline.schemas import BAR_SCHEMA, FEED_HEADER, TICK_SCHEMA, WATCHLIST_SCHEMA
from driftline.settings import (
    BARS,
    ZERO_INTERVAL_TRIGGER,
    ONCE_TRIGGER,
    DetectorSettings,
    TriggerSettings,
    Series,
)
from driftline.sources.feed import read_feed
from driftline.sources.tables import load_table, read_table, stream_table, table_path
from driftline.streaming import replay
from driftline.streaming.runner import append_sink, run_checkpointed
from tests import plain
from tests.comparing import assert_same_rows
from tests.market import SESSION_MINUTES, SESSION_STARTS
from tests.rows import (
    NAN,
    at,
    make_bar,
    make_minute_bars,
    append_parquet_file,
    collect_dicts,
    make_tick,
    collect_tuples,
    write_files,
)
from tests.test_files import FIRST_WINDOW_LINE, THIRD_WINDOW_LINE

HEADER = ",".join(FEED_HEADER)


@pytest.fixture
def job(spark, folder):
    """Bind a job to the test's input, output and checkpoint paths, returning a callable that starts a new run."""

    def bind(job_fn, **options):
        Path(folder("inbox")).mkdir(exist_ok=True)
        paths = {"output": folder("output"), "checkpoint": folder("checkpoint")}
        return partial(job_fn, spark, folder("inbox"), **paths, **options)

    return bind


@pytest.fixture
def restarts(folder):
    """Write each batch to the input directory, restarting the job for each one, and return the last run."""

    def run_batches(start_job, schema, *batches):
        for rows in batches:
            append_parquet_file(folder("inbox"), rows, schema)
            job_run = start_job(pace=ONCE_TRIGGER).wait()
        return job_run

    return run_batches


def make_feed_csv(minute, close, open_price=100):
    return f"{HEADER}\n{at(minute).isoformat(' ')},{open_price},1,1,{close},{close},5\n"


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_combined_job_tolerates_corrupt_files_and_restarts(spark, job, folder):
    start_job = job(live.watch_combined, pace=ONCE_TRIGGER)
    # The corrupt files are synthetic test data.
    corrupt_files = {
        "AAA/empty.csv": "",
        "AAA/cut.csv": make_feed_csv(90, 1)[:70],
        "AAA/row.csv.tmp": make_feed_csv(90, 1),
    }
    write_files(
        folder("inbox"),
        corrupt_files
        | {f"AAA/row_{i}.csv": make_feed_csv(i, 100 + i) for i in range(8)},
    )
    assert start_job().wait().read().count() == 5
    assert start_job().wait().read().count() == 5

    write_files(folder("inbox"), {"BBB/row_0.csv": make_feed_csv(20, 7)})
    windows = collect_dicts(start_job().wait().read(), "window_end")
    assert [row["window_end"] for row in windows] == [
        at(minute) for minute in range(1, 13)
    ]
    assert windows[7]["ewma"] == approx(
        plain.reference_ewma([103, 104, 105, 106, 107])[-1]
    )

    shutil.copytree(
        next(Path(folder("output")).glob("batch=*")),
        Path(folder("output"), "_draft-left-by-a-crash"),
    )
    delete_last_commit(folder("checkpoint"))
    assert start_job().wait().read().count() == len(windows)
    assert collect_tuples(
        dashboard.suggest(spark, folder("output")), "symbol", "window_end"
    ) == [("AAA", at(12))]


def test_late_bar_updates_only_open_windows(job, folder):
    batches = [[0, 1, 2, 3, 4], [10], [1, 6], [20]]
    with job(
        live.watch_combined, source_format="parquet", output_format="parquet"
    )() as job_run:
        for i, minutes in enumerate(batches):
            append_parquet_file(
                folder("inbox"),
                [
                    make_bar(100 * i + minute, minute, 100 + minute)
                    for minute in minutes
                ],
                BAR_SCHEMA,
            )
            job_run.catch_up()
    windows = {row["window_end"]: row for row in collect_dicts(job_run.read())}
    assert [windows[at(minute)]["value_count"] for minute in range(1, 12)] == [
        1,
        2,
        3,
        4,
        5,
        4,
        3,
        2,
        2,
        1,
        2,
    ]
    assert (windows[at(11)]["latest_close"], windows[at(11)]["ewma"]) == (
        110,
        approx(107.2),
    )
    assert (job_run.input_rows, job_run.dropped_late) == (9, 7)


def test_streaming_detector_matches_batch_for_custom_series(spark, hostile_dir, folder):
    sensor_series = Series(
        keys=("site", "sensor"), ts="measured_at", value="temperature"
    )
    settings = DetectorSettings(
        length="1 hour",
        slide="10 minutes",
        delay="0 seconds",
        threshold=3,
        min_periods=2,
    )

    def detect(ticks_df):
        readings_df = ticks_df.selectExpr(
            "venue AS site",
            "symbol AS sensor",
            "ts AS measured_at",
            "price AS temperature",
        )
        return with_signals(
            detect_combined(readings_df, sensor_series, settings), threshold=3
        )

    stream_df = detect(
        stream_table(spark, table_path(hostile_dir, "ticks"), TICK_SCHEMA)
    )
    run_checkpointed(
        spark,
        append_sink(stream_df, folder("output")),
        folder("checkpoint"),
        ONCE_TRIGGER,
    ).awaitTermination()
    session_end = SESSION_STARTS[-1] + timedelta(minutes=SESSION_MINUTES)
    expected_df = detect(load_table(spark, hostile_dir, "ticks")).filter(
        F.col("window_end") < session_end
    )
    assert_same_rows(read_table(spark, folder("output")), expected_df)


def test_updated_window_is_emitted_again(spark, job, restarts, folder):
    start_job = job(live.watch, detector="bollinger", source_format="parquet")
    job_run = restarts(
        start_job,
        BAR_SCHEMA,
        [make_bar(1, 0, 102.43)],
        [make_bar(bar_id, 0.5, 102.43) for bar_id in range(2, 6)],
    )
    assert read_table(spark, folder("output")).count() == 10
    assert (
        collect_tuples(job_run.read(), "upper_band", "lower_band", "is_band_anomaly")
        == [(102.43, 102.43, False)] * 5
    )


def test_zscore_console_job_prints_all_windows_without_buffering_values_in_state(
    spark, folder, capsys
):
    symbols = [f"{'LONG' * 10}{i}" for i in range(30)]
    feed_path = write_files(
        folder("feed"),
        {f"{symbol}/row_0.csv": make_feed_csv(0, 100) for symbol in symbols},
    )
    assert (
        live.watch(spark, feed_path, "zscore", folder("checkpoint"), pace=ONCE_TRIGGER)
        .wait()
        .read
        is None
    )
    printed_symbols = [
        line.split(" | ")[0]
        for line in capsys.readouterr().out.splitlines()
        if "100.0" in line
    ]
    assert sorted(printed_symbols) == sorted(symbols * 5)
    state_schema = next(Path(folder("checkpoint")).rglob("schema")).read_bytes()
    assert b"m2" in state_schema and b'"buf"' not in state_schema


def test_malformed_lines_are_quarantined_once(spark, job, folder):
    start_job = job(
        live.ingest_feed, quarantine=folder("quarantine"), pace=ONCE_TRIGGER
    )
    # The malformed lines are synthetic test data.
    for i, malformed_line in enumerate(["1,2\n", "noon,1,1,1,1,1,1\n"]):
        write_files(
            folder("inbox"),
            {f"AAA/row_{i}.csv": make_feed_csv(i, 100) + malformed_line},
        )
        start_job().wait()
    assert collect_tuples(read_table(spark, folder("output")), "ts") == [
        (at(0),),
        (at(1),),
    ]
    assert collect_tuples(
        read_table(spark, folder("quarantine")), "line_text", "status", "line_no"
    ) == [
        ("1,2", "wrong_width", 3),
        ("noon,1,1,1,1,1,1", "bad_time", 3),
    ]


@pytest.mark.parametrize(("max_file_age", "bars"), [(None, 2), ("7 days", 1)])
def test_month_old_file_is_ingested_unless_max_file_age_is_set(
    job, folder, max_file_age, bars
):
    start_job = job(
        live.ingest_feed,
        quarantine=folder("quarantine"),
        pace=TriggerSettings(once=True, max_file_age=max_file_age),
    )
    for i, age_seconds in enumerate([0, 30 * 86_400]):
        write_files(folder("inbox"), {f"AAA/row_{i}.csv": make_feed_csv(i, 100)})
        os.utime(
            Path(folder("inbox"), f"AAA/row_{i}.csv"), (time.time() - age_seconds,) * 2
        )
        job_run = start_job().wait()
    assert job_run.read().count() == bars


def test_late_bar_is_quarantined_without_affecting_trend(spark, job, restarts, folder):
    bars = make_minute_bars([100, 100, 101, 102, 103, 90])
    start_job = job(live.track_trend_changes, quarantine=folder("late"))
    job_run = restarts(start_job, BAR_SCHEMA, bars[:4], [make_bar(50, 2, 1), *bars[4:]])
    assert collect_tuples(job_run.read(), "ts", "trend", "previous_run_bars") == [
        (at(2), "bullish", 2),
        (at(5), "bearish", 3),
    ]
    assert (
        job_run.dropped_late,
        collect_tuples(read_table(spark, folder("late")), "bar_id"),
    ) == (1, [(50,)])


def test_running_job_retains_only_two_latest_state_snapshots(job, folder):
    with job(live.track_series_ewma)() as job_run:
        for row in make_minute_bars([100, 101, 102]):
            append_parquet_file(folder("inbox"), [row], BAR_SCHEMA)
            job_run.catch_up()
    assert sorted(
        path.name for path in Path(folder("checkpoint"), "carried").iterdir()
    ) == ["batch=1", "batch=2"]


def test_ewma_state_persists_across_restarts(job, restarts):
    closes = [100, 102, 101, 105, 103]
    bars = make_minute_bars(closes)
    job_run = restarts(
        job(live.track_series_ewma),
        BAR_SCHEMA,
        bars[1::-1],
        [*bars[:1:-1], make_bar(9, 3, NAN)],
    )
    assert collect_tuples(job_run.read(), "bars_seen", "series_ewma") == [
        (bars_seen, approx(ewma))
        for bars_seen, ewma in enumerate(plain.reference_ewma(closes), 1)
    ]


def test_trend_state_persists_across_restarts(job, restarts):
    bars = make_minute_bars([100, 100, 101, 102, 103, 90, 120])
    job_run = restarts(
        job(live.track_trend_changes),
        BAR_SCHEMA,
        [*bars[:4], make_bar(-1, 1, 500)],
        bars[4:],
    )
    assert collect_tuples(job_run.read(), "ts", "trend", "previous_run_bars") == [
        (at(2), "bullish", 2),
        (at(5), "bearish", 3),
        (at(6), "bullish", 1),
    ]


def test_alert_cooldown_persists_across_restarts(job, restarts):
    def make_spike(minute):
        return [
            make_tick(10 * minute + i, minute + i / 10, 110 if i == 6 else 100)
            for i in range(7)
        ]

    start_job = job(live.send_alerts, settings=DetectorSettings(length="1 minute"))
    job_run = restarts(
        start_job,
        TICK_SCHEMA,
        make_spike(0) + make_spike(5) + make_spike(14),
        make_spike(14) + make_spike(15) + make_spike(29) + make_spike(60),
    )
    assert collect_tuples(job_run.read(), "window_end", "suppressed_before") == [
        (at(1), 0),
        (at(16), 2),
    ]


def test_inactivity_is_reported_without_waiting_for_symbols_next_trade(job, restarts):
    first_batch = [
        make_tick(1, 0, 10),
        make_tick(2, 5, None),
        make_tick(2, 5, None),
        make_tick(3, 11.9, 10, "BBB"),
    ]
    start_job = job(live.report_silences)
    assert restarts(start_job, TICK_SCHEMA, first_batch).read().collect() == []
    warnings_df = restarts(start_job, TICK_SCHEMA, [make_tick(4, 12, 10, "BBB")]).read()
    assert collect_tuples(warnings_df, *warnings_df.columns) == [
        ("AAA", at(0), at(5), 2)
    ]


def test_inactivity_timeout_has_microsecond_precision(job, restarts):
    time_offsets = {"AAA": (0, 500), "BBB": (0, 501), "CCC": (7, 500)}
    ticks = [
        make_tick(
            tick_id, 0, 10, symbol, ts=at(minute) + timedelta(microseconds=micros)
        )
        for tick_id, (symbol, (minute, micros)) in enumerate(time_offsets.items())
    ]
    assert collect_tuples(
        restarts(job(live.report_silences), TICK_SCHEMA, ticks).read(), "symbol"
    ) == [("AAA",)]


def test_ticks_join_bars_regardless_of_arrival_order(job, restarts, folder):
    bars_path = append_parquet_file(folder("bars"), [make_bar(1, 0, 10)], BAR_SCHEMA)
    start_job = job(live.report_ticks_outside_bar, bars=bars_path)
    restarts(start_job, TICK_SCHEMA, [make_tick(1, 1.25, 30)])
    append_parquet_file(bars_path, [make_bar(2, 0.5, 20)], BAR_SCHEMA)
    job_run = restarts(
        start_job,
        TICK_SCHEMA,
        [
            make_tick(1, 1.25, 30),
            make_tick(2, 0.75, 15),
            make_tick(3, 0, 10),
            make_tick(4, 1.5, 99),
        ],
    )
    assert collect_tuples(job_run.read(), "tick_id", "bar_id", "side") == [
        (1, 2, "above"),
        (2, 1, "above"),
        (2, 2, "below"),
    ]


def test_join_state_evicts_rows_that_can_no_longer_match(spark, job, restarts, folder):
    start_job = job(live.report_ticks_outside_bar, bars=folder("bars"))
    append_parquet_file(
        folder("bars"), [make_bar(1, 0, 10), make_bar(2, 10, 10)], BAR_SCHEMA
    )
    restarts(
        start_job,
        TICK_SCHEMA,
        [make_tick(1, 0.5, 11), make_tick(2, 10.5, 11), make_tick(3, 11.5, 9)],
    )
    append_parquet_file(folder("bars"), [make_bar(3, 11, 10)], BAR_SCHEMA)
    restarts(start_job, TICK_SCHEMA, [make_tick(2, 10.5, 11), make_tick(4, 10.25, 9)])
    state_df = spark.read.parquet(f"{folder('checkpoint')}/carried/batch=1")
    assert collect_tuples(state_df, "ts")[0] == (at(10),)
    assert (
        restarts(
            start_job, TICK_SCHEMA, [make_tick(1, 0.5, 11), make_tick(5, 11.75, 12)]
        ).dropped_late
        == 1
    )
    delete_last_commit(folder("checkpoint"))
    assert collect_tuples(
        start_job(pace=ONCE_TRIGGER).wait().read(), "tick_id", "bar_id"
    ) == [(1, 1), (2, 2), (3, 3), (4, 2), (5, 3)]


def test_minute_bar_stays_open_across_restart(job, restarts):
    start_job = job(live.ticks_to_indicators)
    job_run = restarts(
        start_job,
        TICK_SCHEMA,
        [make_tick(1, 0.1, 90), make_tick(2, 1.5, 104)],
        [make_tick(3, 0.9, 100), make_tick(4, 4, 1)],
    )
    assert collect_tuples(job_run.read(), "window_end", "bar_count", "ewma") == [
        (at(1), 1, 100),
        (at(2), 2, approx(101.2)),
    ]


def test_ticks_are_written_exactly_once_despite_duplicates_late_data_and_retry(
    spark, job, restarts, folder
):
    start_job = job(live.land_ticks, quarantine=folder("quarantine"))
    first_batch = [
        make_tick(1, 0, 10),
        make_tick(1, 0, 10),
        make_tick(2, 9000, 10),
        make_tick(3, None, 10),
    ]
    restarts(start_job, TICK_SCHEMA, first_batch)
    uncommitted_dir = Path(
        folder("output"),
        "_temporary/0/task_202401020000_0001_m_000000/trade_date=2024-01-02",
    )
    append_parquet_file(
        str(uncommitted_dir / "half_hour=29"), [make_tick(4, 0, 10)], TICK_SCHEMA
    )
    restarts(
        start_job, TICK_SCHEMA, [*first_batch, make_tick(4, 0, 10), make_tick(5, 0, -1)]
    )
    delete_last_commit(folder("checkpoint"))
    retry_run = start_job(pace=ONCE_TRIGGER).wait()
    assert retry_run.input_rows > 0
    assert collect_tuples(retry_run.read(), "tick_id") == [(1,), (2,), (4,)]
    assert collect_tuples(
        read_table(spark, folder("quarantine")), "tick_id", "reason"
    ) == [(3, "no_time"), (5, "bad_price")]


def test_window_table_upsert_is_idempotent_on_retry(job, restarts, folder):
    start_job = job(live.keep_windows, settings=DetectorSettings(length="1 minute"))
    restarts(
        start_job,
        TICK_SCHEMA,
        [make_tick(1, 0.5, 10), make_tick(2, 1, 20)],
        [make_tick(1, 0.5, 10), make_tick(3, 0, 30)],
    )
    delete_last_commit(folder("checkpoint"))
    retry_run = start_job(pace=ONCE_TRIGGER).wait()
    assert retry_run.input_rows > 0
    updated, unchanged = collect_dicts(retry_run.read(), "window_end")
    assert (updated["value_count"], updated["mean_price"], updated["latest_close"]) == (
        2,
        20,
        10,
    )
    assert updated["revision"] > unchanged["revision"]


def test_older_window_does_not_overwrite_current_suggestion(job, folder):
    start_job = job(live.keep_suggestions, pace=ONCE_TRIGGER)
    for files in (
        {"AAA/part-0.csv": THIRD_WINDOW_LINE},
        {"AAA/part-1.csv": FIRST_WINDOW_LINE, "BBB/part-0.csv": FIRST_WINDOW_LINE},
    ):
        write_files(folder("inbox"), files)
        job_run = start_job().wait()
    assert collect_tuples(job_run.read(), "symbol", "window_end") == [
        ("AAA", at(3)),
        ("BBB", at(1)),
    ]


def test_feed_is_scored_with_saved_models(spark, job, folder):
    history = [make_bar(i, i, 101 if i % 2 else 99, open=100.0) for i in range(30)]
    learn.learn_moves(
        spark,
        append_parquet_file(folder("history"), history, BAR_SCHEMA),
        folder("models"),
    )
    start_job = job(live.score_feed, models=folder("models"), pace=ONCE_TRIGGER)
    for files in (
        {"AAA/0.csv": make_feed_csv(0, 100.5)},
        {"AAA/1.csv": make_feed_csv(1, 105), "BBB/0.csv": make_feed_csv(2, 105)},
    ):
        write_files(folder("inbox"), files)
        job_run = start_job().wait()
    assert collect_tuples(job_run.read(), "ts", "is_anomaly") == [
        (at(0), False),
        (at(1), True),
        (at(2), None),
    ]


def test_stream_failure_raises_and_leaves_no_active_queries(spark, job, folder):
    start_job = job(live.send_alerts, pace=ZERO_INTERVAL_TRIGGER)
    # The corrupt file is synthetic test data.
    write_files(folder("inbox"), {"broken.parquet": "this is no Parquet file"})
    with pytest.raises(Exception, match="broken.parquet"):
        start_job().wait()
    assert spark.streams.active == []


def test_replay_splits_large_table_into_more_batches_without_data_loss(
    spark, hostile_dir, monkeypatch
):
    assert (
        len(replay.replay_in_time_order(spark, hostile_dir, ["ticks"]).deliveries) == 2
    )
    monkeypatch.setattr(
        replay,
        "BYTES_PER_TASK",
        Path(table_path(hostile_dir, "ticks")).stat().st_size // 20,
    )
    staged_paths = [
        source
        for ((source, _),) in replay.replay_in_time_order(
            spark, hostile_dir, ["ticks"]
        ).deliveries
    ]
    assert len(staged_paths) == 3
    assert_same_rows(
        spark.read.parquet(*staged_paths), load_table(spark, hostile_dir, "ticks")
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, job, restarts, folder
):
    restarts(job(live.report_silences), TICK_SCHEMA, [make_tick(1, 0, 10)])
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    offset_metadata = json.loads(
        Path(folder("checkpoint"), "offsets", "0").read_text().splitlines()[1]
    )
    assert "RocksDB" in offset_metadata["conf"][provider_key]
    assert spark.conf.get(provider_key, None) is None


def test_end_to_end_pipeline_streams_large_feed_in_multiple_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(replay, "BYTES_PER_TASK", 1)
    ticks = [make_tick(minute, minute, 10 + minute) for minute in (25, 29, 30, 36)]
    ticks_path = append_parquet_file(folder("ticks"), ticks, TICK_SCHEMA)
    watchlist_path = append_parquet_file(
        folder("watchlist"), [{"symbol": "AAA"}], WATCHLIST_SCHEMA
    )
    chart_df = flow.trades_to_dashboard(
        spark, ticks_path, watchlist_path, folder("output")
    )
    expected_ewmas = [35] * 4 + [36.2] + [39.3] * 4
    assert collect_tuples(chart_df, "window_end", "ewma") == [
        (at(end), approx(ewma)) for end, ewma in enumerate(expected_ewmas, 26)
    ]
    assert len(list(Path(folder("output")).glob("results/v*/batch=*"))) == 2
    assert read_feed(spark, f"{folder('output')}/feed").count() == 4


def test_streaming_bars_are_shuffled_before_window_expansion(spark, folder, capsys):
    bars_df = stream_table(
        spark,
        append_parquet_file(folder("inbox"), make_minute_bars([10] * 8), BAR_SCHEMA),
        BAR_SCHEMA,
    )
    query = run_checkpointed(
        spark,
        append_sink(detect_combined(bars_df, BARS), folder("output")),
        folder("state"),
        ONCE_TRIGGER,
    )
    query.awaitTermination()
    query.explain()
    assert re.findall(r"[-)] (Expand|Exchange)\b", capsys.readouterr().out) == [
        "Exchange",
        "Expand",
        "Exchange",
    ]
    assert collect_tuples(read_table(spark, folder("output")), "value_count") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
