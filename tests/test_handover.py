"""Integration tests: each pipeline stage reads the upstream output without data loss or duplicates."""

import logging
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftline.jobs import dashboard, flow, ingest, live
from driftline.operators.bars import ohlcv_bars
from driftline.operators.detectors import detect_combined
from driftline.schemas import BAR_SCHEMA, TICK_SCHEMA, WATCHLIST_SCHEMA
from driftline.settings import BARS, FINAL_BARS, ONCE_TRIGGER
from driftline.sources.results import read_committed_results
from driftline.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.market import SYMBOLS
from tests.rows import (
    NAN,
    at,
    make_bar,
    append_parquet_file,
    make_df,
    make_tick,
    collect_tuples,
    write_files,
)
from tests.test_files import RAW_EXPORT_HEADER

LONG_SYMBOL = "株" * 300


def write_raw_export(output_dir, day, minutes, symbol="AAA"):
    lines = "".join(
        f"{at(minute).isoformat()},1,1,1,{100 + minute},1\n" for minute in minutes
    )
    write_files(output_dir, {f"{day}/{symbol}_ohlc.csv": RAW_EXPORT_HEADER + lines})
    os.utime(
        Path(output_dir, f"{day}/{symbol}_ohlc.csv"),
        ((at(0) + timedelta(days=day)).timestamp(),) * 2,
    )
    return output_dir


def test_trades_to_dashboard_matches_batch_results(spark, folder):
    symbols = [*SYMBOLS, LONG_SYMBOL]
    trades = [
        make_tick(i, i / 20, 100 + i % 7, symbols[i % len(symbols)]) for i in range(240)
    ]
    ticks_dir = append_parquet_file(folder("ticks"), trades, TICK_SCHEMA)
    watchlist_dir = append_parquet_file(
        folder("watchlist"),
        [{"symbol": symbol} for symbol in [*symbols, "SILENT"]],
        WATCHLIST_SCHEMA,
    )
    first_run_df, rerun_df = (
        flow.trades_to_dashboard(spark, ticks_dir, watchlist_dir, folder("flow"))
        for _ in range(2)
    )

    batch_df = detect_combined(
        ohlcv_bars(make_df(spark, trades, TICK_SCHEMA)), FINAL_BARS
    ).filter(F.col("window_end") <= at(9))
    assert_same_rows(
        read_committed_results(spark, folder("flow/results")),
        batch_df.drop("value_count"),
    )
    assert_same_rows(rerun_df, first_run_df)
    window_end_by_symbol = dict(
        collect_tuples(
            read_table(spark, folder("flow/suggestions")), "symbol", "window_end"
        )
    )
    assert window_end_by_symbol == dict.fromkeys(symbols, at(9)) | {"SILENT": None}

    suggestions_job = live.keep_suggestions(
        spark,
        folder("flow/results"),
        folder("kept"),
        folder("checkpoint"),
        pace=ONCE_TRIGGER,
    )
    for suggestions_df in (
        suggestions_job.wait().read(),
        dashboard.suggest_from_recent(spark, folder("flow/results")),
    ):
        assert dict(
            collect_tuples(suggestions_df, "symbol", "window_end")
        ) == dict.fromkeys(symbols, at(9))


def test_streaming_detection_on_exported_bars_matches_batch(spark, folder):
    rows = [
        make_bar(i, i / 9, [100.0, 103.5, NAN][i % 3], SYMBOLS[i % 10])
        for i in range(91)
    ]
    ingest.export_bars(
        spark, append_parquet_file(folder("bars"), rows, BAR_SCHEMA), folder("export")
    )
    job = live.watch_combined(
        spark,
        folder("export"),
        folder("results"),
        folder("checkpoint"),
        pace=ONCE_TRIGGER,
    ).wait()
    batch_df = detect_combined(make_df(spark, rows, BAR_SCHEMA), BARS).filter(
        F.col("window_end") <= at(8)
    )
    assert_same_rows(job.read(), batch_df.drop("value_count"))


def test_checkpoint_resumes_extended_feed_and_rejects_replaced_feed(spark, folder):
    def run_stream():
        paths = folder("feed"), folder("windows"), folder("checkpoint")
        return live.watch_combined(
            spark, *paths, output_format="parquet", pace=ONCE_TRIGGER
        ).wait()

    ingest.prepare_feed(
        spark, write_raw_export(folder("raw"), 0, range(6)), folder("feed")
    )
    run_stream()
    report_df = ingest.extend_feed(
        spark, write_raw_export(folder("raw"), 1, range(12)), folder("feed")
    )
    assert collect_tuples(report_df, *report_df.columns) == [
        (date(2024, 1, 2), 0, 6),
        (date(2024, 1, 3), 6, 6),
    ]
    assert [
        count
        for _, count in collect_tuples(run_stream().read(), "window_end", "value_count")
    ] == [1, 2, 3, 4, 5, 5, 5, 5, 5]
    assert collect_tuples(
        ingest.extend_feed(spark, folder("raw"), folder("feed"), ["2024-01-03"]),
        "added",
    ) == [(0,)]

    ingest.prepare_feed(spark, folder("raw"), folder("feed"))
    with pytest.raises(ValueError, match="has been replaced"):
        run_stream()


def test_lagging_symbol_is_not_dropped_as_late_data(spark, folder):
    write_raw_export(folder("raw"), 0, range(600, 604))
    write_raw_export(folder("raw"), 1, range(602, 606))
    write_raw_export(folder("raw"), 1, range(4), "BBB")
    for day in ("2024-01-02", "2024-01-03"):
        ingest.extend_feed(spark, folder("raw"), folder("feed"), [day])
        job = live.watch_by_symbol(
            spark,
            folder("feed"),
            folder("windows"),
            folder("checkpoint"),
            pace=ONCE_TRIGGER,
        ).wait()
    expected = [
        ("AAA", at(601), 1),
        ("AAA", at(602), 2),
        ("AAA", at(603), 3),
        ("BBB", at(1), 1),
    ]
    assert collect_tuples(job.read(), "symbol", "window_end", "value_count") == expected


def test_stage_reports_error_when_all_lines_are_rejected(spark, folder, caplog):
    # The malformed lines are synthetic test data.
    malformed_dir = write_files(folder("garbage"), {"AAA/AAA_ohlc.csv": "a;b\n" * 5})
    with pytest.raises(ValueError, match="all 2 lines"):
        ingest.prepare_feed(spark, malformed_dir, folder("feed"))
    with caplog.at_level(logging.ERROR):
        job = live.watch_combined(
            spark,
            malformed_dir,
            folder("results"),
            folder("checkpoint"),
            pace=ONCE_TRIGGER,
        ).wait()
    assert job.rejected_lines == 4 and "rejected all its 4 lines" in caplog.text
