"""Tests for batch job outputs and idempotency."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from driftline.jobs import dashboard, detect, ingest
from driftline.operators.detectors import detect_combined
from driftline.schemas import (
    BAR_SCHEMA,
    FEED_LINE_SCHEMA,
    TICK_SCHEMA,
    WATCHLIST_SCHEMA,
)
from driftline.settings import BARS, DetectorSettings
from driftline.sources.feed import read_feed
from driftline.sources.tables import load_table, read_table, table_path
from driftline.storage.snapshots import current
from tests.comparing import assert_same_rows
from tests.rows import (
    NAN,
    at,
    make_bar,
    make_minute_bars,
    append_parquet_file,
    make_tick,
    collect_tuples,
    write_files,
)
from tests.test_files import FIRST_WINDOW_LINE, RAW_EXPORT_HEADER, THIRD_WINDOW_LINE


def test_acquire_bars_filters_to_selected_symbols_and_latest_dates(spark, folder):
    rows = [
        make_tick(1, -1440, 50),
        make_tick(3, 0, 11),
        make_tick(2, 0, 10, shares=None),
        make_tick(4, 4.5, 9),
        make_tick(4, 4.5, 9),
        make_tick(5, 5, 12),
        make_tick(6, 1440, NAN),
        make_tick(7, 1440, 70, "BBB"),
    ]
    ticks_dir = append_parquet_file(folder("ticks"), rows, TICK_SCHEMA)
    ingest.acquire_bars(spark, ticks_dir, folder("raw"))
    bars_df = ingest.acquire_bars(
        spark,
        ticks_dir,
        folder("raw"),
        ["AAA"],
        None,
        "5 minutes",
        "1 day",
        folder("feed"),
    )
    assert collect_tuples(bars_df, *bars_df.columns) == [
        ("AAA", at(0), 10, 11, 9, 9, 20, 3),
        ("AAA", at(5), 12, 12, 12, 12, 10, 1),
    ]
    assert collect_tuples(read_feed(spark, folder("feed")), "symbol", "adj_close") == [
        ("AAA", 9),
        ("AAA", 12),
    ]


def test_missing_input_dir_raises_instead_of_writing_empty_feed(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.prepare_feed(spark, folder("mistyped"), folder("feed"))


def test_prepared_feed_matches_returned_bars_after_rerun(spark, hostile_dir, folder):
    for _ in range(2):
        bars_df = ingest.prepare_feed(
            spark, table_path(hostile_dir, "raw_exports"), folder("feed")
        )
    columns = ["symbol", *FEED_LINE_SCHEMA.names]
    assert_same_rows(
        read_feed(spark, folder("feed")).select(*columns), bars_df.select(*columns)
    )


def test_bars_are_accepted_or_quarantined_with_all_columns(spark, folder):
    rows = [
        make_bar(1, 0, 10),
        make_bar(2, 0, 10, "aaa"),
        make_bar(3, 0.5, 10),
        make_bar(4, 0, 10, open=NAN),
        make_bar(5, 0, 10, volume=-1.0),
    ]
    watchlist_dir = append_parquet_file(
        folder("watchlist"), [{"symbol": "AAA"}], WATCHLIST_SCHEMA
    )
    ingest.validate_bars(
        spark,
        append_parquet_file(folder("bars"), rows, BAR_SCHEMA),
        watchlist_dir,
        folder("checked"),
    )
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{current(spark, folder('checked'))}/shelf={partition}")
        for partition in ("accepted", "quarantine")
    )
    assert collect_tuples(accepted_df, "bar_id") == [(1,)]
    assert quarantine_df.columns == [*BAR_SCHEMA.names, "verdict"]
    rejection_reasons = dict(collect_tuples(quarantine_df, "bar_id", "verdict"))
    assert rejection_reasons == {
        2: "unknown_symbol",
        3: "off_minute",
        4: "bad_range",
        5: "bad_volume",
    }


def test_merge_exports_is_idempotent(spark, folder):
    ingest.load_history(
        spark,
        append_parquet_file(folder("bars"), make_minute_bars([10, 10, 10]), BAR_SCHEMA),
        folder("history"),
    )
    lines = "".join(
        f"2024-01-02 14:3{minute}:00,10,10,10,{9 + minute},100\n"
        for minute in (1, 2, 3)
    )
    raw_dir = write_files(folder("raw"), {"AAA_ohlc.csv": RAW_EXPORT_HEADER + lines})
    first_run_df, rerun_df = (
        ingest.merge_exports(spark, raw_dir, folder("history")) for _ in range(2)
    )
    assert [
        outcome for _, outcome in collect_tuples(first_run_df, "ts", "outcome")
    ] == ["kept", "unchanged", "updated", "inserted"]
    assert [outcome for _, outcome in collect_tuples(rerun_df, "ts", "outcome")] == [
        "kept"
    ] + ["unchanged"] * 3
    assert_same_rows(
        first_run_df.drop("outcome"),
        ingest.bar_history_table(spark, folder("history")).read(),
    )


def test_backfill_is_idempotent_and_matches_full_recompute(spark, hostile_dir, folder):
    bars_path = table_path(hostile_dir, "bars")
    settings = DetectorSettings(length="7 minutes", slide="3 minutes")
    expected_table = detect_combined(
        load_table(spark, hostile_dir, "bars"), BARS, settings
    ).toArrow()
    detect.store_punctual_windows(
        spark, bars_path, folder("windows"), settings=settings
    )
    for _ in range(2):
        backfilled_df = detect.backfill_late_windows(
            spark, bars_path, folder("windows"), settings=settings
        )
        assert 0 < backfilled_df.count() < expected_table.num_rows
        assert_same_rows(
            detect.window_table(spark, folder("windows")).read(), expected_table
        )


def test_invalid_profiles_and_their_symbols_are_reported(spark, hostile_dir, folder):
    bars_path, watchlist_path, profiles_path = (
        table_path(hostile_dir, name)
        for name in ("bars", "watchlist", "detector_profiles")
    )
    detect.detect_by_profile(
        spark, bars_path, watchlist_path, profiles_path, folder("symbols")
    )
    detect.sweep_profiles(spark, bars_path, profiles_path, folder("profiles"))
    invalid_profiles = [
        (4, "slide is longer than the window"),
        (5, "z_threshold is not a positive number"),
    ]
    assert (
        collect_tuples(read_table(spark, folder("profiles")), "profile_id", "problem")
        == invalid_profiles
    )
    assert collect_tuples(
        read_table(spark, folder("symbols")), "profile_id", "problem"
    ) == [*invalid_profiles, (99, "no such profile")]


def test_exports_to_suggestions_is_idempotent(spark, folder):
    lines = [
        f"2024-01-02 14:3{minute}:00,1,1,1,{100 + minute},1\n" for minute in range(8)
    ]
    files = {
        "AAA_ohlc.csv": RAW_EXPORT_HEADER + "".join(lines * 2),
        "BBB_ohlc.csv": RAW_EXPORT_HEADER + lines[0],
        "CCC_ohlc.csv": "",
    }
    raw_dir = write_files(folder("raw"), files)
    for _ in range(2):
        trends_df = detect.exports_to_suggestions(
            spark, raw_dir, folder("feed"), folder("results")
        )
        assert collect_tuples(
            trends_df, "symbol", "bar_count", "window_end", "trend"
        ) == [
            ("AAA", 8, at(5), "bullish"),
            ("BBB", 1, None, "waiting for data"),
            ("CCC", 0, None, "waiting for data"),
        ]
    chart_table = dashboard.chart(spark, folder("results")).toArrow()
    assert chart_table["window_end"].to_pylist() == [
        at(minute) for minute in range(1, 6)
    ]


def test_compaction_and_audit_do_not_modify_result_files(spark, folder):
    # The malformed file is synthetic test data.
    files = {
        "AAA/0.csv": f"{FIRST_WINDOW_LINE}\n{THIRD_WINDOW_LINE}\n",
        "AAA/1.csv": THIRD_WINDOW_LINE,
        "AAA/2.csv": "oops",
    }
    results_dir = write_files(folder("results"), files)
    for _ in range(2):
        dashboard.compact_results(spark, results_dir, folder("table"))
    dashboard.check_results(spark, results_dir, folder("quarantine"))

    assert collect_tuples(read_table(spark, folder("table")), "window_end") == [
        (at(1),),
        (at(3),),
    ]
    assert Path(current(spark, folder("table")), "trade_date=2024-01-02").is_dir()
    assert collect_tuples(
        read_table(spark, folder("quarantine")), "content", "verdict"
    ) == [("oops", "wrong_width")]
    assert {name: Path(results_dir, name).read_text() for name in files} == files


def test_dashboard_shows_waiting_status_without_results(spark, folder):
    watchlist_dir = append_parquet_file(
        folder("watchlist"), [{"symbol": "AAA"}], WATCHLIST_SCHEMA
    )
    suggestions_df = dashboard.suggest(spark, folder("results"), watchlist_dir)
    assert collect_tuples(suggestions_df, "symbol", "message") == [
        ("AAA", "waiting for data")
    ]
    assert dashboard.chart(spark, folder("results")).collect() == []
