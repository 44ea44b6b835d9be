"""Tests for reading and writing text files on disk. The malformed lines and files are synthetic."""

import os
from collections import Counter
from pathlib import Path

import pytest

from driftline.operators.detectors import detect_combined
from driftline.schemas import BAR_SCHEMA, FEED_LINE_SCHEMA, RESULT_LINE_SCHEMA
from driftline.settings import BARS
from driftline.sources import exports, feed, results, shared_files, slices
from driftline.sources.files import read_files
from driftline.storage.snapshots import current
from tests.comparing import assert_same_rows
from tests.market import SYMBOLS
from tests.rows import (
    INF,
    NAN,
    at,
    make_bar,
    make_minute_bars,
    make_df,
    collect_dicts,
    collect_tuples,
    write_files,
)

RAW_EXPORT_HEADER = (
    "Field,Open,High,Low,Close,Volume\nSymbol,AAA,AAA,AAA,AAA,AAA\nDatetime,,,,,\n"
)
FIRST_WINDOW_LINE = "2024-01-02T14:26:00.000Z,2024-01-02T14:31:00.000Z,100.0,100.0,,,,,"
THIRD_WINDOW_LINE = "2024-01-02T14:28:00.000Z,2024-01-02T14:33:00.000Z,101.0,100.72,0.0,false,103.0,99.0,TRUE"


def test_export_columns_are_parsed_by_position(spark, folder):
    lines = "2024-01-02 14:30:00+00:00,99.5,101,99,100.0,1200\r\n\r\noops\r\n2024-01-02 09:31:00-05:00,1,2,3,n/a,900"
    raw_dir = write_files(
        folder("raw"),
        {
            "2024-01-03/A+B_ohlc.csv": RAW_EXPORT_HEADER + lines,
            "2024-01-03/BBB_ohlc.csv": "",
        },
    )
    assert collect_tuples(
        exports.read_raw_bars(spark, raw_dir),
        "symbol",
        "line_no",
        "ts",
        "open",
        "close",
        "adj_close",
    ) == [
        ("A+B", 4, at(0), 99.5, 100.0, 100.0),
        ("A+B", 7, at(1), 1.0, None, None),
    ]
    swapped_df = exports.read_raw_bars(
        spark, raw_dir, ["ts", "close", "high", "low", "open", "volume"]
    )
    assert collect_tuples(swapped_df, "ts", "close") == [(at(0), 99.5), (at(1), 1.0)]
    with pytest.raises(ValueError):
        exports.read_raw_bars(spark, raw_dir, ["ts", "close"])


def test_audit_includes_empty_files_without_collecting_file_names(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    raw_dir = write_files(
        folder("raw"),
        {"AAA_ohlc.csv": RAW_EXPORT_HEADER + "oops\n", "BBB_ohlc.csv": ""},
    )
    audit_df = exports.audit_exports(read_files(spark, raw_dir, with_empty=True))
    assert collect_tuples(audit_df, "symbol", "order_ok", "rejected_lines") == [
        ("AAA", True, 1),
        ("BBB", False, 0),
    ]


def test_malformed_line_rejects_only_its_result_file(spark, folder):
    files = {
        "AAA/part-0.csv": f"{FIRST_WINDOW_LINE}\n\n{THIRD_WINDOW_LINE}\n",
        "AAA/part-1.csv": "\n",
        "AAA/part-2.csv": f"{THIRD_WINDOW_LINE}\n{FIRST_WINDOW_LINE[:-1]}\n",
        "AAA/part-3.csv": f"{FIRST_WINDOW_LINE},1\n",
        "AAA/part-4.csv": f"{FIRST_WINDOW_LINE}\n{THIRD_WINDOW_LINE.replace('TRUE', 'maybe')}\n",
        "AAA/part-5.csv": THIRD_WINDOW_LINE.replace("103.0", "1e999"),
        "AAA/part-6.csv": THIRD_WINDOW_LINE.replace("01-02", "02-30"),
        "AAA/part-7.csv.tmp": f"{FIRST_WINDOW_LINE}\n",
    }
    output_dir = write_files(folder("output"), files)
    results_df = results.read_results(spark, output_dir)
    assert collect_tuples(
        results_df,
        "symbol",
        "line_no",
        "window_end",
        "z_score",
        "is_z_anomaly",
        "is_band_anomaly",
    ) == [
        ("AAA", 1, at(1), None, False, False),
        ("AAA", 3, at(3), 0.0, False, True),
    ]
    audit_rows = collect_dicts(
        results.audit_results(read_files(spark, output_dir)), "file_path"
    )
    assert [(row["verdict"], row["first_bad_line"]) for row in audit_rows] == [
        ("ok", None),
        ("empty", None),
        ("wrong_width", 2),
        ("wrong_width", 1),
        ("bad_value", 2),
        ("bad_value", 1),
        ("bad_value", 1),
        ("ignored", None),
    ]
    assert results.union_results(results_df, results_df).count() == 4


def test_missing_results_dir_returns_empty_df_with_full_schema(spark, folder):
    results_df = results.read_results(spark, folder("not there yet"))
    assert (
        results_df.collect()
        == results.read_recent_results(spark, folder("not there yet")).collect()
        == []
    )
    assert set(RESULT_LINE_SCHEMA.names) < set(results_df.columns)


def test_recent_results_count_only_well_formed_files(spark, folder):
    contents = [FIRST_WINDOW_LINE, THIRD_WINDOW_LINE, THIRD_WINDOW_LINE, "oops", ""]
    output_dir = write_files(
        folder("output"), {f"AAA/part-{i}.csv": text for i, text in enumerate(contents)}
    )
    for i in range(len(contents)):
        os.utime(Path(output_dir, f"AAA/part-{i}.csv"), (1_700_000_000 + i,) * 2)
    assert collect_tuples(
        results.read_recent_results(spark, output_dir, 2), "window_end"
    ) == [(at(3),), (at(3),)]


def test_recent_results_parse_old_files_only_for_symbols_that_need_them(
    spark, folder, monkeypatch
):
    contents_by_symbol = {
        "AAA": [FIRST_WINDOW_LINE] * 30,
        "BBB": [FIRST_WINDOW_LINE] * 3 + [THIRD_WINDOW_LINE] * 2 + ["oops"] * 25,
    }
    for symbol, contents in contents_by_symbol.items():
        for i, text in enumerate(contents):
            output_dir = write_files(folder("output"), {f"{symbol}/part-{i}.csv": text})
            os.utime(
                Path(output_dir, f"{symbol}/part-{i}.csv"), (1_700_000_000 + i,) * 2
            )
    parsed_file_counts = Counter()
    original_parse = results.keep_well_formed

    def parse_spy(files_df):
        parsed_file_counts.update(
            symbol for (symbol,) in files_df.select("symbol").collect()
        )
        return original_parse(files_df)

    monkeypatch.setattr(results, "keep_well_formed", parse_spy)
    recent_rows = collect_tuples(
        results.read_recent_results(spark, output_dir, 2), "symbol", "window_end"
    )
    assert recent_rows == [("AAA", at(1))] * 2 + [("BBB", at(3))] * 2
    assert parsed_file_counts == {"AAA": 4, "BBB": 30}


def test_time_slices_round_trip_losslessly(spark, folder):
    closes = [NAN, INF, -INF, None, 0.1 + 0.2, 1e-320, -0.0]
    symbols = [*SYMBOLS, None, "line\nbreak", "\\N"]
    rows = [
        make_bar(i, i / 7 + 1e-6, closes[i % len(closes)], symbol)
        for i, symbol in enumerate(symbols)
    ]
    slices.export_time_slices(
        make_df(spark, [*rows, make_bar(99, None, 1)], BAR_SCHEMA), folder("slices")
    )

    actual_df = slices.read_time_slices(spark, folder("slices"), BAR_SCHEMA)
    assert_same_rows(actual_df.drop("slice_start"), make_df(spark, rows, BAR_SCHEMA))
    assert collect_tuples(actual_df, "bar_id", "slice_start") == [
        (i, at(i // 7)) for i in range(len(rows))
    ]
    csv_paths = sorted(Path(current(spark, folder("slices"))).glob("*/*.csv"))
    assert [path.parent.name for path in csv_paths] == [
        "slice=20240102T143000Z",
        "slice=20240102T143100Z",
    ]
    assert csv_paths[0].read_text().startswith("bar_id,symbol,ts,")


def test_feed_round_trip_preserves_all_symbols(spark, folder):
    bars_df = make_df(
        spark,
        [
            make_bar(i, i * 20, 100.5, symbol, high=None)
            for i, symbol in enumerate(SYMBOLS)
        ],
        BAR_SCHEMA,
    )
    feed.write_feed(bars_df, folder("feed"))
    columns = ["symbol", *FEED_LINE_SCHEMA.names]
    assert_same_rows(
        feed.read_feed(spark, folder("feed")).select(*columns), bars_df.select(*columns)
    )


def test_results_have_nine_fields_and_round_trip_through_both_readers(spark, folder):
    rows = [
        row for symbol in SYMBOLS for row in make_minute_bars([100, 100.1 / 3], symbol)
    ]
    windows_df = detect_combined(make_df(spark, rows, BAR_SCHEMA), BARS).drop(
        "value_count"
    )
    results.write_results(windows_df, folder("output"))

    assert_same_rows(
        results.read_committed_results(spark, folder("output")), windows_df
    )
    dashboard_df = results.read_results(spark, folder("output"))
    assert_same_rows(
        dashboard_df.select(*windows_df.columns), results.cast_flags(windows_df)
    )
    lines = [
        line
        for path in Path(folder("output")).rglob("*.csv")
        for line in path.read_text().splitlines()
    ]
    assert {line.count(",") + 1 for line in lines} == {9}


def test_symbols_share_result_files_up_to_record_limit(spark, folder, monkeypatch):
    monkeypatch.setitem(slices.CSV_OPTIONS, "maxRecordsPerFile", 3000)
    monkeypatch.setattr(shared_files, "LINES_PER_FILE", 5000)
    windows_df = detect_combined(
        make_df(
            spark, [make_bar(i, 0, i + 1, f"S{i}") for i in range(2000)], BAR_SCHEMA
        ),
        BARS,
    )
    results.write_results(windows_df, folder("output"))
    line_counts = [
        len(path.read_text().splitlines())
        for path in Path(folder("output")).rglob("*.csv")
    ]
    assert (len(line_counts), max(line_counts)) == (4, 3000)
    assert_same_rows(
        results.read_committed_results(spark, folder("output")),
        windows_df.drop("value_count"),
    )
