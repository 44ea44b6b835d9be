"""Tests for column expressions: field parsing, timestamps, indicators and signals."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from driftline.functions import clock, fields, indicators, numeric
from driftline.operators.detectors import with_signals
from tests.rows import INF, NAN, MARKET_OPEN, make_df, collect_dicts


def evaluate(spark, column_fn, data_type, values):
    df = make_df(
        spark,
        [{"place": i, "x": value} for i, value in enumerate(values)],
        f"place int, x {data_type}",
    )
    return [
        row["y"]
        for row in collect_dicts(
            df.select("place", column_fn(F.col("x")).alias("y")), "place"
        )
    ]


def test_parse_time_normalizes_valid_timestamps_to_utc(spark):
    inputs = [
        f"2024-01-02{time}"
        for time in (
            " 14:30:00",
            "T14:30:00.000Z",
            " 09:30:00-05:00",
            "T20:00:00+05:30",
        )
    ]
    assert evaluate(spark, fields.parse_time, "string", inputs) == [MARKET_OPEN] * 4


def test_parse_time_returns_null_for_partial_or_invalid_timestamps(spark):
    inputs = [
        "",
        "2024-01",
        "2024-01-02 14:30",
        "2023-02-29 10:00:00",
        "2024-01-02 24:00:00",
        "2024-01-02 14:30:00+00:",
    ]
    inputs += [
        " 2024-01-02 14:30:00",
        "2024-01-02 14:30:00.1234567",
        "2024-01-02 14:30:00 UTC",
        None,
    ]
    assert evaluate(spark, fields.parse_time, "string", inputs) == [None] * len(inputs)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"101.5": 101.5, "+1200": 1200, "-2.1E-13": -2.1e-13}
    invalid = ["", "NaN", "Infinity", "n/a", "1e999", "1d", " 1", "1\r", "0x10", "1,5"]
    assert evaluate(spark, fields.parse_number, "string", [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_flag_accepts_only_case_insensitive_true_or_false(spark):
    inputs = ["true", "FALSE", "yes", "1", " true", ""]
    assert evaluate(spark, fields.parse_flag, "string", inputs) == [
        True,
        False,
        None,
        None,
        None,
        None,
    ]


def test_text_encoding_round_trips(spark):
    inputs = ["AAA.B", "", "%", " a ", "a,b\n", '"', "+", "Ünï\U0001f4c8", None]
    assert (
        evaluate(
            spark,
            lambda text: fields.decode_text(fields.encode_text(text)),
            "string",
            inputs,
        )
        == inputs
    )


def test_numeric_predicates_never_return_null(spark):
    values = [1.0, 0.0, -1.0, NAN, INF, -INF, None]
    assert (
        evaluate(spark, numeric.is_finite, "double", values) == [True] * 3 + [False] * 4
    )
    assert (
        evaluate(spark, numeric.is_non_negative, "double", values)
        == [True] * 2 + [False] * 5
    )
    assert (
        evaluate(spark, numeric.is_positive, "double", values) == [True] + [False] * 6
    )


def test_utc_date_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.utc_date, "timestamp", timestamps) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]


def test_utc_conversion_ignores_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert evaluate(spark, clock.from_utc_clock, "timestamp_ntz", [dst_gap_ts]) == [
        dst_gap_ts.replace(tzinfo=UTC)
    ]
    assert evaluate(
        spark, clock.to_utc_clock, "timestamp", [dst_gap_ts.replace(tzinfo=UTC)]
    ) == [dst_gap_ts]


def test_window_ewma(spark):
    ewma_values = evaluate(
        spark,
        indicators.window_ewma,
        "array<double>",
        [[], [100], [100, 104], [100.21] * 5],
    )
    assert ewma_values == [None, 100, pytest.approx(101.2), 100.21]


def test_signals(spark):
    cases = {
        (104, 102, 105, 99, 1.26): "bullish: buy or hold",
        (100, 102, 105, 99, -1.26): "bearish: sell, short or avoid",
        (
            110,
            103,
            109.83,
            93.5,
            2.041241,
        ): "bullish: buy or hold | overbought | anomaly (z=2.04)",
        (
            90,
            97,
            106.5,
            90.17,
            -2.041241,
        ): "bearish: sell, short or avoid | undervalued | anomaly (z=-2.04)",
        (104, 100.71, 104, 96, 2.0): "bullish: buy or hold",
        (100, 100, None, None, None): "bearish: sell, short or avoid",
    }
    columns = ["latest_close", "ewma", "upper_band", "lower_band", "z_score"]
    windows_df = make_df(
        spark,
        [dict(zip(columns, case)) for case in cases],
        ", ".join(f"{name} double" for name in columns),
    )
    flagged_df = windows_df.withColumn(
        "is_band_anomaly",
        indicators.band_anomaly("latest_close", "upper_band", "lower_band"),
    )
    assert {
        tuple(row[name] for name in columns): row["message"]
        for row in collect_dicts(with_signals(flagged_df))
    } == cases
