"""Tests for sliding windows and the EWMA, z-score and Bollinger detectors in batch mode."""

import random
from dataclasses import replace
from datetime import timedelta
from statistics import fmean, median, stdev

import pytest
from pytest import approx

from driftline.operators import detectors, panes, scores, windows
from driftline.schemas import BAR_SCHEMA
from driftline.settings import BARS, MINUTE, DetectorSettings
from tests import plain
from tests.comparing import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    at,
    make_bar,
    make_minute_bars,
    make_df,
    collect_dicts,
    collect_tuples,
)

INDICATOR_COLUMNS = (
    "ewma",
    "z_score",
    "upper_band",
    "lower_band",
    "is_z_anomaly",
    "is_band_anomaly",
)
SINGLE_WINDOW_CASES = {
    "single": ([100], (100, None, None, None, None, None)),
    "pair": ([100, 104], (101.2, 0.707107, 107.656854, 96.343146, False, False)),
    "falling": (
        [104, 103, 102, 101, 100],
        (101.7731, -1.264911, 105.162278, 98.837722, False, False),
    ),
    "largest z of five": (
        [100] * 4 + [110],
        (103, 1.788854, 110.944272, 93.055728, False, False),
    ),
    "spike": ([100] * 5 + [110], (103, 2.041241, 109.831632, 93.501701, True, True)),
    "drop": ([100] * 5 + [90], (97, -2.041241, 106.498299, 90.168368, True, True)),
    "on the band": (
        [0.9, 1, 1, 1, 1, 1, 1, 1, 1.1],
        (1.024235, 2, 1.1, 0.9, False, False),
    ),
    "flat": ([102.43] * 5, (102.43, None, 102.43, 102.43, None, False)),
    "missing values": (
        [100, NAN, 104, None, INF],
        (101.2, 0.707107, 107.656854, 96.343146, False, False),
    ),
}


@pytest.fixture(scope="module")
def single_windows(spark):
    rows = [
        row
        for name, (closes, _) in SINGLE_WINDOW_CASES.items()
        for row in make_minute_bars(closes, name)
    ]
    settings = DetectorSettings(length="10 minutes", slide="10 minutes")
    return {
        row["symbol"]: row
        for row in collect_dicts(
            detectors.detect_combined(make_df(spark, rows, BAR_SCHEMA), BARS, settings)
        )
    }


@pytest.fixture(scope="module")
def scattered():
    """Return one symbol's bars in event order, with irregular and tied timestamps and prices large enough for sums to lose precision."""
    rng = random.Random(3)
    minutes = sorted(rng.randrange(-400, 800) / 4 for _ in range(600))
    return [
        make_bar(bar_id, minute, 1e6 + rng.randrange(50) / 100)
        for bar_id, minute in enumerate(minutes)
    ]


@pytest.mark.parametrize("case", SINGLE_WINDOW_CASES)
def test_single_window_indicators(single_windows, case):
    assert tuple(single_windows[case][name] for name in INDICATOR_COLUMNS) == approx(
        SINGLE_WINDOW_CASES[case][1], abs=1e-6
    )


def test_constant_price_yields_exact_ewma_and_bands(single_windows):
    assert {
        single_windows["flat"][name] for name in ("ewma", "upper_band", "lower_band")
    } == {102.43}


def test_eight_bars_produce_twelve_windows(spark):
    bars_df = make_df(
        spark, make_minute_bars([100, 102, 101, 105, 103, 104, 110, 108]), BAR_SCHEMA
    )
    actual = collect_dicts(detectors.detect_combined(bars_df, BARS), "window_end")
    assert [row["window_end"] for row in actual] == [
        at(minute) for minute in range(1, 13)
    ]
    assert [row["value_count"] for row in actual] == [
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        5,
        4,
        3,
        2,
        1,
    ]
    assert [row["latest_close"] for row in actual] == [
        100,
        102,
        101,
        105,
        103,
        104,
        110,
        108,
        108,
        108,
        108,
        108,
    ]
    assert [row["ewma"] for row in actual] == approx(
        [
            100,
            100.6,
            100.72,
            102.004,
            102.3028,
            103.1481,
            105.0356,
            106.5972,
            106.117,
            106.46,
            109.4,
            108,
        ]
    )


@pytest.mark.parametrize("block", ["10 seconds", "1 day"])
@pytest.mark.parametrize(
    ("length", "slide", "alpha"), [(5, 1, 0.3), (7, 3, 1.0), (15, 15, 0.01)]
)
def test_window_stats_match_reference_regardless_of_partitioning(
    spark, scattered, block, length, slide, alpha
):
    invalid_bars = [
        make_bar(900, None, 1.0),
        make_bar(901, 3, 1.0, None),
        make_bar(902, 3, NAN),
    ]
    bars_df = make_df(
        spark,
        random.Random(1).sample(
            scattered + invalid_bars, len(scattered + invalid_bars)
        ),
        BAR_SCHEMA,
    ).repartition(5)
    settings = DetectorSettings(
        length=f"{length} minutes", slide=f"{slide} minutes", alpha=alpha
    )
    actual = collect_dicts(
        windows.window_stats(bars_df, replace(BARS, block=block), settings),
        "window_start",
    )

    points = [(row["ts"], row["close"]) for row in scattered]
    expected = plain.windows(
        points, timedelta(minutes=length), timedelta(minutes=slide)
    )
    assert [row["window_start"] for row in actual] == list(expected)
    for row, closes in zip(actual, expected.values()):
        assert (row["value_count"], row["latest_close"]) == (len(closes), closes[-1])
        assert row["mean_close"] == approx(fmean(closes), abs=1e-9)
        assert row["ewma"] == approx(plain.reference_ewma(closes, alpha)[-1], abs=1e-8)
        assert row["stddev_close"] == (
            approx(stdev(closes), abs=1e-12) if len(closes) > 1 else None
        )


@pytest.mark.parametrize("block", ["1 minute", "1 day"])
def test_disabling_ewma_does_not_affect_other_stats(spark, scattered, block):
    bars_df = make_df(
        spark,
        scattered + [make_bar(i, i / 7, 102.43, "FLAT") for i in range(40)],
        BAR_SCHEMA,
    )
    no_ewma_df = windows.window_stats(
        bars_df, replace(BARS, block=block), with_ewma=False
    )
    assert_same_rows(no_ewma_df, windows.window_stats(bars_df, BARS).drop("ewma"))
    assert set(
        collect_tuples(
            no_ewma_df.filter("symbol = 'FLAT'"), "mean_close", "stddev_close"
        )
    ) == {(102.43, 0)}


def test_bar_revision_order_is_preserved_across_tasks(spark):
    closes = [100, 104, 99, 101, 107, 103, 90]
    revisions = [
        make_bar((i - 2) * 700_000, 0, close) for i, close in enumerate(closes[:-1])
    ]
    bars_df = make_df(
        spark, [make_bar(-5_000_000, 0.5, closes[-1]), *revisions], BAR_SCHEMA
    )
    series = replace(BARS, block="1 minute")
    assert panes.summarise_panes(bars_df, series, MINUTE, 0.3).count() > 4
    assert (
        collect_tuples(detectors.detect_ewma(bars_df, series), "ewma")
        == [(approx(plain.reference_ewma(closes)[-1]),)] * 5
    )


def test_medians_are_exact(spark, scattered):
    actual = collect_dicts(
        scores.robust_zscore(make_df(spark, scattered, BAR_SCHEMA), BARS),
        "window_start",
    )
    points = [(row["ts"], row["close"]) for row in scattered]
    closes_by_window = plain.windows(points, timedelta(minutes=5), timedelta(minutes=1))
    for row, closes in zip(actual, closes_by_window.values(), strict=True):
        median_close = median(closes)
        expected = (
            closes[-1],
            median_close,
            median(abs(close - median_close) for close in closes),
        )
        assert (row["latest_close"], row["median_price"], row["mad"]) == approx(
            expected, abs=1e-9
        )


def test_table_without_keys_is_treated_as_single_series(spark):
    bars_df = make_df(
        spark, [make_bar(1, 0, 100, "AAA"), make_bar(2, 1, 104, "BBB")], BAR_SCHEMA
    )
    result_df = detectors.detect_ewma(
        bars_df, replace(BARS, keys=()), DetectorSettings(min_periods=2)
    )
    assert result_df.columns == ["window_start", "window_end", "ewma"]
    assert collect_tuples(result_df, "window_end", "ewma") == [
        (at(minute), approx(101.2)) for minute in range(2, 6)
    ]


def test_window_apply_passes_values_in_event_order(spark):
    def format_values(values):
        return ">".join(f"{value:g}" for value in values)

    bars_df = make_df(
        spark, [make_bar(3, 1, 7), make_bar(2, 0, 8), make_bar(1, 0, 9)], BAR_SCHEMA
    )
    result_df = windows.window_apply(
        bars_df,
        BARS,
        format_values,
        "path",
        "string",
        DetectorSettings(slide="5 minutes"),
    )
    assert collect_tuples(result_df, "path") == [("9>8>7",)]


def test_null_flags_are_not_anomalies(spark):
    bars_df = make_df(spark, make_minute_bars([100] * 5 + [110]), BAR_SCHEMA)
    anomalies_df = detectors.filter_anomalies(
        detectors.detect_combined(bars_df, BARS, DetectorSettings(length="6 minutes"))
    )
    assert collect_tuples(anomalies_df, "window_end") == [(at(6),)]
