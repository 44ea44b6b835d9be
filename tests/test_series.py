"""Test full-series operators across block boundaries."""

import random
from dataclasses import replace
from itertools import groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pytest import approx

from driftline.operators import scores
from driftline.operators.change_points import drift_change_points
from driftline.operators.cleaning import final_bars
from driftline.operators.ordering import dedupe_keep_last, get_latest_rows
from driftline.operators.runs import label_runs
from driftline.operators.smoothing import series_ewma
from driftline.schemas import BAR_SCHEMA
from driftline.settings import BARS, MINUTE
from tests import plain
from tests.rows import (
    NAN,
    at,
    make_bar,
    make_minute_bars,
    make_df,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def long_walk():
    """Return enough closes to rescale the running sum many times, with leading nulls and a long run of nulls."""
    rng = random.Random(5)
    closes = [100 + rng.gauss(0, 1) + 900 * (step % 977 == 0) for step in range(5000)]
    return [
        None if step < 9 or 700 < step < 900 or step % 31 == 0 else close
        for step, close in enumerate(closes)
    ]


@pytest.mark.parametrize(
    ("alpha", "block"),
    [
        (0.3, "7 minutes"),
        (0.3, "1 day"),
        (0.001, "1 hour"),
        (0.999, "5 hours"),
        (1.0, "1 hour"),
        (1e-18, "100 days"),
    ],
)
def test_series_ewma_matches_reference_recurrence(spark, long_walk, alpha, block):
    bars = make_df(
        spark,
        make_minute_bars(long_walk) + make_minute_bars([5, 7], "BBB", first_id=9000),
        BAR_SCHEMA,
    ).repartition(3)
    actual = collect_dicts(
        series_ewma(bars, replace(BARS, block=block), alpha), "bar_id"
    )
    expected = plain.reference_ewma(long_walk, alpha) + plain.reference_ewma(
        [5, 7], alpha
    )
    assert [row["series_ewma"] for row in actual] == approx(expected, abs=1e-9)


def test_series_ewma_ignores_gaps_and_is_exact_for_constant_price(spark):
    rising_bars = [
        make_bar(step, step * 3000, close)
        for step, close in enumerate([100, 102, 101, 105, 103])
    ]
    flat_bars = [make_bar(10 + step, step * 45, 100.21, "FLAT") for step in range(9)]
    smoothed = series_ewma(
        make_df(spark, rising_bars + flat_bars, BAR_SCHEMA), BARS, 0.25
    )
    ewma_values = [
        ewma for _, ewma in collect_tuples(smoothed, "bar_id", "series_ewma")
    ]
    assert ewma_values[:5] == approx([100, 100.5, 100.625, 101.71875, 102.0390625])
    assert ewma_values[5:] == [100.21] * 9


def test_trailing_baseline_spans_multiple_blocks(spark, long_walk):
    closes = [close for close in long_walk if close is not None]
    bars = make_df(spark, make_minute_bars(long_walk), BAR_SCHEMA)
    actual = collect_dicts(
        scores.trailing_zscore(bars, replace(BARS, block="3 minutes")), "bar_id"
    )
    expected = [None] * 20 + [
        fmean(closes[stop - 20 : stop]) for stop in range(20, len(closes))
    ]
    assert [row["baseline_mean"] for row in actual] == approx(expected)


@pytest.mark.parametrize("block", ["1 minute", "7 minutes", "1 day"])
def test_runs_are_merged_across_blocks(spark, block):
    rng = random.Random(2)
    closes = [side for side in [1, 2] * 20 for _ in range(rng.choice([1, 1, 2, 5, 30]))]
    labelled = make_df(spark, make_minute_bars(closes), BAR_SCHEMA).withColumn(
        "side", F.col("close")
    )
    runs = collect_dicts(
        label_runs(labelled, replace(BARS, block=block), "side"), "first_ts"
    )
    expected = [(side, len(list(run))) for side, run in groupby(closes)]
    assert [(run["side"], run["row_count"]) for run in runs] == expected


def test_exceeding_max_gap_ends_run(spark):
    bars = make_df(
        spark,
        [make_bar(minute, minute, minute) for minute in (27, 29, 30, 31, 33)],
        BAR_SCHEMA,
    )
    runs = label_runs(
        bars.withColumn("side", F.lit("up")), BARS, "side", max_gap=MINUTE
    )
    assert collect_tuples(runs, "first_value", "last_value") == [
        (27, 27),
        (29, 31),
        (33, 33),
    ]


def test_deduplication_keeps_highest_version_and_latest_row(spark):
    bars = make_df(
        spark,
        [
            make_bar(1, 0, 100),
            make_bar(3, 0, 90),
            make_bar(2, 1, 101),
            make_bar(2, 1, 102),
        ],
        BAR_SCHEMA,
    )
    assert collect_tuples(
        dedupe_keep_last(bars, ["symbol", "ts"], ["bar_id"]), "ts", "close"
    ) == [(at(0), 90), (at(1), 102)]
    assert collect_tuples(get_latest_rows(bars, BARS), "close") == [(102,)]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 1])
def test_change_points_match_brute_force_in_single_task_and_distributed_modes(
    spark, rows_per_task
):
    rng = random.Random(11)
    closes_by_symbol = {
        "steps": [
            level + rng.gauss(0, 0.3)
            for level in (10, 14, 11, 15, 9)
            for _ in range(rng.randint(8, 40))
        ],
        "noise": [10 + rng.gauss(0, 1) for _ in range(200)],
        "tie": [1.0] * 12 + [2.0] * 12 + [1.0] * 12,
        "flat": [102.43] * 40,
        "short": [1.0] * 10 + [9.0] * 9,
        "single": [5.0],
    }
    dirty_rows = [
        make_bar(-1, 0, 999, "steps"),
        make_bar(900, 1, NAN, "steps"),
        make_bar(901, None, 3, "tie"),
        make_bar(902, 50, -1, "flat"),
    ]
    bars = make_df(
        spark,
        dirty_rows
        + [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_minute_bars(closes, symbol)
        ],
        BAR_SCHEMA,
    )
    actual = collect_dicts(
        drift_change_points(final_bars(bars), rows_per_task=rows_per_task), "first_ts"
    )
    for symbol, closes in closes_by_symbol.items():
        start = 0
        for row, segment in zip(
            (row for row in actual if row["symbol"] == symbol),
            plain.reference_binary_segmentation(closes),
            strict=True,
        ):
            assert (row["first_ts"], row["last_ts"]) == (
                at(start),
                at(start + len(segment) - 1),
            )
            assert (row["bar_count"], row["mean_close"]) == (
                len(segment),
                approx(fmean(segment)),
            )
            start += len(segment)
