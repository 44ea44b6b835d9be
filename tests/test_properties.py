"""Property-based tests for window aggregation invariants."""

import math
from collections import Counter
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.operators.detectors import window_indicators
from driftline.operators.windows import window_contents, window_stats
from driftline.schemas import BAR_SCHEMA
from driftline.settings import BARS
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, make_bar, make_df, collect_dicts

CLOSES = st.integers(9_990, 10_010).map(lambda cents: cents / 100) | st.sampled_from(
    [None, NAN, INF, 0.0, -1.0, 1e4]
)
POINTS = st.tuples(
    st.integers(0, 24).map(lambda step: 27 + step / 4),
    CLOSES,
    st.sampled_from(["A", "a", "A ", None]),
)
BAR_LISTS = st.lists(POINTS, min_size=40, max_size=120).map(
    lambda rows: [make_bar(bar_id, *row) for bar_id, row in enumerate(rows)]
)

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(rows=BAR_LISTS)
def test_window_indicators_stay_within_bounds(spark, rows):
    windows = collect_dicts(window_indicators(make_df(spark, rows, BAR_SCHEMA), BARS))
    valid_rows = [
        row
        for row in rows
        if row["symbol"] and row["close"] is not None and math.isfinite(row["close"])
    ]
    counts_by_symbol = Counter()
    for window in windows:
        symbol_rows = [row for row in valid_rows if row["symbol"] == window["symbol"]]
        closes = [
            row["close"]
            for row in symbol_rows
            if window["window_start"] <= row["ts"] < window["window_end"]
        ]
        assert min(closes) - 1e-9 <= window["ewma"] <= max(closes) + 1e-9
        assert (window["z_score"] is None) == (len(set(closes)) == 1)
        if window["z_score"] is not None:
            assert (
                abs(window["z_score"])
                <= (len(closes) - 1) / math.sqrt(len(closes)) + 1e-9
            )
            assert window["is_z_anomaly"] == window["is_band_anomaly"]
        counts_by_symbol[window["symbol"]] += window["value_count"]
    assert counts_by_symbol == Counter(row["symbol"] for row in valid_rows * 5)


@property_test_settings
@given(rows=BAR_LISTS)
def test_merged_pane_summaries_match_streaming_aggregates(spark, rows):
    pane_based_stats = window_stats(
        make_df(spark, rows[::-1], BAR_SCHEMA).repartition(3),
        replace(BARS, block="20 seconds"),
    )
    assert_same_rows(
        pane_based_stats,
        window_contents(make_df(spark, rows, BAR_SCHEMA), BARS).drop("closes"),
    )
