"""Small test cases with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from driftline.jobs import ingest
from driftline.plans.catalog import QUERIES
from driftline.schemas import CORPORATE_ACTION_SCHEMA, BAR_SCHEMA, TABLE_SCHEMAS
from driftline.sources.tables import read_table, table_path
from tests.rows import (
    NAN,
    at,
    make_bar,
    make_minute_bars,
    append_parquet_file,
    make_tick,
    collect_tuples,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def query(spark, folder):
    def run_query(name, **tables):
        for table, rows in tables.items():
            append_parquet_file(
                table_path(folder("data"), table), rows, TABLE_SCHEMAS[table]
            )
        return QUERIES[name](spark, folder("data"))

    return run_query


def test_vwap_is_weighted_by_shares_and_resets_daily(query):
    ticks = [
        make_tick(1, 0, 10, shares=1),
        *[make_tick(2, 0.5, 20, shares=3)] * 2,
        make_tick(3, 1, 5, shares=6),
    ]
    result_df = query(
        "session_vwap",
        ticks=[*ticks, make_tick(4, 1, 9, shares=0), make_tick(5, MINUTES_PER_DAY, 8)],
    )
    assert collect_tuples(
        result_df, "ts", "latest_close", "tick_count", "vwap", "drift_ratio"
    ) == [
        (at(0), 20, 2, 17.5, approx(8 / 7)),
        (at(1), 5, 3, 10, 0.5),
        (at(MINUTES_PER_DAY), 8, 1, 8, 1),
    ]


def test_ks_distance_between_daily_return_distributions(query):
    # The returns are 0, 0, +, + on the first day and -, 0, 0, 0 on the second, so the empirical CDFs at zero are 1/2 and 1.
    bars = [
        *make_minute_bars([8, 8, 8, 16, 32]),
        *make_minute_bars(
            [8, 4, 4, 4, 4], first_minute=3 * MINUTES_PER_DAY, first_id=10
        ),
    ]
    result_df = query("return_distribution_drift", bars=bars)
    assert collect_tuples(
        result_df, "trade_date", "return_count", "baseline_date", "distance", "is_drift"
    ) == [
        (date(2024, 1, 2), 4, None, None, None),
        (date(2024, 1, 5), 4, date(2024, 1, 2), 0.5, None),
    ]


def test_dividend_after_split_uses_split_adjusted_price(spark, folder):
    action_specs = [
        (1, 3, 9.0, None),
        (2, 3, 2.0, None),
        (3, 4, NAN, 5.0),
        (4, 5, None, 70.0),
        (5, 9, 10.0, None),
    ]
    actions = [
        dict(
            zip(
                CORPORATE_ACTION_SCHEMA.names,
                (action_id, "AAA", date(2024, 1, day), *rest),
            )
        )
        for action_id, day, *rest in action_specs
    ]
    bars = [make_bar(1, 0, 100), make_bar(2, 3 * MINUTES_PER_DAY, 44)]
    input_paths = append_parquet_file(
        folder("bars"), bars, BAR_SCHEMA
    ), append_parquet_file(folder("actions"), actions, CORPORATE_ACTION_SCHEMA)
    for _ in range(2):
        ingest.adjust_history(spark, *input_paths, folder("adjusted"), folder("report"))
    adjusted_df = read_table(spark, folder("adjusted"), BAR_SCHEMA)
    assert collect_tuples(adjusted_df, "bar_id", "close", "volume") == [
        (1, approx(45), 200),
        (2, 44, 100),
    ]
    invalid_actions = collect_tuples(
        read_table(spark, folder("report")), "action_id", "bad_ratio", "bad_dividend"
    )
    assert invalid_actions == [(3, True, False), (4, False, True)]


def test_cusum_alerts_on_third_increase_and_resets(query):
    # Seven zero returns and seven equal increases: each increase is sqrt(26 / 7) standard deviations, so three exceed the threshold of 4.
    result_df = query(
        "cusum_drift", bars=make_minute_bars([1] * 8 + [2**i for i in range(1, 8)])
    )
    statistic = approx(3 * (math.sqrt(26 / 7) - 0.5))
    assert collect_tuples(result_df, "ts", "direction", "statistic") == [
        (at(10), "up", statistic),
        (at(13), "up", statistic),
    ]


def test_band_and_alert_agree_at_tiny_prices(query):
    ticks = [
        make_tick(tick_id, 0, price)
        for tick_id, price in enumerate([0.000001] * 5 + [0.00000101])
    ]
    result_df = query("signal_history", ticks=ticks)
    assert set(collect_tuples(result_df, "band", "alert")) == {
        ("overbought", "anomaly (z=2.04)")
    }


def test_ten_equal_closes_are_flagged_stale_across_sessions(query):
    bars = [
        *make_minute_bars([5] * 9 + [6] * 4),
        *make_minute_bars([6] * 6 + [7], first_minute=MINUTES_PER_DAY, first_id=20),
    ]
    result_df = query("stuck_prices", bars=bars)
    assert collect_tuples(result_df, "first_ts", "last_ts", "close", "bar_count") == [
        (at(9), at(MINUTES_PER_DAY + 5), 6, 10)
    ]


def test_overnight_gap_is_compared_with_previous_session_range(query):
    closes = {0: 12, 1: 10, MINUTES_PER_DAY: 11, 4 * MINUTES_PER_DAY: 22}
    result_df = query(
        "overnight_gaps",
        bars=[make_bar(minute, minute, close) for minute, close in closes.items()],
    )
    assert collect_tuples(result_df, "trade_date", "gap", "leaves_range") == [
        (date(2024, 1, 3), approx(math.log(1.1)), False),
        (date(2024, 1, 6), approx(math.log(2)), True),
    ]


def test_isolated_spike_is_bad_print_but_level_shift_is_not(query):
    ticks = [
        make_tick(i, i, price)
        for i, price in enumerate([100, 110, 100.1, 100, 110, 110])
    ]
    result_df = query("bad_prints", ticks=ticks)
    assert collect_tuples(
        result_df, "tick_id", "previous_price", "price", "next_price"
    ) == [(1, 100, 110, 100.1)]


def test_return_is_adjusted_by_leave_one_out_sector_mean(query):
    closes = {"AAA": 2, "BBB": 2, "CCC": 32}
    bars = [
        row
        for symbol, close in closes.items()
        for row in make_minute_bars([1, close], symbol)
    ]
    result_df = query(
        "sector_adjusted_moves",
        bars=bars,
        watchlist=[{"symbol": symbol, "sector": "x"} for symbol in closes],
    )
    log2_returns = [
        (symbol, approx(own_return / math.log(2)))
        for symbol, own_return in collect_tuples(result_df, "symbol", "own_return")
    ]
    assert log2_returns == [("AAA", -2), ("BBB", -2), ("CCC", 4)]


def test_signal_backtest_loses_on_each_trend_reversal(query):
    # Positions are short, long, long, short, giving log2 returns of -1, +1, -2 and +1.
    metrics = query("signal_backtest", bars=make_minute_bars([4, 8, 16, 4, 2])).first()
    assert (metrics.step_count, metrics.winning_steps) == (4, 2)
    returns = metrics.strategy_return, metrics.hold_return, metrics.max_drawdown
    assert [value / math.log(2) for value in returns] == approx([-1, -1, 2])


def test_alert_is_marked_reverted_when_price_returns_to_mean(query):
    spike_ticks = [
        make_tick(tick_id, 0, price) for tick_id, price in enumerate([100] * 5 + [106])
    ]
    result_df = query(
        "reversion_after_alert",
        ticks=[*spike_ticks, make_tick(10, 5, 103), make_tick(11, 9, 101)],
    )
    outcomes = collect_tuples(
        result_df, "window_end", "horizon_minutes", "later_price", "reverted"
    )
    assert outcomes[-3:] == [
        (at(5), 1, 103, False),
        (at(5), 5, 101, True),
        (at(5), 15, 101, True),
    ]
    assert outcomes[0] == (at(1), 1, None, None)


def test_late_bar_misses_fewer_windows_as_allowed_lateness_increases(query):
    result_df = query(
        "late_allowance_sweep",
        bars=[make_bar(1, 6, 10), make_bar(2, 0, 10, received_at=at(8))],
    )
    assert collect_tuples(
        result_df, "allowance_minutes", "wholly_lost", "partly_lost", "missed_windows"
    )[:5] == [
        (0, 1, 0, 5),
        (1, 1, 0, 5),
        (2, 0, 1, 4),
        (5, 0, 1, 1),
        (10, 0, 0, 0),
    ]
