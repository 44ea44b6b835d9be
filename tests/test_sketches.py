"""Test sketch estimates against exact results on the adversarial market dataset."""

from driftline.plans import analysis, ingest
from driftline.plans.catalog import expand_sql
from tests.comparing import run_sql
from tests.plain import is_approx_quantile
from tests.rows import collect_dicts


def pair_with_exact_rows(result, hostile_dir, sql, *key_cols):
    """Pair each result row with the row that has the same key in the exact SQL result."""
    exact = (
        run_sql(hostile_dir, expand_sql(sql))
        .sort_by([(name, "ascending") for name in key_cols])
        .to_pylist()
    )
    actual = collect_dicts(result, *key_cols)
    assert actual and [[row[name] for name in key_cols] for row in actual] == [
        [row[name] for name in key_cols] for row in exact
    ]
    return zip(actual, exact)


def test_zscore_quantiles(spark, hostile_dir):
    sql = """WITH {{tick_windows}}
        SELECT window_start::DATE AS trade_date, list(z_score) AS scores FROM windows WHERE varies GROUP BY ALL"""
    for row, exact in pair_with_exact_rows(
        analysis.approx_zscore_quantiles(spark, hostile_dir),
        hostile_dir,
        sql,
        "trade_date",
    ):
        assert row["scored_windows"] == len(exact["scores"])
        for percentile in (1, 5, 50, 95, 99):
            assert is_approx_quantile(
                row[f"z_p{percentile:02}"], exact["scores"], percentile / 100, 0.001
            )


def test_quantile_bands(spark, hostile_dir):
    sql = """WITH {{used_ticks}}
        SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) + to_minutes(15 * ahead) AS window_end,
            list(price ORDER BY ts, tick_id) AS prices
        FROM used_ticks, range(1, 5) AS offsets(ahead) GROUP BY ALL"""
    bands = analysis.approx_quantile_bands(spark, hostile_dir)
    for row, exact in pair_with_exact_rows(
        bands, hostile_dir, sql, "symbol", "window_end"
    ):
        prices = exact["prices"]
        lower = row["lower_band"]
        upper = row["upper_band"]
        assert (row["value_count"], row["latest_close"]) == (len(prices), prices[-1])
        assert row["is_band_anomaly"] == (
            lower != upper and not lower <= prices[-1] <= upper
        )
        for band, quantile in (
            (lower, 0.025),
            (row["middle_band"], 0.5),
            (upper, 0.975),
        ):
            assert is_approx_quantile(band, prices, quantile, 0.005)


def test_feed_delay(spark, hostile_dir):
    sql = """SELECT coalesce(venue, 'unknown') AS venue, date_trunc('hour', ts) AS hour_start,
            list((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS delays
        FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL) GROUP BY ALL"""
    for row, exact in pair_with_exact_rows(
        ingest.approx_feed_delay(spark, hostile_dir),
        hostile_dir,
        sql,
        "venue",
        "hour_start",
    ):
        delays = exact["delays"]
        assert (row["tick_count"], row["late_count"]) == (
            len(delays),
            sum(delay > 120 for delay in delays),
        )
        for percentile in (50, 95, 99):
            assert is_approx_quantile(
                row[f"delay_p{percentile}"], delays, percentile / 100, 0.001
            )


def test_anomalous_symbols(spark, hostile_dir):
    sql = """WITH {{tick_windows}}
        SELECT date_trunc('hour', window_start) AS hour_start, list(symbol) AS symbols
        FROM windows WHERE is_z_anomaly GROUP BY ALL"""
    seen_symbols = set()
    for row, exact in pair_with_exact_rows(
        analysis.approx_anomalous_symbols(spark, hostile_dir),
        hostile_dir,
        sql,
        "hour_start",
    ):
        seen_symbols |= set(exact["symbols"])
        assert row["flagged_windows"] == len(exact["symbols"])
        assert (row["symbols_in_hour"], row["symbols_so_far"]) == (
            len(set(exact["symbols"])),
            len(seen_symbols),
        )


def test_finds_heavy_hitters_when_symbol_count_exceeds_sketch_capacity(spark, folder):
    symbol_expr = """CASE WHEN id % 3 = 0 THEN 'THIRD' WHEN id % 90 = 1 THEN 'ABOVE' WHEN id % 210 = 2 THEN 'BELOW'
        WHEN id = 4 THEN NULL ELSE string(id) END"""
    ticks = spark.range(63_000).selectExpr(
        "0L AS tick_id", f"{symbol_expr} AS symbol", "timestamp_seconds(id) AS ts"
    )
    ticks.write.parquet(f"{folder('data')}/ticks.parquet")
    actual = collect_dicts(
        ingest.approx_busiest_symbols(spark, folder("data")), "symbol"
    )
    assert [(row["symbol"], row["day_ticks"]) for row in actual] == [
        ("ABOVE", 62_999),
        ("THIRD", 62_999),
    ]
    assert all(
        abs(row["estimated_ticks"] - exact_count) <= 0.005 * 62_999
        for row, exact_count in zip(actual, (700, 21_000))
    )
