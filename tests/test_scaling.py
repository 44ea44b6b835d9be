"""Test the physical plan properties that ensure linear scaling and limit skew."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftline import session
from driftline.models.baselines import multivariate_outliers, score_returns
from driftline.operators import blocks, profiles
from driftline.operators.bars import ohlcv_bars
from driftline.operators.detectors import detect_combined, detect_zscore
from driftline.operators.panes import summarise_panes
from driftline.operators.quality import with_bar_verdict
from driftline.plans.catalog import QUERIES, load_reference_sql
from driftline.schemas import BAR_SCHEMA, TICK_SCHEMA
from driftline.session import default_conf, temporary_conf
from driftline.settings import BARS, FINAL_BARS, MINUTE, TICKS
from driftline.sources.tables import load_table, table_path
from driftline.streaming.replay import replay_by
from driftline.streaming.trades import find_ticks_outside_bar
from tests.comparing import assert_same_rows, run_sql
from tests.plan_text import count_plan_operators, get_final_plan, get_keyed_shuffles
from tests.rows import make_bar, make_df, make_tick


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed ticks in which one symbol accounts for half the rows."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS tick_id",
        "IF(id % 2 = 0, 'HOT', string(id % 500)) AS symbol",
        "timestamp_seconds(id) AS ts",
        "100 + rand(1) AS price",
    )


def get_max_partition_share(df, weight):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.sum(weight)).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("detect", [detect_combined, detect_zscore])
def test_detectors_use_one_pruned_scan_one_shuffle_and_no_collect_list(
    spark, data_dir, detect
):
    windows = detect(load_table(spark, data_dir, "bars"), BARS)
    assert (
        count_plan_operators(windows, "FileScan"),
        count_plan_operators(windows, "Exchange"),
    ) == (1, 1)
    plan = get_final_plan(windows)
    assert "struct<bar_id:bigint,symbol:string,ts:timestamp,close:double>" in plan
    assert "PushedFilters: [IsNotNull" in plan
    assert "collect_list" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["series_ewma", "series_ewma_long", "trailing_zscore"])
def test_two_pass_series_queries_scan_input_once(spark, hostile_dir, name):
    result = QUERIES[name](spark, hostile_dir)
    result.toArrow()
    assert count_plan_operators(result, "FileScan") == 1


def test_lateness_sweep_reads_materialized_counts_instead_of_rescanning_bars(
    spark, hostile_dir
):
    files = QUERIES["late_allowance_sweep"](spark, hostile_dir).inputFiles()
    assert files and not any(hostile_dir in path for path in files)


def test_hot_symbol_is_spread_across_partitions(lopsided, spark):
    with default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            get_max_partition_share(
                blocks.partition_by_block(lopsided, TICKS), F.lit(1)
            )
            < 0.2
        )
        assert (
            get_max_partition_share(
                summarise_panes(lopsided, TICKS, MINUTE, 0.3), "_size"
            )
            < 0.2
        )


def test_hot_symbol_has_far_fewer_blocks_than_bars(spark):
    bars = spark.range(14_400).selectExpr(
        "'HOT' AS symbol", "timestamp_seconds(60 * id) AS ts"
    )
    assert (
        blocks.partition_by_block(bars, FINAL_BARS)
        .select(blocks.BLOCK)
        .distinct()
        .count()
        == 10
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("detect_combined_ticks", 2), ("session_vwap", 2), ("cusum_drift", 2)],
)
def test_plans_have_no_python_udfs_or_extra_shuffles(
    spark, hostile_dir, name, shuffles
):
    result = QUERIES[name](spark, hostile_dir)
    assert count_plan_operators(result, "Exchange") == shuffles
    assert not re.search("Python|Pandas", get_final_plan(result))


def test_ohlcv_bars_shuffle_once_and_push_down_period_filter(spark, hostile_dir):
    bars = ohlcv_bars(load_table(spark, hostile_dir, "ticks"))
    assert (
        count_plan_operators(bars, "FileScan"),
        count_plan_operators(bars, "Exchange"),
    ) == (1, 1)
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(ts" in get_final_plan(bars.select("*"))


def test_untuned_session_derives_partition_count_from_input_size(
    spark, data_dir, monkeypatch
):
    untuned_session = spark.newSession()
    untuned_session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        session,
        "_INPUT_BYTES_PER_TASK",
        Path(table_path(data_dir, "bars")).stat().st_size // 500,
    )
    assert (
        session.estimate_partition_count(
            load_table(untuned_session, data_dir, "bars").where("close > 0")
        )
        == 500
    )


def test_multi_pass_profile_sweep_matches_reference_sql(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(profiles, "SHAPES_PER_PASS", 2)
    assert_same_rows(
        QUERIES["profile_sweep"](spark, hostile_dir),
        run_sql(hostile_dir, load_reference_sql("profile_sweep")),
    )


def test_salted_tick_bar_join_spreads_hot_minute_across_partitions(spark):
    ticks = make_df(
        spark, [make_tick(tick_id, 0.5, 11) for tick_id in range(400)], TICK_SCHEMA
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_conf(spark, conf):
        assert (
            get_max_partition_share(
                find_ticks_outside_bar(
                    ticks, make_df(spark, [make_bar(1, 0, 10)], BAR_SCHEMA), salts=16
                ),
                F.lit(1),
            )
            < 0.4
        )


@pytest.fixture(scope="module")
def lopsided_bars(lopsided):
    measures = {
        "open": 100 + F.rand(2),
        "high": 101 + F.rand(3),
        "low": F.lit(99.0),
        "volume": 1000 * F.rand(4),
    }
    return lopsided.withColumns(measures).withColumnsRenamed(
        {"tick_id": "bar_id", "price": "close"}
    )


@pytest.mark.parametrize("lookup", ["verdicts", "bars", "scores"])
def test_lookup_too_large_to_broadcast_uses_aqe_skew_join(
    spark, lopsided, lopsided_bars, lookup
):
    symbols = spark.range(500).selectExpr(
        "IF(id = 0, 'HOT', string(id)) AS symbol", "0D mean_move", "1D stddev_move"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_conf(spark, skew_join_conf):
        result = {
            "verdicts": with_bar_verdict(lopsided_bars, symbols),
            "bars": ohlcv_bars(
                lopsided.withColumn("shares", F.lit(1)), period=None, symbols=symbols
            ),
            "scores": score_returns(lopsided_bars, symbols),
        }[lookup]
        result.toArrow()
    assert "skew=true" in get_final_plan(result)


def test_outlier_model_join_spreads_hot_symbol_across_partitions(spark, lopsided_bars):
    with temporary_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            get_max_partition_share(multivariate_outliers(lopsided_bars), F.lit(1))
            < 0.25
        )


@pytest.fixture
def small_tasks(hostile_dir, monkeypatch):
    """Lower the bytes per task so both bars and ticks need more than the session's eight partitions."""
    min_table_bytes = min(
        Path(table_path(hostile_dir, name)).stat().st_size for name in ("bars", "ticks")
    )
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_TASK", min_table_bytes // 10)


def test_profile_sweep_shuffles_bars_once_for_all_window_shapes(
    spark, hostile_dir, small_tasks
):
    result = QUERIES["profile_sweep"](spark, hostile_dir)
    ((keys, partitions),) = (
        shuffle for shuffle in get_keyed_shuffles(result) if "symbol" in shuffle[0]
    )
    assert re.findall(r"(\w+)#", keys) == ["symbol", "_stretch"]
    assert partitions > 8
    assert_same_rows(result, run_sql(hostile_dir, load_reference_sql("profile_sweep")))


def test_doubling_input_doubles_partitions_regardless_of_session_conf(
    spark, hostile_dir, small_tasks
):
    bars = load_table(spark, hostile_dir, "bars")
    ((_, base_partitions),), ((_, doubled_partitions),) = (
        get_keyed_shuffles(detect_combined(df, BARS)) for df in (bars, bars.union(bars))
    )
    assert doubled_partitions // 2 == base_partitions > 8


def test_backfill_sizes_lookup_partitions_to_stored_windows(
    spark, hostile_dir, small_tasks
):
    result = QUERIES["backfill_late_windows"](spark, hostile_dir)
    assert any(partitions > 8 for _, partitions in get_keyed_shuffles(result))
    assert_same_rows(
        result, run_sql(hostile_dir, load_reference_sql("backfill_late_windows"))
    )


# Number of shuffles per query that move full series rather than small aggregates.
SERIES_SHUFFLES = {
    "robust_zscore": 2,
    "detect_combined_ticks": 2,
    "ticks_against_bands": 4,
    "volatility_spikes": 2,
    "detect_zscore": 1,
    "session_vwap": 2,
    "stream_detect_zscore": 1,
    "detect_ewma": 1,
    "daily_detector_report": 2,
    "market_breadth": 2,
    "signal_history": 2,
    "detect_bollinger": 1,
    "stream_detect_bollinger": 1,
}


def test_large_replay_uses_more_write_tasks_without_more_files(
    spark, hostile_dir, small_tasks
):
    ticks = load_table(spark, hostile_dir, "ticks")
    staged_paths = [
        source
        for ((source, _),) in replay_by(
            [ticks], F.pmod(F.hash("ts"), F.lit(6))
        ).deliveries
    ]
    staged_ticks = spark.read.parquet(*staged_paths)
    assert (
        len({re.search(r"part-(\d+)", path)[1] for path in staged_ticks.inputFiles()})
        > 8
    )
    assert len(staged_ticks.inputFiles()) <= 6 * 8
    assert_same_rows(staged_ticks, ticks)
