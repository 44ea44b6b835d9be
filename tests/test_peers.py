"""Test peer correlation, co-occurrence edges and connected components."""

import random
from itertools import combinations, pairwise

import pytest

from driftline.operators.clusters import find_cooccurrence_edges
from driftline.operators.components import connected_components
from driftline.operators.peers import peer_correlation
from driftline.plans.catalog import load_reference_sql
from driftline.plans.inputs import load_final_bars
from driftline.schemas import WATCHLIST_SCHEMA
from driftline.session import default_conf
from driftline.sources.tables import load_table
from tests.comparing import assert_same_rows, run_sql
from tests.rows import at, make_df, collect_tuples


def test_tiled_peer_correlation_counts_each_pair_once(spark, hostile_dir):
    bars = load_final_bars(spark, hostile_dir)
    watchlist = load_table(spark, hostile_dir, "watchlist")
    expected = run_sql(hostile_dir, load_reference_sql("peer_correlation"))
    assert_same_rows(peer_correlation(bars, watchlist, tile_size=2), expected)


def test_connected_components_merge_across_arrow_batches(spark):
    rng = random.Random(1)
    chain_nodes = [f"c{i:03}" for i in rng.sample(range(60), 60)]
    edge_pairs = [
        *pairwise(chain_nodes),
        *(("hub", f"s{i}") for i in range(30)),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    edges = make_df(
        spark,
        [{"a": a, "b": b} for a, b in rng.sample(edge_pairs, len(edge_pairs))],
        "a string, b string",
    )
    with default_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = dict(
            collect_tuples(
                connected_components(edges.repartition(3)), "node", "component"
            )
        )
    star_nodes = ["hub", *(f"s{i}" for i in range(30))]
    assert actual == dict.fromkeys(chain_nodes, "c000") | dict.fromkeys(
        star_nodes, "hub"
    ) | {"x": "x", "y": "x"}


@pytest.mark.parametrize("crowded", [1, 8, 1000])
def test_excluding_high_fanout_events_from_candidate_search_preserves_all_edges(
    spark, crowded
):
    rng = random.Random(2)
    events = [(minute, z_score) for minute in range(1, 50) for z_score in (-3.0, 3.0)]
    sample_sizes = [0, 1, 5, 29, 30, 45]
    anomalies_by_symbol = {
        f"S{i:02}": {(0, 3.0), *rng.sample(events, rng.choice(sample_sizes))}
        for i in range(30)
    }
    sectors = {
        symbol: rng.choice(["a", "a", "b", None]) for symbol in anomalies_by_symbol
    }
    rows = [
        {
            "symbol": symbol,
            "window_end": at(minute),
            "z_score": z_score,
            "is_z_anomaly": True,
        }
        for symbol, anomalies in anomalies_by_symbol.items()
        for minute, z_score in anomalies
    ]
    windows = make_df(
        spark,
        rows,
        "symbol string, window_end timestamp, z_score double, is_z_anomaly boolean",
    )
    watchlist = make_df(
        spark,
        [{"symbol": symbol, "sector": sector} for symbol, sector in sectors.items()],
        WATCHLIST_SCHEMA,
    )
    actual = collect_tuples(
        find_cooccurrence_edges(windows, watchlist, crowded=crowded),
        "symbol_a",
        "symbol_b",
    )

    def is_expected_edge(a, b):
        shared_count = len(anomalies_by_symbol[a] & anomalies_by_symbol[b])
        smaller_count = min(len(anomalies_by_symbol[a]), len(anomalies_by_symbol[b]))
        return (
            sectors[a]
            and sectors[a] == sectors[b]
            and shared_count >= 2
            and 10 * shared_count >= smaller_count
        )

    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        pair for pair in combinations(anomalies_by_symbol, 2) if is_expected_edge(*pair)
    ]
