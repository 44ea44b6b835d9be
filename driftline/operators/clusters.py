"""Cluster symbols whose anomalies repeatedly co-occur."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import TOLERANCE
from driftline.operators.cleaning import filter_not_null
from driftline.operators.components import connected_components
from driftline.session import default_partition_count
from driftline.settings import check_positive
from driftline.storage.scratch import materialize

_PAIR_KEY = ["symbol_a", "symbol_b"]

# Two symbols' anomalies co-occur if they have the same event key.
_EVENT_KEY = ["sector", "window_end", "rises"]


def anomaly_clusters(windows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each connected symbol's cluster label (the cluster's minimum symbol), cluster size and degree."""
    edges = materialize(find_cooccurrence_edges(windows, watchlist))
    members = connected_components(edges).toDF("symbol", "cluster_label")
    cluster_sizes = members.groupBy("cluster_label").agg(
        F.count("*").alias("cluster_size")
    )
    endpoints = edges.select(F.explode(F.array(*_PAIR_KEY)).alias("symbol"))
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("link_count"))
    clustered = members.join(cluster_sizes, "cluster_label").join(degrees, "symbol")
    return clustered.select("symbol", "cluster_label", "cluster_size", "link_count")


def find_cooccurrence_edges(
    windows: DataFrame,
    watchlist: DataFrame,
    min_overlap: int = 2,
    min_overlap_ratio: float = 0.1,
    crowded: int = 128,
) -> DataFrame:
    """Find pairs of symbols in the same sector that are repeatedly flagged in the same window and direction.

    A pair must share at least ``min_overlap`` anomalies, and at least ``min_overlap_ratio`` of the anomalies of the
    symbol that has fewer.

    Each symbol probes for candidates among symbols with more anomalies. A symbol that needs an overlap of ``n`` can
    exclude ``n - 1`` of its events from candidate generation without missing a match (prefix filtering; Chaudhuri et
    al., 2006). Only events with more than ``crowded`` symbols are excluded, and they are then verified against the
    candidate pairs. A sector-wide event therefore generates no pairs on its own, and the result is exact.
    """
    check_positive(crowded=crowded)
    anomalies = materialize(
        windows.filter("is_z_anomaly")
        .join(filter_not_null(watchlist, "sector").select("symbol", "sector"), "symbol")
        .select("symbol", "sector", "window_end", (F.col("z_score") > 0).alias("rises"))
    )
    required_overlap = F.greatest(
        F.lit(min_overlap), F.ceil(min_overlap_ratio * F.count("*") - TOLERANCE)
    )
    symbol_counts = anomalies.groupBy("symbol").agg(
        F.count("*").alias("flag_count"), required_overlap.alias("needed")
    )
    event_sizes = anomalies.groupBy(*_EVENT_KEY).agg(F.count("*").alias("crowd"))
    enriched = materialize(
        anomalies.join(
            symbol_counts.filter(F.col("flag_count") >= min_overlap), "symbol"
        ).join(event_sizes, _EVENT_KEY)
    )

    probes = enriched.withColumnsRenamed(
        {"symbol": "symbol_a", "flag_count": "count_a"}
    )
    candidates = enriched.drop("needed").withColumnsRenamed(
        {"symbol": "symbol_b", "flag_count": "count_b"}
    )
    excluded_events = _most_frequent_events(probes.filter(F.col("crowd") > crowded))
    candidate_pairs = _count_cooccurrences(
        probes.join(excluded_events, ["symbol_a", *_EVENT_KEY], "left_anti"),
        candidates,
        crowded,
    )
    extra_matches = (
        candidate_pairs.join(excluded_events, "symbol_a")
        .join(candidates, ["symbol_b", *_EVENT_KEY], "left_semi")
        .select(*_PAIR_KEY, "needed", F.lit(1).alias("shared"))
    )
    pair_counts = (
        candidate_pairs.union(extra_matches)
        .groupBy(*_PAIR_KEY, "needed")
        .agg(F.sum("shared").alias("shared"))
    )
    return pair_counts.filter(F.col("shared") >= F.col("needed")).select(*_PAIR_KEY)


def _most_frequent_events(probes: DataFrame) -> DataFrame:
    """Return up to ``needed - 1`` of each probe symbol's most frequent events, to exclude from candidate generation."""
    rank = F.row_number().over(
        Window.partitionBy("symbol_a").orderBy(F.desc("crowd"), "window_end")
    )
    return (
        probes.withColumn("place", rank)
        .filter(F.col("place") < F.col("needed"))
        .select("symbol_a", *_EVENT_KEY)
    )


def _count_cooccurrences(
    probes: DataFrame, candidates: DataFrame, crowded: int
) -> DataFrame:
    """Count shared events per probe and candidate pair. Skewed event keys are salted across several tasks."""
    num_salts = F.ceil(F.col("crowd") / crowded)
    join_keys = [*_EVENT_KEY, "salt"]
    salted = probes.withColumn("salt", F.pmod(F.xxhash64("symbol_a"), num_salts))
    return (
        salted.repartition(default_partition_count(probes.sparkSession), *join_keys)
        .join(
            candidates.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
            join_keys,
        )
        .filter(F.struct("count_a", "symbol_a") < F.struct("count_b", "symbol_b"))
        .groupBy(*_PAIR_KEY, "needed")
        .agg(F.count("*").alias("shared"))
    )
