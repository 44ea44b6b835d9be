"""SparkSession setup for the CLI, plus configuration and partitioning helpers for any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default Parquet timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression would triple the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default codegen cache size of 100 classes, and streams can
    # share cached classes only if session artifact isolation is disabled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Price series compress so well that the 1 MB default coalesces too aggressively and leaves cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Joins to per-symbol tables use symbol as the only join key, so a hot symbol causes skew. Split skewed
    # partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Price data expands to roughly 50x its on-disk size when a task sorts it into windows.
_INPUT_BYTES_PER_TASK = 4 * 2**20
_MAX_PARTITIONS = 200_000
_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles Spark cannot size: the session setting, else default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def estimate_partition_count(rows: DataFrame, copies: int = 1) -> int:
    """Estimate partitions from input file size times ``copies``, with :func:`default_partition_count` as the minimum."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaf_nodes.apply(index) for index in range(leaf_nodes.size()))
    sizes = (
        int(str(scan.stats().sizeInBytes()))
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    total_bytes = copies * sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return max(
        default_partition_count(rows.sparkSession),
        min(total_bytes // _INPUT_BYTES_PER_TASK, _MAX_PARTITIONS),
    )


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` using :func:`estimate_partition_count`, so partition size does not grow with the table."""
    return rows.repartition(estimate_partition_count(rows), *keys)


@contextmanager
def temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`temporary_conf`, but apply only the keys that are not already set on the session."""
    return temporary_conf(
        spark,
        {
            key: value
            for key, value in conf.items()
            if spark.conf.get(key, None) is None
        },
    )
