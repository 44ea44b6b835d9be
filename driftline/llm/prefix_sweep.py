"""Sort-merge range join between keys and their matching prefixes, using only built-in Spark operators.

In byte order, the keys that start with a prefix form an interval, and these intervals nest. Keys and interval endpoints
are sorted together, and a sweep line tracks the stack of open intervals: a running sum gives the stack height, and each
level holds the interval most recently opened at that height.

Rows are range-partitioned at sampled boundaries. Boundaries may fall between equal keys, so a hot key is spread over
several ranges. Each interval is replicated to every range it overlaps, so ranges can be swept independently. Neither
side is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.llm.ranges import deterministic_uniform, sort_position, find_range_index
from driftline.session import default_partition_count
from driftline.storage.scratch import materialize

_ROWS_PER_RANGE = 500_000
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 8
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"


def with_prefix_stack(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Match each row of ``points`` (``key``, ``point``) to all ``prefixes`` (``key``, ``entry``) of its key.

    Keys must be binary, non-null and free of the byte 0xFF; keys in ``prefixes`` must be unique. Returns ``point`` and
    ``stack``, the array of matching entries ordered from shortest prefix to longest.
    """
    points = materialize(points)
    prefixes = materialize(prefixes)
    key = F.col("key")
    end_key = F.concat("key", F.lit(_PREFIX_END_SENTINEL))
    point_position = sort_position(F.hex(key), F.xxhash64("point"))
    start_position, end_position = (
        sort_position(F.hex(bound), F.lit(-(1 << 63))) for bound in (key, end_key)
    )
    boundaries = _compute_range_boundaries(
        points.select(point_position.alias("place")).union(
            prefixes.select(start_position)
        )
    )

    def range_index(position: Column) -> Column:
        return find_range_index(position, boundaries, "string")

    overlapping_ranges = F.explode(
        F.sequence(range_index(start_position), range_index(end_position))
    )
    endpoints = F.inline(
        F.array(
            *(
                F.struct(bound.alias("key"), F.lit(delta).alias("step"))
                for bound, delta in ((key, 1), (end_key, -1))
            )
        )
    )
    interval_events = prefixes.withColumn("lane", overlapping_ranges).select(
        "lane", endpoints, "entry"
    )
    height = F.sum("step").over(_sweep_window())
    max_height = (
        interval_events.select(height.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )

    point_events = points.select(
        range_index(point_position).alias("lane"),
        "key",
        F.lit(0).alias("step"),
        "point",
    )
    events = interval_events.unionByName(
        point_events, allowMissingColumns=True
    ).withColumn("height", height)
    pushed_entries = (
        F.when((F.col("step") == 1) & (F.col("height") == level + 1), F.col("entry"))
        for level in range(max_height)
    )
    levels = F.array(
        *(
            F.last(entry, ignorenulls=True).over(_sweep_window())
            for entry in pushed_entries
        )
    )
    with_stack = events.withColumn(
        "stack", F.slice(levels, 1, F.col("height").cast("int"))
    )
    return with_stack.filter("step = 0").select("point", "stack")


def _sweep_window() -> WindowSpec:
    """Return the per-range running window, in which an interval start sorts before a point with the same key."""
    return (
        Window.partitionBy("lane")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_range_boundaries(positions: DataFrame) -> list[tuple[str, int]]:
    """Sample boundaries for ranges of similar row count, several per task so that hash partitioning stays balanced."""
    n_rows = max(positions.count(), 1)
    n_ranges = min(
        max(
            4 * default_partition_count(positions.sparkSession),
            math.ceil(n_rows / _ROWS_PER_RANGE),
        ),
        _MAX_RANGES,
    )
    sample = (
        positions.filter(
            deterministic_uniform("place") * n_rows < n_ranges * _SAMPLES_PER_RANGE
        )
        .select("place.*")
        .distinct()
    )
    return sorted(sample.collect())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
