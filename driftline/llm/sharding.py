"""Cutting records into shards of nearly equal bytes, at splitters drawn from a sample of their keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from driftline.llm.ranges import deterministic_uniform, sort_position, find_range_index
from driftline.storage.scratch import materialize

MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 8
_MIN_TIEBREAKER = -(1 << 63)


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tie: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Give each row of ``records``, whole in the struct ``record``, a ``shard`` and a gapless ``slot`` in it.

    Records are ordered by the hash of ``key`` and then by ``tie``, an integer, and a shard is a stretch of that order.
    A sample weighted by ``size`` cuts the order into ranges at its quantiles. The ranges are then measured, and those
    with more than ``tolerance`` of a shard's bytes are sampled and cut again. So a shard misses the mean by at most
    that share, or by one record if that is more. Records of one key share a shard unless they overfill a range.

    A null size counts as one byte, as does any less; null keys and ties are values like any other. Rows that are equal
    in both key and tie are never parted and take consecutive slots. An empty table gives an empty result.
    """
    if n_shards < 1 or not 0 < tolerance <= 1 or n_shards / tolerance > MAX_RANGES:
        raise ValueError(
            f"n_shards / tolerance must be from 1 to {MAX_RANGES}, with a tolerance of at most 1"
        )
    place = sort_position(
        F.xxhash64(key), F.coalesce(tie.cast("long"), F.lit(_MIN_TIEBREAKER))
    ).alias("place")
    weights = materialize(
        records.select(place, F.greatest(size.cast("long"), F.lit(1)).alias("size"))
    )
    boundaries, ranges = _find_ranges(weights, tolerance / n_shards)

    plan = list(_assign_ranges_to_shards(ranges, n_shards))
    plan = records.sparkSession.createDataFrame(
        plan, "range int, shard int, first_slot long"
    )
    placed = records.select(F.struct("*").alias("record"), place)
    # As a plain column the search would be copied into the join's filter, or run unoptimised on a local table.
    placed = placed.withColumn(
        "range",
        F.explode(F.array(find_range_index(F.col("place"), boundaries, "long"))),
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    return placed.join(F.broadcast(plan), "range").select(
        "record", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as one Parquet file per shard in slot order."""
    ordered = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _find_ranges(
    weights: DataFrame, max_share: float
) -> tuple[list[tuple[int, int]], list[Row]]:
    """Boundaries under which no divisible range has over ``max_share`` of all bytes, and the measured ranges."""
    boundaries: list[tuple[int, int]] = []
    while True:
        placed = weights.withColumn(
            "range", find_range_index(F.col("place"), boundaries, "long")
        )
        totals = F.sum("size").alias("size"), F.count("*").alias("rows")
        ends = F.min("place").alias("first"), F.max("place").alias("last")
        ranges = sorted(placed.groupBy("range").agg(*totals, *ends).collect())
        limit = max_share * sum(measured.size for measured in ranges)
        overfull = [
            measured
            for measured in ranges
            if measured.size > limit and measured.first != measured.last
        ]
        if not overfull:
            return boundaries, ranges
        samples = _sample_ranges(
            placed, overfull, limit / 3 / _SAMPLES_PER_RANGE, len(boundaries)
        )
        cuts = (
            cut
            for measured in overfull
            for cut in _compute_split_points(
                measured, samples[measured.range], limit / 3
            )
        )
        boundaries = sorted({*boundaries, *cuts})


def _sample_ranges(
    placed: DataFrame, ranges: list[Row], step: float, seed: int
) -> dict[int, list[tuple[Row, float]]]:
    """For each of the ranges, about one place per ``step`` bytes, with the bytes that it stands for."""
    chosen = F.expr(
        f"range IN ({', '.join(str(measured.range) for measured in ranges)})"
    )
    drawn = placed.filter(
        (deterministic_uniform("place", F.lit(seed)) * step < F.col("size")) & chosen
    )
    samples = defaultdict(list)
    for number, place, weight in (
        drawn.groupBy("range", "place")
        .agg(F.sum(F.greatest("size", F.lit(step))))
        .collect()
    ):
        samples[number].append((place, weight))
    return samples


def _compute_split_points(
    measured: Row, sample: list[tuple[Row, float]], spacing: float
) -> Iterator[tuple[int, int]]:
    """Quantiles of a range's sample, ``spacing`` bytes apart. They fall within a key only if the range has no other.

    A key or record that fills a quantile by itself is cut off on both sides. So is the range's last one, so that every
    pass makes progress whatever the sample holds.
    """
    part = "tie" if measured.first.key == measured.last.key else "key"
    weights, last = Counter(), measured.last[part]
    for place, weight in sorted(sample):
        weights[place[part]] += weight
    cuts, passed = [last], 0.0
    for value, weight in sorted(weights.items()):
        if passed + weight > spacing:
            cuts.append(value)
            passed = 0.0
        if weight > spacing:
            cuts.append(min(value + 1, last))
        else:
            passed += weight
    return (
        (cut, _MIN_TIEBREAKER) if part == "key" else (measured.last.key, cut)
        for cut in cuts
    )


def _assign_ranges_to_shards(
    ranges: list[Row], n_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Put each range in the shard that its middle byte falls in; yield (range, shard, first slot)."""
    total = sum(measured.size for measured in ranges)
    before = 0
    filled = Counter()
    for measured in ranges:
        shard = (2 * before + measured.size) * n_shards // (2 * total)
        yield measured.range, shard, filled[shard]
        before += measured.size
        filled[shard] += measured.rows
