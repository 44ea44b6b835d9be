"""Helpers for deterministic sampling and range partitioning on sampled boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1), so task retries draw the same sample."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sort_position(key: Column, tiebreaker: Column) -> Column:
    """Build a position in a total order. ``tiebreaker``, a long, lets a boundary split rows with the same key."""
    return F.struct(key.alias("key"), tiebreaker.alias("tie"))


def find_range_index(
    position: Column, boundaries: Sequence[tuple[int | str, int]], key_type: str
) -> Column:
    """Count the sorted ``boundaries`` at or before a :func:`sort_position`. Keys must not contain commas."""
    if not boundaries:
        return F.lit(0)
    # Spark constant-folds a split string into one array; a literal per boundary would take seconds to plan.
    keys, tiebreakers = (
        F.split(F.lit(",".join(map(str, values))), ",") for values in zip(*boundaries)
    )
    keys, tiebreakers = keys.cast(f"array<{key_type}>"), tiebreakers.cast("array<long>")
    strides = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            key = F.get(keys, index + stride - 1)
            tiebreaker = F.get(tiebreakers, index + stride - 1)
            should_advance = (key < target["key"]) | (key == target["key"]) & (
                tiebreaker <= target["tie"]
            )
            return F.when(should_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return F.transform(F.array(position), binary_search)[0]
