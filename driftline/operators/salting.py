"""Salted joins between rows and their per-group aggregates, for skewed join keys.

Each row is assigned one of 64 salts. The aggregation also records which salts occur in each group, and the aggregate
row is replicated only for those. A hot key is thus spread over 64 tasks, while a single-row group needs only one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64
MAX_BROADCAST_ROWS = 50_000


def salt_column(*columns: Column | str) -> Column:
    """Hash ``columns`` into a salt. The columns should vary within a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("int")


def collect_salts(salt: Column) -> Column:
    """Aggregate a group's salts into the ``salts`` bitmask that :func:`join_salted` requires."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt)).alias(
        "salts"
    )


def join_salted(
    rows: DataFrame, aggregates: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the per-group ``aggregates`` on ``key`` and ``salt``."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda bit: F.getbit("salts", bit) == 1,
    )
    replicated = aggregates.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        rows.withColumn("salt", salt).join(replicated, [key, "salt"], how).drop("salt")
    )


def join_broadcast_or_salted(
    rows: DataFrame, aggregates: DataFrame, num_groups: int, key: str, salt: Column
) -> DataFrame:
    """Broadcast-join ``aggregates`` if ``num_groups`` is small, else use :func:`join_salted`. Assumes narrow, fixed-width rows."""
    if num_groups <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(aggregates.drop("salts")), key)
    return join_salted(rows, aggregates, key, salt)
