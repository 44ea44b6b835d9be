import random
from bisect import bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftline.llm.ranges import sort_position, find_range_index
from driftline.llm.sharding import assign_shards, write_shards
from tests.plan_text import get_final_plan
from tests.rows import make_df

N_SHARDS, TOLERANCE = 6, 0.05


def make_sharded_df(spark, rows):
    records = [
        dict(zip(("id", "key", "size"), row), shard="extra", place="extra")
        for row in rows
    ]
    df = make_df(
        spark, records, "id long, key string, size long, shard string, place string"
    )
    return assign_shards(
        df, N_SHARDS, F.col("size"), F.col("key"), F.col("id"), TOLERANCE
    )


def make_skewed_rows():
    """Build records of widely varying sizes, a third of which share one hot key."""
    rng = random.Random(6)
    rows = [
        (n, "hot" if n % 3 == 0 else str(n // 6), int(10 ** rng.uniform(0, 3)))
        for n in range(9_000)
    ]
    return [*rows, *[rows[1]] * 3, (None, None, None), (None, "a", 0), (1, None, 5)]


def assert_contiguous_positions(assignments):
    slots = defaultdict(list)
    for row in assignments:
        slots[row.shard].append(row.slot)
    assert slots.keys() <= set(range(N_SHARDS)) and all(
        sorted(s) == list(range(len(s))) for s in slots.values()
    )


@pytest.fixture(scope="module")
def assigned(spark):
    return make_sharded_df(spark, make_skewed_rows())


def test_range_lookup_uses_binary_search_over_constant_arrays(spark):
    boundaries = [(key, tiebreaker) for key in range(0, 40, 3) for tiebreaker in (1, 3)]
    range_index = find_range_index(
        sort_position(F.floor(F.col("id") / 5), F.col("id") % 5), boundaries, "long"
    )
    indexed_df = spark.range(250).select("id", range_index.alias("number"))
    assert "split(" not in get_final_plan(indexed_df)
    assert all(
        actual == bisect_right(boundaries, divmod(row_id, 5))
        for row_id, actual in indexed_df.collect()
    )


def test_shards_are_balanced_and_only_hot_key_is_split(assigned):
    assignments = assigned.collect()
    assert Counter(tuple(row.record) for row in assignments) == Counter(
        (*row, "extra", "extra") for row in make_skewed_rows()
    )
    assert_contiguous_positions(assignments)
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for row in assignments:
        shard_sizes[row.shard] += row.record.size or 1
        shards_by_key[row.record.key].add(row.shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / N_SHARDS] * N_SHARDS, rel=TOLERANCE
    )
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == ["hot"]


def test_sharding_is_independent_of_input_order(spark, assigned):
    assert Counter(
        make_sharded_df(spark, reversed(make_skewed_rows())).collect()
    ) == Counter(assigned.collect())


def test_writes_one_file_per_shard_in_slot_order(assigned, folder):
    write_shards(assigned, folder("shards"))
    slots = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in Path(folder("shards")).glob("*/*.parquet")
    ]
    assert len(slots) == N_SHARDS and all(
        file_slots == list(range(len(file_slots))) for file_slots in slots
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 5)] * 4, [(1, "a", 1), (2, "b", 10**12), (3, "c", 1)]]
)
def test_assigns_all_rows_when_shards_cannot_be_balanced(spark, rows):
    assignments = make_sharded_df(spark, rows).collect()
    assert len(assignments) == len(rows)
    assert_contiguous_positions(assignments)
