"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Node pairs are traversed together and pruned once the distance between their prefixes exceeds the budget. If two
fingerprints differ in at most d bits and are split into d + 1 blocks, there is a cyclic rotation of the blocks in which
the first j blocks differ in fewer than j bits for every j (Qin and Xiao, "Pigeonring", 2018). One trie is therefore
built per rotation, with a budget that starts at zero and grows by one per block. There are no false negatives.

The top levels are traversed with Spark joins until both nodes of a pair are small; tasks traverse the rest locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.components import union_components
from driftline.storage.scratch import materialize

_NODE_KEY = ["rotation", "node"]
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 17
_UINT64_MASK = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def at(self, depth: int | np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance allowed between two prefixes of length ``depth``."""
        return np.minimum(
            np.maximum(depth - 1, 0) // self.block_bits, self.max_distance
        )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, node_capacity: int = 50_000
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components equal those formed by all pairs within ``max_distance``. Each task emits a spanning forest
    of its matches to avoid outputting every pair in a dense cluster. No task receives a subtrie with more than
    ``node_capacity`` fingerprints, regardless of prefix skew.
    """
    if not 0 <= max_distance < 64 or node_capacity < 1:
        raise ValueError("max_distance must be from 0 to 63 and node_capacity positive")
    budget = _DistanceBudget(max_distance)
    rotations = [block * budget.block_bits for block in range(max_distance + 1)]
    keys = fingerprints.select(
        F.inline(F.array(*(_rotate_fingerprint(bits) for bits in rotations)))
    )
    members = reduce(
        DataFrame.unionByName, _traverse_top_levels(keys, budget, node_capacity)
    )
    subtries = members.groupBy("rotation", "depth", "left", "right").agg(
        F.collect_list("key").alias("keys")
    )
    return subtries.mapInArrow(partial(_link_subtries, budget), "one long, other long")


def _rotate_fingerprint(bits: int) -> Column:
    key = F.shiftleft("fingerprint", bits).bitwiseOR(
        F.shiftrightunsigned("fingerprint", -bits % 64)
    )
    return F.struct(F.lit(bits).alias("rotation"), key.alias("key"))


def _traverse_top_levels(
    keys: DataFrame, budget: _DistanceBudget, capacity: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the keys under each node pair that is within the budget and small enough for one task."""

    def assign_nodes(df: DataFrame, depth: int) -> DataFrame:
        return df.withColumns(
            {"depth": F.lit(depth), "node": F.shiftrightunsigned("key", 64 - depth)}
        )

    def flag_oversized_nodes(df: DataFrame) -> DataFrame:
        return df.groupBy(*_NODE_KEY).agg((F.count("*") > capacity).alias("crowded"))

    def explode_pairs(pairs: DataFrame) -> DataFrame:
        node = F.explode(F.array_distinct(F.array("left", "right")))
        return pairs.select("rotation", "left", "right", node.alias("node"))

    # The first block must match exactly, so at that depth each node is paired only with itself.
    depth, self_pair_cols = budget.block_bits, {
        "left": F.col("node"),
        "right": F.col("node"),
    }
    keys = assign_nodes(keys, depth)
    oversized_nodes = materialize(flag_oversized_nodes(keys).filter("crowded"))
    yield keys.join(oversized_nodes, _NODE_KEY, "left_anti").withColumns(self_pair_cols)
    pairs = oversized_nodes.withColumns(self_pair_cols)
    while not pairs.isEmpty():
        levels = min(_LEVELS_PER_JOIN, 64 - depth)
        depth += levels
        keys = materialize(
            assign_nodes(keys.join(explode_pairs(pairs), _NODE_KEY, "left_semi"), depth)
        )
        nodes = materialize(flag_oversized_nodes(keys))
        pairs = materialize(
            _expand_child_pairs(pairs, nodes, levels, int(budget.at(depth)))
        )
        yield keys.join(nodes.filter("crowded"), _NODE_KEY, "left_anti").join(
            explode_pairs(pairs.filter("NOT crowded")), _NODE_KEY
        )
        pairs = pairs.filter("crowded")


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, levels: int, max_distance: int
) -> DataFrame:
    """Expand both sides of each pair by ``levels`` levels. A pair is ``crowded`` if either node exceeds capacity."""
    pairs = pairs.select(
        "rotation",
        F.col("left").alias("left_parent"),
        F.col("right").alias("right_parent"),
    )
    for side in ("left", "right"):
        children = nodes.withColumn(
            f"{side}_parent", F.shiftrightunsigned("node", levels)
        )
        children = children.withColumnsRenamed(
            {"node": side, "crowded": f"{side}_crowded"}
        )
        pairs = pairs.join(children, ["rotation", f"{side}_parent"])
    left, right = F.col("left"), F.col("right")
    candidates = pairs.filter(
        (left <= right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    return candidates.select(
        "rotation",
        left,
        right,
        (F.col("left_crowded") | F.col("right_crowded")).alias("crowded"),
    )


def _link_subtries(
    budget: _DistanceBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by traversing a batch's node pairs together, with nodes as ranges in a sorted key array."""
    for batch in batches:
        for rotation in pc.unique(batch["rotation"]).to_pylist():
            pairs = batch.filter(pc.equal(batch["rotation"], rotation))
            keys = np.unique(pairs["keys"].flatten().to_numpy().view(np.uint64))
            depth = pairs["depth"].to_numpy().astype(np.uint64)
            ranges = []
            for side in ("left", "right"):
                min_key = pairs[side].to_numpy().view(np.uint64) << (64 - depth)
                ranges += [
                    np.searchsorted(keys, min_key),
                    np.searchsorted(keys, min_key | _UINT64_MASK >> depth, "right") - 1,
                ]
            root = np.arange(len(keys))
            for edges in _find_close_leaf_pairs(keys, np.array(ranges), budget):
                union_components(root, edges)
            fingerprints = (
                keys >> np.uint64(rotation) | keys << np.uint64(64 - rotation)
            ).view(np.int64)
            has_parent = root != np.arange(len(keys))
            yield pa.record_batch(
                {
                    "one": fingerprints[has_parent],
                    "other": fingerprints[root[has_parent]],
                }
            )


def _find_close_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, budget: _DistanceBudget
) -> Iterator[np.ndarray]:
    """Yield leaf pairs within the budget under ``pairs``, where each node is its first and last index in ``keys``.

    Single-child chains are skipped in one step. Depth-first traversal bounds the number of pending pairs.
    """
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        depths = _common_prefix_length(keys[pairs[::2]], keys[pairs[1::2]])
        depth = depths.min(axis=0)
        distance = np.bitwise_count(
            (keys[pairs[0]] ^ keys[pairs[2]]) >> (64 - depth).astype(np.uint64)
        )
        within_budget = distance <= budget.at(depth)
        yield pairs[::2, within_budget & (depth == 64)]

        should_split = within_budget & (depth < 64)
        if should_split.any():
            first, last, other_first, other_last = np.where(
                depths[0] == depth, pairs, pairs[[2, 3, 0, 1]]
            )[:, should_split]
            zero_branch_max = keys[first] | _UINT64_MASK >> (
                depth[should_split] + 1
            ).astype(np.uint64)
            split_idx = np.searchsorted(keys, zero_branch_max, "right")
            # A self-pair expands to three pairs: each child with itself, and the two children with each other.
            is_self_pair = first == other_first
            zero_pairs = [
                first,
                split_idx - 1,
                other_first,
                np.where(is_self_pair, split_idx - 1, other_last),
            ]
            one_pairs = [
                split_idx,
                last,
                np.where(is_self_pair, split_idx, other_first),
                other_last,
            ]
            stack.append(
                np.hstack(
                    [
                        zero_pairs,
                        one_pairs,
                        np.array([first, split_idx - 1, split_idx, last])[
                            :, is_self_pair
                        ],
                    ]
                )
            )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading bits shared by each pair of keys."""
    suffix_mask = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> np.uint64(shift)
    return 64 - np.bitwise_count(suffix_mask).astype(np.int64)
