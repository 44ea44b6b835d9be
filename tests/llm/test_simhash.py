import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from driftline.llm import simhash
from driftline.llm.hamming_trie import find_spanning_edges
from driftline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import make_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, edges):
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (src, dst)
        for src in fingerprints
        for dst in fingerprints
        if (src ^ dst).bit_count() <= max_distance
    ]


def make_near_duplicates():
    """Build base texts with exact duplicates and near-duplicates that append increasing numbers of words."""
    bases = [generate_text(seed, 400) for seed in range(12)]
    variants = [
        f"{base} {generate_text(n_added, n_added)}"
        for base in bases
        for n_added in (0, 1, 4, 12, 40)
    ]
    return [
        *enumerate([*variants, *(base.upper() for base in bases), *[bases[0]] * 80]),
        (None, bases[1]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("distance", "capacity"), [(3, 50_000), (3, 120), (0, 50_000), (6, 50_000)]
)
def test_trie_connected_components_match_brute_force(spark, distance, capacity):
    rng = random.Random(distance)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(bits) for bits in (64, 42) for _ in range(100)),
    ]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = sorted(set(fingerprints))
    signed_rows = [
        {"fingerprint": fp}
        for fp in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    signed_edges = find_spanning_edges(
        make_df(spark, signed_rows, "fingerprint long"), distance, capacity
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    assert (
        find_spanning_edges(spark.range(4096).toDF("fingerprint")).count() <= 4 * 4095
    )


@pytest.mark.parametrize("broadcast_ids", [1_000_000, 0])
def test_groups_and_deduplicated_rows_match_brute_force(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_IDS", broadcast_ids)
    rows = make_near_duplicates()
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 1
    member_ids = {
        fp: [doc_id for doc_id, doc_fp in doc_fingerprints if doc_fp in components[fp]]
        for fp in fingerprints
    }
    min_doc_ids = {
        fp: min(set(ids) - {None}, default=None) for fp, ids in member_ids.items()
    }

    docs = make_documents(spark, rows)
    actual = near_duplicate_groups(docs).collect()
    expected = Counter(
        (doc_id, fp, min_doc_ids[fp], len(member_ids[fp]))
        for doc_id, fp in doc_fingerprints
    )
    assert (
        Counter(
            (r.doc_id, r.fingerprint % 2**64, r.component_id, r.component_size)
            for r in actual
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    representatives = Counter(
        (row.doc_id, components[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    )
    assert representatives == Counter(
        {(min_doc_ids[fp], components[fp]) for fp in fingerprints}
    )
    assert_preserves_columns(deduplicated_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
