import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftline.llm.encoding import resolve_tokenizer_path
from driftline.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from driftline.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.plan_text import count_plan_operators

CAPACITY = 96
ROWS = [
    *((seed, generate_text(seed, 1 + seed % 40)) for seed in range(150)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces(spark, path):
    return pack_documents(
        make_documents(spark, ROWS), path, CAPACITY, pool_bytes=20_000
    )


def compute_sequence_cost(length, attention_weight):
    return length + attention_weight * length**2


@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.25, 4]))
def test_assigns_each_segment_to_lowest_cost_sequence_with_capacity(lengths, weight):
    sequences = [[] for _ in range(math.ceil(sum(lengths) / 32))]
    remaining = list(lengths)
    for index, start, length, sequence_id, offset in assign_to_sequences(
        lengths, 32, weight
    ):
        assert remaining[index] == max(remaining) == lengths[
            index
        ] - start and offset == sum(sequences[sequence_id])
        costs = [
            sum(compute_sequence_cost(size, weight) for size in segment_sizes)
            for segment_sizes in sequences
        ]
        if feasible_costs := [
            cost
            for cost, segment_sizes in zip(costs, sequences)
            if sum(segment_sizes) + remaining[index] <= 32
        ]:
            assert (length, costs[sequence_id]) == (
                remaining[index],
                min(feasible_costs),
            )
        else:
            assert offset == min(map(sum, sequences)) == 32 - length
        sequences[sequence_id].append(length)
        remaining[index] -= length
    assert not any(remaining) and all(
        sum(segment_sizes) <= 32 for segment_sizes in sequences
    )


def test_attention_cost_is_higher_for_one_long_segment_than_two_short_ones():
    def get_last_assigned_sequence(attention_weight):
        return list(assign_to_sequences([10, 6, 5, 1], 16, attention_weight))[-1][3]

    assert (get_last_assigned_sequence(0), get_last_assigned_sequence(1)) == (0, 1)


def test_every_token_is_in_exactly_one_segment(pieces, path):
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for segment in pieces.collect():
        ids = np.frombuffer(segment.ids, ID_TYPE).tolist()
        assert len(ids) == segment.length > 0
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(ids, segment.start)
        )
    assert actual == expected


def test_sequences_are_contiguous_nearly_full_and_padded(pieces):
    ids_by_sequence = defaultdict(bytes)
    for segment in pieces.orderBy("offset").collect():
        assert 4 * segment.offset == len(ids_by_sequence[segment.sequence_id])
        ids_by_sequence[segment.sequence_id] += segment.ids
    sizes = [len(ids) // 4 for ids in ids_by_sequence.values()]
    assert max(sizes) == CAPACITY and sum(sizes) > 0.98 * CAPACITY * len(sizes)
    padded = {
        key: ids if len(ids).bit_count() == 1 else ids.ljust(4 * CAPACITY, b"\0")
        for key, ids in ids_by_sequence.items()
    }
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces, CAPACITY).collect()
    } == padded


def test_packing_is_independent_of_input_order_and_shuffles_once(spark, pieces, path):
    repacked_df = pack_documents(
        make_documents(spark, reversed(ROWS)), path, CAPACITY, pool_bytes=20_000
    )
    assert count_plan_operators(repacked_df, "Exchange") == 1
    assert row_multiset(repacked_df, *repacked_df.columns) == row_multiset(
        pieces, *pieces.columns
    )


def test_empty_input_returns_no_segments(spark, path):
    assert pack_documents(make_documents(spark, []), path).collect() == []
