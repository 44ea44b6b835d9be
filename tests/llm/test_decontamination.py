import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.llm import decontamination
from driftline.llm.benchmark_index import (
    BenchmarkIndex,
    MatchRules,
    tokenize_normalized,
)
from driftline.llm.cgk import CgkHasher, find_closest_substring
from driftline.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    row_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.plan_text import count_plan_operators
from tests.rows import make_df

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    generate_text(500 + i, size) for i, size in enumerate((8, 15, 30, 60, 200))
]


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def tokenize_words(text):
    return [word.decode() for word in tokenize_normalized(pa.array([text]))[0].tolist()]


def compute_last_dp_row(pattern, text, free_start):
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["xyzzy"], ["xyzzy", words[position]]]
        )
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_vector_search_matches_dp_edit_distance(pattern, text):
    distance, start, end = find_closest_substring(pattern, text)
    assert (
        distance
        == min(compute_last_dp_row(pattern, text, True))
        == compute_last_dp_row(pattern, text[start:end], False)[-1]
    )


def test_tokenization_ignores_case_and_punctuation():
    assert tokenize_words("“Ça VA”—it’s\u00a03.5, 中文!") == [
        "ça",
        "va",
        "it",
        "s",
        "3",
        "5",
        "中",
        "文",
    ]


def test_higher_recall_requires_more_repetitions():
    assert (
        CgkHasher.for_recall(60, 12, 0.9).repetitions
        < CgkHasher.for_recall(60, 12, 0.999).repetitions
    )
    assert CgkHasher.for_recall(60, 0, 0.999).repetitions == 1


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(edit_share=0.35)])
def test_search_meets_recall_target_without_false_positives(rules):
    rng, texts, expected = random.Random(2), [], set()
    for i in range(400):
        item = tokenize_words(BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)])
        max_edits = int(rules.edits(len(item)))
        edited_item = apply_random_edits(
            item, rng.choice([max_edits, max_edits, max_edits, max_edits + 2]), rng
        )
        texts.append(
            f"{generate_text(i, i % 7)} {edited_item} {generate_text(1000 + i, i % 3)}"
        )
        if (
            edits := min(compute_last_dp_row(item, tokenize_words(texts[-1]), True))
        ) <= max_edits:
            expected.add((i, i % len(BENCHMARK_ITEMS), edits))
    actual = {
        match[:3]
        for match in BenchmarkIndex(pa.array(BENCHMARK_ITEMS), rules).search(
            pa.array(texts)
        )
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 250


@pytest.mark.parametrize("size", [129, 165, 400, 2003])
def test_long_item_matches_only_within_20_percent_edit_distance(size):
    # The item and its edited copies are synthetic.
    rng = random.Random(size)
    item = tokenize_words(generate_text(size, size))
    max_edits = size // 5
    edit_positions = [
        range(max_edits),
        range(size - max_edits, size),
        range(4, size, 5),
        range(max_edits + 1),
    ]
    copies = [
        " ".join("xyzzy" if i in positions else word for i, word in enumerate(item))
        for positions in edit_positions
    ]
    texts = [f"{generate_text(1, 50)} {copy} {generate_text(2, 50)}" for copy in copies]
    texts += [
        " ".join(item[max_edits:]),
        " ".join(item[: size // 2]),
        " ".join(item[size // 2 :]),
    ]
    index = BenchmarkIndex(pa.array([BENCHMARK_ITEMS[0], " ".join(item)]), MatchRules())
    assert {match[:3] for match in index.search(pa.array(texts))} == {
        (text_index, 1, max_edits) for text_index in (0, 1, 2, 4)
    }
    randomly_edited = pa.array(
        [apply_random_edits(item, max_edits, rng) for _ in range(20)]
    )
    assert {match[:2] for match in index.search(randomly_edited)} == {
        (text_index, 1) for text_index in range(20)
    }


def test_logs_items_too_short_to_match(spark, caplog):
    items = make_benchmark_df(
        spark,
        [
            (0, BENCHMARK_ITEMS[0]),
            (1, "too short"),
            (1, "too short"),
            (2, generate_text(2, 7)),
            (3, None),
        ],
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(0, BENCHMARK_ITEMS[0]), (1, "too short")]), items
        ).count()
        == 1
    )
    assert "skipped 3 benchmark items of fewer than 8 words" in caplog.messages


def test_detects_contamination_at_any_offset_and_block_size_with_edge_cases(spark):
    edited_item = BENCHMARK_ITEMS[2].upper().replace(" ", " ; new ", 2)
    halves = (
        tokenize_words(BENCHMARK_ITEMS[3])[:30],
        tokenize_words(BENCHMARK_ITEMS[3])[30:],
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 9_000)} {BENCHMARK_ITEMS[1]}"),
        (2, f"{edited_item} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[4]),
    ]
    contaminated_rows += [(3, BENCHMARK_ITEMS[0])] * 2
    clean_rows = [
        (4, " ".join(halves[0])),
        (5, " ".join(halves[1])),
        (6, "too short"),
        (3, generate_text(6)),
        *make_edge_case_rows(),
    ]
    docs = make_documents(spark, [*contaminated_rows, *clean_rows])
    items = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS[:4]),
            (0, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[4]),
            (7, None),
            (8, "too short"),
        ],
    )

    expected_matches = [
        (1, 1, 0, 9000, 15),
        (2, 2, 2, 0, 32),
        (2, 0, 0, 32, 8),
        (None, None, 0, 0, 200),
        (3, 0, 0, 0, 8),
    ]
    for block_words in (500_000, 100):
        matches_df = find_benchmark_items(docs, items, block_words=block_words)
        assert row_multiset(matches_df, "doc_id", "item_id", "edits") == Counter(
            match[:3] for match in expected_matches
        )
    exact_matches = row_multiset(
        matches_df.filter("edits = 0"),
        "doc_id",
        "item_id",
        "edits",
        "first_word",
        "n_words",
    )
    assert exact_matches == Counter(
        match for match in expected_matches if match[2] == 0
    )

    expected_flags = Counter(
        [
            *((doc_id, True) for doc_id, _ in contaminated_rows),
            *((doc_id, False) for doc_id, _ in clean_rows),
        ]
    )
    assert (
        row_multiset(flag_contaminated(docs, items), "doc_id", "contaminated")
        == expected_flags
    )
    clean_df = drop_contaminated(docs, items)
    assert row_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)
    assert_preserves_columns(clean_df, docs)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_plan_has_one_arrow_udf_for_multi_block_benchmark(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_IDS", max_broadcast)
    clean_rows = [(1, generate_text(1)), *make_edge_case_rows()]
    docs = make_documents(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS[:3]),
            *((None, item) for item in BENCHMARK_ITEMS[:3]),
            *clean_rows,
        ],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS[:3])), block_words=1
    )
    assert count_plan_operators(clean_df, "ArrowEvalPython") == 1
    assert row_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)
    assert_preserves_columns(clean_df, docs)


def test_blocks_are_bounded_and_indexed_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()

    def build_checked_index(items, rules):
        if os.getpid() == driver_pid or len(items) > 10:
            raise RuntimeError("indexed outside a task, or too many items at once")
        return BenchmarkIndex(items, rules)

    monkeypatch.setattr(decontamination, "BenchmarkIndex", build_checked_index)
    monkeypatch.setattr(decontamination, "_PIECE_BYTES", 1000, raising=False)
    items = [(item_id, generate_text(600 + item_id, 20)) for item_id in range(30)]
    matches_df = find_benchmark_items(
        make_documents(spark, items), make_benchmark_df(spark, items), block_words=200
    )
    assert row_multiset(matches_df, "doc_id", "item_id") == Counter(
        (item_id, item_id) for item_id in range(30)
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []),
            make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents(spark, enumerate(BENCHMARK_ITEMS)), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
