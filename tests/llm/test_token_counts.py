from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from driftline.llm import encoding
from driftline.llm.encoding import WordEncoder, resolve_tokenizer_path
from driftline.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from driftline.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [*" \n\t\r'sle1.,é\u0301\u0323\u00a0\u2003\u3000\x85\x1fİ\u1100\u1161中"]
FRAGMENTS += ["<|endoftext|>", "'ll", "  ", "word", "\ufdd0"]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return WordEncoder(Path(path).read_text())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(encoder.tokenizer, t) for t in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_encoding_matches_tokenizer(encoder, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 500)
    for seed in (1, 2, 1, 3, 2):
        assert_encoding_matches_tokenizer(encoder, [generate_text(seed), ""])


def test_falls_back_to_full_text_encoding_with_prepend_normalizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert_encoding_matches_tokenizer(
        WordEncoder(tokenizer.to_str()),
        ["", generate_text(1), "", generate_text(2), ""],
    )


def test_chunked_token_counts_match_full_text_counts(spark, path, encoder):
    rng = np.random.default_rng(1)
    random_texts = ["".join(rng.choice(FRAGMENTS, 600)) for _ in range(60)]
    long_runs = [
        "x" * 3000,
        "a" + "\u0301" * 700 + "\u0323 b",
        "start" + " " * 900 + "end",
        "<|endoftext|>" * 90,
    ]
    rows = [
        *enumerate(
            [*random_texts, *long_runs, " ".join(filter(None, EDGE_CASE_TEXTS)) * 9]
        ),
        *make_edge_case_rows(),
    ]
    counts = count_tokens(make_documents(spark, rows), path, chunk_chars=97, overlap=48)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(encoder.tokenizer, text)),
        )
        for doc_id, text in rows
    ]
    assert row_multiset(counts, "doc_id", "n_bytes", "n_tokens") == Counter(expected)


def test_widens_overlap_only_when_chunk_alignment_fails(spark):
    rows = [
        (0, "short"),
        (1, generate_text(1, 400)),
        (2, f"{generate_text(2, 200)} {'y' * 300} {generate_text(3, 200)}"),
    ]
    counts = count_tokens(
        make_documents(spark, rows),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        chunk_chars=100,
        overlap=60,
    )
    actual = {row.doc_id: (row.overlap, row.n_chunks > 1) for row in counts.collect()}
    assert actual == {0: (0, False), 1: (60, True), 2: (480, True)}


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
