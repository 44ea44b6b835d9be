from collections import Counter

import numpy as np
import pytest

from driftline.llm.quality_rules import drop_low_quality, evaluate_quality
from driftline.llm.robust_covariance import chi_square_quantile, fit_mcd
from driftline.operators import salting
from tests.llm.corpus import (
    assert_preserves_columns,
    row_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.plan_text import count_plan_operators
from tests.rows import make_df


def make_tabular_text(seed):
    return generate_text(seed).replace(" ", " | ")


CLEAN_ROWS = [
    (seed, generate_text(seed, 60 + seed), "en", "news") for seed in range(80)
]
TABULAR_ROWS = [
    (seed, make_tabular_text(seed), "en", "tables") for seed in range(100, 150)
]
RARE_SOURCE_ROWS = [
    (seed, generate_text(seed), "en", f"blog {seed}") for seed in range(200, 240)
]
# Deliberately corrupted texts. One is duplicated until it outnumbers the clean documents from its source.
LOW_QUALITY_ROWS = [
    (300, generate_text(300).upper().replace(" ", "!! "), "en", "news"),
    (301, generate_text(301).replace(" ", "### "), "en", "news"),
    (302, make_tabular_text(302), "en", "blog 302"),
    *((doc_id, make_tabular_text(303), "en", "news") for doc_id in range(400, 600)),
]
ROWS = [
    *CLEAN_ROWS,
    *TABULAR_ROWS,
    *RARE_SOURCE_ROWS,
    *LOW_QUALITY_ROWS,
    (700, "spam and eggs\n" * 30),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def judged(spark):
    return evaluate_quality(make_documents(spark, ROWS)).collect()


def reference_quality_counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars, n_symbols = sum(len(word.decode()) for word in words), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = Counter(tuple(row[column] for column in columns) for row in judged)
    assert actual == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text, *_ in ROWS
    )
    assert all(
        row.kept is False and row.distance is None for row in judged if row.base_failed
    )


def test_outlier_detection_is_per_source_and_robust_to_duplicates(judged):
    retained_ids = {row.doc_id for row in judged if row.kept}
    assert retained_ids >= {
        doc_id for doc_id, *_ in [*CLEAN_ROWS, *TABULAR_ROWS, *RARE_SOURCE_ROWS]
    } | {None}
    assert not retained_ids & {doc_id for doc_id, *_ in LOW_QUALITY_ROWS}


def test_flags_only_excessive_repetition_or_digits_as_outliers(spark):
    def make_text_with_repeated_line(seed, n_repeats):
        return "\n".join(
            [generate_text(seed, 140), *[generate_text(seed + 50, 9)] * n_repeats]
        )

    # Synthetic texts padded with repeated lines or digits. The first repeats half its lines and a third of its words.
    outlier_rows = [
        (800, make_text_with_repeated_line(800, 7)),
        (801, f"{generate_text(801, 80)} {generate_text(851, 40, '0123456789')}"),
    ]
    inlier_rows = [
        (802, make_text_with_repeated_line(802, 2)),
        (803, f"{generate_text(803)} {generate_text(853, 10, '0123456789')}"),
    ]
    docs = make_documents(
        spark,
        [*CLEAN_ROWS, *((*row, "en", "news") for row in [*outlier_rows, *inlier_rows])],
    )
    assert row_multiset(
        evaluate_quality(docs).filter("NOT kept"), "doc_id", "base_failed"
    ) == Counter([(800, False), (801, False)])


def test_filter_preserves_passing_rows_and_columns_without_shuffle(spark, judged):
    filtered_df = drop_low_quality(make_documents(spark, ROWS))
    assert count_plan_operators(filtered_df, "Exchange") == 0
    assert row_multiset(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in judged if row.kept
    )
    assert_preserves_columns(filtered_df, make_documents(spark, ROWS))


@pytest.mark.parametrize("broadcast_rows", [50_000, 0])
def test_mcd_estimate_is_robust_to_one_third_outliers(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(5)
    covariance = np.array([[400, 360], [360, 400]])
    inliers = rng.multivariate_normal([10, -20], covariance, 3000)
    samples = {1: inliers, 2: np.vstack([inliers, rng.normal([60, -70], 8, (1500, 2))])}
    rows = [
        {"model": model, "x": x}
        for model, sample in samples.items()
        for x in sample.tolist()
    ]
    fitted = {
        row.model: row
        for row in fit_mcd(
            make_df(spark, rows, "model long, x array<double>"), 2
        ).collect()
    }

    whitening_matrices = {
        model: np.reshape(row.whitener, (2, 2)) for model, row in fitted.items()
    }
    assert np.linalg.inv(
        whitening_matrices[1].T @ whitening_matrices[1]
    ) == pytest.approx(covariance, rel=0.15)
    assert fitted[2].center == pytest.approx([10, -20], abs=2)
    is_outlier = (((samples[2] - fitted[2].center) @ whitening_matrices[2].T) ** 2).sum(
        axis=1
    ) > chi_square_quantile(0.999, 2)
    assert is_outlier[:3000].mean() < 0.005 and is_outlier[3000:].all()


def test_chi_square_quantiles_approximate_reference_values():
    assert [chi_square_quantile(p, 7) for p in (0.5, 0.975)] == pytest.approx(
        [6.346, 16.013], rel=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents(spark, [])).collect() == []
