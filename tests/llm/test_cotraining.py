from collections import Counter

import numpy as np
import pytest

from driftline.llm.cotraining import (
    CoTrainingSettings,
    co_train,
    score_quality,
    with_labels,
)
from driftline.llm.views import build_document_views
from driftline.storage.scratch import materialize
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import make_df

N_DOCS, N_LABELLED = 900, 240


def is_high_quality(doc_id):
    return doc_id % 3 > 0


def page(doc_id):
    """Build a synthetic page. Low-quality pages use the spam source; half the unlabelled ones have an unseen corruption."""
    if is_high_quality(doc_id):
        return doc_id, generate_text(doc_id), "en", f"site {doc_id % 2}"
    has_unseen_corruption = doc_id >= N_LABELLED and doc_id % 2
    return (
        doc_id,
        generate_text(
            doc_id,
            letters="aeioubcdf0123" if has_unseen_corruption else "aeioubcdfglmnprst$%",
        ),
        "en",
        "spam",
    )


def make_labels_df(spark, labels):
    rows = [
        {"doc_id": doc_id, "quality": quality, "label": "extra"}
        for doc_id, quality in labels
    ]
    return make_df(spark, rows, "doc_id long, quality int, label string")


def test_co_training_learns_corruption_absent_from_labelled_data(spark):
    labels = make_labels_df(
        spark, [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(N_LABELLED)]
    )
    views = materialize(
        with_labels(
            build_document_views(make_documents(spark, map(page, range(N_DOCS)))),
            labels,
        )
    )
    y_true = np.array([is_high_quality(doc_id) for doc_id in range(N_LABELLED, N_DOCS)])
    baseline, co_trained = (
        co_train(views, CoTrainingSettings(rounds=rounds, per_round=200))
        for rounds in (0, 2)
    )
    before, after = (
        m.score(views.where("label IS NULL")).orderBy("doc_id").toPandas()
        for m in (baseline, co_trained)
    )

    assert co_trained.taught == {"content": 400, "metadata": 400}
    assert ((after.content_score >= 0.5) == y_true).mean() > max(
        ((before.content_score >= 0.5) == y_true).mean(), 0.98
    )
    assert ((after.score >= 0.5) == y_true).mean() > 0.98
    assert ((after.score - y_true) ** 2).mean() < 0.01


def test_uninformative_view_produces_no_pseudo_labels(spark):
    is_clean = {doc_id: doc_id % 16 > 0 for doc_id in range(N_DOCS)}
    # Corrupt pages by uppercasing them, which preserves their size and line structure.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id)
                if is_clean[doc_id]
                else generate_text(doc_id).upper()
            ),
            "en",
            "site",
        )
        for doc_id in is_clean
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(is_clean[doc_id])) for doc_id in range(600)]
    )
    views = materialize(
        with_labels(build_document_views(make_documents(spark, rows)), labels)
    )
    pseudo_label_counts = co_train(
        views, CoTrainingSettings(rounds=1, per_round=200)
    ).taught
    assert pseudo_label_counts["content"] == 0 < pseudo_label_counts["metadata"]


def test_scores_every_row_including_edge_cases(spark):
    rows = [*map(page, range(120)), *make_edge_case_rows()]
    labels = [
        *((doc_id, int(is_high_quality(doc_id))) for doc_id in range(100)),
        (1, 0),
        (2, None),
        (None, 1),
        (77_777, 0),
    ]
    scored = score_quality(
        make_documents(spark, rows),
        make_labels_df(spark, labels),
        CoTrainingSettings(60, rounds=1),
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, *_ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.kept == is_high_quality(row.doc_id)
        for row in scored
        if row.doc_id in range(120)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 1), (0, 0)], 0.5)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    scored = score_quality(
        make_documents(spark, map(page, range(4))), make_labels_df(spark, labels)
    )
    assert row_multiset(
        scored.selectExpr("round(score, 9) AS score", "kept"), "score", "kept"
    ) == {(score, True): 4}


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
