import pytest

import corpus_pipeline
from driftline.storage.scratch import materialize
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import make_df

ITEM = generate_text(900, 30)
FOOTER = generate_text(901, 10)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus of valid documents plus one synthetic defect for each stage to remove."""
    base_dir = tmp_path_factory.mktemp("corpus")
    valid_rows = [
        (doc_id, f"{generate_text(doc_id)}\n{FOOTER}") for doc_id in range(50)
    ]
    low_quality_text = generate_text(50).replace(" ", "$$$ ")
    contaminated_text = f"{generate_text(53)} {ITEM}"
    injected_rows = [
        (50, low_quality_text),
        (51, generate_text(51)),
        (52, generate_text(51).replace("\n", " ")),
        (53, contaminated_text),
    ]
    make_documents(
        spark, [*valid_rows, *injected_rows, *make_edge_case_rows()]
    ).write.parquet(f"{base_dir}/documents.parquet")
    benchmark = make_df(
        spark, [{"item_id": 0, "text": ITEM}], "item_id long, text string"
    )
    benchmark.write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_applies_each_stage_and_packs_retained_documents(
    spark, corpus_dir, monkeypatch
):
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    packed_df = corpus_pipeline.run(spark, corpus_dir)

    for stage_df, dropped_ids in zip(
        stage_outputs, [{50}, {50}, {50, 52}, {50, 52, 53}]
    ):
        assert {row.doc_id for row in stage_df.filter("doc_id < 100").collect()} == set(
            range(54)
        ) - dropped_ids
        assert_preserves_columns(stage_df, make_documents(spark, []))
    retained_rows = stage_outputs[3].collect()
    assert [row.doc_id for row in retained_rows if FOOTER in row.text] == [49]
    assert all(row.n_chars == len(row.text) for row in retained_rows)
    assert (
        packed_df.filter("start = 0").count()
        == len(retained_rows)
        == len({row.text for row in retained_rows})
    )


@pytest.mark.parametrize("line_words", [(13, 25, 10), (4, 25, 12), (6, 25, 1, 1, 1, 6)])
def test_detects_benchmark_item_after_line_dedup_removes_inner_lines(
    spark, tmp_path, line_words
):
    # The benchmark item and the documents that contain it are synthetic.
    lines = [generate_text(910 + i, size) for i, size in enumerate(line_words)]
    item = "\n".join(lines)
    benchmark = make_df(
        spark, [{"item_id": 0, "text": item}], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    contaminated_rows = [
        (doc_id, f"{generate_text(doc_id)} {item} {generate_text(100 + doc_id)}")
        for doc_id in range(3)
    ]
    item_prefix = " ".join(item.split()[:4])
    docs = make_documents(
        spark,
        [
            *contaminated_rows,
            (3, generate_text(3)),
            (4, f"{generate_text(4)} {item_prefix}"),
        ],
    )

    deduplicated_df = materialize(
        corpus_pipeline.line_dedup(spark, docs, str(tmp_path))
    )
    assert [
        row.doc_id for row in deduplicated_df.collect() if lines[1] in row.text
    ] == [2]
    clean_df = corpus_pipeline.decontamination(spark, deduplicated_df, str(tmp_path))
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4]


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert docs.collect() == []
