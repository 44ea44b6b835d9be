"""Test the named corpus queries on the sample tables against reference SQL or the tokenizer."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from driftline.llm import queries
from driftline.llm.cotraining import score_quality
from driftline.llm.encoding import resolve_tokenizer_path
from driftline.sources.tables import load_table, table_path
from tests.comparing import assert_same_rows


def run_sql(data_dir, query_name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return pa.table(conn.sql(queries.expected_sql(query_name)))


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize("query", [queries.line_dedup, queries.url_verdicts])
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, query.__name__))


def test_quality_counts_match_reference_sql_and_verdicts_match_labels(spark, data_dir):
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts.drop("kept", "distance"), run_sql(data_dir, "quality_counts")
    )
    labels = read_column_by_id(data_dir, "labels", "quality")
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in verdicts.where("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_classifier_meets_per_class_recall_on_held_out_labels(spark, data_dir):
    train_labels_df = load_table(spark, data_dir, "labels").where("doc_id % 3 > 0")
    scored = score_quality(
        load_table(spark, data_dir, "documents"), train_labels_df
    ).collect()
    labels = read_column_by_id(data_dir, "labels", "quality")
    held_out = [row for row in scored if row.doc_id in labels and row.doc_id % 3 == 0]
    for quality, min_recall in ((1, 0.95), (0, 0.8)):
        is_correct = [
            row.kept == quality for row in held_out if labels[row.doc_id] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, data_dir).collect()
    }
    assert actual == {doc_id: (count, count > 2048) for doc_id, count in counts.items()}


def test_verbatim_contamination_matches_substring_search(spark, data_dir, texts):
    items = [
        " ".join(item.lower().split())
        for item in read_column_by_id(data_dir, "benchmark", "text").values()
    ]
    normalized_texts = {
        doc_id: " ".join(text.lower().split()) for doc_id, text in texts.items()
    }
    expected_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    exact_matches_df = queries.benchmark_contamination(spark, data_dir).where(
        "least_edits = 0"
    )
    assert {row.doc_id for row in exact_matches_df.collect()} == expected_ids != set()


def test_shards_cover_all_documents_and_are_balanced_within_max_document_size(
    spark, data_dir, texts
):
    assignments = queries.document_shards(spark, data_dir).toPandas()
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        dict(zip(assignments.doc_id, zip(assignments["size"], assignments.text_crc32)))
        == expected
    )
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(40))
        and (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    )
