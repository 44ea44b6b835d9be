"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra ones. Nulls, duplicate rows and empty tables are handled as documented by
each stage's operator.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.decontamination import drop_contaminated, with_item_excerpts
from driftline.llm.encoding import resolve_tokenizer_path
from driftline.llm.line_dedup import drop_common_lines
from driftline.llm.packing import assemble_sequences, pack_documents
from driftline.llm.quality_rules import drop_low_quality
from driftline.llm.queries import PACKING_TOKENIZER
from driftline.llm.simhash import drop_near_duplicates
from driftline.session import build_session
from driftline.sources.tables import load_table
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import publish_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. Documents are kept even if they become empty."""
    cleaned_df = drop_common_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or an excerpt of one left by line deduplication."""
    return drop_contaminated(
        docs, with_item_excerpts(load_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token IDs and positions in the training sequences."""
    chunks_df = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the padded sequences")
    args = parser.parse_args()
    publish_table(
        assemble_sequences(run(build_session("corpus pipeline"), args.data)),
        args.output,
    )


if __name__ == "__main__":
    main()
