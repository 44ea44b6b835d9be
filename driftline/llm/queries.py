"""Run the corpus operators with production settings on a data directory that stores each table as ``NAME.parquet``."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.cotraining import score_quality
from driftline.llm.decontamination import flag_contaminated
from driftline.llm.documents import null_to_empty
from driftline.llm.encoding import resolve_tokenizer_path
from driftline.llm.line_dedup import drop_common_lines
from driftline.llm.packing import pack_documents
from driftline.llm.quality_rules import evaluate_quality
from driftline.llm.sharding import assign_shards
from driftline.llm.simhash import near_duplicate_groups
from driftline.llm.token_counts import count_tokens
from driftline.llm.url_filter import apply_url_rules, create_rule_table
from driftline.sources.tables import load_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 2048
N_SHARDS = 40
RECORD_OVERHEAD = 16
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context limit."""
    counts = count_tokens(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "overlap"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it is an inlier for its language and source."""
    scored = evaluate_quality(load_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    return flag_contaminated(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using two views co-trained on the ``labels`` table."""
    return score_quality(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return apply_url_rules(
        load_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts when they fit."""
    text = null_to_empty("text")
    records = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        records,
        N_SHARDS,
        size=F.col("size"),
        key=F.col("text_hash"),
        tie=F.col("doc_id"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        size_metric,
        "shard",
        "slot",
        grown_shard,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return total and dropped line counts and a digest of each remaining text."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", null_to_empty("text").alias("text")
    )
    docs = docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    cleaned = drop_common_lines(docs, count_as="n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the independent DuckDB reference implementation of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
