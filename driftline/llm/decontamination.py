"""Detect documents that contain exact or near-duplicate copies of benchmark items."""

from __future__ import annotations

import logging
import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.batches import lengths_to_offsets, slice_text_batches
from driftline.llm.benchmark_index import (
    BenchmarkIndex,
    MatchRules,
    tokenize_normalized,
)
from driftline.llm.documents import (
    MAX_BROADCAST_IDS,
    apply_text_udf,
    join_verdicts,
    null_to_empty,
    select_texts,
)
from driftline.llm.shipping import broadcast_pickled
from driftline.storage.scratch import materialize

log = logging.getLogger(__name__)

BLOCK_WORDS = 500_000

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, edits long, first_word long, n_words long"
_SEARCH_BYTES = 4 << 20
_NUM_BUCKETS = 1024
_INDEX_CHUNK_SCHEMA = "block long, place long, content binary"
_PIECE_BYTES = 1 << 18


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the closest match for each document and benchmark item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``edits``, and the match's ``first_word`` and ``n_words``.
    Case and punctuation are ignored. Item-sized sliding windows at every word are embedded by random walks and hashed
    by sampling, unless their shared word n-gram counts already rule out every item. Each collision is verified by exact
    edit distance, so there are no false positives.

    Document texts are never shuffled. Executors index the benchmark in blocks of about ``block_words`` words. Each
    block is broadcast for one pass over the documents and freed before the next is loaded, so memory use does not grow
    with the benchmark size.

    Null or empty texts and items never match. Ties go to the earliest match. Duplicate documents and items produce one
    row, null ids are kept, other columns are ignored, and the result is empty if either input is empty. Items with
    fewer than ``rules.min_words`` words are skipped, and their count is logged as a warning.
    """
    empty_df = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
    blocks = _build_block_indexes(benchmark, rules, block_words)
    matches = reduce(
        DataFrame.union,
        (_find_block_matches(docs, block) for block in blocks),
        empty_df,
    )
    closest = F.min(F.struct("edits", "first_word", "n_words")).alias("closest")
    key_cols = ["doc_id", "text_hash", "item_id"]
    return materialize(
        matches.groupBy(*key_cols).agg(closest).select(*key_cols, "closest.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and ``least_edits``."""
    matches = find_benchmark_items(docs, benchmark, rules).groupBy(
        "doc_id", "text_hash"
    )
    matches = matches.agg(
        F.count("*").alias("n_items"), F.min("edits").alias("least_edits")
    )
    # Hash first to keep the text column out of the join.
    doc_keys = select_texts(docs).select(F.struct("doc_id", "text_hash").alias("doc"))
    joined = doc_keys.join(
        matches.withColumn("doc", F.struct("doc_id", "text_hash")), "doc", "left"
    ).fillna({"n_items": 0})
    return joined.select(
        "doc.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "least_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_items`, preserving all columns.

    The first block is applied as a filter, which needs no shuffle. Each extra filter would keep another Python worker
    and index in every task, so the remaining blocks are searched sequentially up front and only matched ids are joined.
    """
    blocks = _build_block_indexes(benchmark, rules, block_words)
    if (first_block := next(blocks, None)) is None:
        return docs
    if remaining_matches := [_find_block_matches(docs, block) for block in blocks]:
        matched_keys = materialize(
            reduce(DataFrame.union, remaining_matches)
            .select("doc_id", "text_hash")
            .distinct()
        )
        docs = join_verdicts(
            docs,
            matched_keys,
            "left_anti",
            few=matched_keys.count() <= MAX_BROADCAST_IDS,
        )
    broadcast_block = broadcast_pickled(docs.sparkSession, first_block)
    return docs.filter(
        apply_text_udf(partial(_is_clean, broadcast_block), "boolean", _SEARCH_BYTES)
    )


def with_item_excerpts(
    benchmark: DataFrame, rules: MatchRules = MatchRules(), min_chars: int = 20
) -> DataFrame:
    """Return all items (``item_id``, ``text``) plus, under the same ids, excerpts that may remain after line dedup.

    Line dedup removes duplicate lines of at least ``min_chars`` characters from a widely quoted item, so the full item
    no longer matches. Each line is therefore added as an item. The first and last lines remain when they share a line
    with a document's own text, but may be too short individually, so they are also combined with the short lines
    between them into one item. Excerpts under ``rules.min_words`` words can match by chance and are excluded.
    """
    items = benchmark.select(
        "item_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    multiline_items = items.select(
        "item_id", F.split("text", "\n").alias("lines")
    ).filter(F.size("lines") > 1)

    def survives_dedup(line: Column, position: Column) -> Column:
        is_short = F.length(F.btrim(line, F.lit(string.whitespace))) < min_chars
        return (position == 0) | (position == F.size("lines") - 1) | is_short

    remaining_text = F.array_join(F.filter("lines", survives_dedup), "\n")
    excerpts = multiline_items.select(
        "item_id", F.explode(F.array_append("lines", remaining_text)).alias("text")
    )
    return items.union(
        excerpts.filter(apply_text_udf(_count_words, "long") >= rules.min_words)
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(tokenize_normalized(texts)[1]))


def _find_block_matches(docs: DataFrame, block: bytes) -> DataFrame:
    """Find and materialize one block's matches so that its broadcast index can be destroyed."""
    broadcast_block = broadcast_pickled(docs.sparkSession, block)
    try:
        return materialize(
            select_texts(docs).mapInArrow(
                partial(_search_batches, broadcast_block), _MATCH_SCHEMA
            )
        )
    finally:
        broadcast_block.destroy()


def _is_clean(
    block: Broadcast[tuple[pa.Array, BenchmarkIndex]], texts: pa.Array
) -> pa.Array:
    _, index = block.value
    return pa.array(
        np.isin(
            np.arange(len(texts)),
            [row_idx for row_idx, *_ in index.search(texts)],
            invert=True,
        )
    )


def _build_block_indexes(
    benchmark: DataFrame, rules: MatchRules, block_words: int
) -> Iterator[bytes]:
    """Build and materialize each block's pickled item ids and index in parallel, then yield them one at a time."""

    def build_index(items: pa.Table) -> pa.Table:
        index = BenchmarkIndex(items["text"].combine_chunks(), rules)
        payload = cloudpickle.dumps((items["item_id"].combine_chunks(), index))
        offsets = range(0, len(payload), _PIECE_BYTES)
        chunks = [payload[offset : offset + _PIECE_BYTES] for offset in offsets]
        return pa.table(
            {
                "block": pa.repeat(items["block"][0], len(offsets)),
                "place": offsets,
                "content": chunks,
            }
        )

    block_items = _assign_item_blocks(benchmark, rules.min_words, block_words)
    index_chunks = materialize(
        block_items.groupBy("block").applyInArrow(build_index, _INDEX_CHUNK_SCHEMA)
    )
    for (block,) in sorted(index_chunks.filter("place = 0").select("block").collect()):
        yield b"".join(
            chunk.content
            for chunk in sorted(index_chunks.filter(F.col("block") == block).collect())
        )


def _assign_item_blocks(
    benchmark: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Deduplicate items, drop those too short to match, and assign each a ``block`` by its cumulative word offset."""
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    bucket = F.pmod(F.hash("item_id", "text"), F.lit(_NUM_BUCKETS)).alias("bucket")
    items = materialize(
        items.distinct().select(
            "*", bucket, apply_text_udf(_count_words, "long").alias("size")
        )
    )
    is_short = F.col("size") < min_words

    # Combine bucket totals with per-bucket running sums to get a global running sum without a single-partition window.
    word_counts, skipped = np.zeros((2, _NUM_BUCKETS), np.int64)
    totals = F.sum(F.when(is_short, 0).otherwise(F.col("size"))), F.count_if(is_short)
    for bucket_id, *counts in items.groupBy("bucket").agg(*totals).collect():
        word_counts[bucket_id], skipped[bucket_id] = counts
    if skipped.any():
        log.warning(
            "skipped %d benchmark items of fewer than %d words",
            skipped.sum(),
            min_words,
        )
    bucket_offsets = F.split(
        F.lit(",".join(map(str, lengths_to_offsets(word_counts)))), ","
    ).cast("array<long>")
    local_offset = F.sum("size").over(
        Window.partitionBy("bucket").orderBy("item_id", "text")
    ) - F.col("size")
    block = F.floor(
        (F.get(bucket_offsets, "bucket") + local_offset) / block_words
    ).alias("block")
    return items.filter(~is_short).select("item_id", "text", block)


def _search_batches(
    block: Broadcast[tuple[pa.Array, BenchmarkIndex]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SEARCH_BYTES):
        item_ids, index = block.value
        row_idx, item_idx, edits, first_word, n_words = (
            np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 5).T
        )
        doc_cols = {
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
        }
        match_cols = {
            "item_id": item_ids.take(item_idx),
            "edits": edits,
            "first_word": first_word,
            "n_words": n_words,
        }
        yield pa.record_batch(doc_cols | match_cols)
