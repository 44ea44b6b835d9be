"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftline.llm.batches import slice_text_batches
from driftline.llm.documents import MAX_BROADCAST_IDS, join_verdicts, select_texts
from driftline.llm.hamming_trie import find_spanning_edges
from driftline.operators.components import connected_components
from driftline.operators.salting import join_salted, salt_column, collect_salts
from driftline.storage.scratch import materialize

_SEED = 42


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for each document.

    A bit is set if it is set in the XXH64 of more than half the text's shingles, counting duplicates. Words are split
    on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    Null texts and texts with no words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    schema = "doc_id long, text_hash long, fingerprint long"
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), schema
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Extends :func:`fingerprint_documents` with ``component_id`` (the group's minimum id), ``component_size`` (its row
    count) and ``is_first`` (true for its representative). Fingerprints are deduplicated before the search. Texts with no
    words form an ordinary group. Null ids sort last, ties on id are broken by ``text_hash``, and duplicate rows are
    preserved. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    row_salt = salt_column("doc_id", "text_hash")
    fingerprint_salt = salt_column("fingerprint")
    aggregations = (
        F.min(sort_key).alias("first"),
        F.count("*").alias("size"),
        collect_salts(row_salt),
    )
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )

    # Materialize the edges: finding and contracting them in one task would double the Python workers per executor.
    components = connected_components(
        materialize(
            find_spanning_edges(fingerprint_stats.select("fingerprint"), max_distance)
        )
    )
    with_components = fingerprint_stats.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = with_components.filter(
        F.col("component").isNotNull() | (F.col("size") > 1)
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    aggregations = (
        F.min("first").alias("first"),
        F.sum("size").alias("size"),
        collect_salts(fingerprint_salt),
    )
    groups = members.groupBy("component").agg(*aggregations)
    groups_by_fingerprint = join_salted(
        members.drop("first", "size"), groups, "component", fingerprint_salt
    )

    representative = F.coalesce("first", sort_key)
    return join_salted(
        fingerprints, groups_by_fingerprint, "fingerprint", row_salt, "left"
    ).select(
        *fingerprints.columns,
        representative["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each :func:`near_duplicate_groups` representative with all its columns. Exact duplicates are kept once."""
    grouped = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        F.col("component_size") > 1
    )
    row_counts = grouped.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates = materialize(
        row_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    n_duplicates, n_repeated = duplicates.agg(
        F.count("*"), F.count_if("is_first")
    ).first()
    unique_docs = join_verdicts(
        docs, duplicates, "left_anti", few=n_duplicates <= MAX_BROADCAST_IDS
    )
    if not n_repeated:
        return unique_docs
    repeated_representatives = join_verdicts(
        docs,
        duplicates.filter("is_first"),
        "left_semi",
        few=n_repeated <= MAX_BROADCAST_IDS,
    )
    return unique_docs.union(
        repeated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = [
            _fingerprint(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.large_binary())
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
