"""Exact token counts for texts of any length, computed by encoding overlapping chunks and aligning them."""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from driftline.llm.batches import slice_text_batches
from driftline.llm.documents import select_texts
from driftline.llm.encoding import ENCODE_BYTES, WordEncoder, broadcast_encoder
from driftline.storage.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = (
    "doc struct<doc_id: long, text_hash: long, n_bytes: long>, start long, text string"
)
_ENCODED_SCHEMA = "n_tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 512
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, plus the ``n_chunks`` and ``overlap`` used.

    Counts match the ``tokenizers`` library on the full text, without added special tokens. Texts longer than
    ``chunk_chars`` characters are split into chunks that share ``overlap`` characters and are encoded by separate
    tasks. Adjacent chunks are aligned at a shared stable token boundary. If any pair has none, the text is retried
    with eight times the overlap, so only an unbroken word forces a task to encode more than a chunk at once.

    Null and empty texts have zero tokens. Rows with null or duplicate IDs each get a count, other columns are
    ignored, and empty input returns an empty result.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs)
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    short_texts = texts.filter(~is_long).select("doc_id", "text")
    counts = short_texts.mapInArrow(
        partial(_count_unchunked, encoder), "doc_id long, n_bytes long, n_tokens long"
    )
    counts = counts.withColumns(
        {"n_chunks": F.lit(1).cast("long"), "overlap": F.lit(0).cast("long")}
    )

    doc_key = F.struct(
        "doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes")
    )
    long_texts = pending = texts.filter(is_long).select(doc_key.alias("doc"), "text")
    while True:
        chunked_counts = materialize(
            _count_chunked(pending, encoder, max(chunk_chars, overlap), overlap)
        )
        aligned = chunked_counts.filter("aligned").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        counts = counts.union(
            aligned.select(
                "doc.doc_id", "doc.n_bytes", "n_tokens", "n_chunks", F.lit(overlap)
            )
        )
        unaligned = chunked_counts.filter("NOT aligned")
        if unaligned.isEmpty():
            return counts
        pending = long_texts.join(unaligned, "doc", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _count_unchunked(
    encoder: Broadcast[WordEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, ENCODE_BYTES):
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        n_tokens = encoder.value.count(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


def _count_chunked(
    texts: DataFrame, encoder: Broadcast[WordEncoder], stride: int, overlap: int
) -> DataFrame:
    """Sum chunk token counts without double-counting overlaps. ``aligned`` is true if all adjacent chunks align."""
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, stride, overlap), _CHUNK_SCHEMA
    )
    chunks = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))
    schema = f"{chunks.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}"
    encoded = chunks.mapInArrow(
        partial(_encode_chunks, encoder, stride, overlap), schema
    )

    chunk_pairs = encoded.withColumn(
        "tail", F.lag("tail").over(Window.partitionBy("doc").orderBy("start"))
    )
    shared_boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("head"))
    )
    overlap_tokens = F.try_element_at("tail", shared_boundary) + F.try_element_at(
        "head", shared_boundary
    )
    chunk_pairs = chunk_pairs.withColumn(
        "surplus", F.when(F.col("start") == 0, 0).otherwise(overlap_tokens)
    )
    return chunk_pairs.groupBy("doc", "copies").agg(
        F.sum(F.col("n_tokens") - F.col("surplus")).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(F.col("surplus").isNotNull()).alias("aligned"),
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping chunks. Spark's ``substring`` would rescan from the start for every chunk."""
    for batch in batches:
        for row, value in enumerate(batch["text"]):
            text = value.as_py()
            starts = [
                stride * index
                for index in range(max(1, math.ceil((len(text) - overlap) / stride)))
            ]
            chunks = [text[start : start + stride + overlap] for start in starts]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take([row] * len(starts)),
                    "start": starts,
                    "text": chunks,
                }
            )


def _encode_chunks(
    encoder: Broadcast[WordEncoder],
    stride: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's tokens: in total, before each boundary in its head, and after each boundary in its tail."""
    map_type = pa.map_(pa.int64(), pa.int64())
    for batch in slice_text_batches(batches):
        tokenizer = encoder.value.tokenizer
        # Skip the chunk edges, where a split can truncate a special token or a short regex lookahead.
        margin = max(
            [
                4,
                *(
                    len(token.content)
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        counts, heads, tails = [], [], []
        for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            find_boundaries = partial(_stable_boundaries, encoding, text, start)
            counts.append(len(encoding))
            heads.append(list(find_boundaries(margin, overlap - margin)))
            tail = find_boundaries(stride + margin, stride + overlap - margin)
            tails.append(
                [
                    (boundary, len(encoding) - tokens_before)
                    for boundary, tokens_before in tail
                ]
            )
        token_columns = {
            "n_tokens": counts,
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc", "start", "copies")} | token_columns
        )


def _stable_boundaries(
    encoding: Encoding, text: str, start: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield (key, preceding token count) for each stable boundary from character ``low`` to ``high`` of a chunk.

    A boundary is stable if a pre-token starts there with a character that is not a combining mark. Merges and
    normalisation never cross it, and the pre-tokenizer has no lookbehind. By induction the left chunk matches the
    full-text encoding, so a right chunk that shares the boundary also matches from that point on. The boundary
    key packs its character offset in the full text with the ID of the next token.
    """
    spans = encoding.offsets
    word_ids = encoding.word_ids
    token_ids = encoding.ids
    for index in range(max(1, bisect_left(spans, (low,))), bisect_left(spans, (high,))):
        char_offset = spans[index][0]
        is_word_start = (
            word_ids[index] != word_ids[index - 1]
            and spans[index - 1][1] <= char_offset
        )
        if is_word_start and not unicodedata.category(text[char_offset]).startswith(
            "M"
        ):
            yield (start + char_offset) << 32 | token_ids[index], index
