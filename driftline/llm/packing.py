"""Pack tokenized documents into training sequences of equal length and similar compute cost."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    run_indices,
    slice_text_batches,
    unpack_binary_array,
)
from driftline.llm.documents import select_texts
from driftline.llm.encoding import ENCODE_BYTES, WordEncoder, broadcast_encoder

ID_TYPE = np.dtype("<u4")
_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, start long, ids binary"
_PACKED_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    attention_weight: float = 1 / 4608,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack all tokens into sequences of at most ``capacity``.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, its ``start`` in the document, ``length``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers. Sequence ids are unique but have gaps.

    A chunk of n tokens costs ``n + attention_weight * n**2``; for a transformer, the weight is 1 / (6 * hidden size).
    Documents are split every ``capacity`` tokens and hash-partitioned into pools of about ``pool_bytes`` of text, which
    :func:`assign_to_sequences` packs independently. Each pool wastes less than one sequence of capacity, and the result
    does not depend on the order or partitioning of the input.

    A null or empty text produces only ``end_id``. Ties are broken by id, start and content. Duplicate rows are each
    packed, null ids are kept, other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or pool_bytes < 1 or attention_weight < 0:
        raise ValueError(
            "capacity and pool_bytes must be positive, and attention_weight not negative"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    narrow = np.min_scalar_type(
        max(end_id, *encoder.value.tokenizer.get_vocab().values())
    )
    texts = select_texts(docs).select("doc_id", "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    pool_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids"), F.lit(math.ceil(total_bytes / pool_bytes))
    )
    chunks = texts.mapInArrow(
        partial(_tokenize, encoder, capacity, end_id, narrow), _TOKENIZED_SCHEMA
    ).withColumn("pool", pool_id)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_sequence_id = key[0].as_py() << 32
        # A pool only spans multiple coalesced batches if a row is heavily duplicated, including its id.
        for batch in _coalesce_batches(batches, 16 * pool_bytes):
            packed = _pack_batch(
                batch, narrow, capacity, attention_weight, first_sequence_id
            )
            first_sequence_id = packed["sequence_id"].to_numpy().max() + 1
            yield packed

    return chunks.groupBy("pool").applyInArrow(pack_pool, _PACKED_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id``, ``ids`` and the ``lengths`` needed for a block attention mask.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    ids = F.rpad(
        ids, padded_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign chunks, longest first, to the lowest-cost sequence with enough capacity.

    Yields (chunk index, offset in chunk, length, sequence index, offset in sequence), using the minimum number of
    sequences. A chunk that fits nowhere is split to fill the emptiest sequence, and its remainder is requeued by length.
    """
    pending = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, 0, sequence_idx)
        for sequence_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    usage_heap: list[tuple[int, float, int]] = []
    while pending:
        neg_length, chunk_idx, chunk_offset = heapq.heappop(pending)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= capacity:
            used, cost, sequence_idx = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (cost, used, sequence_idx))
        while cost_heap and cost_heap[0][1] + length > capacity:
            cost, used, sequence_idx = heapq.heappop(cost_heap)
            heapq.heappush(usage_heap, (used, cost, sequence_idx))
        if cost_heap:
            cost, used, sequence_idx = heapq.heappop(cost_heap)
        else:
            used, cost, sequence_idx = heapq.heappop(usage_heap)
            heapq.heappush(
                pending,
                (capacity - used - length, chunk_idx, chunk_offset + capacity - used),
            )
            length = capacity - used
        yield chunk_idx, chunk_offset, length, sequence_idx, used
        heapq.heappush(
            usage_heap,
            (used + length, cost + length + attention_weight * length**2, sequence_idx),
        )


def _tokenize(
    encoder: Broadcast[WordEncoder],
    capacity: int,
    end_id: int,
    narrow: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into chunks of at most ``capacity`` ids, stored in the ``narrow`` dtype for the shuffle."""
    for batch in slice_text_batches(batches, ENCODE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids.astype(narrow), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        start = run_indices(np.zeros_like(n_chunks), n_chunks) * capacity
        chunks = pack_binary_array(
            ids, np.append(lengths_to_offsets(doc_lengths)[doc_idx] + start, len(ids))
        )
        metadata = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "doc_tokens": doc_lengths[doc_idx],
            "start": start,
        }
        yield pa.record_batch(metadata | {"ids": chunks})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.concat_batches(buffer)


def _pack_batch(
    chunks: pa.RecordBatch,
    narrow: np.dtype,
    capacity: int,
    attention_weight: float,
    first_sequence_id: int,
) -> pa.RecordBatch:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    data, offsets = unpack_binary_array(chunks["ids"])
    ids = data.view(narrow)
    offsets = offsets // narrow.itemsize
    assignments = np.array(
        list(assign_to_sequences(np.diff(offsets).tolist(), capacity, attention_weight))
    )
    chunk_idx, chunk_offset, length, sequence_idx, offset = assignments[
        np.lexsort((assignments[:, 4], assignments[:, 3]))
    ].T
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(chunk_idx),
            "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
            "start": chunks["start"].to_numpy()[chunk_idx] + chunk_offset,
            "length": length,
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offset,
            "ids": pack_binary_array(
                ids[run_indices(offsets[chunk_idx] + chunk_offset, length)].astype(
                    ID_TYPE
                ),
                lengths_to_offsets(length),
            ),
        }
    )
