"""Helpers for processing Arrow text batches within a task, with bounded memory and no per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = build_byte_mask(b" \t\n\v\f\r")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text`` plus one extra row.

    Unused memory is released to the OS after the last slice, because the worker stays alive during later stages.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of the given runs."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` delimited by ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize texts and return a flat array of words and each text's offset into it."""
    data, offsets = unpack_binary_array(texts)
    is_word_byte = ~separators[data]
    is_word_start = np.concatenate([[True], ~is_word_byte])
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    words = pack_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
