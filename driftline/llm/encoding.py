"""Encode text as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from driftline.llm.batches import (
    build_byte_mask,
    lengths_to_offsets,
    pack_binary_array,
    run_indices,
    unpack_binary_array,
)
from driftline.llm.shipping import broadcast_with_code

# Every call scans the whole word cache, so batches must be large enough to amortize that cost.
ENCODE_BYTES = 4 << 20
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 128
# A Unicode noncharacter, reserved for internal use by applications.
_WORD_SEPARATOR = "\ufdd0"
_LOWERCASE_LETTERS = build_byte_mask(ascii_lowercase.encode())
_PROBE_TEXT = "One two,  three.\nfour \n\n 5 it's  (é) x"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[WordEncoder]:
    """Broadcast a tokenizer file once to every Python worker. Its size does not depend on the data."""
    return broadcast_with_code(
        spark, WordEncoder(Path(path).read_text(encoding="utf-8"))
    )


class WordEncoder:
    """Caching encoder that matches the library's full-text ids, without special tokens, truncation or padding.

    Tokenizers that split on whitespace and punctuation encode a word and its leading space identically in any context,
    so only words missing from this worker's cache are passed to the library. If a tokenizer fails a probe for that
    property, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, word_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(np.diff(self._offsets)[cache_indices])[word_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        cache_indices, word_offsets = self._look_up(texts)
        lengths = np.diff(self._offsets)[cache_indices]
        return (
            self._ids[run_indices(self._offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    @cached_property
    def _breaking(self) -> Tokenizer:
        """A copy of the tokenizer with a special separator token, so delimited segments are encoded independently."""
        tokenizer = Tokenizer.from_str(self.tokenizer.to_str())
        tokenizer.add_special_tokens([_WORD_SEPARATOR])
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        data, offsets = unpack_binary_array(pa.array([_PROBE_TEXT]))
        per_word_ids, _ = self._encode_words(
            pack_binary_array(data, _find_word_boundaries(data, offsets))
        )
        return (
            per_word_ids.tolist()
            == self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and each text's word offset, adding missing words to the cache."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_newest_quarter()
        data, offsets = unpack_binary_array(texts)
        boundaries = (
            _find_word_boundaries(data, offsets) if self._splits_at_spaces else offsets
        )
        dict_encoded = pack_binary_array(data, boundaries).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()], np.searchsorted(
            boundaries, offsets
        )

    def _remember(self, words: pa.BinaryArray) -> None:
        encoded = [
            self._encode_words(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._offsets = lengths_to_offsets(
            np.concatenate(
                [np.diff(self._offsets), *(lengths for _, lengths in encoded)]
            )
        )
        self._words = pa.concat_arrays([self._words, words])

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts, using one tokenizer call unless a word contains the separator."""
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._breaking.encode_batch_fast(
            [_WORD_SEPARATOR.join([*strings, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separator_indices = np.flatnonzero(
            ids == self._breaking.token_to_id(_WORD_SEPARATOR)
        )
        if len(separator_indices) == len(strings):
            return (
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )
        per_word_ids = [
            self.tokenizer.encode(string, add_special_tokens=False).ids
            for string in strings
        ]
        return np.fromiter(chain(*per_word_ids), np.uint32), np.fromiter(
            map(len, per_word_ids), np.int64
        )

    def _forget_newest_quarter(self) -> None:
        """Evict the newest quarter of the cache. Frequent words appear early, so older entries are more useful."""
        self._words = self._words[: len(self._words) * 3 // 4]
        self._offsets = self._offsets[: len(self._words) + 1]
        self._ids = self._ids[: self._offsets[-1]]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, spaces or newlines after definite non-whitespace, and periods or commas after a-z."""
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (
        (data[spaces - 1] <= ord(" "))
        | (data[spaces - 2] == 0xC2)
        | np.isin(data[spaces - 3], (0xE1, 0xE2, 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = True
    is_boundary[offsets] = True
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation[_LOWERCASE_LETTERS[data[punctuation - 1]]]] = True
    return np.flatnonzero(is_boundary)
