"""In-memory index that a task uses to fuzzy-match one block of benchmark items against a batch of texts."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from driftline.llm.batches import (
    build_byte_mask,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_indices,
    split_words,
)
from driftline.llm.cgk import CgkHasher, find_closest_substring

_SEPARATORS = ~build_byte_mask(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_IDEOGRAPH_OR_WIDE_SEPARATOR = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS_PER_BATCH = 1 << 18
# The number of random walks for a given recall grows steeply with edit distance, so longer items are hashed in parts.
_PART_WORDS = 128


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a text span to a benchmark item.

    ``edit_share`` is the maximum word-level edit distance as a fraction of the item's length, for items of any length.
    ``recall`` is the target recall at that distance; closer matches have higher recall, and exact matches are always
    found. Items shorter than ``min_words`` words never match, because they can occur by chance.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(f"unusable {self}")

    def edits(self, size: int | np.ndarray) -> np.ndarray:
        return np.floor(size * self.edit_share + 1e-9).astype(np.int64)


def tokenize_normalized(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into lowercase alphanumeric words, treating each Chinese or Japanese character as one word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IDEOGRAPH_OR_WIDE_SEPARATOR, r" \1 "
    )
    return split_words(normalized, _SEPARATORS)


class BenchmarkIndex:
    """Index of the words and hash keys of benchmark items. Each item must have at least ``rules.min_words`` words.

    Long items are split into parts of nearly equal size; short items have a single part. Any match within the allowed
    edit ratio has at least one part within that ratio, so candidates are generated per part and then verified against
    the full item.
    """

    def __init__(self, items: pa.Array, rules: MatchRules) -> None:
        words, self._offsets = tokenize_normalized(items)
        encoded = words.dictionary_encode()
        self._rules = rules
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        # The last symbol represents out-of-vocabulary words. Symbols are odd, so they never collide with padding.
        self._symbols = np.array(
            [xxh32_intdigest(word) | 1 for word in [*self._vocabulary.tolist(), b""]],
            np.uint32,
        )
        symbols = self._symbols[self._codes]
        self._part_items, self._part_places, sizes = _split_into_parts(
            np.diff(self._offsets)
        )
        starts = self._offsets[self._part_items] + self._part_places

        self._gram = next(
            n for n in (3, 2, 1) if (self._grams_left(sizes, n) > 0).all()
        )
        ngram_hashes = _hash_ngrams(symbols, self._gram)[
            run_indices(starts, sizes - self._gram + 1)
        ]
        self._sizes_by_gram = _InvertedIndex(
            ngram_hashes, np.repeat(sizes, sizes - self._gram + 1)
        )

        # Sizes are bucketed into tiers about 25% apart. Each tier shares a hasher, so its windows are embedded together.
        self._tiers = np.unique(
            [
                math.ceil(1.25 ** math.ceil(math.log(size + 0.1, 1.25)))
                for size in set(sizes)
            ]
        )
        self._hashers = [
            CgkHasher.for_recall(int(tier), int(rules.edits(tier)), rules.recall)
            for tier in self._tiers
        ]
        hashed_batches = list(self._hash_windows(symbols, starts, sizes, sizes))
        self._parts_by_key = _InvertedIndex(
            *(np.concatenate(arrays) for arrays in zip(*hashed_batches))
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edit distance, start word index, word count) for each verified match."""
        words, offsets = tokenize_normalized(texts)
        codes = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        symbols = self._symbols[codes]
        text_indices = offsets_to_parent_indices(offsets)
        starts, sizes = self._possible_windows(symbols)
        lengths = np.minimum(sizes, offsets[text_indices[starts] + 1] - starts)
        candidates = [np.empty(0, np.int64)]
        for keys, window_indices in self._hash_windows(symbols, starts, lengths, sizes):
            key_indices, parts = self._parts_by_key.look_up(keys)
            hit_starts = starts[window_indices[key_indices]]
            item_starts = np.maximum(
                hit_starts - self._part_places[parts], offsets[text_indices[hit_starts]]
            )
            candidates.append(np.unique(self._part_items[parts] << 32 | item_starts))
        item_indices, starts = np.divmod(np.unique(np.concatenate(candidates)), 1 << 32)

        # Nearby candidates for the same item are verified as a single span, extended by the item's length.
        sizes = np.diff(self._offsets)[item_indices]
        is_boundary = (
            (np.diff(item_indices) != 0)
            | (np.diff(text_indices[starts]) != 0)
            | (np.diff(starts) > sizes[1:])
        )
        for group in filter(
            len, np.split(np.arange(len(item_indices)), np.flatnonzero(is_boundary) + 1)
        ):
            item_idx = item_indices[group[0]]
            size = sizes[group[0]]
            text_idx = text_indices[starts[group[0]]]
            span_start = max(starts[group[0]] - size, offsets[text_idx])
            span_end = min(starts[group[-1]] + 2 * size, offsets[text_idx + 1])
            pattern = self._codes[self._offsets[item_idx] : self._offsets[item_idx + 1]]
            distance, start, end = find_closest_substring(
                pattern.tolist(), codes[span_start:span_end].tolist()
            )
            if distance <= self._rules.edits(size):
                yield text_idx, item_idx, distance, span_start + start - offsets[
                    text_idx
                ], end - start

    def _grams_left(self, sizes: np.ndarray, n: int) -> np.ndarray:
        """Return the minimum number of n-grams a match shares with a part, as each edit affects at most ``n``."""
        return sizes - n + 1 - n * self._rules.edits(sizes)

    def _possible_windows(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of candidate windows that share enough n-grams with parts of the same size."""
        positions, sizes = self._sizes_by_gram.look_up(
            _hash_ngrams(symbols, self._gram)
        )
        hits = np.sort(sizes << 32 | positions)
        sizes = hits >> 32
        last_required_indices = (
            np.arange(len(hits)) + self._grams_left(sizes, self._gram) - 1
        )
        min_starts = (
            np.append(hits, 1 << 62).take(last_required_indices, mode="clip")
            + self._gram
            - sizes
            - self._rules.edits(sizes)
        )
        # Assign each window to the first hit it contains to avoid duplicates.
        min_starts = np.maximum.reduce(
            [min_starts, sizes << 32, np.append(0, hits + 1)[:-1]]
        )
        sizes, starts = np.divmod(
            run_indices(min_starts, np.maximum(hits - min_starts + 1, 0)), 1 << 32
        )
        return starts, sizes

    def _hash_windows(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hash keys and their window indices in bounded batches. Only windows of equal size can collide."""
        tiers = np.searchsorted(self._tiers, sizes)
        for tier, hasher in enumerate(self._hashers):
            tier_rows = np.flatnonzero(tiers == tier)
            batch_size = math.ceil(_SYMBOLS_PER_BATCH / hasher.size)
            for batch_start in range(0, len(tier_rows), batch_size):
                rows = tier_rows[batch_start : batch_start + batch_size]
                keys = hasher.keys(
                    hasher.windows(symbols, starts[rows], lengths[rows])
                ) + sizes[rows].astype(np.uint64)
                yield keys.ravel(), np.tile(rows, len(keys))


class _InvertedIndex:
    """Multimap keyed by well-mixed 64-bit hashes. A bitmap over the keys' high bits quickly rejects most misses."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        is_distinct = np.append(
            True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
        )
        self._keys = keys[is_distinct]
        self._values = values[is_distinct].astype(np.int32)
        self._bits = min(len(self._keys).bit_length() + 4, 25)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[self._slots(self._keys)] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the stored value for every match."""
        candidates = np.flatnonzero(self._occupied[self._slots(keys)])
        starts, ends = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, ends - starts), self._values[
            run_indices(starts, ends - starts)
        ].astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self._bits)).view(np.int64)


def _split_into_parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items of the given sizes and return each part's item index, word offset within the item, and size."""
    part_counts = -(-sizes // _PART_WORDS)
    item_indices = offsets_to_parent_indices(lengths_to_offsets(part_counts))
    part_indices = run_indices(np.zeros_like(part_counts), part_counts)
    starts, ends = (
        bound * sizes[item_indices] // part_counts[item_indices]
        for bound in (part_indices, part_indices + 1)
    )
    return item_indices, starts, ends - starts


def _hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = (hashes + symbols[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
    return hashes
