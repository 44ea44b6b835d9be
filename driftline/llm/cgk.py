"""Locality-sensitive hashing for edit distance between symbol sequences, with exact distance for verification.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and symbol decides whether to advance. Two walks misaligned by
an edit soon realign, so a small edit distance gives a small Hamming distance. Each hash key samples a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PADDING = 0
_KEYS_PER_WALK = 8
_STEPS_PER_KEY = 3
_WALKS_PER_BATCH = 8
_CALIBRATION_MISSES = 10
_TRIAL_SYMBOLS = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CgkHasher:
    """Hashes windows of up to ``size`` symbols using ``repetitions`` independent sets of random walks."""

    size: int
    repetitions: int

    @classmethod
    def for_recall(cls, size: int, num_edits: int, recall: float) -> CgkHasher:
        """Return the hasher with the fewest repetitions that reaches the target ``recall``.

        Recall is estimated as the fraction of random sequences that share a key with a copy altered by ``num_edits``
        random insertions, deletions and substitutions.
        """
        rng = np.random.default_rng(size)
        trial_hasher = cls(size, 0)
        num_trials = math.ceil(
            max(
                min(_CALIBRATION_MISSES / (1 - recall), _TRIAL_SYMBOLS / size),
                1 / (1 - recall),
            )
        )
        originals = rng.integers(1, 2**32, (num_trials, size), np.uint32)
        copies = np.array(
            [_apply_random_edits(original, num_edits, rng) for original in originals]
        )
        repetitions = 0
        while len(originals) > (1 - recall) * num_trials:
            missed = (
                trial_hasher._keys(originals, repetitions)
                != trial_hasher._keys(copies, repetitions)
            ).all(axis=0)
            originals, copies, repetitions = (
                originals[missed],
                copies[missed],
                repetitions + 1,
            )
        return cls(size, repetitions)

    def windows(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one row per slice of ``symbols``, padded to the hasher's size."""
        positions = np.arange(self.size)
        return np.where(
            positions < lengths[:, None],
            symbols.take(starts[:, None] + positions, mode="clip"),
            PADDING,
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a matrix of hash keys with one column per window."""
        return np.vstack(
            [self._keys(windows, repetition) for repetition in range(self.repetitions)]
        )

    def _keys(self, windows: np.ndarray, repetition: int) -> np.ndarray:
        # A walk advances every other step on average, so steps beyond twice the size would mostly emit padding.
        num_steps = 2 * self.size
        rng = np.random.default_rng([self.size, repetition])
        step_multipliers = (
            rng.integers(0, 2**32, (num_steps, _WALKS_PER_BATCH, 1), np.uint32) | 1
        )
        # Each key samples one step per segment of the walk, so it is unlikely to sample the same symbol twice.
        sample_points = rng.random(
            (_WALKS_PER_BATCH * _KEYS_PER_WALK, _STEPS_PER_KEY)
        ) + np.arange(_STEPS_PER_KEY)
        sampled_steps = (sample_points * num_steps / _STEPS_PER_KEY).astype(int)
        keys = np.repeat(
            rng.integers(0, 2**64, (len(sampled_steps), 1), np.uint64),
            len(windows),
            axis=1,
        )

        padded_symbols = np.pad(
            windows, ((0, 0), (0, num_steps - self.size)), constant_values=PADDING
        ).ravel()
        positions = np.tile(np.arange(len(windows)) * num_steps, (_WALKS_PER_BATCH, 1))
        key_rows_by_step = {
            step: np.nonzero(sampled_steps == step)[0]
            for step in set(sampled_steps.ravel().tolist())
        }
        for step, multiplier in enumerate(step_multipliers):
            emitted = padded_symbols.take(positions)
            if (rows := key_rows_by_step.get(step)) is not None:
                keys[rows] = (
                    keys[rows] + emitted[rows // _KEYS_PER_WALK]
                ) * _HASH_MULTIPLIER
            positions += (emitted * multiplier) >> 31
        return keys


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the substring of ``text`` closest to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, using Myers' bit-vector algorithm (1999).

    Each column of the distance matrix is encoded as positive and negative vertical deltas (``vp``, ``vn``).
    ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks where the diagonal delta is zero.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    original: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``num_edits`` random edits, truncated or padded with random symbols to the original length."""
    positions = rng.choice(len(original), num_edits, replace=False)
    edit_types = rng.integers(3, size=num_edits)
    # Prepend a random symbol to each symbol, then keep neither (delete), both (insert) or the random one (substitute).
    symbol_pairs = np.stack(
        [rng.integers(1, 2**32, len(original), np.uint32), original], axis=1
    )
    keep_mask = np.tile([False, True], (len(original), 1))
    keep_mask[positions] = np.array([[False, False], [True, True], [True, False]])[
        edit_types
    ]
    return np.concatenate(
        [symbol_pairs[keep_mask], rng.integers(1, 2**32, num_edits, np.uint32)]
    )[: len(original)]
