"""Word, line and character counts for text, and the length-normalised statistics derived from them."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import (
    WHITE_SPACE,
    build_byte_mask,
    offsets_to_parent_indices,
    split_words,
    slice_text_batches,
    unpack_binary_array,
)
from driftline.llm.documents import apply_text_udf

_UTF8_CONTINUATION = build_byte_mask(range(0x80, 0xC0))
_CHARACTER_MASKS = {
    "word_chars": ~WHITE_SPACE & ~_UTF8_CONTINUATION,
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_punctuation": build_byte_mask(string.punctuation.encode()),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_MASKS,
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with :data:`COUNT_COLUMNS`.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts words
    in trigrams that occur more than once. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that
    duplicate an earlier line. The remaining columns count ASCII characters.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passthrough_columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                passthrough_columns | TextProfile(batch["text"]).counts()
            )

    return texts.mapInArrow(
        count_batches, f"{texts.drop('text').schema.toDDL()}, {COUNTS_SCHEMA}"
    )


def text_counts() -> Column:
    """Return :data:`COUNT_COLUMNS` as a single struct column, for callers that need to keep ``text``."""

    def compute_counts(texts: pa.Array) -> pa.StructArray:
        return pa.record_batch(TextProfile(texts).counts()).to_struct_array()

    return apply_text_udf(compute_counts, COUNTS_SCHEMA)


def text_statistics() -> dict[str, Column]:
    """Return variance-stabilised count ratios: log for word length and arcsine square root for proportions."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1))))

    return {
        "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "punctuation": arcsine_ratio("n_punctuation", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "digits": arcsine_ratio("n_digits", "word_chars"),
        "repeated_lines": arcsine_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
    }


class TextProfile:
    """Dictionary-encoded words and byte histograms for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        words, offsets = split_words(texts)
        self.words = words.dictionary_encode()
        self.word_owners = offsets_to_parent_indices(offsets)
        data, offsets = unpack_binary_array(texts)
        self.byte_counts = np.array(
            [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
        )

    def counts(self) -> dict[str, np.ndarray]:
        lines = pc.split_pattern(self.texts, "\n")
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
        )
        line_rows = pc.list_parent_indices(lines).to_numpy()[has_word]
        line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
        is_duplicate = pd.Index(line_rows << 32 | line_codes).duplicated()
        row_indices = (
            self.word_owners,
            self.word_owners[self._in_repeat()],
            line_rows,
            line_rows[is_duplicate],
        )
        counts = [np.bincount(rows, minlength=len(self.texts)) for rows in row_indices]
        counts += [
            self.byte_counts[:, mask].sum(axis=1) for mask in _CHARACTER_MASKS.values()
        ]
        return dict(zip(COUNT_COLUMNS, counts))

    def _in_repeat(self) -> np.ndarray:
        """Return a mask of the words that belong to a trigram repeated within the same text."""
        word_rows = self.word_owners
        codes = self.words.indices.to_numpy()
        starts = np.flatnonzero(word_rows[:-2] == word_rows[2:])
        trigrams = pd.DataFrame(
            {"text": word_rows[starts]}
            | {offset: codes[starts + offset] for offset in range(3)}
        )
        is_repeated = np.zeros(len(codes), bool)
        is_repeated[
            starts[trigrams.duplicated(keep=False).to_numpy(), None] + np.arange(3)
        ] = True
        return is_repeated
