"""Two feature views for document classification: text content and page metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from driftline.llm.batches import (
    pack_binary_array,
    slice_text_batches,
    unpack_binary_array,
)
from driftline.llm.documents import select_texts
from driftline.llm.text_stats import COUNTS_SCHEMA, TextProfile, text_statistics

_WORD_BUCKETS = 128
_TAG_BUCKETS = 128
_PRINTABLE = slice(0x21, 0x7F)
_DIVERSITY_SCHEMA = "n_distinct long, n_doubled long"


def build_document_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``content`` and ``metadata`` feature structs for each document.

    The content view holds text statistics, lexical diversity, and the frequencies of characters and hashed
    words. The metadata view is independent of wording: it holds the page's ``source``, ``lang``, size and
    mean line length.
    """
    tags = F.array(
        *(
            F.xxhash64(F.lit(len(names)), *names)
            for names in (["source"], ["lang"], ["source", "lang"])
        )
    )
    schema = f"doc_id long, text_hash long, tags array<long>, frequencies binary, {_DIVERSITY_SCHEMA}, {COUNTS_SCHEMA}"
    features = select_texts(docs, tags.alias("tags")).mapInArrow(
        _extract_text_features, schema
    )
    size = F.log1p("word_chars")
    line_length = F.log1p(F.col("word_chars") / F.greatest("n_lines", F.lit(1)))
    # Binning the sizes lets a linear model weight very short and very long values separately.
    bins = (
        F.xxhash64(F.lit(name), F.floor(2 * value))
        for name, value in (("size", size), ("line", line_length))
    )
    diversity = F.log(F.col("n_distinct") + 2) / F.log(F.col("n_words") + 2)
    repetition = F.sqrt(F.col("n_doubled") / F.greatest("n_words", F.lit(1)))
    return features.select(
        "doc_id",
        "text_hash",
        F.struct(
            _numeric_features(*text_statistics().values(), diversity, repetition),
            "frequencies",
        ).alias("content"),
        F.struct(
            _numeric_features(size, line_length),
            F.concat("tags", F.array(*bins)).alias("tags"),
        ).alias("metadata"),
    )


def content_matrix(content: pa.StructArray) -> np.ndarray:
    frequencies = unpack_binary_array(content.field("frequencies"))[0].reshape(
        len(content), -1
    )
    return np.hstack([_lists_to_matrix(content.field("numbers")), frequencies / 255])


def metadata_matrix(metadata: pa.StructArray) -> np.ndarray:
    multi_hot_tags = np.zeros((len(metadata), _TAG_BUCKETS))
    np.put_along_axis(
        multi_hot_tags,
        _lists_to_matrix(metadata.field("tags")) % _TAG_BUCKETS,
        1,
        axis=1,
    )
    # Tags on few labelled pages carry little signal, so scale tags down to regularise them more than numeric features.
    return np.hstack([_lists_to_matrix(metadata.field("numbers")), multi_hot_tags / 20])


VIEWS = {"content": content_matrix, "metadata": metadata_matrix}


def _numeric_features(*values: Column) -> Column:
    return F.array(*values).cast("array<float>").alias("numbers")


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _extract_text_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with counts and frequencies, quantising the square root of each frequency to one byte."""
    for batch in slice_text_batches(batches):
        profile = TextProfile(batch["text"])
        vocabulary = profile.words.dictionary.to_numpy(zero_copy_only=False)
        buckets = (
            np.fromiter(map(xxh32_intdigest, vocabulary), np.int64) % _WORD_BUCKETS
        )
        flat_indices = (
            profile.word_owners * _WORD_BUCKETS
            + buckets[profile.words.indices.to_numpy()]
        )
        word_counts = np.bincount(
            flat_indices, minlength=len(batch) * _WORD_BUCKETS
        ).reshape(len(batch), -1)
        histograms = word_counts, profile.byte_counts[:, _PRINTABLE]
        proportions = np.hstack(
            [
                counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                for counts in histograms
            ]
        )
        quantised = np.round(255 * np.sqrt(proportions)).astype(np.uint8)
        frequencies = pack_binary_array(
            quantised.ravel(), np.arange(len(batch) + 1) * quantised.shape[1]
        )
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "text_hash", "tags")
        }
        yield pa.record_batch(
            passthrough_columns
            | {"frequencies": frequencies}
            | _compute_lexical_diversity(profile)
            | profile.counts()
        )


def _compute_lexical_diversity(profile: TextProfile) -> dict[str, np.ndarray]:
    """Count the distinct words and consecutive duplicate words in each text."""
    word_keys = profile.word_owners << 32 | profile.words.indices.to_numpy()
    keys_by_metric = {
        "n_distinct": pc.unique(word_keys).to_numpy(),
        "n_doubled": word_keys[1:][word_keys[1:] == word_keys[:-1]],
    }
    return {
        name: np.bincount(keys >> 32, minlength=len(profile.texts))
        for name, keys in keys_by_metric.items()
    }
