"""Helpers for building document keys and joining per-document verdicts back to the source table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import SLICE_BYTES, slice_text_batches

# Broadcast threshold for the keys (16 bytes each) of documents to drop. Above it, the join shuffles the texts.
MAX_BROADCAST_IDS = 1_000_000


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and non-null, valid UTF-8 ``text``. The hash disambiguates duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
        _sanitized_text().alias("text"),
        *extra_cols,
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Compute a column by applying ``func`` to size-limited text batches. Filtering on it requires no join."""

    @F.arrow_udf(return_type)
    def text_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), max_bytes
        ):
            yield func(batch["text"])

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it in every filter that uses it.
    return text_udf.asNondeterministic()(_sanitized_text())


def join_verdicts(
    docs: DataFrame, verdicts: DataFrame, how: str, few: bool = False
) -> DataFrame:
    """Join documents to verdicts on ``doc_id`` and ``text_hash``, aliasing the sides as ``docs`` and ``verdicts``.

    Set ``few`` to broadcast a small verdicts table; otherwise a shuffle hash join is used. Neither sorts the texts.
    """
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("verdicts.doc_id"))
    same_text = F.xxhash64(F.col("docs.text").cast("string")) == F.col(
        "verdicts.text_hash"
    )
    hinted_verdicts = verdicts.hint("broadcast" if few else "shuffle_hash")
    return docs.alias("docs").join(
        hinted_verdicts.alias("verdicts"), same_id & same_text, how
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def _sanitized_text() -> Column:
    return F.make_valid_utf8(null_to_empty(F.col("text").cast("string")))
