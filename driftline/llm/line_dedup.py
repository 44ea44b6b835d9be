"""Remove boilerplate lines shared across documents, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.documents import (
    join_verdicts,
    lower_ascii,
    quote_identifier,
    select_texts,
)
from driftline.operators.salting import join_salted, salt_column, collect_salts
from driftline.storage.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, count_as: str | None = None
) -> DataFrame:
    """Remove the lines found by :func:`find_common_lines`, preserving all rows and columns of ``docs``.

    The remaining lines keep their content and order. A text that loses all its lines becomes empty, and a null text
    stays null. ``count_as`` names a column for the number of dropped lines, replacing any input column of that name.
    """
    joined = join_verdicts(docs, find_common_lines(docs, min_docs, min_chars), "left")
    drop_positions = F.col("verdicts.positions")
    text = F.col("docs.text")

    # Bind the lines to a lambda argument so the text is split once rather than once per retained line.
    retained_lines = F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_positions),
            lambda position: lines[position],
        ),
    )[0]
    columns = {name: F.col(f"docs.{quote_identifier(name)}") for name in docs.columns}
    columns["text"] = F.when(drop_positions.isNull(), text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    if count_as:
        columns[count_as] = F.coalesce(F.array_size(drop_positions), F.lit(0)).cast(
            "long"
        )
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def find_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the zero-based ``positions`` of lines to drop for each affected document.

    Lines are compared by a 128-bit hash after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` characters that appears in ``min_docs`` or more documents is kept only in the one with the highest
    id. Rows that share an id count as one document, and null ids sort lowest. Only hashes are shuffled.
    """
    lines = select_texts(docs).select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    lines = materialize(
        lines.withColumn("line", F.unhex(F.md5(lower_ascii(F.col("line")))))
    )

    salt = salt_column("doc_id")
    docs_by_line = lines.select("line", "doc_id").distinct().groupBy("line")
    line_stats = docs_by_line.agg(
        F.count("*").alias("n_docs"),
        F.max("doc_id").alias("keeper"),
        collect_salts(salt),
    )
    common_lines = join_salted(
        lines, line_stats.filter(F.col("n_docs") >= min_docs), "line", salt
    )
    duplicates = common_lines.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return materialize(
        duplicates.groupBy("doc_id", "text_hash").agg(
            F.collect_set("position").alias("positions")
        )
    )
