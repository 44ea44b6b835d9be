"""Small test corpora. All words, duplicates and malformed texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column and table names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash",
    "positions",
    "salt",
    "group",
    "x",
    "kept",
    "label",
    "fingerprint",
    "verdicts",
    "docs",
    "a.b`c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "ÄÖÜ äöü İstanbul ǅ e\u0301 \u1100\u1161 \U0001f4c8 中文没有空格。",
    "no\u00a0break\u2003 \u2003wide \u3000 \x85 \x1c spaces \x00 nul",
    "it's <|endoftext|> and<|startoftext|>we'll  go 12345\n\n\n  on",
    "line\r\nline\r\n\nline\n",
]


def generate_text(
    seed: int, n_words: int = 120, letters: str = "aeioubcdfglmnprst"
) -> str:
    """Generate deterministic text from random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-101, 9_000)], first_id))
    duplicate = (first_id - 1, generate_text(9002))
    shared_id = first_id - 2
    null_id = None
    return [
        *rows,
        duplicate,
        duplicate,
        (shared_id, generate_text(9003)),
        (shared_id, generate_text(9004)),
        (null_id, generate_text(9005)),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, language, source) tuples, adding :data:`CONFLICTING_COLUMNS`."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    df = make_df(spark, records, DOCUMENT_SCHEMA).coalesce(3)
    extra_cols = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_cols)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_preserves_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {
        value for row in result.collect() for value in row[-len(CONFLICTING_COLUMNS) :]
    } <= {"extra"}
