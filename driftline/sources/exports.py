"""Read and audit raw bars exported by a vendor or aggregated from trades.

A vendor export holds one symbol: three preamble lines, then six fields per line. Files written by ``acquire_bars``
hold multiple symbols: one header line, then lines with the symbol, the same six fields and the trade count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.fields import (
    decode_text,
    split_lines,
    split_lines_with_time,
    parse_fields,
)
from driftline.operators.cleaning import fill_adj_close, filter_not_null
from driftline.operators.ordering import dedupe_keep_last
from driftline.schemas import (
    ACQUIRED_LINE_SCHEMA,
    FEED_LINE_SCHEMA,
    LINE_VERSION_COLUMNS,
    RAW_LINE_SCHEMA,
)
from driftline.sources.files import read_files

PREAMBLE_LINES = 3
RAW_COLUMN_ORDER = tuple(RAW_LINE_SCHEMA.names)

# Matches a header line that lists the columns in the expected order.
_EXPECTED_HEADER = r"\A[^,\n]*,Open,High,Low,Close,Volume(?:\r?\n|\z)"


def read_raw_bars(
    spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMN_ORDER
) -> DataFrame:
    """Read bars from a directory or archive of exports. See :func:`normalize_bars`."""
    return normalize_bars(read_files(spark, path), columns)


def normalize_bars(
    files_df: DataFrame, columns: Sequence[str] = RAW_COLUMN_ORDER
) -> DataFrame:
    """Parse each line with the expected field count and a valid timestamp into a bar with source metadata.

    Vendor export fields are mapped to ``columns`` by position, ignoring the preamble. Unparseable numbers
    become NULL. Exports have no adjusted close, so it defaults to the close.
    """
    if sorted(columns) != sorted(RAW_COLUMN_ORDER):
        raise ValueError(
            f"columns must be some order of {RAW_COLUMN_ORDER}, got {tuple(columns)}"
        )
    is_acquired = F.col("symbol").isNull()
    fields = F.col("fields")

    def choose_by_format(if_acquired: int, if_exported: int) -> Column:
        return F.when(is_acquired, if_acquired).otherwise(if_exported)

    positions = {
        name: choose_by_format(
            ACQUIRED_LINE_SCHEMA.names.index(name), list(columns).index(name)
        )
        for name in RAW_COLUMN_ORDER
    }
    symbol = F.coalesce("symbol", decode_text(F.get(fields, 0))).alias("symbol")
    ordered_fields = F.array(
        *(F.get(fields, positions[name]) for name in RAW_COLUMN_ORDER)
    ).alias("fields")
    bars_df = (
        files_df.select(
            "*",
            F.inline(
                split_lines_with_time(
                    "content", choose_by_format(1, PREAMBLE_LINES), positions["ts"]
                )
            ),
        )
        .filter(
            (
                F.size(fields)
                == choose_by_format(len(ACQUIRED_LINE_SCHEMA), len(RAW_LINE_SCHEMA))
            )
            & F.col("time").isNotNull()
        )
        .select(*LINE_VERSION_COLUMNS, symbol, "time", ordered_fields)
        .select(
            *LINE_VERSION_COLUMNS,
            "symbol",
            F.col("time").alias("ts"),
            *parse_fields(fields, RAW_LINE_SCHEMA)[1:],
        )
    )
    return fill_adj_close(bars_df).select(
        *LINE_VERSION_COLUMNS, "symbol", *FEED_LINE_SCHEMA.names
    )


def raise_if_all_rejected(files_df: DataFrame, bars_df: DataFrame) -> None:
    """Raise ValueError if ``files_df`` has data lines after the preambles but ``bars_df`` is empty."""
    if bars_df.isEmpty() and (
        line_count := files_df.agg(
            F.sum(F.size(split_lines("content", PREAMBLE_LINES)))
        ).first()[0]
    ):
        raise ValueError(
            f"all {line_count} lines of the raw files were rejected; check-exports tells why"
        )


def dedupe_exported_bars(bars_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping downloads by symbol and timestamp, keeping the last exported bar with a non-null close."""
    return dedupe_keep_last(
        filter_not_null(bars_df, "close"), ["symbol", "ts"], LINE_VERSION_COLUMNS
    ).drop(*LINE_VERSION_COLUMNS)


def audit_exports(files_df: DataFrame) -> DataFrame:
    """Compute data quality metrics for each export. Each file is a single row, so no shuffle is needed."""

    def parse_bar(line: Column) -> Column:
        parsed = dict(zip(RAW_COLUMN_ORDER, parse_fields(line.fields, RAW_LINE_SCHEMA)))
        return F.when(
            F.size(line.fields) == len(RAW_LINE_SCHEMA),
            F.struct(parsed["ts"], parsed["close"]),
        )

    def count_elements(array_col: Column | str) -> Column:
        return F.size(array_col).cast("long")

    return (
        files_df.withColumn("lines", split_lines("content", PREAMBLE_LINES))
        .withColumn(
            "bars",
            F.filter(F.transform("lines", parse_bar), lambda bar: bar.ts.isNotNull()),
        )
        .select(
            "file_path",
            "symbol",
            F.col("content").rlike(_EXPECTED_HEADER).alias("order_ok"),
            count_elements("bars").alias("bar_lines"),
            (count_elements("lines") - count_elements("bars")).alias("rejected_lines"),
            count_elements(F.filter("bars", lambda bar: bar.close.isNull())).alias(
                "missing_closes"
            ),
            (
                count_elements("bars") - count_elements(F.array_distinct("bars.ts"))
            ).alias("repeated_times"),
            F.array_min("bars.ts").alias("first_ts"),
            F.array_max("bars.ts").alias("last_ts"),
        )
    )
