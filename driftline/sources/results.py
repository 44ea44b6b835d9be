"""Readers and writers for result folders of headerless nine-field CSV files.

The readers support both one folder per symbol and the :mod:`~driftline.sources.shared_files` layout that jobs write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftline.functions.fields import split_lines, parse_fields
from driftline.operators.ordering import top_n_per_group
from driftline.schemas import LINE_VERSION_COLUMNS, RESULT_LINE_SCHEMA
from driftline.sources.files import is_csv, list_files, read_files
from driftline.sources.shared_files import split_by_symbol, write_batch
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import publishing

PART_FILE_PREFIX = "part-"

_FLAG_COLUMNS = ["is_z_anomaly", "is_band_anomaly"]
_LOOKBACK_FACTOR = 8
_REQUIRED_COLUMNS = ("window_start", "window_end")


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read result files as one row per file and symbol. A missing folder is treated as empty."""
    return split_by_symbol(read_files(spark, path, missing_ok=True), path)


def read_results(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Read every line of the well-formed ``prefix*.csv`` files, with source metadata. Duplicate windows are kept."""
    return explode_result_lines(
        keep_well_formed(read_result_files(spark, path), prefix)
    )


def read_recent_results(spark: SparkSession, path: str, n_files: int = 5) -> DataFrame:
    """Like :func:`read_results`, but read only each symbol's ``n_files`` most recently modified well-formed files.

    Files are ranked by their listing metadata, and the top ``2 * n_files`` are parsed. The lookback grows only for
    symbols that still have too few valid files, and files older than all candidates are never opened.
    """
    listed_files = split_by_symbol(list_files(spark, path), path).filter(is_csv())
    files = read_result_files(spark, path)
    newest_first = [F.desc("modified_at"), F.desc("file_path")]
    valid_batches = []
    rank_offset = 0
    max_rank = 2 * n_files
    while True:
        ranked = materialize(
            top_n_per_group(
                listed_files, ["symbol"], newest_first, max_rank + 1
            ).filter(F.col("place") > rank_offset)
        )
        candidates = ranked.filter(F.col("place") <= max_rank)
        cutoff_micros = (
            candidates.agg(F.min(F.unix_micros("modified_at"))).first()[0] or 0
        )
        recent_files = files.filter(
            F.col("modified_at") >= F.timestamp_micros(F.lit(cutoff_micros))
        )
        files_to_parse = recent_files.join(
            candidates, ["file_path", "symbol"], "left_semi"
        )
        valid_batches.append(materialize(keep_well_formed(files_to_parse)))
        valid_files = union_results(*valid_batches)
        complete_symbols = (
            valid_files.groupBy("symbol").count().filter(F.col("count") >= n_files)
        )
        pending_symbols = ranked.filter(F.col("place") > max_rank).join(
            complete_symbols, "symbol", "left_anti"
        )
        if pending_symbols.isEmpty():
            return explode_result_lines(
                top_n_per_group(valid_files, ["symbol"], newest_first, n_files)
            )
        listed_files = listed_files.join(pending_symbols, "symbol", "left_semi")
        rank_offset = max_rank
        max_rank = max_rank * _LOOKBACK_FACTOR


def union_results(*results: DataFrame) -> DataFrame:
    """Union result DataFrames by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, results)


def keep_well_formed(files: DataFrame, prefix: str = "") -> DataFrame:
    """Return the non-empty ``prefix*.csv`` files whose lines all match the schema, parsed into ``lines``.

    One truncated or corrupt line makes the others unreliable, so the whole file is rejected.
    """
    lines = F.col("lines")
    is_well_formed = (F.size(lines) > 0) & ~F.array_contains(lines.fits, False)
    # Predicate pushdown would make a filter repeat the parsing; exploding to zero or one row avoids that.
    valid_lines = F.explode(F.when(is_well_formed, F.array(lines))).alias("lines")
    return _with_parsed_lines(files.filter(is_csv(prefix))).select(
        "file_path", "symbol", "modified_at", valid_lines
    )


def explode_result_lines(files: DataFrame) -> DataFrame:
    """Explode the output of :func:`keep_well_formed` into one row per line."""
    return cast_flags(
        files.select("*", F.inline("lines")).select(
            *LINE_VERSION_COLUMNS, "symbol", *RESULT_LINE_SCHEMA.names
        )
    )


def cast_flags(results: DataFrame) -> DataFrame:
    """Cast both anomaly flags to non-null booleans. A window too small to evaluate is not an anomaly."""
    return results.withColumns(
        {
            flag: F.coalesce(F.col(flag).try_cast("boolean"), F.lit(False))
            for flag in _FLAG_COLUMNS
        }
    )


def audit_results(files: DataFrame) -> DataFrame:
    """Add each file's validation status (``verdict``), ``line_count`` and, if malformed, ``first_bad_line``."""
    invalid_lines = F.col("bad")
    status = (
        F.when(~is_csv(), "ignored")
        .when(F.size("lines") == 0, "empty")
        .when(
            F.exists(invalid_lines, lambda line: line.width != len(RESULT_LINE_SCHEMA)),
            "wrong_width",
        )
        .when(F.size(invalid_lines) > 0, "bad_value")
        .otherwise("ok")
    )
    return (
        _with_parsed_lines(files)
        .withColumn("bad", F.filter("lines", lambda line: ~line.fits))
        .select(
            *files.columns,
            status.alias("verdict"),
            F.size("lines").cast("long").alias("line_count"),
            F.when(is_csv(), F.get(invalid_lines, 0).line_no).alias("first_bad_line"),
        )
    )


def preview_results(files: DataFrame, n: int = 5) -> DataFrame:
    """Return the shape and first ``n`` lines of each symbol's first non-empty part file, even if it is malformed."""
    has_line = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n")).rlike(r"[^\n]")
    first_files = top_n_per_group(
        files.filter(is_csv(PART_FILE_PREFIX) & has_line), ["symbol"], ["file_path"], 1
    )
    return (
        first_files.withColumn("lines", split_lines("content").fields)
        .select(
            "symbol",
            "file_path",
            F.size("lines").cast("long").alias("row_count"),
            F.size(F.get("lines", 0)).alias("column_count"),
            F.posexplode(F.slice("lines", 1, n)).alias("index", "fields"),
        )
        .withColumns(
            {"row_no": F.col("index") + 1, "line_text": F.array_join("fields", ",")}
        )
        .select(
            "symbol", "row_no", "file_path", "row_count", "column_count", "line_text"
        )
    )


def write_results(windows: DataFrame, folder: str) -> None:
    """Overwrite the folder's results with the combined detector's windows."""
    with publishing(windows.sparkSession, folder) as snapshot:
        write_batch(windows, snapshot, 0)


def result_sink(windows: DataFrame, folder: str) -> DataStreamWriter:
    """Return a stream writer that appends each finalized window to the folder exactly once."""
    return windows.writeStream.outputMode("append").foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, folder, batch_id)
    )


def read_committed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read exactly the rows committed by :func:`write_results` or :func:`result_sink`, preserving NULL flags."""
    lines = read_result_files(spark, folder).select(
        "symbol", F.explode(F.split("content", "\n")).alias("line")
    )
    parsed_line = F.from_csv("line", RESULT_LINE_SCHEMA.toDDL(), {"mode": "FAILFAST"})
    return lines.select("symbol", F.inline(F.array(parsed_line)))


def _with_parsed_lines(files: DataFrame) -> DataFrame:
    """Add ``lines``, holding each non-empty line's number, field count, typed fields and validity flag (``fits``)."""

    def parse_line(line: Column) -> Column:
        return F.struct(
            line.alias("raw"), *parse_fields(line.fields, RESULT_LINE_SCHEMA)
        )

    def validate_line(line: Column) -> Column:
        fields = line.raw.fields
        is_valid = F.size(fields) == len(RESULT_LINE_SCHEMA)
        for index, name in enumerate(RESULT_LINE_SCHEMA.names):
            is_parsed = line[name].isNotNull()
            is_valid &= (
                is_parsed
                if name in _REQUIRED_COLUMNS
                else is_parsed | (F.get(fields, index) == "")
            )
        values = (line[name].alias(name) for name in RESULT_LINE_SCHEMA.names)
        return F.struct(
            line.raw.line_no.alias("line_no"),
            F.size(fields).alias("width"),
            is_valid.alias("fits"),
            *values,
        )

    return files.withColumn(
        "lines",
        F.transform(F.transform(split_lines("content"), parse_line), validate_line),
    )
