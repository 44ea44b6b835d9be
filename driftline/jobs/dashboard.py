"""Reporting and maintenance jobs for the results directory. Empty and malformed files never fail these jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.operators import dashboard
from driftline.schemas import RESULT_LINE_SCHEMA, WATCHLIST_SCHEMA
from driftline.settings import DEFAULTS
from driftline.sources.files import read_files
from driftline.sources.results import (
    PART_FILE_PREFIX,
    audit_results,
    read_recent_results,
    read_results,
    union_results,
)
from driftline.sources.tables import read_table
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import publish_table

_SYMBOL_DATE_KEY = ["symbol", "trade_date"]


def chart(
    spark: SparkSession,
    results: str,
    also: Sequence[str] = (),
    alpha: float = DEFAULTS.alpha,
) -> DataFrame:
    """Build the chart data: close, running EWMA, bands and anomaly markers. ``also`` lists extra result directories."""
    results_df = union_results(
        *(read_results(spark, path) for path in (results, *also))
    )
    return dashboard.chart_series(results_df, alpha)


def compare_ewmas(spark: SparkSession, results: str, alpha: float = 0.25) -> DataFrame:
    """Compare the close, window EWMA and a slower running EWMA, reading only the detector's part files."""
    return dashboard.ewma_comparison(
        read_results(spark, results, PART_FILE_PREFIX), alpha
    )


def suggest(
    spark: SparkSession, results: str, watchlist: str | None = None
) -> DataFrame:
    """Each symbol's current suggestion. Followed symbols that have no result yet are waiting for data."""
    watchlist_df = read_table(spark, watchlist, WATCHLIST_SCHEMA) if watchlist else None
    return dashboard.latest_suggestion(read_results(spark, results), watchlist_df)


def suggest_from_recent(spark: SparkSession, results: str, files: int = 5) -> DataFrame:
    """Return each symbol's suggestion using only its most recently modified result files."""
    return dashboard.suggestion_with_sources(read_recent_results(spark, results, files))


def check_results(spark: SparkSession, results: str, quarantine: str) -> DataFrame:
    """Report which result files the readers accept or skip, and copy the content of malformed files to ``quarantine``."""
    audit_df = audit_results(read_files(spark, results, with_empty=True))
    is_malformed = F.col("first_bad_line").isNotNull()
    report_df = materialize(
        audit_df.withColumn("content", F.when(is_malformed, F.col("content")))
    )
    publish_table(report_df.filter(is_malformed), quarantine)
    return report_df.drop("modified_at", "content")


def compact_results(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Compact small result files into a date-partitioned table with one row per window. Source files are not modified.

    Returns compaction statistics per symbol and date. A window is conflicting if reruns produced different values.
    """
    results_df = materialize(
        read_results(spark, results).withColumn("trade_date", utc_date("window_end"))
    )
    deduped_df = dashboard.deduplicate_windows(results_df).select(
        "symbol", *RESULT_LINE_SCHEMA.names, "trade_date"
    )
    compacted_df = publish_table(deduped_df, output, "trade_date")

    values = F.struct("latest_close", "ewma")
    source_stats_df = results_df.groupBy(*_SYMBOL_DATE_KEY).agg(
        F.count_distinct("file_path").alias("source_files"),
        F.count("*").alias("lines_read"),
    )
    conflict_counts_df = (
        results_df.groupBy(*_SYMBOL_DATE_KEY, "window_end")
        .agg((F.min(values) != F.max(values)).alias("conflicts"))
        .groupBy(*_SYMBOL_DATE_KEY)
        .agg(F.count_if("conflicts").alias("conflicting_windows"))
    )
    output_stats_df = compacted_df.groupBy(*_SYMBOL_DATE_KEY).agg(
        F.count("*").alias("windows_kept"),
        F.max_by("latest_close", "window_end").alias("last_close"),
    )
    return (
        source_stats_df.join(output_stats_df, _SYMBOL_DATE_KEY)
        .join(conflict_counts_df, _SYMBOL_DATE_KEY)
        .select(
            *_SYMBOL_DATE_KEY,
            "source_files",
            "lines_read",
            "windows_kept",
            "conflicting_windows",
            "last_close",
        )
    )
