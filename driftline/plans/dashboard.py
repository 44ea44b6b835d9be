"""Dashboard and analyst queries, plus maintenance of the underlying result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.jobs import dashboard as jobs
from driftline.operators import dashboard, detectors, ordering, quality
from driftline.operators.cleaning import filter_priced_rows
from driftline.schemas import LINE_VERSION_COLUMNS
from driftline.settings import TICKS
from driftline.sources import results
from driftline.sources.tables import load_table, table_path
from driftline.storage.scratch import make_scratch_folder


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, running EWMA, bands and anomaly markers, sorted for plotting."""
    return jobs.chart(spark, _results_path(data_dir))


def ewma_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the close, window EWMA and a slower running EWMA over the full result history."""
    return jobs.compare_ewmas(spark, _results_path(data_dir))


def latest_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's current trading suggestion, or that it is waiting for data."""
    return jobs.suggest(
        spark, _results_path(data_dir), table_path(data_dir, "watchlist")
    )


def recent_files_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each symbol's suggestion from its five most recently modified result files."""
    return jobs.suggest_from_recent(spark, _results_path(data_dir))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed result files as typed rows with source metadata."""
    return results.read_results(spark, _results_path(data_dir)).drop("modified_at")


def read_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each symbol's five most recently modified well-formed result files."""
    return results.read_recent_results(spark, _results_path(data_dir)).drop(
        "modified_at"
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest stored window with all its indicators."""
    results_df = results.read_results(spark, _results_path(data_dir))
    return ordering.get_latest_rows(results_df, dashboard.STORED_WINDOWS).drop(
        *LINE_VERSION_COLUMNS
    )


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored windows flagged by the z-score or Bollinger detector."""
    windows_df = dashboard.deduplicate_windows(
        results.read_results(spark, _results_path(data_dir))
    )
    return detectors.filter_anomalies(windows_df).drop(*LINE_VERSION_COLUMNS)


def audit_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which result files the readers accept or skip, and why."""
    return jobs.check_results(
        spark, _results_path(data_dir), make_scratch_folder(spark)
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and first five rows of one result file per symbol."""
    return results.preview_results(load_table(spark, data_dir, "result_files"))


def compact_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the result files into one table by date and return merge statistics per symbol and date."""
    return jobs.compact_results(
        spark, _results_path(data_dir), make_scratch_folder(spark)
    )


def signal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each followed symbol's signals are current, stale or still waiting for data."""
    return quality.signal_status(
        load_table(spark, data_dir, "bars"), load_table(spark, data_dir, "watchlist")
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first, last, lowest and highest trade per 15 minutes, preserving spikes for plotting."""
    points_df = dashboard.chart_downsample(
        filter_priced_rows(load_table(spark, data_dir, "ticks"), TICKS), TICKS
    )
    return points_df.select("tick_id", *points_df.drop("tick_id").columns)


def _results_path(data_dir: str) -> str:
    return table_path(data_dir, "result_files")
