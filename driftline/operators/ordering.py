"""Deduplication, top-N selection and output sorting.

Spark applies each group limit within every input partition before the shuffle, so a skewed key sends only a few rows
per partition to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.settings import WINDOWS, Series, check_positive


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per group by ``order_by``, with their 1-based rank in ``place``."""
    check_positive(count=count)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest version. The remaining columns break ties."""
    tiebreak_columns = [
        name for name in df.columns if name not in (*keys, *version_columns)
    ]
    dedupe_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in (*version_columns, *tiebreak_columns))
    )
    return (
        df.withColumn("_age", F.row_number().over(dedupe_window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def get_latest_rows(df: DataFrame, series: Series = WINDOWS) -> DataFrame:
    """Return the latest row for each series."""
    return dedupe_keep_last(df, series.keys, series.order)


def sort_by_window(windows: DataFrame, series: Series = WINDOWS) -> DataFrame:
    """Sort by series keys and timestamp. Apply this last, as range partitioning splits long series across partitions."""
    return windows.orderBy(*series.keys, series.ts)
