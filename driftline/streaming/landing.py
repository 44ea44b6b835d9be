"""Exactly-once ingestion of a trade feed that contains duplicates.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Each micro-batch is
anti-joined against the target table instead, which also makes retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.operators.quality import tick_validation_error
from driftline.settings import DAY, MINUTE
from driftline.storage import filesystem

_PARTITION_COLUMNS = ["trade_date", "half_hour"]

# Publish files on task commit. Otherwise, files staged by a crashed job would be committed along with the retry's.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def land_batch(ticks: DataFrame, output: str, quarantine: str) -> None:
    """Append new valid trades to ``output``, and new invalid trades to ``quarantine`` with a ``reason``.

    Both are partitioned by ``trade_date`` and ``half_hour``. Duplicates share a timestamp, so only the partitions in
    the batch are read. Checking an old duplicate scans its half-hour partition rather than the whole day.
    """
    spark = ticks.sparkSession
    event_time = F.coalesce("ts", "received_at")
    half_hour = F.floor(F.pmod(F.unix_micros(event_time), F.lit(DAY)) / (30 * MINUTE))
    batch_df = ticks.withColumns(
        {"trade_date": utc_date(event_time), "half_hour": half_hour}
    )
    partitions_agg = F.collect_set(
        F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(name), name) for name in _PARTITION_COLUMNS)
        )
    )
    partitions, min_id, max_id = batch_df.agg(
        partitions_agg, F.min("tick_id"), F.max("tick_id")
    ).first()

    def append_new_rows(df: DataFrame, folder: str) -> None:
        existing_paths = [
            path
            for partition in partitions
            if filesystem.exists(spark, path := f"{folder}/{partition}")
        ]
        existing_ids = (
            spark.read.schema("tick_id long")
            .parquet(*existing_paths)
            .filter(F.col("tick_id").between(min_id, max_id))
        )
        new_rows = (
            df.distinct()
            .join(existing_ids, "tick_id", "left_anti")
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        new_rows.write.options(**_COMMITTER_V2_OPTIONS).parquet(
            folder, mode="append", partitionBy=_PARTITION_COLUMNS
        )

    append_new_rows(batch_df.filter(tick_validation_error().isNull()), output)
    append_new_rows(
        batch_df.withColumn("reason", tick_validation_error()).filter(
            F.col("reason").isNotNull()
        ),
        quarantine,
    )
