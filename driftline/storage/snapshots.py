"""Versioned output folders that a rerun replaces atomically.

Each run writes a numbered snapshot inside the folder (``v00000001``, ``v00000002``, ...) and publishes it with a
marker file once complete. Readers use the latest published snapshot, so they never see partial output. A failed run
leaves the last good snapshot in place, and existing data in the folder is never deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from driftline.session import temporary_conf
from driftline.storage import filesystem

_DIGITS = 8
_NAME_PATTERN = "v" + "[0-9]" * _DIGITS
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def publishing(
    spark: SparkSession, folder: str, after: str | None = None
) -> Iterator[str]:
    """Yield the path of a new snapshot and publish it if the block exits without an error.

    If the folder's latest snapshot is already known, pass it as ``after`` to avoid listing the folder.
    """
    previous_snapshots = [after] if after else list_snapshots(spark, folder)
    snapshot = next_snapshot_path(
        previous_snapshots[-1] if previous_snapshots else f"{folder}/v{0:0{_DIGITS}d}"
    )
    yield snapshot
    filesystem.write_text(spark, f"{snapshot}/{_PUBLISHED_MARKER}", "")


def next_snapshot_path(snapshot: str) -> str:
    return f"{snapshot[:-_DIGITS]}{int(snapshot[-_DIGITS:]) + 1:0{_DIGITS}d}"


def list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's snapshot paths, including unpublished ones, oldest first."""
    return [
        f"{folder}/{name}"
        for name in filesystem.list_names(spark, folder, _NAME_PATTERN)
    ]


def is_published(spark: SparkSession, snapshot: str) -> bool:
    return filesystem.exists(spark, f"{snapshot}/{_PUBLISHED_MARKER}")


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the folder's latest published snapshot, if any."""
    newest_first = reversed(list_snapshots(spark, folder))
    return next(
        (snapshot for snapshot in newest_first if is_published(spark, snapshot)), None
    )


def current(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest published snapshot, or to itself if it is an unversioned file or folder."""
    snapshot = latest_snapshot(spark, path)
    if snapshot is None and list_snapshots(spark, path):
        raise FileNotFoundError(f"no run has completed its output in {path}")
    return snapshot or path


def publish_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``rows`` as the folder's current Parquet snapshot and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with publishing(spark, folder) as snapshot:
        if partition_by:
            write_partitioned(rows, snapshot, partition_by)
        else:
            rows.write.parquet(snapshot)
    return spark.read.schema(rows.schema).parquet(snapshot).select(*rows.columns)


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder hidden from readers and rename it to ``path`` if the block exits without an error."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    filesystem.move(spark, staging_path, path)


def write_once(rows: DataFrame, path: str) -> bool:
    """Atomically write a Parquet folder. Return ``False`` if an earlier attempt already wrote it.

    The rows are computed either way, because a retried micro-batch must be consumed to rebuild the streaming state.
    """
    if filesystem.exists(rows.sparkSession, path):
        rows.write.format("noop").mode("append").save()
        return False
    with drafting(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return True


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: str,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Write ``rows`` to a new folder, partitioned on the ``partition_by`` column.

    Rebalancing keeps the file count per partition low and splits partitions that are too large for a single task.
    """
    # Per-file overhead dominates for small partitions, so stop AQE from coalescing them into one task.
    with temporary_conf(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        rows.hint("rebalance", partition_by).write.format(file_format).partitionBy(
            partition_by
        ).options(**options).save(path)
