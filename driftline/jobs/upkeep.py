"""Maintenance for the output directories of other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.settings import check_positive
from driftline.storage.keyed_table import get_referenced_snapshots
from driftline.storage.snapshots import is_published, list_snapshots


def list_expired(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """List snapshots in ``folder`` that predate the latest ``keep`` published ones and are not referenced by them.

    Jobs never delete the output of earlier runs. Pass this list to the process that enforces your retention policy.
    """
    check_positive(keep=keep)
    snapshots = list_snapshots(spark, folder)
    retained = [snapshot for snapshot in snapshots if is_published(spark, snapshot)][
        -keep:
    ]
    referenced = {
        dependency
        for snapshot in retained
        for dependency in get_referenced_snapshots(spark, snapshot)
    }
    expired = [
        snapshot
        for snapshot in snapshots
        if retained and snapshot < retained[0] and snapshot not in referenced
    ]
    return spark.createDataFrame([(snapshot,) for snapshot in expired], "path string")
