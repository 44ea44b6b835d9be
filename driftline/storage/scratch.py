"""Scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from driftline.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return filesystem.make_temporary_folder(spark, _scratch_root(spark), "driftline")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and read it back.

    This truncates the lineage, avoids recomputation downstream, and gives Spark accurate sizes for join planning.
    """
    return _write_and_reload(df, make_scratch_folder(df.sparkSession))


class IterationMaterializer:
    """Like :func:`materialize`, for a DataFrame replaced on each iteration. Storing one deletes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._folders = filesystem.FolderTracker(spark)

    def store(self, df: DataFrame) -> DataFrame:
        folder = make_scratch_folder(df.sparkSession)
        self._folders.add(folder)
        materialized_df = _write_and_reload(df, folder)
        self._folders.keep_only([folder])
        return materialized_df


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
