"""Record a stream's immutable settings on its first start and validate them on every restart."""

from __future__ import annotations

from pyspark.sql import SparkSession

from driftline.storage import filesystem
from driftline.storage.snapshots import current


def pin_setting(spark: SparkSession, path: str, value: str, error_message: str) -> None:
    """Write ``value`` to ``path`` if the file is missing, or raise ``ValueError`` if it holds a different value."""
    if not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, value)
    elif filesystem.read_text(spark, path) != value:
        raise ValueError(error_message)


def pin_source(
    spark: SparkSession, source: str, checkpoint: str, role: str = "source"
) -> str:
    """Return the current snapshot path of ``source``, checking that the checkpoint started on the same snapshot.

    The checkpoint would treat every file in a replacement snapshot as new and double-count its rows.
    """
    if not filesystem.glob_exists(spark, source):
        raise FileNotFoundError(f"there is nothing to watch at {source}")
    path = current(spark, source)
    error_message = (
        f"{source} has been replaced since {checkpoint} was started."
        " Take a new checkpoint and output, or add to a feed with extend-feed instead of preparing it again."
    )
    pin_setting(
        spark, f"{checkpoint}/{role}.snapshot", path.removeprefix(source), error_message
    )
    return path
