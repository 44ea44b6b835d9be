"""Route each group to a single-task or distributed implementation based on its row count."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.settings import check_positive
from driftline.storage.scratch import materialize

# A million rows with a few numeric columns use tens of megabytes of task memory.
ROWS_PER_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, group_keys: list[str], limit: int, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups of at most ``limit`` rows and ``large`` to the rest.

    Both must produce the same results. ``small`` may load a whole group into memory, since its size has been checked.
    """
    check_positive(limit=limit)
    df = materialize(df)
    oversized = df.groupBy(*group_keys).count().filter(F.col("count") > limit)
    if oversized.isEmpty():
        return small(df)
    return small(df.join(oversized, group_keys, "left_anti")).unionByName(
        large(df.join(oversized, group_keys, "left_semi"))
    )
