"""A Parquet table that supports upserts by key."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.session import repartition_by_keys, estimate_partition_count
from driftline.settings import check_positive
from driftline.storage import filesystem
from driftline.storage.snapshots import (
    latest_snapshot,
    publishing,
    next_snapshot_path,
    write_partitioned,
)

_INDEX_FILE = "_index.json"
_PART = "part"


class KeyedTable:
    """A partitioned table with one row per key. A merge rewrites only the affected partitions.

    Each commit creates a snapshot (see :mod:`driftline.storage.snapshots`) containing the rewritten partitions and
    an index of all partition locations. Merges are therefore atomic, and a ``DataFrame`` read before a merge
    still returns the old rows. Concurrent writers are not supported.

    Args:
        partition: A non-null date or integer expression derived from the keys. Its distinct values are listed in the
            index, so use calendar periods or a fixed number of buckets to keep cardinality low.
        keep: If set, the number of recent versions that stay readable. The writer deletes its own snapshots
            once no retained version references them, and never deletes another writer's.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition: Column,
        keep: int | None = None,
    ):
        if keep is not None:
            check_positive(keep=keep)
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._partition = partition.cast("string")
        self._last_written: str | None = None
        self._own = filesystem.FolderTracker(spark)
        self._needed: deque[set[str]] = deque(maxlen=keep)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If the table was never written, return no rows when given ``schema``, else raise."""
        stored_schema, locations = self._index()
        if stored_schema is None and schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self._scan(stored_schema or schema, locations, locations)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that the keys in ``df`` map to."""
        stored_schema, locations = self._index()
        return self._scan(
            stored_schema or df.schema, locations, self._partitions_of(df)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, whose keys must be unique."""
        self._commit(df, {})

    def merge(self, df: DataFrame, version: Sequence[str] = ()) -> None:
        """Upsert ``df``, whose keys must be unique. Stored rows with a greater ``version`` are not replaced.

        The merge is idempotent, so a micro-batch can safely be retried.
        """
        stored_schema, locations = self._index(self._known_newest())
        if not locations:
            self.replace(df)
            return
        df = df.persist()
        try:
            if affected_partitions := self._partitions_of(df):
                existing_df, updates_df = (
                    self._scan(stored_schema, locations, affected_partitions),
                    df,
                )
                if version:
                    stored_versions = existing_df.select(
                        *self.keys, F.struct(*version).alias("_stored")
                    )
                    is_stale = (F.col("_stored") > F.struct(*version)).eqNullSafe(True)
                    joined_df = df.join(
                        repartition_by_keys(stored_versions, *self.keys),
                        self.keys,
                        "left",
                    )
                    updates_df = joined_df.filter(~is_stale).drop("_stored")
                # Spark pushes an anti join below any shuffle of its left side, so the right side sets the parallelism.
                update_keys = updates_df.select(*self.keys).repartition(
                    estimate_partition_count(existing_df), *self.keys
                )
                merged_df = existing_df.join(
                    update_keys, self.keys, "left_anti"
                ).unionByName(updates_df)
                self._commit(merged_df.select(*stored_schema.names), locations)
        finally:
            df.unpersist()

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def _known_newest(self) -> str | None:
        """Return this writer's last snapshot if it is still the latest, so consecutive merges skip folder listing."""
        is_latest = self._last_written and not filesystem.exists(
            self.spark, next_snapshot_path(self._last_written)
        )
        return self._last_written if is_latest else None

    def _index(
        self, known_latest: str | None = None
    ) -> tuple[StructType | None, dict[str, str]]:
        """Return the table's schema and a mapping from each partition to the name of the snapshot that stores it."""
        snapshot = known_latest or latest_snapshot(self.spark, self.folder)
        if snapshot is None:
            return None, {}
        index = json.loads(
            filesystem.read_text(self.spark, f"{snapshot}/{_INDEX_FILE}")
        )
        return StructType.fromJson(index["schema"]), index["partitions"]

    def _scan(
        self, schema: StructType, locations: dict[str, str], partitions: Collection[str]
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{snapshot}/{_PART}={name}"
            for name, snapshot in locations.items()
            if name in partitions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, df: DataFrame, locations: dict[str, str]) -> None:
        with publishing(self.spark, self.folder, self._known_newest()) as snapshot:
            write_partitioned(df.withColumn(_PART, self._partition), snapshot, _PART)
            written_partitions = (
                name.partition("=")[2]
                for name in filesystem.list_names(self.spark, snapshot, f"{_PART}=*")
            )
            locations = locations | dict.fromkeys(
                written_partitions, snapshot.rpartition("/")[2]
            )
            index = {"schema": df.schema.jsonValue(), "partitions": locations}
            filesystem.write_text(
                self.spark, f"{snapshot}/{_INDEX_FILE}", json.dumps(index)
            )
        # Never delete the first snapshot after taking over: the previous writer uses it to detect that its own is stale.
        if self._last_written and snapshot == next_snapshot_path(self._last_written):
            self._own.add(snapshot)
        self._last_written = snapshot
        self._needed.append(
            {snapshot, *(f"{self.folder}/{name}" for name in locations.values())}
        )
        self._own.keep_only(set().union(*self._needed))


def get_referenced_snapshots(spark: SparkSession, snapshot: str) -> set[str]:
    """Return the snapshots referenced by a keyed table snapshot's index, or an empty set for other outputs."""
    if not filesystem.exists(spark, f"{snapshot}/{_INDEX_FILE}"):
        return set()
    index = json.loads(filesystem.read_text(spark, f"{snapshot}/{_INDEX_FILE}"))
    return {
        f"{snapshot.rpartition('/')[0]}/{name}" for name in index["partitions"].values()
    }
