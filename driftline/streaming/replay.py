"""Replay historical data through a streaming job to backfill its output or try new settings.

A replay feeds rows to the job unchanged, one delivery (a batch of input files) at a time::

    replay = replay_in_time_order(spark, data_dir, ["bars"])
    job = replay.run(partial(live.track_series_ewma, spark, output=output, checkpoint=checkpoint))
    job.read().show()
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.fields import encode_text
from driftline.session import default_partition_count, estimate_partition_count
from driftline.settings import DAY, ZERO_INTERVAL_TRIGGER, ONCE_TRIGGER, TriggerSettings
from driftline.sources.feed import to_feed_lines, read_feed
from driftline.sources.slices import (
    CSV_OPTIONS,
    copy_column_manifest,
    export_time_slices,
    list_slices,
    write_column_manifest,
)
from driftline.sources.tables import load_table, table_path
from driftline.storage import filesystem
from driftline.storage.scratch import materialize, make_scratch_folder
from driftline.streaming.runner import RunningJob

# On-disk bytes per task per delivery. All windows in a delivery are open at once, so this bounds state size.
BYTES_PER_TASK = 4 * 2**20

_DELIVERY_COLUMN = "delivery"

# Takes one source folder per replayed table, and trigger settings as ``pace``.
JobLauncher = Callable[..., RunningJob]


@dataclass(frozen=True)
class Replay:
    """A single-use replay plan: the job's input folders and the file moves that make up each delivery."""

    spark: SparkSession
    inboxes: Sequence[str]
    deliveries: Sequence[Sequence[tuple[str, str]]] = ()

    def run(self, start_job: JobLauncher) -> RunningJob:
        """Run one job, fully processing each delivery before the next, and return the stopped job."""
        if not self.deliveries:
            return self.run_with_restarts(start_job)
        with start_job(*self.inboxes, pace=self._sized(ZERO_INTERVAL_TRIGGER)) as job:
            for moves in self.deliveries:
                self._deliver(moves)
                job.catch_up()
        return job

    def run_with_restarts(self, start_job: JobLauncher) -> RunningJob:
        """Restart the job for each delivery and return the last run."""
        pace = self._sized(ONCE_TRIGGER)
        for moves in self.deliveries or [()]:
            self._deliver(moves)
            job = start_job(*self.inboxes, pace=pace).wait()
        return job

    def _sized(self, pace: TriggerSettings) -> TriggerSettings:
        """Cap small replays at one partition per core, since each adds state store overhead to every micro-batch."""
        paths = [*self.inboxes, *(src for moves in self.deliveries for src, _ in moves)]
        num_tasks = math.ceil(
            sum(filesystem.size_in_bytes(self.spark, path) for path in paths)
            / BYTES_PER_TASK
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return replace(
            pace,
            partitions=min(
                default_partition_count(self.spark), max(num_cores, num_tasks)
            ),
        )

    def _deliver(self, moves: Sequence[tuple[str, str]]) -> None:
        for src, dst in moves:
            filesystem.move(self.spark, src, dst)


def replay_by(tables: Sequence[DataFrame], delivery_expr: Column) -> Replay:
    """Build a replay ordered by the integer ``delivery_expr``; rows with the same value arrive together."""
    spark = tables[0].sparkSession
    inboxes, moves = [], defaultdict(list)
    for df in tables:
        folder = make_scratch_folder(spark)
        staging_dir = f"{folder}/waiting"
        inbox = table_path(folder, "inbox")
        # Write one file per streaming task per delivery. For large tables, deliveries start at different partitions.
        num_partitions = estimate_partition_count(df)
        offset = F.pmod(F.xxhash64(_DELIVERY_COLUMN), F.lit(num_partitions))
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(default_partition_count(spark)))
        partitioned = df.withColumn(_DELIVERY_COLUMN, delivery_expr).repartitionById(
            num_partitions, ((offset + bucket) % num_partitions).cast("int")
        )
        partitioned.write.parquet(staging_dir, partitionBy=_DELIVERY_COLUMN)
        filesystem.make_folder(spark, inbox)
        inboxes.append(inbox)
        for name in filesystem.list_names(spark, staging_dir, f"{_DELIVERY_COLUMN}=*"):
            delivery_id = int(name.partition("=")[2])
            moves[delivery_id].append(
                (f"{staging_dir}/{name}", f"{inbox}/{delivery_id}")
            )
    return Replay(spark, inboxes, [moves[delivery_id] for delivery_id in sorted(moves)])


def replay_as_slices(
    rows: DataFrame, day_offset_micros: int
) -> tuple[Replay, list[int]]:
    """Export rows as hourly CSV slices and return a replay with one delivery per day, plus each day's start time."""
    spark = rows.sparkSession
    folder = make_scratch_folder(spark)
    export = f"{folder}/export"
    inbox = f"{folder}/inbox"
    export_time_slices(rows, export, "1 hour")
    write_column_manifest(spark, inbox, rows.schema)
    deliveries = {}
    for path, start in list_slices(spark, export).items():
        day = start - (start - day_offset_micros) % DAY
        filesystem.make_folder(spark, f"{folder}/{day}")
        filesystem.move(spark, path, f"{folder}/{day}/{path.rpartition('/')[2]}")
        deliveries[day] = [(f"{folder}/{day}", f"{inbox}/{day}")]
    return Replay(
        spark, [inbox], [deliveries[day] for day in sorted(deliveries)]
    ), sorted(deliveries)


def replay_exported_slices(spark: SparkSession, export: str, inbox: str) -> Replay:
    """Build a replay that moves slices to ``inbox``, oldest first, in size-limited deliveries of at least one slice."""
    copy_column_manifest(spark, export, inbox)
    deliveries, remaining_bytes = [], 0
    for path in list_slices(spark, export):
        slice_bytes = filesystem.size_in_bytes(spark, path)
        if slice_bytes >= remaining_bytes:
            deliveries.append([])
            remaining_bytes = BYTES_PER_TASK * default_partition_count(spark)
        deliveries[-1].append((path, f"{inbox}/{path.rpartition('/')[2]}"))
        remaining_bytes -= slice_bytes
    return Replay(spark, [inbox], deliveries)


def replay_in_time_order(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    at_least: int = 2,
    ts: str = "ts",
) -> Replay:
    """Build a replay with deliveries of similar size, range-partitioned by ``ts`` so that no row is late.

    Rows with equal timestamps arrive together. Small tables are split too, so state always spans micro-batches.
    """
    dfs = [load_table(spark, data_dir, table) for table in tables]
    paths = [table_path(data_dir, table) for table in tables]
    return replay_by(dfs, _delivery_by_time(dfs[0], paths, at_least, ts))


def replay_feed(spark: SparkSession, feed: str, at_least: int = 2) -> Replay:
    """Build a replay of a stored feed as CSV files in event-time order.

    A stored file can span any time range, so the bars are rewritten. Bars sharing a symbol and time keep their order.
    """
    folder = make_scratch_folder(spark)
    bars = materialize(read_feed(spark, feed))
    staging_dir = f"{folder}/waiting"
    inbox = f"{folder}/inbox"
    sliced = bars.withColumns(
        {
            "slice": _delivery_by_time(bars, [feed], at_least),
            "symbol": encode_text("symbol"),
        }
    )
    ordered = sliced.repartition(
        default_partition_count(spark), "symbol", "ts"
    ).sortWithinPartitions("slice", "file_path", "line_no")
    to_feed_lines(ordered, "slice").write.partitionBy("slice").options(
        **CSV_OPTIONS
    ).csv(staging_dir, header=True)
    filesystem.make_folder(spark, inbox)
    names = sorted(
        filesystem.list_names(spark, staging_dir, "slice=*"),
        key=lambda name: (len(name), name),
    )
    return Replay(
        spark,
        [inbox],
        [[(f"{staging_dir}/{name}", f"{inbox}/{name}")] for name in names],
    )


def _delivery_by_time(
    rows: DataFrame, paths: Sequence[str], at_least: int, ts: str = "ts"
) -> Column:
    """Return each row's delivery ID by ``ts`` quantile, deriving the delivery count from the size of ``paths``."""
    spark = rows.sparkSession
    ts_micros = F.unix_micros(ts)
    total_bytes = sum(filesystem.size_in_bytes(spark, path) for path in paths)
    count = max(
        at_least,
        math.ceil(total_bytes / (BYTES_PER_TASK * default_partition_count(spark))),
    )
    bounds = (
        rows.agg(
            F.percentile_approx(ts_micros, [i / count for i in range(1, count + 1)])
        ).first()[0]
        or []
    )

    def binary_search(low: int, high: int) -> Column:
        if low >= high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(ts_micros > bounds[mid], binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return binary_search(0, len(bounds) - 1)
