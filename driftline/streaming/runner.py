"""Start streaming queries, resume them from checkpoints and report their progress."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftline.session import default_conf, default_partition_count, temporary_conf
from driftline.settings import LIVE_TRIGGER, ZERO_INTERVAL_TRIGGER, TriggerSettings
from driftline.sources.feed import LINE_COUNTS_METRIC
from driftline.storage import filesystem

log = logging.getLogger(__name__)

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state on disk so it can exceed the heap, and each micro-batch uploads only its changelog. Sessions are
# merged within each partition first, so a hot key reaches the state store as a few sessions rather than all its rows.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Mounted file systems already have atomic renames and Hadoop checksums. Spark's default mechanisms for both
# would spawn several subprocesses per checkpoint file there.
MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 2

# A query copies the session config on start, so no other query may start while the config is overridden.
_start_lock = threading.Lock()


class RunningJob:
    """A job's running streaming queries. Exiting a ``with`` block stops them.

    Attributes:
        queries: The queries in dependency order, upstream first.
        read: Returns the job's full output at the time of the call. None for console-only jobs.
        input_rows: Number of rows read in this run.
        dropped_late: Number of rows dropped in this run for arriving behind the watermark. Aggregations combine rows
            first, so for them this counts the closed windows that late rows would have updated.
        rejected_lines: Number of feed lines that could not be parsed in this run.
    """

    def __init__(
        self,
        queries: Sequence[StreamingQuery],
        read: Callable[[], DataFrame] | None,
        late_counts: list[int] | None = None,
    ):
        """Track ``queries``. Writers that filter late rows themselves append their counts to ``late_counts``."""
        self.queries = list(queries)
        self.read = read
        self.input_rows = 0
        self.dropped_late = 0
        self.rejected_lines = 0
        self._quarantined = [] if late_counts is None else late_counts
        self._last_batch = dict.fromkeys(self.queries, -1)

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    def wait(self) -> RunningJob:
        """Block until the queries terminate, logging each micro-batch. If one fails, the others are stopped too."""
        with self:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                self._record_batches()
        return self

    def catch_up(self) -> RunningJob:
        """Block until all input that arrived before the call has been processed."""
        for query in self.queries:
            # The first call can return early if a directory listing began before the latest files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        self._record_batches()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self._record_batches()

    def _record_batches(self) -> None:
        while self._quarantined:
            self.dropped_late += self._quarantined.pop()
        for query in self.queries:
            for progress in query.recentProgress:
                # Idle queries also report progress, using the ID of a batch that has not run yet.
                if (
                    progress.batchId <= self._last_batch[query]
                    or "addBatch" not in progress.durationMs
                ):
                    continue
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                level = logging.WARNING if late_count else logging.INFO
                log.log(
                    level,
                    "batch %d read %d rows and dropped %d as late",
                    progress.batchId,
                    progress.numInputRows,
                    late_count,
                )
                self.input_rows += progress.numInputRows
                self.dropped_late += late_count
                self._last_batch[query] = progress.batchId
                line_count, rejected_count = progress.observedMetrics.get(
                    LINE_COUNTS_METRIC, (0, 0)
                )
                self.rejected_lines += rejected_count
                if rejected_count and rejected_count == line_count:
                    log.error(
                        "batch %d rejected all its %d lines; is the source a feed?",
                        progress.batchId,
                        line_count,
                    )


def append_sink(df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet folder exactly once. Windows are written once closed."""
    return df.writeStream.outputMode("append").format("parquet").option("path", folder)


def update_sink(
    df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` with each micro-batch's updated rows and ID, including on retries."""
    return df.writeStream.outputMode("update").foreachBatch(batch_handler)


def console_sink(df: DataFrame, mode: str = "update") -> DataStreamWriter:
    """Return a writer that prints each micro-batch without truncation, holding one partition in memory at a time."""

    def print_rows(batch_df: DataFrame, batch_id: int) -> None:
        cells = (
            F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
            for name in batch_df.columns
        )
        print(f"Batch {batch_id}", " | ".join(batch_df.columns), sep="\n")
        # toLocalIterator runs one task at a time, so materialize the batch in parallel first.
        lines = batch_df.select(F.concat_ws(" | ", *cells)).persist()
        try:
            count = lines.count()
            for (line,) in lines.toLocalIterator():
                print(line)
        finally:
            lines.unpersist()
        print(f"({count} rows)", flush=True)

    return df.writeStream.outputMode(mode).foreachBatch(print_rows)


def run_checkpointed(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    pace: TriggerSettings = LIVE_TRIGGER,
    holds_rows: bool = True,
) -> StreamingQuery:
    """Start a streaming query, resuming from the offsets and state in ``checkpoint`` if present.

    Set ``holds_rows`` for queries that buffer rows until the watermark passes; they run a no-data micro-batch whenever
    it advances. Other queries skip that batch and evict state when the next input arrives.
    """
    trigger = (
        {"availableNow": True}
        if pace.once
        else {"processingTime": pace.interval or ZERO_INTERVAL_TRIGGER.interval}
    )
    defaults = STREAM_CONF | (
        MOUNTED_CHECKPOINT_CONF
        if filesystem.is_local_filesystem(spark, checkpoint)
        else {}
    )
    overrides = {
        "spark.sql.shuffle.partitions": str(
            pace.partitions or default_partition_count(spark)
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(holds_rows).lower(),
    }
    with _start_lock, default_conf(spark, defaults), temporary_conf(spark, overrides):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
