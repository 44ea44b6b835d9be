"""End-to-end pipeline from trades to the dashboard, run as a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftline.jobs import dashboard, ingest, live
from driftline.operators.dashboard import chart_with_trend
from driftline.settings import DEFAULTS, DetectorSettings
from driftline.sources.results import read_results
from driftline.storage.snapshots import publish_table, publishing
from driftline.streaming.replay import replay_exported_slices


def trades_to_dashboard(
    spark: SparkSession,
    ticks: str,
    watchlist: str,
    output: str,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Build bars, prepare the feed, run streaming detection, and publish the dashboard's suggestions and chart.

    Each stage reads the previous stage's directory under ``output``: ``raw``, ``feed`` and ``results``, followed by
    ``suggestions`` and ``chart``. A rerun overwrites all five. Returns the chart data.

    A large feed is replayed in event-time order, so that its windows are not all held in state at once.
    """
    raw_dir, feed_dir, results_dir = (
        f"{output}/{stage}" for stage in ("raw", "feed", "results")
    )
    ingest.acquire_bars(spark, ticks, raw_dir, watchlist=watchlist)
    with publishing(spark, results_dir) as results_snapshot, publishing(
        spark, feed_dir
    ) as feed_snapshot:
        ingest.prepare_feed(spark, raw_dir, f"{feed_snapshot}/_waiting")
        stream_paths = {
            "output": results_snapshot,
            "checkpoint": f"{results_snapshot}/_checkpoint",
        }
        start_detector = partial(
            live.watch_combined, spark, **stream_paths, settings=settings
        )
        replay_exported_slices(
            spark, f"{feed_snapshot}/_waiting", feed_snapshot
        ).run_with_restarts(start_detector)
    publish_table(
        dashboard.suggest(spark, results_dir, watchlist), f"{output}/suggestions"
    )
    return publish_table(
        chart_with_trend(read_results(spark, results_dir), settings.alpha),
        f"{output}/chart",
    )
