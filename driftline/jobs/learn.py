"""Batch jobs that fit models on historical data and persist them for later runs."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.clock import floor_time
from driftline.models import classifier, shapes
from driftline.models.baselines import fit_return_baselines
from driftline.models.thresholds import fit_thresholds, evaluate_thresholds
from driftline.operators.cleaning import deduplicate_ticks, final_bars, filter_not_null
from driftline.operators.detectors import detect_zscore
from driftline.operators.evaluation import get_latest_labels
from driftline.schemas import BAR_SCHEMA, TICK_SCHEMA, VERDICT_SCHEMA
from driftline.settings import DAY, DEFAULTS, TICKS, DetectorSettings
from driftline.sources.tables import read_table
from driftline.storage import filesystem
from driftline.storage.scratch import materialize
from driftline.storage.snapshots import current, publish_table, publishing

log = logging.getLogger(__name__)


def learn_moves(spark: SparkSession, bars: str, models: str) -> DataFrame:
    """Fit each symbol's one-minute return baseline and publish it for ``score_feed``."""
    return publish_table(
        fit_return_baselines(final_bars(read_table(spark, bars, BAR_SCHEMA), ["open"])),
        models,
    )


def calibrate_thresholds(
    spark: SparkSession,
    ticks: str,
    thresholds: str,
    percentile: int = 99,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Fit and publish each symbol's alert threshold, holding out the latest date for evaluation."""
    windows = detect_zscore(
        deduplicate_ticks(read_table(spark, ticks, TICK_SCHEMA)), TICKS, settings
    )
    scored_df = materialize(
        filter_not_null(windows, "z_score").select("symbol", "window_start", "z_score")
    )
    is_held_out = _latest_dates_filter(scored_df, "window_start", 1)
    thresholds_df = fit_thresholds(
        scored_df.filter(~is_held_out), percentile, default=settings.threshold
    )
    return evaluate_thresholds(
        scored_df.filter(is_held_out),
        publish_table(thresholds_df, thresholds),
        settings.threshold,
    )


def train_classifier(
    spark: SparkSession, bars: str, verdicts: str, model: str, held_out_days: int = 2
) -> DataFrame:
    """Train on analyst labels, holding out the latest ``held_out_days`` dates, and score every held-out bar.

    The model is saved with ``report.json``, which records its ROC AUC on the held-out dates.
    """
    features = materialize(_load_bar_features(spark, bars))
    labels = get_latest_labels(read_table(spark, verdicts, VERDICT_SCHEMA))
    is_held_out = _latest_dates_filter(features, "ts", held_out_days)
    fitted_model = classifier.fit_classifier(
        materialize(features.filter(~is_held_out).join(labels, ["symbol", "ts"]))
    )
    scores = classifier.score_bars(features.filter(is_held_out), fitted_model)
    if fitted_model is None:
        log.warning(
            "no labelled bar lies before the held-out dates, so no model was stored"
        )
        return scores
    auc = classifier.area_under_roc(scores, labels)
    with publishing(spark, model) as snapshot:
        fitted_model.save(f"{snapshot}/model")
        filesystem.write_text(
            spark,
            f"{snapshot}/report.json",
            json.dumps({"held_out_area_under_roc": auc}),
        )
    log.info("held-out area under the ROC curve: %s", auc)
    return scores


def classify_bars(spark: SparkSession, bars: str, model: str) -> DataFrame:
    """Score every bar with a saved classifier, without retraining."""
    return classifier.score_bars(
        _load_bar_features(spark, bars),
        PipelineModel.load(f"{current(spark, model)}/model"),
    )


def rank_shapes(
    spark: SparkSession, bars: str, output: str, count: int = 100
) -> DataFrame:
    """Score each symbol's half-hour paths by deviation from the market, and rank the top ``count`` outliers."""
    paths = materialize(
        shapes.period_paths(final_bars(read_table(spark, bars, BAR_SCHEMA), ["volume"]))
    )
    return publish_table(
        shapes.with_top_ranks(
            shapes.score_shapes(paths, shapes.fit_shapes(paths)), count
        ),
        output,
    )


def _load_bar_features(spark: SparkSession, bars: str) -> DataFrame:
    return classifier.bar_features(
        final_bars(
            read_table(spark, bars, BAR_SCHEMA), ["open", "high", "low", "volume"]
        )
    )


def _latest_dates_filter(rows: DataFrame, ts: str, count: int) -> Column:
    """Return a predicate matching the latest ``count`` UTC dates in ``rows``."""
    days = (
        rows.select(F.unix_micros(floor_time(ts, DAY)).alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .limit(count)
    )
    return F.col(ts) >= F.timestamp_micros(
        F.lit(days.agg(F.min("day")).first()[0]).cast("long")
    )
