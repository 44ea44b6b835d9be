"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.ranges import deterministic_uniform
from driftline.llm.views import VIEWS, build_document_views
from driftline.storage.scratch import materialize

_L2_PENALTY = 0.02
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    Training samples at most ``max_labelled`` labelled documents. In each of ``rounds``, both views score all
    unlabelled documents, and each pseudo-labels at most ``per_round`` for the other, sampled from those with a
    calibrated class probability of at least ``confidence``. Only these bounded samples are held in memory.

    A view must also reach that confidence under a uniform prior. Otherwise, when most documents are good, an
    uninformative view would pass the threshold on all of them and pseudo-label the bad ones as good too.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 2_000
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated log-odds weights for each view (bias last) and the ``prior`` log-odds of a good document.

    ``taught`` counts the pseudo-labels each view received. A model with no view weights predicts the prior.
    """

    prior: float
    weights: Mapping[str, np.ndarray]
    taught: Mapping[str, int]

    def with_log_odds(self, views: DataFrame) -> DataFrame:
        """Add ``content_odds`` and ``metadata_odds`` to the result of :func:`build_document_views`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for name, featurize in VIEWS.items():
                    weights = self.weights.get(name)
                    log_odds = (
                        np.full(len(batch), self.prior)
                        if weights is None
                        else _log_odds(featurize(batch[name]), weights)
                    )
                    batch = batch.append_column(f"{name}_odds", pa.array(log_odds))
                yield batch

        return views.mapInArrow(
            score_batches,
            views.withColumns({f"{name}_odds": F.lit(0.0) for name in VIEWS}).schema,
        )

    def score(self, views: DataFrame) -> DataFrame:
        """Return ``doc_id``, each view's probability that the document is good, and the combined ``score``.

        The views are assumed conditionally independent given the class, so their log-likelihood ratios are additive.
        """
        combined = F.col("content_odds") + F.col("metadata_odds") - self.prior
        view_scores = (
            _sigmoid(F.col(f"{name}_odds")).alias(f"{name}_score") for name in VIEWS
        )
        scored = self.with_log_odds(views.select("doc_id", *VIEWS))
        return scored.select("doc_id", _sigmoid(combined).alias("score"), *view_scores)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train on ``docs`` and ``labels`` (``doc_id``, ``quality`` of 0 or 1), and score every document.

    Returns the columns of :meth:`QualityModel.score` plus ``kept``, which is true for scores of at least 0.5. Null
    texts are treated as empty, and a null language or source is its own category. Rows with null or duplicate ids are
    each scored, other columns are ignored, and empty input returns no rows. See :func:`co_train` for label edge cases.
    """
    views = materialize(with_labels(build_document_views(docs), labels))
    return (
        co_train(views, settings).score(views).withColumn("kept", F.col("score") >= 0.5)
    )


def with_labels(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each document's majority-vote ``label``, which is null if it has no labels or the vote is tied."""
    positive_rate = F.avg((F.col("quality").cast("int") > 0).cast("int"))
    majority = labels.groupBy("doc_id").agg(
        F.when(positive_rate != 0.5, (positive_rate > 0.5).cast("int")).alias("label")
    )
    return views.join(majority, "doc_id", "left")


def co_train(
    views: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()
) -> QualityModel:
    """Train on views with a nullable ``label``. The input is scanned several times, so it should be materialized.

    Fits a logistic regression per view. A quarter of the labels is held out for calibration and never mixed with
    pseudo-labels. If either split lacks a class, every document is scored with the smoothed positive rate, which is 0.5
    when there are no labels.
    """
    labelled = _sample_rows(
        views.filter(F.col("label").isNotNull()), settings.max_labelled, seed=0
    )
    labels = labelled["label"].to_numpy()
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    n_holdout = math.ceil(len(labels) * _CALIBRATION_FRACTION)
    pseudo_label_counts = dict.fromkeys(VIEWS, 0)
    if min(len(set(labels[:n_holdout])), len(set(labels[n_holdout:]))) < 2:
        return QualityModel(prior, {}, pseudo_label_counts)
    train_sets = {
        name: [_extract_features_and_labels(labelled[n_holdout:], name)]
        for name in VIEWS
    }

    def fit() -> QualityModel:
        weights = {
            name: _fit_calibrated(
                train_sets[name],
                *_extract_features_and_labels(labelled[:n_holdout], name),
            )
            for name in VIEWS
        }
        return QualityModel(prior, weights, dict(pseudo_label_counts))

    for seed in range(1, settings.rounds + 1):
        scored = fit().with_log_odds(views.filter(F.col("label").isNull()))
        for source_view, target_view in zip(VIEWS, reversed(VIEWS)):
            log_odds = F.col(f"{source_view}_odds")
            evidence = F.signum(log_odds) * (log_odds - prior)
            confident = scored.filter(
                _sigmoid(F.least(F.abs(log_odds), evidence)) >= settings.confidence
            )
            pseudo_labelled = _sample_rows(
                confident.withColumn("label", (log_odds > 0).cast("int")),
                settings.per_round,
                seed,
            )
            if len(pseudo_labelled):
                train_sets[target_view].append(
                    _extract_features_and_labels(pseudo_labelled, target_view)
                )
                pseudo_label_counts[target_view] += len(pseudo_labelled)
    return fit()


def _sample_rows(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample at most ``max_rows`` rows in a reproducible random order. Prefiltering keeps the sort small."""
    sample_key = deterministic_uniform("doc_id", "text_hash", F.lit(seed))
    candidates = df.filter(sample_key * df.count() < 2 * max_rows)
    return (
        candidates.orderBy(sample_key).limit(max_rows).select(*VIEWS, "label").toArrow()
    )


def _extract_features_and_labels(
    table: pa.Table, view: str
) -> tuple[np.ndarray, np.ndarray]:
    return VIEWS[view](table[view].combine_chunks()), table["label"].to_numpy()


def _fit_calibrated(
    train_sets: list[tuple[np.ndarray, np.ndarray]],
    x_holdout: np.ndarray,
    y_holdout: np.ndarray,
) -> np.ndarray:
    """Fit on the training sets, then calibrate on the smoothed holdout labels using Platt scaling (Platt, 1999)."""
    weights = _fit_logistic(*(np.concatenate(arrays) for arrays in zip(*train_sets)))
    n_positive = y_holdout.sum()
    n_negative = len(y_holdout) - y_holdout.sum()
    smoothed_labels = np.where(
        y_holdout == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_logistic(
        _log_odds(x_holdout, weights)[:, None], smoothed_labels
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    mean = features.mean(axis=0)
    design = np.column_stack([features - mean, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        hessian = scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + _L2_PENALTY * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return np.append(weights[:-1], weights[-1] - mean @ weights[:-1])


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
