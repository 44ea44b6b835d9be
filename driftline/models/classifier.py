"""A supervised anomaly classifier trained on analyst labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import micros_between
from driftline.functions.numeric import is_finite, is_non_negative, log_ratio
from driftline.operators.blocks import with_row_lookback
from driftline.settings import FINAL_BARS, MINUTE

FEATURES = (
    "move",
    "pace",
    "body",
    "range",
    "wait",
    "size",
    "usual_body",
    "usual_range",
    "usual_size",
)

# Return magnitudes use a log scale that flattens out below one basis point.
_RETURN_SCALE = 0.0001


def bar_features(bars: DataFrame, lookback_rows: int = 20) -> DataFrame:
    """Return ``symbol``, ``ts`` and the :data:`FEATURES` of each final bar, using only that bar and earlier ones.

    The features capture price changes since the previous bar and within the bar, plus the symbol's rolling averages.
    Every feature is finite even if the bar's open, high, low or volume is not.
    """
    base_features = bars.select(
        "symbol",
        "ts",
        "close",
        _log_magnitude(log_ratio("close", "open")).alias("body"),
        _log_magnitude(log_ratio("high", "low")).alias("range"),
        F.when(is_non_negative("volume"), F.log1p("volume")).alias("size"),
    )

    def compute_window_features(window: WindowSpec) -> dict[str, Column]:
        log_return = log_ratio("close", F.lag("close").over(window))
        minutes = F.greatest(
            micros_between(F.lag("ts").over(window), "ts") / MINUTE, F.lit(1.0)
        )
        trailing_window = window.rowsBetween(-lookback_rows, -1)
        rolling_means = {
            f"usual_{name}": F.avg(name).over(trailing_window)
            for name in ("body", "range", "size")
        }
        return {
            "move": _log_magnitude(log_return),
            "pace": _log_magnitude(log_return / F.sqrt(minutes)),
            "wait": F.ln(minutes),
            **rolling_means,
        }

    fallbacks = {
        "move": ["body"],
        "pace": ["body"],
        "body": ["pace"],
        "range": ["body", "pace"],
        "size": ["usual_size"],
        "usual_body": ["body"],
        "usual_range": ["range"],
        "usual_size": ["size"],
    }
    imputed = (
        F.coalesce(name, *fallbacks.get(name, []), F.lit(0.0)).alias(name)
        for name in FEATURES
    )
    return with_row_lookback(
        base_features, FINAL_BARS, lookback_rows, compute_window_features
    ).select("symbol", "ts", *imputed)


def _log_magnitude(log_return: Column) -> Column:
    return F.when(is_finite(log_return), F.log1p(F.abs(log_return) / _RETURN_SCALE))


def fit_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to features with a boolean ``label``. Return None if there are no training examples."""
    if examples.isEmpty():
        return None
    # Iteratively reweighted least squares (IRLS) converges in a few passes, whereas gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=0.01, predictionCol="anomaly_score"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(examples.withColumn("label", F.col("label").cast("double")))


def score_bars(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each bar's ``anomaly_score``: the probability that analysts label it anomalous, or 0.5 without a model."""
    if model is None:
        return features.select("symbol", "ts", F.lit(0.5).alias("anomaly_score"))
    return model.transform(features).select("symbol", "ts", "anomaly_score")


def area_under_roc(scores: DataFrame, labels: DataFrame) -> float | None:
    """Return the ROC AUC over scored bars that have a label, or None unless both classes are present."""
    labelled_scores = scores.join(labels, ["symbol", "ts"]).withColumn(
        "label", F.col("label").cast("double")
    )
    if labelled_scores.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="anomaly_score").evaluate(
        labelled_scores
    )
