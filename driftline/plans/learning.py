"""Queries that fit models on historical data before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.jobs import learn
from driftline.models import baselines, clipping, regimes, smoothing_weight
from driftline.plans.inputs import load_final_bars, load_trades
from driftline.sources.tables import table_path
from driftline.storage.scratch import materialize, make_scratch_folder


def fit_ewma_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the EWMA smoothing factor that best predicts each symbol's next close."""
    return smoothing_weight.fit_ewma_alpha(load_final_bars(spark, data_dir))


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each symbol's threshold to alert on 1% of windows and evaluate it on the last day."""
    return learn.calibrate_thresholds(
        spark, table_path(data_dir, "ticks"), make_scratch_folder(spark)
    )


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily price baseline by sigma clipping until no outliers remain."""
    return clipping.sigma_clipped_baseline(load_trades(spark, data_dir))


def autoregressive_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AR(1) residuals for the last day's one-minute returns and flag outliers."""
    return baselines.autoregressive_residuals(load_final_bars(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by its distance from the symbol's joint distribution of price change, range and volume."""
    return baselines.multivariate_outliers(
        load_final_bars(spark, data_dir, "open", "high", "low", "volume")
    )


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two days of bars with a classifier trained on earlier analyst labels."""
    paths = table_path(data_dir, "bars"), table_path(data_dir, "anomaly_reviews")
    return learn.train_classifier(spark, *paths, make_scratch_folder(spark))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each 15-minute period as calm, normal or turbulent using regimes fitted across all symbols."""
    periods_df = materialize(
        regimes.period_volatility(load_final_bars(spark, data_dir))
    )
    return regimes.label_regimes(periods_df, regimes.fit_regimes(periods_df))


def unusual_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 30-minute price path by its dissimilarity to market-wide paths and rank the top 100 outliers."""
    return learn.rank_shapes(
        spark, table_path(data_dir, "bars"), make_scratch_folder(spark)
    )
