"""Per-symbol baseline models fitted on final bars, and anomaly scoring against them.

All three models consist of a few moments per symbol. They are fitted with map-side partial aggregation and
applied with a join. Spark cannot split a skewed join against an aggregate, so those joins are salted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.clock import floor_time
from driftline.functions.indicators import z_anomaly, z_score
from driftline.functions.numeric import (
    correlation,
    exceeds,
    is_non_negative,
    is_positive,
    log_ratio,
    varies,
)
from driftline.operators.blocks import with_time_lookback
from driftline.operators.cleaning import filter_not_null
from driftline.operators.returns import lagged_close
from driftline.operators.salting import join_salted, salt_column, collect_salts
from driftline.settings import DAY, DEFAULTS, FINAL_BARS, MINUTE

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# Below this determinant, the features are too collinear to invert their correlation matrix reliably.
_MIN_DETERMINANT = 0.0001


def fit_return_baselines(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the mean and sample stddev of ``ln(close / open)`` for each symbol with enough non-constant returns."""
    return (
        _with_log_return(bars)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("move_count"),
            F.avg("move").alias("mean_move"),
            F.stddev_samp("move").alias("stddev_move"),
            varies("move").alias("varies"),
        )
        .filter((F.col("move_count") >= min_returns) & F.col("varies"))
        .drop("varies")
    )


def score_returns(
    bars: DataFrame, models: DataFrame, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to batch or streaming bars. Both are NULL for a symbol without a model."""
    z = z_score("move", "mean_move", "stddev_move")
    scored = _with_log_return(bars).join(models, "symbol", "left")
    return scored.select(
        *bars.columns, z.alias("z_score"), z_anomaly(z, threshold).alias("is_anomaly")
    )


def _with_log_return(bars: DataFrame) -> DataFrame:
    return bars.filter(is_positive("open") & is_positive("close")).withColumn(
        "move", log_ratio("close", "open")
    )


def autoregressive_residuals(
    bars: DataFrame, min_samples: int = 30, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Score the latest UTC date's one-minute returns with a per-symbol AR(1) model fitted on all earlier dates.

    A residual is anomalous if its magnitude exceeds ``threshold`` times the symbol's training RMSE.
    """

    def compute_returns(window: WindowSpec) -> dict[str, Column]:
        prev_close = lagged_close(window, 1)
        return {
            "y": log_ratio("close", prev_close),
            "x": log_ratio(prev_close, lagged_close(window, 2)),
        }

    samples = filter_not_null(
        with_time_lookback(bars, FINAL_BARS, 2 * MINUTE, compute_returns), "x", "y"
    )
    samples = samples.withColumn(
        "held_out", F.col("ts") >= bars.agg(floor_time(F.max("ts"), DAY)).scalar()
    )
    salt = salt_column("ts")
    slope = F.regr_slope("y", "x")
    residual_variance = F.greatest(
        F.var_pop("y") - slope * F.covar_pop("y", "x"), F.lit(0.0)
    )
    models = (
        samples.withColumns(
            {name: F.when(~F.col("held_out"), F.col(name)) for name in ("x", "y")}
        )
        .groupBy("symbol")
        .agg(
            F.regr_intercept("y", "x").alias("intercept"),
            slope.alias("slope"),
            F.sqrt(residual_variance).alias("usual_residual"),
            ((F.count("x") >= min_samples) & varies("x")).alias("fitted"),
            collect_salts(F.when(F.col("held_out"), salt)),
        )
        .filter("fitted")
    )
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    is_anomaly = exceeds(F.abs(residual), threshold * F.col("usual_residual"))
    scored = join_salted(samples.filter("held_out"), models, "symbol", salt)
    return scored.select(
        "symbol",
        "ts",
        "intercept",
        "slope",
        residual.alias("residual"),
        is_anomaly.alias("is_anomaly"),
    )


def multivariate_outliers(
    bars: DataFrame, min_bars: int = 30, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each bar by the squared Mahalanobis distance of its return, range and volume from the symbol's mean."""
    features = {
        "move": log_ratio("close", "open"),
        "range": log_ratio("high", "low"),
        "size": F.log1p("volume"),
    }
    is_valid = (
        is_positive("open")
        & is_positive("high")
        & is_positive("low")
        & is_non_negative("volume")
    )
    samples = bars.filter(is_valid).select(
        "symbol", "ts", *(value.alias(name) for name, value in features.items())
    )

    pairs = list(combinations(features, 2))
    salt = salt_column("ts")
    ab, ac, bc = (F.col(f"{left}_{right}") for left, right in pairs)
    determinant = 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc
    models = (
        samples.groupBy("symbol")
        .agg(
            F.least(F.count("*") >= min_bars, *map(varies, features)).alias("fitted"),
            *(F.avg(name).alias(f"{name}_mean") for name in features),
            *(F.stddev_samp(name).alias(f"{name}_stddev") for name in features),
            *(
                correlation(left, right).alias(f"{left}_{right}")
                for left, right in pairs
            ),
            collect_salts(salt),
        )
        .filter(F.col("fitted") & ~exceeds(_MIN_DETERMINANT, determinant))
    )

    # Quadratic form of the standardised features with the inverse correlation matrix, expanded by cofactors.
    a, b, c = (
        F.try_divide(F.col(name) - F.col(f"{name}_mean"), F.col(f"{name}_stddev"))
        for name in features
    )
    diagonal_terms = (
        a * a * (1 - bc * bc) + b * b * (1 - ac * ac) + c * c * (1 - ab * ab)
    )
    cross_terms = (
        a * b * (ac * bc - ab) + a * c * (ab * bc - ac) + b * c * (ab * ac - bc)
    )
    distance = (diagonal_terms + 2 * cross_terms) / determinant
    scored = join_salted(samples, models, "symbol", salt).select(
        "symbol", "ts", distance.alias("outlier_score")
    )
    return scored.withColumn("is_outlier", exceeds("outlier_score", threshold))
