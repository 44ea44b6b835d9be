"""Detectors configured by a manually maintained table of profiles."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.indicators import z_anomaly, z_score
from driftline.functions.numeric import is_positive
from driftline.operators.panes import (
    LENGTH,
    SLIDE,
    moments_for_window_specs,
    summarise_panes,
    stats_from_panes,
)
from driftline.settings import BARS, DEFAULTS, MINUTE

# Profile settings and their default values, used for symbols with no assigned profile.
DEFAULT_PROFILE = {
    "window_minutes": DEFAULTS.length_micros // MINUTE,
    "slide_minutes": DEFAULTS.slide_micros // MINUTE,
    "alpha": DEFAULTS.alpha,
    "z_threshold": DEFAULTS.threshold,
    "band_k": DEFAULTS.k,
    "min_periods": DEFAULTS.min_periods,
}

# Maximum distinct window specs per pass over the bars. A sweep embeds them in the query plan as literals.
SHAPES_PER_PASS = 200

_WINDOW_SPEC_COLUMNS = ("window_minutes", "slide_minutes")


def profile_validation_error() -> Column:
    """Return a profile's first validation error, or NULL if it is valid."""
    return F.coalesce(
        *(
            F.when(~is_positive(name), f"{name} is not a positive number")
            for name in DEFAULT_PROFILE
        ),
        F.when(
            F.col("slide_minutes") > F.col("window_minutes"),
            "slide is longer than the window",
        ),
        F.when(F.col("alpha") > 1, "alpha is above 1"),
    )


def find_invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Return invalid profiles, with the validation error in ``problem``."""
    return profiles.withColumn("problem", profile_validation_error()).filter(
        F.col("problem").isNotNull()
    )


def resolve_symbol_settings(watchlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each watchlist symbol's settings. ``problem`` reports a missing or invalid profile, otherwise NULL."""
    validated_profiles = profiles.withColumns(
        {"problem": profile_validation_error(), "_found": F.lit(True)}
    )
    is_unassigned = F.col("profile_id").isNull()
    is_profile_missing = ~is_unassigned & F.col("_found").isNull()
    return watchlist.join(validated_profiles, "profile_id", "left").select(
        "symbol",
        "profile_id",
        *(
            F.when(is_unassigned, value).otherwise(F.col(name)).alias(name)
            for name, value in DEFAULT_PROFILE.items()
        ),
        F.when(is_profile_missing, "no such profile")
        .otherwise(F.col("problem"))
        .alias("problem"),
    )


def find_skipped_symbols(watchlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the watchlist symbols that :func:`detect_by_profile` skips, with the reason for each."""
    settings = resolve_symbol_settings(watchlist, profiles)
    return settings.filter(F.col("problem").isNotNull()).select(
        "symbol", "profile_id", "problem"
    )


def detect_by_profile(
    bars: DataFrame, watchlist: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run the detectors with each watchlist symbol's settings in a single pass over the bars."""
    settings = resolve_symbol_settings(watchlist, profiles).filter(
        F.col("problem").isNull()
    )
    series = replace(BARS, keys=("symbol", *DEFAULT_PROFILE))
    panes = summarise_panes(bars.join(settings, "symbol"), series, MINUTE, "alpha")
    is_band_breach = F.coalesce(z_anomaly("z_score", "band_k"), F.lit(False))
    return (
        stats_from_panes(panes, series.keys, *_window_spec_micros(), "alpha")
        .filter(F.col("value_count") >= F.col("min_periods"))
        .withColumn("z_score", z_score("latest_close", "mean_close", "stddev_close"))
        .select(
            "symbol",
            "window_start",
            "window_end",
            "ewma",
            "z_score",
            z_anomaly("z_score", "z_threshold").alias("is_z_anomaly"),
            F.when(F.col("value_count") > 1, is_band_breach).alias("is_band_anomaly"),
        )
    )


def profile_sweep(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Apply every valid profile to every symbol, and count windows and anomaly flags per profile.

    Bars are shuffled once per batch of :data:`SHAPES_PER_PASS` window specs. Profiles with the same spec share windows.
    """
    valid_profiles = profiles.filter(profile_validation_error().isNull()).withColumns(
        dict(zip((LENGTH, SLIDE), _window_spec_micros()))
    )
    window_specs = (
        valid_profiles.groupBy(LENGTH, SLIDE)
        .agg(F.min("min_periods"))
        .orderBy(LENGTH)
        .toLocalIterator()
    )
    spec_batches = list(batched(window_specs, SHAPES_PER_PASS)) or [()]
    windows = reduce(
        DataFrame.union,
        (
            moments_for_window_specs(bars, BARS, batch, lengths=3)
            for batch in spec_batches
        ),
    )

    z_flag = z_anomaly("z_score", "z_threshold")
    band_flag = z_anomaly("z_score", "band_k")
    counts = {
        "window_count": F.count("*"),
        "z_flags": F.count_if(z_flag),
        "band_flags": F.count_if(band_flag),
        "both_flags": F.count_if(z_flag & band_flag),
    }
    profile_totals = (
        windows.withColumn(
            "z_score", z_score("latest_close", "mean_close", "stddev_close")
        )
        .join(valid_profiles, [LENGTH, SLIDE])
        .filter(F.col("value_count") >= F.col("min_periods"))
        .groupBy("profile_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.abs("z_score")).alias("max_abs_z"),
        )
    )
    return (
        valid_profiles.select("profile_id")
        .join(profile_totals, "profile_id", "left")
        .fillna(0, list(counts))
    )


def _window_spec_micros() -> list[Column]:
    return [F.col(name).cast("long") * MINUTE for name in _WINDOW_SPEC_COLUMNS]
