"""Trading signals and suggestion messages derived from a window's indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.indicators import z_anomaly
from driftline.functions.numeric import TOLERANCE, Operand, as_column, exceeds
from driftline.settings import DEFAULTS

# User-facing labels and messages.
BULLISH, BEARISH = "bullish", "bearish"
OVERBOUGHT = "overbought"
UNDERVALUED = "undervalued"
BULLISH_ADVICE = "bullish: buy or hold"
BEARISH_ADVICE = "bearish: sell, short or avoid"
ALERT_FORMAT = "anomaly (z=%.2f)"
WAITING_MESSAGE = "waiting for data"


def trend_signal(value: Operand, ewma: Operand, tolerance: float = TOLERANCE) -> Column:
    """Bullish above the EWMA. Anything else is bearish, ties and missing values included."""
    return F.when(exceeds(value, ewma, tolerance), BULLISH).otherwise(BEARISH)


def band_signal(
    value: Operand, upper: Operand, is_anomaly: Operand, tolerance: float = TOLERANCE
) -> Column:
    """Classify a band breakout as overbought or undervalued. Returns NULL unless ``is_anomaly`` is true."""
    return F.when(
        as_column(is_anomaly),
        F.when(exceeds(value, upper, tolerance), OVERBOUGHT).otherwise(UNDERVALUED),
    )


def z_side(z: Operand, threshold: float = DEFAULTS.threshold) -> Column:
    """Return overbought if ``z`` is above ``threshold``, undervalued if below ``-threshold``, and NULL otherwise."""
    return F.when(exceeds(z, threshold), OVERBOUGHT).when(
        exceeds(-threshold, z), UNDERVALUED
    )


def z_alert(
    z: Operand, threshold: float = DEFAULTS.threshold, tolerance: float = TOLERANCE
) -> Column:
    """Return an alert message with the signed z-score, or NULL if it is within the threshold."""
    return F.when(
        z_anomaly(z, threshold, tolerance), F.format_string(ALERT_FORMAT, as_column(z))
    )


def signal_message(trend: Operand, band: Operand, alert: Operand) -> Column:
    """Concatenate the trend advice with the band signal and alert, where present."""
    advice = F.when(as_column(trend) == BULLISH, BULLISH_ADVICE).otherwise(
        BEARISH_ADVICE
    )
    return F.concat_ws(" | ", advice, as_column(band), as_column(alert))
