"""Naive pure-Python reference implementations used to verify the distributed versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean, stdev

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def reference_ewma(
    values: list[float | None], alpha: float = 0.3
) -> list[float | None]:
    ewma_values, ewma = [], None
    for value in values:
        if value is not None:
            ewma = value if ewma is None else alpha * value + (1 - alpha) * ewma
        ewma_values.append(ewma)
    return ewma_values


def windows(
    points: list[tuple[datetime, float]], length: timedelta, slide: timedelta
) -> dict[datetime, list[float]]:
    """Group the values of time-ordered points into sliding windows, keyed by window start."""
    values_by_window = defaultdict(list)
    for ts, value in points:
        start = ts - (ts - _EPOCH) % slide
        while start + length > ts:
            values_by_window[start].append(value)
            start -= slide
    return dict(sorted(values_by_window.items()))


def reference_sigma_clip(prices: list[float]) -> tuple[int, list[float]]:
    """Apply iterative 3-sigma clipping. Return the number of passes that removed outliers and the remaining prices."""
    num_passes = 0
    while len(prices) > 1:
        mean, max_deviation = fmean(prices), 3 * stdev(prices)
        inliers = [
            price for price in prices if abs(price - mean) <= max_deviation + 1e-9
        ]
        if len(inliers) == len(prices):
            break
        num_passes, prices = num_passes + 1, inliers
    return num_passes, prices


def sum_squared_deviations(values: list[float]) -> float:
    mean = fmean(values)
    return sum((value - mean) ** 2 for value in values)


def reference_binary_segmentation(
    closes: list[float], total_sse: float | None = None
) -> list[list[float]]:
    """Run binary segmentation with an exhaustive search over split points."""
    if len(closes) < 20 or max(closes) - min(closes) <= 1e-9:
        return [closes]
    total_sse = total_sse or sum_squared_deviations(closes)
    candidate_splits = range(10, len(closes) - 9)
    gains = {
        split: (
            sum_squared_deviations(closes)
            - sum_squared_deviations(closes[:split])
            - sum_squared_deviations(closes[split:])
        )
        / total_sse
        for split in candidate_splits
    }
    best_gain = max(gains.values())
    if best_gain <= 0.05 + 1e-9:
        return [closes]
    split = min(split for split, gain in gains.items() if gain >= best_gain - 1e-9)
    return reference_binary_segmentation(
        closes[:split], total_sse
    ) + reference_binary_segmentation(closes[split:], total_sse)


def is_approx_quantile(
    estimate: float, values: list[float], quantile: float, relative_error: float
) -> bool:
    """Return whether ``estimate`` is in ``values`` with a relative rank within ``relative_error`` of ``quantile``."""
    num_below = sum(value < estimate - 1e-9 for value in values)
    num_at_or_below = sum(value <= estimate + 1e-9 for value in values)
    count = len(values)
    return (
        num_at_or_below > num_below
        and num_below <= (quantile + relative_error) * count + 1
        and num_at_or_below >= (quantile - relative_error) * count - 1
    )
