"""Time series definitions, detector parameters and streaming trigger settings."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

# Durations are integer microseconds, matching Spark's timestamp resolution.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}


def duration_micros(duration: str, allow_zero: bool = False) -> int:
    """Convert a duration such as ``"5 minutes"`` to microseconds."""
    match = re.fullmatch(rf"(\d+) ({'|'.join(_UNITS)})s?", duration)
    if match is None:
        raise ValueError(f"expected a duration such as '5 minutes', got {duration!r}")
    if int(match[1]) == 0 and not allow_zero:
        raise ValueError(f"expected a positive duration, got {duration!r}")
    return int(match[1]) * _UNITS[match[2]]


def check_alpha(alpha: float) -> None:
    """Raise ValueError if the EWMA smoothing factor is outside (0, 1]."""
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, got {alpha}")


def check_positive(**values: float) -> None:
    """Raise ValueError if any value is not a finite positive number."""
    for name, value in values.items():
        if not (math.isfinite(value) and value > 0):
            raise ValueError(f"{name} must be a finite positive number, got {value}")


@dataclass(frozen=True)
class Series:
    """Column mapping that describes a table as a set of time series.

    Attributes:
        keys: Key columns that identify a series. Empty if the table is a single series.
        ts: Event-time column, of type ``timestamp``.
        value: Metric column, of type ``double``.
        tiebreak: Columns that order rows with equal timestamps. Remaining ties are ordered by value.
        block: Longest time range of a series that must stay in one task. Operators partition each series into these
            blocks to spread hot keys across the cluster. Reduce it for denser data; it never affects results.
    """

    keys: tuple[str, ...] = ()
    ts: str = "ts"
    value: str = "close"
    tiebreak: tuple[str, ...] = ()
    block: str = "1 hour"

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or isinstance(self.tiebreak, str):
            raise TypeError("keys and tiebreak must be tuples of column names")
        duration_micros(self.block)

    @property
    def block_micros(self) -> int:
        return duration_micros(self.block)

    @property
    def order(self) -> tuple[str, ...]:
        """Sort columns that define event order within a series."""
        return (self.ts, *self.tiebreak, self.value)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.order)


BARS = Series(keys=("symbol",), tiebreak=("bar_id",), block="4 hours")
FINAL_BARS = Series(keys=("symbol",), block="1 day")
FEED_BARS = Series(keys=("symbol",), tiebreak=("file_path", "line_no"))
TICKS = Series(keys=("symbol",), value="price", tiebreak=("tick_id",), block="1 minute")
WINDOWS = Series(keys=("symbol",), ts="window_end", value="latest_close", block="1 day")


@dataclass(frozen=True)
class DetectorSettings:
    """Window, smoothing and threshold settings for the three detectors.

    The scored value is included in its sample, so ``n`` values bound ``abs(z)`` at ``(n - 1) / sqrt(n)``. For five
    one-minute bars the maximum is 1.79: lengthen the window or lower the thresholds to flag anomalies on such a feed.

    Attributes:
        length: Window duration. The window end is exclusive.
        slide: Slide interval. Windows start at every multiple of it since the Unix epoch.
        delay: Allowed lateness: how late a streaming row can arrive and still be included in all its windows.
        alpha: EWMA smoothing factor, the weight of the latest value.
        threshold: A window is flagged when ``abs(z)`` exceeds this value.
        k: Number of sample standard deviations from the mean to each Bollinger band.
        min_periods: Minimum number of values required to emit a window.
    """

    length: str = "5 minutes"
    slide: str = "1 minute"
    delay: str = "2 minutes"
    alpha: float = 0.3
    threshold: float = 2.0
    k: float = 2.0
    min_periods: int = 1

    def __post_init__(self) -> None:
        if self.slide_micros > self.length_micros:
            raise ValueError(
                f"slide ({self.slide}) must not be longer than length ({self.length})"
            )
        duration_micros(self.delay, allow_zero=True)
        check_alpha(self.alpha)
        check_positive(threshold=self.threshold, k=self.k, min_periods=self.min_periods)

    @property
    def length_micros(self) -> int:
        return duration_micros(self.length)

    @property
    def slide_micros(self) -> int:
        return duration_micros(self.slide)

    @property
    def delay_micros(self) -> int:
        return duration_micros(self.delay, allow_zero=True)


DEFAULTS = DetectorSettings()


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        once: Process all available input and stop, instead of running indefinitely.
        interval: Trigger interval between micro-batches. If unset, they run back to back.
        max_files: Maximum files per micro-batch, which bounds batch size when catching up after downtime. Files are
            processed in write order, so use it only when that roughly matches event-time order.
        max_file_age: Skip files this much older than the newest file, e.g. ``"30 days"``, which bounds the number
            of file names the stream tracks. If unset, there is no age limit.
        partitions: Number of state partitions, defaulting to the session setting. Fixed once a checkpoint exists.
    """

    once: bool = False
    interval: str | None = None
    max_files: int | None = None
    max_file_age: str | None = None
    partitions: int | None = None


LIVE_TRIGGER = TriggerSettings()
ONCE_TRIGGER = TriggerSettings(once=True)
ZERO_INTERVAL_TRIGGER = TriggerSettings(interval="0 seconds")
