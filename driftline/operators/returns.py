"""Log returns for bars that are unique by symbol and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.numeric import log_ratio
from driftline.operators.blocks import with_time_lookback
from driftline.settings import FINAL_BARS, MINUTE


def lagged_close(time_window: WindowSpec, minutes: int) -> Column:
    """Return the close of the bar exactly ``minutes`` earlier, or NULL. For use with :func:`with_time_lookback`."""
    return F.max("close").over(
        time_window.rangeBetween(-minutes * MINUTE, -minutes * MINUTE)
    )


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Add the one-minute ``log_return``, keeping only bars that have a bar exactly one minute earlier."""
    returns = with_time_lookback(
        bars,
        FINAL_BARS,
        MINUTE,
        lambda time_window: {
            "log_return": log_ratio("close", lagged_close(time_window, 1))
        },
    )
    return returns.filter(F.col("log_return").isNotNull())
