"""Rate limiting for alerts on a stream of flagged windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftline.settings import duration_micros

# Pass timestamps to Python as epoch microseconds to avoid time zone conversion.
_ALERT_SCHEMA = "symbol string, at long, latest_close double, z_score double, suppressed_before long"
_STATE_SCHEMA = "ready_at long, suppressed long"


def apply_alert_cooldown(
    candidates: DataFrame, cooldown: str = "15 minutes"
) -> DataFrame:
    """Emit at most one alert per symbol per ``cooldown``, with the count of windows suppressed since the last alert.

    Windows must arrive in end-time order across micro-batches, but may be unordered within one. A symbol has at
    most one window per slide regardless of trade volume, so key skew is not a concern.
    """
    cooldown_micros = duration_micros(cooldown)

    def throttle(
        _key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        flagged = pd.concat(frames).sort_values("at")
        times = flagged["at"].to_numpy()
        ready_at, suppressed = state.getOption or (times[0], 0)
        alert_indices = []
        while (index := np.searchsorted(times, ready_at)) < len(times):
            alert_indices.append(index)
            ready_at = times[index] + cooldown_micros
        suppressed_counts = np.diff([-1 - suppressed, *alert_indices, len(times)]) - 1
        state.update((int(ready_at), int(suppressed_counts[-1])))
        if alert_indices:
            yield flagged.iloc[alert_indices].assign(
                suppressed_before=suppressed_counts[:-1]
            )

    return (
        candidates.select(
            "symbol", F.unix_micros("window_end").alias("at"), "latest_close", "z_score"
        )
        .groupBy("symbol")
        .applyInPandasWithState(
            throttle,
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "symbol",
            F.timestamp_micros("at").alias("window_end"),
            "latest_close",
            "z_score",
            "suppressed_before",
        )
    )
