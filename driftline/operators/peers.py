"""Peer and sector comparisons for identifying symbol-specific anomalies. All operators expect final bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.clock import utc_date
from driftline.functions.indicators import z_anomaly, z_score
from driftline.functions.numeric import correlation, varies
from driftline.operators.cleaning import filter_not_null
from driftline.operators.returns import compute_minute_returns
from driftline.operators.salting import join_salted, salt_column, collect_salts
from driftline.session import default_partition_count
from driftline.settings import DEFAULTS, check_positive
from driftline.storage.scratch import materialize


def peer_correlation(
    bars: DataFrame,
    watchlist: DataFrame,
    min_shared_minutes: int = 30,
    tile_size: int = 128,
) -> DataFrame:
    """Compute the Pearson correlation of one-minute returns for peers with at least ``min_shared_minutes`` in common.

    Symbols with too few returns are filtered out first, and the rest are paired only on minutes where both have a
    return. Each peer group is split into tiles of about ``tile_size`` symbols. The unit of work is one tile pair on
    one date, regardless of group size, and only its partial aggregates per symbol pair are shuffled.
    """
    check_positive(tile_size=tile_size)
    returns = materialize(
        compute_minute_returns(bars).select("symbol", "ts", "log_return")
    )
    eligible_symbols = (
        returns.groupBy("symbol").count().filter(F.col("count") >= min_shared_minutes)
    )
    peers = (
        filter_not_null(watchlist, "peer_group_id")
        .select("symbol", "peer_group_id")
        .join(eligible_symbols, "symbol", "left_semi")
    )
    tile_counts = peers.groupBy("peer_group_id").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_peers = peers.join(tile_counts, "peer_group_id").withColumn(
        "tile", F.pmod(F.xxhash64("symbol"), "tiles")
    )

    symbol_columns = ("one.symbol", "other.symbol")
    return_columns = ("one.log_return", "other.log_return")
    both_have_variance = varies(return_columns[0]) & varies(return_columns[1])
    return (
        _pair_peer_returns(returns.join(tiled_peers, "symbol"))
        .groupBy(
            F.least(*symbol_columns).alias("symbol_a"),
            F.greatest(*symbol_columns).alias("symbol_b"),
            "peer_group_id",
        )
        .agg(
            F.count("*").alias("shared_minutes"),
            F.when(both_have_variance, correlation(*return_columns)).alias(
                "correlation"
            ),
        )
        .filter(F.col("shared_minutes") >= min_shared_minutes)
    )


def _pair_peer_returns(returns: DataFrame) -> DataFrame:
    """Pair peer returns at the same timestamp as ``one`` and ``other``. Each tile pair is processed once."""
    partition_keys = ["peer_group_id", "lower_tile", "upper_tile", "trade_date"]

    def collect_tile_returns(tile_column: str) -> Column:
        return F.collect_list(
            F.when(
                F.col("tile") == F.col(tile_column), F.struct("symbol", "log_return")
            )
        )

    return (
        returns.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {
                "lower_tile": F.least("tile", "met"),
                "upper_tile": F.greatest("tile", "met"),
            }
        )
        .withColumn("trade_date", utc_date("ts"))
        .repartition(default_partition_count(returns.sparkSession), *partition_keys)
        .groupBy("ts", *partition_keys)
        .agg(
            collect_tile_returns("lower_tile").alias("lower"),
            collect_tile_returns("upper_tile").alias("upper"),
        )
        .withColumn("one", F.explode("lower"))
        .withColumn("other", F.explode("upper"))
        .filter(
            (F.col("lower_tile") < F.col("upper_tile"))
            | (F.col("one.symbol") < F.col("other.symbol"))
        )
    )


def sector_adjusted_moves(
    bars: DataFrame, watchlist: DataFrame, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Subtract the leave-one-out sector mean from each one-minute return and z-score it against the symbol's history.

    The leave-one-out mean is derived from the sector total, which avoids a pairwise join of symbols.
    """
    sectors = filter_not_null(watchlist, "sector").select("symbol", "sector")
    returns = materialize(
        compute_minute_returns(bars)
        .join(sectors, "symbol")
        .select("symbol", "sector", "ts", "log_return")
    )
    sector_totals = returns.groupBy("sector", "ts").agg(
        F.sum("log_return").alias("total"), F.count("*").alias("symbols")
    )
    symbol_return = F.col("log_return")
    sector_return = (F.col("total") - symbol_return) / (F.col("symbols") - 1)
    adjusted_returns = returns.join(
        sector_totals.filter(F.col("symbols") > 1), ["sector", "ts"]
    ).select(
        "symbol",
        "ts",
        symbol_return,
        sector_return.alias("sector_return"),
        (symbol_return - sector_return).alias("own_return"),
    )
    salt = salt_column("ts")
    moments = (
        F.avg("own_return").alias("mean"),
        F.stddev_samp("own_return").alias("stddev"),
    )
    symbol_stats = adjusted_returns.groupBy("symbol").agg(*moments, collect_salts(salt))
    scored_returns = join_salted(
        adjusted_returns, symbol_stats, "symbol", salt
    ).withColumn("z_score", z_score("own_return", "mean", "stddev"))
    return scored_returns.select(
        *adjusted_returns.columns,
        "z_score",
        z_anomaly("z_score", threshold).alias("is_anomaly"),
    )
