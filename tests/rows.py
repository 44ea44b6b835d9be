"""Helpers for building small test tables and collecting results."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = float("nan"), float("inf")
MARKET_OPEN = datetime(2024, 1, 2, 14, 30, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after market open."""
    return MARKET_OPEN + timedelta(minutes=minutes)


def make_bar(
    bar_id: int,
    minute: float | None,
    close: float | None,
    symbol: str | None = "AAA",
    **overrides,
) -> dict:
    ts = None if minute is None else at(minute)
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), close)
    received_at = at((minute or 0) + 1)
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "ts": ts,
        **prices,
        "volume": 100.0,
        "received_at": received_at,
        **overrides,
    }


def make_minute_bars(
    closes: list, symbol: str = "AAA", first_minute: int = 0, first_id: int = 0
) -> list[dict]:
    """Build consecutive one-minute bars from closing prices."""
    return [
        make_bar(first_id + i, first_minute + i, close, symbol)
        for i, close in enumerate(closes)
    ]


def make_tick(
    tick_id: int,
    minute: float | None,
    price: float | None,
    symbol: str | None = "AAA",
    **overrides,
) -> dict:
    ts = None if minute is None else at(minute)
    row = {
        "tick_id": tick_id,
        "symbol": symbol,
        "ts": ts,
        "price": price,
        "shares": 10,
        "venue": "VNA",
    }
    return {**row, "received_at": at(minute or 0), **overrides}


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(output_dir: str, rows: list[dict], schema: StructType) -> str:
    """Atomically add a Parquet file to ``output_dir`` and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    temp_path = Path(output_dir, f".{uuid4().hex}")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    temp_path.rename(Path(output_dir, f"{uuid4().hex}.parquet"))
    return output_dir


def write_files(output_dir: str, files: dict[str, str]) -> str:
    """Write text files under ``output_dir`` without newline translation and return the directory path."""
    for name, text in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return output_dir


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by ``sort_columns``. Timestamps are timezone-aware."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by those columns."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]
