"""A small market dataset of edge cases for tests. All names, prices and corrupted lines are synthetic.

Trading sessions span midnight and a DST transition. The data includes symbols that need escaping, null and invalid
values, ties, duplicates, late-arriving records and malformed files.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from driftline.schemas import FEED_HEADER, TABLE_SCHEMAS
from tests.rows import INF, NAN, make_arrow_table

SYMBOLS = [
    "HOT",
    "hot",
    "HOT ",
    "A.B",
    "",
    'x,"y"/z=%41+',
    "Ünï\U0001f4c8",
    "Ａ",
    "FLAT",
    "RARE",
]
SESSION_STARTS = [
    datetime(2024, 3, day, 23, 20, tzinfo=UTC) for day in (5, 6, 7, 8, 11, 12)
]
SESSION_MINUTES = 70

_EVENTS_SCHEMA = pa.schema(
    {
        "event_id": "int64",
        "ts": "timestamp[us]",
        "event_type": "string",
        "value": "double",
    }
)
_INVALID_NUMBERS = [None, NAN, INF, -INF, 0.0, -1.0]
_INVALID_FIELDS = [
    "",
    "NaN",
    "n/a",
    "1e999",
    " 1",
    "1d",
    "0x10",
    "2024-02-30 10:00:00",
    "2024-03-07 24:00:00",
    "2024-03",
]
_VALID_FIELDS = ["+1.5", "2.1E-13", ".5", "7.", "-3"]


def write_market_tables(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    ticks, bars = _make_ticks_and_bars(rng)
    tables = {
        "ticks": ticks,
        "bars": bars,
        "raw_exports": _make_raw_exports(rng, bars),
        "feed_files": _make_feed_files(rng, bars),
        "result_files": _make_result_files(rng),
        "watchlist": _make_watchlist(),
        "detector_profiles": _make_detector_profiles(),
        "anomaly_reviews": _make_anomaly_reviews(rng, bars),
        "corporate_actions": _make_corporate_actions(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table([] if empty else rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    events = [
        {
            "event_id": row["tick_id"] // 2,
            "ts": row["ts"],
            "event_type": row["symbol"],
            "value": row["price"],
        }
        for row in ticks
    ]
    pq.write_table(
        pa.Table.from_pylist([] if empty else events, _EVENTS_SCHEMA),
        output_dir / "events.parquet",
    )
    return str(output_dir)


def _maybe_corrupt_row(
    rng: random.Random, row: dict, numeric_columns: list[str]
) -> dict:
    """With low probability, set the row's symbol or timestamp to null, or a numeric column to an invalid value."""
    if rng.random() < 0.02:
        row[rng.choice(["symbol", "ts"])] = None
    if rng.random() < 0.06:
        row[rng.choice(numeric_columns)] = rng.choice(_INVALID_NUMBERS)
    return row


def _sample_arrival_delay(rng: random.Random) -> timedelta:
    return timedelta(
        seconds=rng.choices([0, 1, -2, 120, 121, 600, 86400], [40, 40, 2, 2, 2, 2, 1])[
            0
        ]
    )


def _make_ticks_and_bars(rng: random.Random) -> tuple[list[dict], list[dict]]:
    ticks, bars, ids = [], [], count(-50)
    minutes = [
        session_start + timedelta(minutes=offset)
        for session_start in SESSION_STARTS
        for offset in range(SESSION_MINUTES)
    ]
    shocks = {minute: rng.choice([-60, 60]) for minute in rng.sample(minutes, 25)}
    for symbol in SYMBOLS:
        price_cents = 10243
        for minute in minutes:
            if rng.random() > (0.06 if symbol == "RARE" else 0.9):
                continue
            prices = []
            seconds = sorted(
                rng.choices(
                    [0, 0, 7.25, 30, 45.000001, 59.999999],
                    k=6 if symbol == "HOT" else 2,
                )
            )
            for tick_number, second in enumerate(seconds, 1):
                if symbol != "FLAT":
                    price_cents += rng.randint(-3, 3) + (
                        shocks.get(minute, 0) if tick_number == len(seconds) else 0
                    )
                prices.append(price_cents / 100)
                tick = _make_tick(
                    rng,
                    next(ids),
                    symbol,
                    minute + timedelta(seconds=second),
                    prices[-1],
                )
                ticks += [tick] * rng.choices([1, 2, 9], [94, 5, 1])[0]
            num_versions = rng.choices([1, 2, 4], [90, 8, 2])[0]
            bars += [
                _make_bar(rng, next(ids), symbol, minute, prices)
                for _ in range(num_versions)
            ]
    return ticks, bars


def _make_tick(
    rng: random.Random, tick_id: int, symbol: str, ts: datetime, price: float
) -> dict:
    row = {
        "tick_id": tick_id,
        "symbol": symbol,
        "ts": ts,
        "price": price * rng.choices([1, 1.03, 10], [990, 7, 3])[0],
        "shares": rng.choice([100, 7, 0, None, 2**62]),
        "venue": rng.choice(["VNA", "vna", "unknown", None]),
        "received_at": ts + _sample_arrival_delay(rng),
    }
    return _maybe_corrupt_row(rng, row, ["price"])


def _make_bar(
    rng: random.Random, bar_id: int, symbol: str, minute: datetime, prices: list[float]
) -> dict:
    close = prices[-1] + (0.01 if symbol != "FLAT" and rng.random() < 0.1 else 0)
    row = {
        "bar_id": bar_id,
        "symbol": symbol,
        "ts": minute + timedelta(seconds=rng.choices([0, 17.000003], [97, 3])[0]),
        "open": prices[0],
        "high": max(prices),
        "low": min(prices),
        "close": close,
        "adj_close": rng.choice([close, None]),
        "volume": float(int(rng.paretovariate(1.2) * 100)),
        "received_at": minute + timedelta(minutes=1) + _sample_arrival_delay(rng),
    }
    return _maybe_corrupt_row(rng, row, ["open", "high", "low", "close", "volume"])


def _format_timestamp(rng: random.Random, ts: datetime) -> str:
    local_ts = ts.astimezone(timezone(timedelta(hours=rng.choice([0, -5, 5.5]))))
    naive_iso = ts.replace(tzinfo=None).isoformat(rng.choice(" T"))
    return rng.choice([local_ts.isoformat(" "), naive_iso, f"{naive_iso}Z"])


def _make_csv_line(rng: random.Random, values: list, corruption_rate: float) -> str:
    fields = [
        _format_timestamp(rng, value) if isinstance(value, datetime) else str(value)
        for value in values
    ]
    if rng.random() < corruption_rate:
        fields[rng.randrange(len(fields))] = rng.choice(_INVALID_FIELDS + _VALID_FIELDS)
    if rng.random() < corruption_rate / 3:
        fields = rng.choice([fields[:-1], [*fields, "1"], [""], [" "]])
    return ",".join(fields)


def _make_file_record(
    rng: random.Random, path: str, symbol: str, lines: list[str]
) -> dict:
    newline = rng.choice(["\n", "\n", "\r\n"])
    content = rng.choices(
        [newline.join(lines) + newline, newline.join(lines), "", newline],
        [80, 14, 3, 3],
    )[0]
    modified_at = SESSION_STARTS[-1] + timedelta(seconds=rng.randrange(6))
    return {
        "file_path": path,
        "symbol": symbol,
        "modified_at": modified_at,
        "content": content,
    }


def _make_bar_lines(rng: random.Random, bars: list[dict], columns: str) -> list[str]:
    return [
        _make_csv_line(rng, [row[name] for name in columns.split()], 0.08)
        for row in bars
    ]


def _make_raw_exports(rng: random.Random, bars: list[dict]) -> list[dict]:
    files = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        symbol_bars = [row for row in bars if row["symbol"] == symbol]
        for download_index in range(3):
            header = rng.choice(
                ["Field,Open,High,Low,Close,Volume"] * 3
                + ["Field,Close,High,Low,Open,Volume"]
            )
            lines = _make_bar_lines(
                rng,
                symbol_bars[download_index * 40 :][:90],
                "ts open high low close volume",
            )
            preamble = [header, "", "Datetime,,,,,"]
            files.append(
                _make_file_record(
                    rng,
                    f"raw/{download_index}/{symbol_index}_ohlc.csv",
                    symbol,
                    preamble + lines,
                )
            )
    return [
        *files,
        _make_file_record(
            rng,
            "raw/0/NEW_ohlc.csv",
            "NEW",
            ["", "", "", "2024-03-05 10:00:00,1,1,1,1,1"],
        ),
    ]


def _make_feed_files(rng: random.Random, bars: list[dict]) -> list[dict]:
    files = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        symbol_bars = [row for row in bars if row["symbol"] == symbol][-60:]
        for offset in range(len(symbol_bars)):
            batch = symbol_bars[offset : offset + rng.choice([1, 1, 3])]
            lines = _make_bar_lines(rng, batch, "ts open high low close close volume")
            suffix = rng.choices([".csv", ".csv.tmp", ".CSV"], [94, 3, 3])[0]
            files.append(
                _make_file_record(
                    rng,
                    f"in/{symbol_index}/row_{offset}{suffix}",
                    symbol,
                    [",".join(FEED_HEADER), *lines],
                )
            )
    return files


def _make_result_files(rng: random.Random) -> list[dict]:
    def sample_number_or_blank(*choices: float) -> float | str:
        return rng.choice([*choices, ""])

    def make_line() -> str:
        window_end = rng.choice(SESSION_STARTS[:3]) + timedelta(
            minutes=rng.randrange(25, 55)
        )
        z_flag, band_flag = rng.choices(["true", "false", "TRUE", "False", ""], k=2)
        prices = sample_number_or_blank(99.5, 100, 101.25, 104), sample_number_or_blank(
            100, 101
        )
        scores = (
            sample_number_or_blank(-2.341, 0.0, 2, 2.718),
            z_flag,
            sample_number_or_blank(101.25, 103),
            sample_number_or_blank(99),
            band_flag,
        )
        return _make_csv_line(
            rng, [window_end - timedelta(minutes=5), window_end, *prices, *scores], 0.04
        )

    def make_file_name(file_index: int) -> str:
        return rng.choice(
            ["part-{}.csv"] * 8 + ["backup_{}.csv", "part-{}.csv.tmp"]
        ).format(file_index)

    return [
        _make_file_record(
            rng,
            f"out/{symbol_index}/{make_file_name(file_index)}",
            symbol,
            [make_line() for _ in range(rng.randint(1, 8))],
        )
        for symbol_index, symbol in enumerate(SYMBOLS)
        for file_index in range(2 if symbol == "RARE" else 20)
    ]


def _make_watchlist() -> list[dict]:
    profile_ids = [None, 1, 2, 3, 4, 99, 3, None, 2, 5]
    return [
        {
            "symbol": symbol,
            "sector": sector,
            "peer_group_id": peer_group_id,
            "profile_id": profile_id,
        }
        for symbol, sector, peer_group_id, profile_id in zip(
            [*SYMBOLS[:-1], "SILENT"],
            [
                "tech",
                "tech",
                "Tech",
                "tech",
                None,
                "unknown",
                "tech",
                "tech",
                "Tech",
                "tech",
            ],
            [1, 1, 2, None, 1, 2, 1, 1, 1, 2],
            profile_ids,
        )
    ]


def _make_detector_profiles() -> list[dict]:
    profiles = [
        (1, "default", 5, 1, 0.3, 2.0, 2.0, 1),
        (2, "uneven", 7, 3, 1.0, 1.25, 1.5, 2),
        (3, "tumbling", 15, 15, 0.05, 2.5, 1.0, 6),
        (4, "swapped", 1, 5, 0.3, 2.0, 2.0, 1),
        (5, "not a number", 5, 1, 0.3, NAN, INF, None),
        (6, "never filled", 5, 1, 0.3, 2.0, 2.0, 1000),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["detector_profiles"].names, values))
        for values in profiles
    ]


def _make_anomaly_reviews(rng: random.Random, bars: list[dict]) -> list[dict]:
    reviewed_bars = rng.choices(
        [row for row in bars if row["symbol"] is not None and row["ts"]], k=500
    )
    return [
        {
            "review_id": review_id,
            "symbol": row["symbol"],
            "ts": row["ts"],
            "is_anomaly": rng.choice([True, False, False, None]),
            "reviewed_at": row["received_at"],
        }
        for review_id, row in enumerate(reviewed_bars)
    ]


def _make_corporate_actions(rng: random.Random) -> list[dict]:
    dates = [
        None,
        *((SESSION_STARTS[0] + timedelta(days=day)).date() for day in range(-1, 11)),
    ]
    return [
        {
            "action_id": action_id,
            "symbol": rng.choice([*SYMBOLS[1:], "SILENT", None]),
            "ex_date": rng.choice(dates),
            "split_ratio": rng.choice([2.0, 0.1, 1.01, 1.0, *_INVALID_NUMBERS]),
            "dividend": rng.choice([0.25, 1.5, 3.0, 1e6, *_INVALID_NUMBERS]),
        }
        for action_id in range(120)
    ]
