"""Explicit schemas for the input tables and text files. Schemas are never inferred from text."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_FLAG = BooleanType()
_NUMBER = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TEXT, _TIME = StringType(), TimestampType()
_PRICE_FIELDS = {"open": _NUMBER, "high": _NUMBER, "low": _NUMBER, "close": _NUMBER}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Line schemas for the four text file formats, with fields in file order.
RAW_LINE_SCHEMA = _schema(ts=_TIME, **_PRICE_FIELDS, volume=_NUMBER)
ACQUIRED_LINE_SCHEMA = _schema(
    symbol=_TEXT, ts=_TIME, **_PRICE_FIELDS, volume=_NUMBER, tick_count=_LONG
)
FEED_LINE_SCHEMA = _schema(ts=_TIME, **_PRICE_FIELDS, adj_close=_NUMBER, volume=_NUMBER)
RESULT_LINE_SCHEMA = _schema(
    window_start=_TIME,
    window_end=_TIME,
    latest_close=_NUMBER,
    ewma=_NUMBER,
    z_score=_NUMBER,
    is_z_anomaly=_FLAG,
    upper_band=_NUMBER,
    lower_band=_NUMBER,
    is_band_anomaly=_FLAG,
)

# Feed file header, with one name per field of FEED_LINE_SCHEMA.
FEED_HEADER = ("Datetime", "Open", "High", "Low", "Close", "Adj Close", "Volume")

# Schema for a directory of text files loaded as one row per file.
FILE_SCHEMA = _schema(file_path=_TEXT, symbol=_TEXT, modified_at=_TIME, content=_TEXT)

# Version ordering for lines with the same key: the line that sorts last on these columns was written last.
LINE_VERSION_COLUMNS = ("modified_at", "file_path", "line_no")

TICK_SCHEMA = _schema(
    tick_id=_LONG,
    symbol=_TEXT,
    ts=_TIME,
    price=_NUMBER,
    shares=_LONG,
    venue=_TEXT,
    received_at=_TIME,
)
BAR_SCHEMA = _schema(
    bar_id=_LONG,
    symbol=_TEXT,
    ts=_TIME,
    **_PRICE_FIELDS,
    adj_close=_NUMBER,
    volume=_NUMBER,
    received_at=_TIME
)
WATCHLIST_SCHEMA = _schema(
    symbol=_TEXT, issuer=_TEXT, sector=_TEXT, peer_group_id=_LONG, profile_id=_LONG
)
PROFILE_SCHEMA = _schema(
    profile_id=_LONG,
    profile_name=_TEXT,
    window_minutes=_INT,
    slide_minutes=_INT,
    alpha=_NUMBER,
    z_threshold=_NUMBER,
    band_k=_NUMBER,
    min_periods=_INT,
)
VERDICT_SCHEMA = _schema(
    review_id=_LONG, symbol=_TEXT, ts=_TIME, is_anomaly=_FLAG, reviewed_at=_TIME
)
CORPORATE_ACTION_SCHEMA = _schema(
    action_id=_LONG,
    symbol=_TEXT,
    ex_date=DateType(),
    split_ratio=_NUMBER,
    dividend=_NUMBER,
)

TABLE_SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "bars": BAR_SCHEMA,
    "raw_exports": FILE_SCHEMA,
    "feed_files": FILE_SCHEMA,
    "result_files": FILE_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "detector_profiles": PROFILE_SCHEMA,
    "anomaly_reviews": VERDICT_SCHEMA,
    "corporate_actions": CORPORATE_ACTION_SCHEMA,
}
