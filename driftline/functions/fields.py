"""Strict parsing of text into lines, comma-separated fields and typed values.

Spark's built-in casts accept ``2024-03`` as a timestamp and ``NaN`` or ``1d`` as a number, which would let truncated
and malformed lines through. Each field is therefore validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType, TimestampType

from driftline.functions.numeric import Operand, as_column

# Accepted field formats: ISO 8601 timestamps with up to microsecond precision, and decimal numbers.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_time(text: Column) -> Column:
    """Parse a timestamp, returning NULL if invalid. Timestamps without an offset are treated as UTC."""
    with_offset = F.when(_matches(text, _TIMESTAMP_PATTERN + _TIMEZONE_PATTERN), text)
    return with_offset.when(
        _matches(text, _TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Parse a finite double, returning NULL if invalid."""
    number = text.try_cast("double")
    return F.when(
        _matches(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning NULL for anything else."""
    return F.when(_matches(text, "(?i:true|false)"), text.try_cast("boolean"))


_PARSERS = {
    TimestampType(): parse_time,
    DoubleType(): parse_number,
    BooleanType(): parse_flag,
}


def parse_fields(fields: Column, schema: StructType) -> list[Column]:
    """Parse an array of fields into the columns of ``schema`` by position. Missing or invalid fields become NULL."""
    return [
        _PARSERS[field.dataType](F.get(fields, index)).alias(field.name)
        for index, field in enumerate(schema)
    ]


def split_lines(content: Operand, skip: Column | int = 0) -> Column:
    """Split text into an array of ``(line_no, fields)``, dropping the first ``skip`` lines and any empty lines.

    ``line_no`` is 1-based and counts every line, including empty ones. Fields are split at every comma.
    """
    lines = F.split(F.replace(as_column(content), F.lit("\r\n"), F.lit("\n")), "\n")

    def parse_line(line: Column, index: Column) -> Column:
        record = F.struct(
            (index + 1).alias("line_no"), F.split(line, ",").alias("fields")
        )
        return F.when((index >= skip) & (line != ""), record)

    return F.array_compact(F.transform(lines, parse_line))


def split_lines_with_time(
    content: Operand, skip: Column | int, time_index: Column | int = 0
) -> Column:
    """Apply :func:`split_lines` and add a parsed ``time`` field to each line.

    Parsing before the array is exploded evaluates each timestamp once, however many filters and columns use it.
    """

    def add_time(line: Column) -> Column:
        return line.withField("time", parse_time(F.get(line.fields, time_index)))

    return F.transform(split_lines(content, skip), add_time)


def encode_text(text: Operand) -> Column:
    """Percent-encode text for use in an unquoted field or a directory name. Ordinary symbols are unchanged.

    The empty string is encoded as a single ``%``, since an empty field means NULL.
    """
    text = as_column(text)
    return F.when(text == "", "%").otherwise(F.url_encode(text))


def decode_text(field: Operand) -> Column:
    """Decode a field produced by :func:`encode_text`, returning NULL if the encoding is invalid."""
    field = as_column(field)
    return F.when(field == "%", "").otherwise(F.try_url_decode(field))
