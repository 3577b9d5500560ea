"""Strict parsers for string columns. Each returns null for malformed input.

Spark's casts alone are too lenient for validation: they accept ``2025`` as a timestamp and ``1e3`` as an amount.
A regex therefore validates the format, and the cast checks that the value is valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import AMOUNT

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator, assuming UTC if it has no offset."""
    text = F.trim(text)
    # Spark only parses an offset if the seconds field is present.
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    with_offset = F.when(
        _is_full_match(text, rf".{{16,}}{_UTC_OFFSET_PATTERN}"), with_seconds
    ).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(
        _is_full_match(
            text, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?"
        ),
        with_offset.try_cast("timestamp_ltz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, discarding an optional time component."""
    is_date = _is_full_match(
        text, f"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?"
    )
    return F.when(is_date, F.regexp_extract(text, _DATE_PATTERN, 0).try_cast("date"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(_is_full_match(text, r" *[+-]?\d+ *"), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal that fits the ``AMOUNT`` type, rounding half away from zero to cents."""
    return F.when(
        _is_full_match(text, r" *[+-]?(?:\d++\.?\d*+|\.\d+) *"), text.try_cast(AMOUNT)
    )
