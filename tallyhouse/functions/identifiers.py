"""Deterministic ids, which allow loaders to be rerun without creating duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_length_prefixed(*values: Column) -> Column:
    """Concatenate values for hashing. Length prefixes prevent collisions caused by embedded separators or nulls."""
    string_values = [value.cast("string") for value in values]
    return F.concat_ws(
        "|",
        *[F.coalesce(F.octet_length(text), F.lit(-1)) for text in string_values],
        *string_values,
    )


def hashed_id(prefix: str, *natural_key: Column) -> Column:
    """Build an id from ``prefix`` and a 128-bit hash of the natural key."""
    return F.concat(F.lit(prefix), F.md5(concat_length_prefixed(*natural_key)))


def zero_padded_id(prefix: Column | str, number: Column | str, digits: int) -> Column:
    """Build an id from ``prefix`` and a number zero-padded to ``digits``. Longer numbers are never truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{digits}d", number))


def composite_key(*columns: str) -> Column:
    """Concatenate columns into a ``|``-delimited string, or return null if any of them is null."""
    parts = [
        part for name in columns for part in (F.lit("|"), F.col(name).cast("string"))
    ]
    return F.concat(*parts[1:])
