"""Validate, repair, parse and build JSON event payloads.

The regexes never backtrack, so they run in linear time and constant stack space on payloads of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_UNESCAPED_CHARS_PATTERN = r'(?>[^"\\\x00-\x1f]*)'
_ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_PATTERN = (
    f'"{_UNESCAPED_CHARS_PATTERN}(?:{_ESCAPE_PATTERN}{_UNESCAPED_CHARS_PATTERN})*+"'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Valid JSON quoted or unquoted. Parsing preserves the space only when quoted, which distinguishes strings from numbers.
_PLACEHOLDER = " 0"


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value. Null input returns false.

    Spark's JSON parsers tolerate single quotes, control characters and trailing content. The regex rejects the first
    two. To detect trailing content, the text is wrapped in an array and must parse as a single element. An appended
    sentinel element must also be parsed, which verifies that the text did not close the array early.
    """
    has_valid_quoting = text.rlike(
        rf"""\A(?:(?>[^'\x00-\x1f]*)|(?:[^"']++|{_STRING_PATTERN})*+)\z"""
    )
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), text, F.lit("]"))
    ).eqNullSafe(1)
    leaves_array_open = ~text.contains("]") | F.json_array_length(
        F.concat(F.lit("["), text, F.lit(",0]"))
    ).eqNullSafe(2)
    return is_single_value & leaves_array_open & has_valid_quoting


def nan_to_json_null(payload: Column) -> Column:
    """Replace a JSON object's top-level unquoted ``NaN`` values with ``null``.

    ``NaN`` inside a string is preserved. A payload with a nested ``NaN`` is returned unchanged and remains invalid.
    """
    without_strings = F.regexp_replace(payload, _STRING_PATTERN, "")
    members = F.regexp_extract(without_strings, r"(?s)\A\s*+\{(.*)}\s*+\z", 1)
    all_nans_top_level = F.forall(
        F.split(members, "NaN"),
        lambda part: F.regexp_count(part, F.lit(r"[\[{]"))
        == F.regexp_count(part, F.lit(r"[\]}]")),
    )
    repaired = F.regexp_replace(
        payload, rf'\G((?:[^"N]++|{_STRING_PATTERN})*+)NaN', "$1null"
    )
    return F.when(
        payload.contains("NaN") & members.contains("NaN") & all_nans_top_level, repaired
    ).otherwise(payload)


def get_payload_value(payload: Column, key: str) -> Column:
    """Extract a top-level value as a string (the last for a duplicate key), or null for a missing key or invalid JSON.

    Spark's JSON parser reformats numbers, so they are quoted and parsed again to preserve their original formatting.
    """
    schema = StructType([StructField(key, StringType())])
    with_quoted_numbers = F.regexp_replace(
        payload, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})', '$1"$2"'
    )

    def preserve_number_format(value: Column) -> Column:
        return F.when(
            value.rlike(r'\A"?-?(?:\d|Infinity)'),
            F.from_json(with_quoted_numbers, schema)[key],
        ).otherwise(value)

    return F.when(
        is_json(payload),
        F.transform(F.array(F.from_json(payload, schema)[key]), preserve_number_format)[
            0
        ],
    )


def mask_payload_values(payload: Column) -> Column:
    """Replace every string value and number in the payload with a fixed placeholder.

    Keys, types and validity are preserved, so millions of payloads reduce to a few distinct ones, each parsed once.
    """
    prefix_pattern = rf'(?:[^"\d-]++|{_STRING_PATTERN}\s*+:)*+'
    value_pattern = rf'(?=(")){_STRING_PATTERN}|{_NUMBER_PATTERN}(?=[\s,\]}}])'
    return F.regexp_replace(
        payload, rf"\G({prefix_pattern})(?:{value_pattern})", f"$1$2{_PLACEHOLDER}$2"
    )


def get_payload_field_types(masked_payload: Column) -> Column:
    """List (key, json_type) pairs of ``mask_payload_values`` output in order, with duplicates; null for non-objects."""

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == _PLACEHOLDER, "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("key"), json_type.alias("json_type"))

    return F.when(
        is_json(masked_payload),
        F.transform(
            F.map_entries(F.from_json(masked_payload, "map<string,string>")),
            infer_field_type,
        ),
    )


def to_payload(*fields: Column | str) -> Column:
    """Serialise the given columns as a JSON object, keeping null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
