"""Tests for column expressions. All malformed values and payloads are synthetic."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.events import gateway_failure_reason
from tallyhouse.functions.identifiers import hashed_id, zero_padded_id
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.parsing import (
    parse_amount,
    parse_date,
    parse_instant,
    parse_int,
)
from tallyhouse.functions.payloads import (
    is_json,
    nan_to_json_null,
    mask_payload_values,
    get_payload_value,
    get_payload_field_types,
)
from tallyhouse.functions.times import utc_midnight, utc_month
from tests.builders import at

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on strings and maps each input to its result."""

    def evaluate(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "raw_payload string")
        table = df.select(
            "raw_payload", expression(F.col("raw_payload")).alias("result")
        ).toArrow()
        return dict(zip(*table.to_pydict().values()))

    return evaluate


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False, None


def generate_mutated_payloads(count=4000):
    rng = Random(7)
    seed_payloads = [
        '{"a": 1, "b": "x\\"y", "c": [1, {"d": null}], "a": true}',
        '{"k 1": -0.5e3, "it\'s": "\\u00e9"}',
    ]
    seed_payloads += ["[]", '"a"']
    tokens = [
        *"{}[]\",:'\\ \n\t\x0c0-.e+/#",
        "NaN",
        "null",
        "] [",
        '"z": ',
        "12",
        "//",
        "/**/",
        "\x00",
        "\ufeff",
    ]
    payloads = set(seed_payloads)
    while len(payloads) < count:
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(["", *tokens])
                + payload[position + rng.randint(0, 2) :]
            )
        payloads.add(payload)
    return sorted(payloads)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_instant_requires_iso_format_and_defaults_to_utc(apply, configure, ansi):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "2025-01-02T03:04:05Z": at("2025-01-02 03:04:05"),
        " 2025-01-02 03:04:05.123456 ": at("2025-01-02 03:04:05.123456"),
        "2025-01-01T00:00:00+05:30": at("2024-12-31 18:30"),
        "2025-01-01T00:00-0800": at("2025-01-01 08:00"),
        "2025-01-01T00:00:00+01": at("2024-12-31 23:00"),
        "2024-03-10T02:30": at("2024-03-10 02:30"),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-01-02",
        "2025-02-30T10:00:00Z",
        "2025-1-2T03:04:05",
        "14/01/2025 08:15",
        "now",
    ]
    invalid += [
        "2025-01-02T25:00:00",
        "2025-01-02T03:04:05 UTC",
        "2025-01-02T03:04:05+25:00",
        "2025-01-02T03:04:05\n",
    ]
    assert apply(parse_instant, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parse_date_drops_time_without_time_zone_conversion(apply):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29T23:59:59-08:00"],
        date(2024, 2, 29),
    )
    invalid = [
        "2023-02-29",
        "0000-00-00",
        "2024-2-9",
        "2024-02-29T",
        "2024-02-29 soon",
        " 2024-02-29",
    ]
    assert apply(parse_date, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parse_int_accepts_only_32_bit_integers(apply):
    valid = {" 7 ": 7, "+3": 3, "007": 7, "-2147483648": -(2**31)}
    invalid = ["2147483648", "1.0", "1e2", "two", "", "\t1", "1 1"]
    assert apply(parse_int, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parse_amount_rounds_half_up_before_checking_overflow(apply):
    valid = {
        "29.005": "29.01",
        "-29.005": "-29.01",
        " 29.0049 ": "29.00",
        ".5": "0.50",
        "0." + "4" * 60: "0.44",
    }
    valid["9999999999.994"] = "9999999999.99"
    invalid = ["9999999999.995", "1e3", "29,00", "NaN", "", ".", "-"]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply(parse_amount, expected) == expected


def test_is_json_matches_strict_parser(apply):
    texts = generate_mutated_payloads()
    results = apply(is_json, texts)
    assert [text for text in texts if results[text] != parse_strict_json(text)[0]] == []
    assert 0.05 < sum(results.values()) / len(texts) < 0.95


def test_masking_preserves_payload_keys_types_and_validity(apply):
    for text, entries in apply(
        lambda payload: get_payload_field_types(mask_payload_values(payload)),
        generate_mutated_payloads(),
    ).items():
        _, parsed = parse_strict_json(text)
        expected = (
            {key: JSON_TYPES[type(value)] for key, value in parsed.items()}
            if isinstance(parsed, dict)
            else {}
        )
        assert {
            entry["key"]: entry["json_type"] for entry in entries or []
        } == expected, text


def test_only_top_level_unquoted_nan_is_replaced_with_null(apply):
    repaired = {
        '{"a": NaN}': '{"a": null}',
        '{"NaN":NaN,"b":{"c":[1]},"d":"x\\": NaN }","e": NaN }': (
            '{"NaN":null,"b":{"c":[1]},"d":"x\\": NaN }","e": null }'
        ),
    }
    unchanged = [
        None,
        '{"a": "NaN"}',
        '{"a": [NaN]}',
        '{"a": NaN, "b": {"c": NaN}}',
        "NaN",
    ]
    assert apply(nan_to_json_null, [*repaired, *unchanged]) == repaired | {
        text: text for text in unchanged
    }


def test_large_payloads_are_fully_parsed(apply):
    fields = {f"key {i}": 'it\'s \\ "quoted" ' * 5 for i in range(5_000)}
    large_payload = json.dumps(
        {
            **fields,
            "long": "\n" * 200_000,
            "risk": float("nan"),
            "failure_reason": " LAST ",
        }
    )
    repaired = apply(nan_to_json_null, [large_payload])[large_payload]
    assert list(apply(is_json, [large_payload, repaired, repaired[:-1]]).values()) == [
        False,
        True,
        False,
    ]
    assert apply(lambda _: gateway_failure_reason(), [repaired]) == {repaired: "last"}
    assert (
        len(
            apply(
                lambda payload: get_payload_field_types(mask_payload_values(payload)),
                [repaired],
            )[repaired]
        )
        == 5_003
    )


def test_gateway_failure_reason_uses_last_top_level_value(apply):
    expected = {
        '{"failure_reason": "first", "failure_reason": " Second "}': "second",
        '{"failure_reason": 51}': "51",
        '{"failure_reason": "tab\\t"}': "tab\t",
        '{"failure_reason": "\\n"}': "\n",
        '{"failure_reason": "  "}': "unknown",
        '{"detail": {"failure_reason": "nested"}}': "unknown",
        '{"failure_reason": "cut off"': "unknown",
        None: "unknown",
    }
    assert apply(lambda _: gateway_failure_reason(), expected) == expected


def test_rounded_ratio_matches_exact_decimal_division(spark):
    pairs_df = spark.range(-200 * 161, 200 * 161).selectExpr(
        "id div 161 AS a", "pmod(id, 161) AS b"
    )
    for a, b, actual in pairs_df.withColumn(
        "ratio", rounded_ratio("a", "b", 10)
    ).collect():
        assert actual == (
            (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
        )


def test_utc_date_functions_ignore_session_time_zone(apply, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    expected = {
        "2024-01-31T23:59:59.999999Z": at("2024-01-01"),
        "2024-02-01T00:00:00Z": at("2024-02-01"),
        "1969-12-31T23:59:59.5Z": at("1969-12-01"),
    }
    assert (
        apply(lambda text: utc_midnight(utc_month(parse_instant(text))), expected)
        == expected
    )


def test_ids_are_zero_padded_without_truncation(apply):
    expected = {"7": "CUST-000007", "12345678": "CUST-12345678"}
    assert (
        apply(lambda number: zero_padded_id("CUST-", number.cast("long"), 6), expected)
        == expected
    )


def test_hashed_ids_do_not_collide_for_similar_keys(spark):
    keys = [
        ("a", "bc"),
        ("ab", "c"),
        ("a|b", "c"),
        ("a", "b|c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
    ]
    ids_df = spark.createDataFrame(keys, "x string, y string").select(
        hashed_id("ID-", F.col("x"), F.col("y"))
    )
    assert ids_df.distinct().count() == len(keys)


def test_get_payload_value_preserves_number_formatting(spark):
    literals = ["1.50", "12345678.5", "-0", "1E+2", "1e999", "7", "[1,2]", "true"]
    payloads = [
        (f'{{"a1": "x\\"2", "b": 3.0, "reason": {value}}}',) for value in literals
    ]
    payloads.append(('{"reason": "1.50 due"}',))
    values_df = spark.createDataFrame(payloads, "payload string").select(
        get_payload_value(F.col("payload"), "reason")
    )
    assert [row[0] for row in values_df.collect()] == [*literals, "1.50 due"]
