"""A small edge-case dataset covering what the schemas allow. All of it is synthetic, including the corrupt text.

It has nulls in all nullable columns, tied timestamps, month boundaries to the microsecond, months without events,
event names in the wrong table, negative and missing amounts, duplicate rows, and hot keys with a third of a table's rows.
"""

import math
from random import Random

from tests.builders import make_delivery, make_event

TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2024-01-15 12:00:00",
    "2024-01-31",
    "2024-02-14 12:00:00",
    "2024-02-29 23:59:59.999999",
    "2024-05-01 06:00:00",
    "2024-05-02 05:59:59.999999",
    "2024-08-20 01:02:03.456789",
    "2024-09-30 23:00:00",
    "2024-10-01",
    "2024-11-30 23:59:59.999999",
    "2024-12-01",
    "2024-12-16",
]
DATES = [
    None,
    "2021-03-09",
    "2023-06-30",
    "2024-01-01",
    "2024-01-31",
    "2024-02-29",
    "2024-12-31",
    "2025-06-15",
]
PLANS = [None, "", "BASIC", "basic", "PRO", "pro ", " PRO", "TEAM  ", "équipe"]
AMOUNTS = [
    None,
    "0.00",
    "29.00",
    "29.00",
    "-29.00",
    "0.01",
    "-0.02",
    "99.99",
    "9999999999.99",
]
NUMBERS = [None, math.nan, -1.0, 0.0, 0.123456, 0.5, 1.5, 2.5, 3.0, 99.5, 1e12]
REASONS = [
    None,
    "",
    "  ",
    "card_declined",
    " Card_Declined ",
    "expired_card\t",
    "Carte_REFUSÉE",
]
STATUSES = [
    None,
    "failed",
    "failed",
    "FAILED",
    "failed ",
    "succeeded",
    "Succeeded",
    "pending",
]
TEXTS = [
    None,
    "",
    " ",
    "US",
    "us",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "教育",
    "a|b",
]
PAYLOADS = [
    None,
    "{}",
    '{"failure_reason": "card_declined", "amount_usd": 29.0}',
    '{"failure_reason": " Card_Declined "}',
    '{"failure_reason": "expired_card\\t", "retry": true}',
    '{"failure_reason": 51, "tags": ["a", 1], "Clé 1": -1.5e3}',
    '{"failure_reason": null, "note": "rate: NaN, \\"kept\\""}',
    '{"failure_reason": "  "}',
    '{"detail": {"failure_reason": "nested"}, "n": 1, "n": "twice"}',
    '["failure_reason"]',
    '{"failure_reason": "cut of',
    "{'failure_reason': 'single quotes'}",
    '{"failure_reason": "trailing"} text',
]
INVALID_VALUES = {
    "event_id": [None],
    "customer_id": [None, ""],
    "user_id": [None],
    "invoice_id": [None],
    "event_ts": [
        None,
        "",
        "2025-01-02",
        "2025-02-30T10:00:00Z",
        " 2024-02-29 23:30:00-08:00 ",
        "2025-01-02 03:04",
    ],
    "event_version": [None, " 2 ", "v1", "1.0", "2147483648", "-2147483648"],
    "attempt_number": [None, "two", "+3"],
    "amount_usd": [
        None,
        "29,00",
        "1e3",
        "-29.005",
        " 29.0049 ",
        "9999999999.994",
        "9999999999.995",
    ],
    "raw_payload": [
        "",
        '{"risk": NaN}',
        '{"risk": [NaN]}',
        '{"risk": Infinity}',
        '{"a": 1,}',
        *PAYLOADS,
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice

    def skewed_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def generate_events(
        event_names: list[str], num_rows: int, **choices: list
    ) -> list[dict]:
        rows = [
            make_event(
                pick(event_names),
                pick(TIMESTAMPS),
                skewed_id("C", 30),
                user_id=skewed_id("U", 50),
                raw_payload=pick(PAYLOADS),
            )
            | {"invoice_id": skewed_id("I", 90), "subscription_id": skewed_id("S", 25)}
            | {column: pick(values) for column, values in choices.items()}
            for _ in range(num_rows)
        ]
        rows = add_duplicates(rows)
        ids = rng.sample(range(len(rows)), len(rows))
        return [
            row | {"event_id": f"E{i}", "ingested_ts": pick(TIMESTAMPS)}
            for row, i in zip(rows, ids)
        ]

    def generate_inbox() -> list[dict]:
        rows = [
            make_delivery(i, rng.randrange(90), f"E{rng.randrange(150, 550, 3)}")
            for i in range(240)
        ]
        overrides = [
            {column: value}
            for column, values in INVALID_VALUES.items()
            for value in values
        ]
        overrides += [
            {"source_system": f"sender {i}"} for i in range(len(rows) - len(overrides))
        ]
        rng.shuffle(overrides)
        return [row | override for row, override in zip(rows, overrides)]

    def generate_entities(
        num_rows: int, id_column: str, prefix: str, **choices: list
    ) -> list[dict]:
        return [
            {
                "customer_id": skewed_id("C", 30),
                "subscription_id": skewed_id("S", 25),
                id_column: f"{prefix}{i}",
            }
            | {column: pick(values) for column, values in choices.items()}
            for i in range(num_rows)
        ]

    billing_names = (
        ["invoice_created"] * 6
        + ["subscription_created"] * 2
        + ["Invoice_Created", "payment_failed"]
    )
    billing_names += ["plan_changed", "subscription_cancelled"]
    billing_events = generate_events(
        billing_names,
        300,
        plan_id=PLANS,
        old_plan_id=PLANS[:5],
        new_plan_id=PLANS[2:6],
        amount_usd=AMOUNTS,
    )
    for row in rng.sample(billing_events, 30):
        row[pick(["invoice_id", "subscription_id"])] = None
    return {
        "plan_prices": [
            {"plan_id": "BASIC", "price_usd": "19.00"},
            {"plan_id": "PRO", "price_usd": "99.00"},
        ],
        "customers": generate_entities(
            26,
            "customer_id",
            "C",
            signup_date=[
                *DATES,
                "",
                "soon",
                "2024-02-30",
                "2024-6-1",
                "2024-06-11T23:59:59",
                "2024-06-11 at noon",
            ],
            plan_id=PLANS,
            **dict.fromkeys(
                ["country", "channel", "industry", "device_preference"], TEXTS
            ),
            **dict.fromkeys(
                ["team_size", "engagement_score", "churn_propensity"], NUMBERS
            ),
        ),
        "app_users": add_duplicates(
            generate_entities(45, "user_id", "U", user_role=TEXTS, created_date=DATES)
        ),
        "subscriptions": add_duplicates(
            generate_entities(
                22, "subscription_id", "S", plan_id=PLANS, start_date=DATES
            )
        ),
        "invoices": add_duplicates(
            generate_entities(
                80,
                "invoice_id",
                "I",
                invoice_date=DATES,
                plan_id=PLANS,
                amount_usd=AMOUNTS,
                attempts=NUMBERS,
                final_status=STATUSES,
                failure_reason=REASONS,
                **dict.fromkeys(["country", "channel"], TEXTS),
                **dict.fromkeys(["refund_flag", "chargeback_flag"], [None, 0, 1]),
            )
        ),
        "billing_events": billing_events,
        "payment_events": generate_events(
            ["payment_attempted"] * 4
            + ["payment_failed"] * 2
            + ["payment_succeeded", "cancel_intent"],
            400,
            payment_id=["P1", "P1", "P1", "P2"],
            attempt_number=[0, 1, 1, 1, 2, 2, 3, 12],
            amount_usd=AMOUNTS[1:],
            status=STATUSES,
            failure_reason=REASONS,
        ),
        "product_events": generate_events(
            ["session_started", "feature_used"] * 2
            + ["cancel_intent", "user_signed_up", "payment_failed"],
            400,
            session_id=[None, "", "A", "B"],
            **dict.fromkeys(["feature_name", "channel", "device", "country"], TEXTS),
        ),
        "billing_inbox": generate_inbox(),
        "payment_inbox": generate_inbox(),
        "product_inbox": generate_inbox(),
    }
