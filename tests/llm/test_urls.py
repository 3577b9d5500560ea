import random

from tallyhouse.llm.urls import UrlRule, classify_urls, train_url_model
from tests.llm.samples import generate_text, collect_records

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
]


def generate_labelled_urls(seed, count):
    """Yield labelled URLs with unique hosts. Only one keyword, in the host or path, predicts the label."""
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.2
        name = generate_text(rng.getrandbits(40), 2).replace(" ", "")
        keyword = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["news", "docs", "garden", "recipes"]
        )
        yield rng.choice(
            [
                f"https://{keyword}{name}.test/{rng.randrange(999)}",
                f"http://{name}.test/{keyword}s/",
            ]
        ), blocked


def test_model_classifies_unseen_hosts(spark):
    model = train_url_model(
        spark.createDataFrame(
            list(generate_labelled_urls(1, 900)), LABELLED_URL_SCHEMA
        ),
        max_per_class=300,
    )
    held_out = [
        *generate_labelled_urls(2, 500),
        (None, False),
        ("http://long.test/" + "news/" * 50_000, False),
    ]
    actual = collect_records(
        classify_urls(spark.createDataFrame(held_out, LABELLED_URL_SCHEMA), model)
    )
    assert sum(
        (row["verdict"] == "block") == row["blocked"] for row in actual
    ) >= 0.98 * len(held_out)
    assert (
        collect_records(
            classify_urls(spark.createDataFrame([], LABELLED_URL_SCHEMA), model)
        )
        == []
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/A?x=/1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/a://b\nc", "net", "/es/a://b\nc", "net/es/", "block"),
        ("http://É.example.net:80/es/", "É.example.net:80", "/es/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    schema = "url string, host int, row int, features int"
    pages_df = spark.createDataFrame([(row[0], 1, 2, 3) for row in expected], schema)
    actual = collect_records(
        classify_urls(
            pages_df,
            train_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA)),
            RULES,
        )
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ] == expected
    assert all((row["row"], row["features"]) == (2, 3) for row in actual)


def test_model_trained_on_single_class_always_predicts_that_class(spark):
    labelled_df = spark.createDataFrame(
        [("http://a.test/", True), (None, False), ("http://b.test/", None)],
        LABELLED_URL_SCHEMA,
    )
    assert {
        row["verdict"]
        for row in collect_records(
            classify_urls(labelled_df, train_url_model(labelled_df))
        )
    } == {"block"}
