"""Test that each type of data quality check detects invalid data."""

from tallyhouse.quality.checks import (
    GrainUnique,
    NotConstant,
    NotNull,
    Unique,
    ValueBetween,
)
from tallyhouse.quality.queries import resent_events
from tallyhouse.quality.report import run_checks
from tests.builders import create_data_folder, make_event
from tests.comparison import format_rows, to_sorted_rows


def test_each_check_counts_violations(spark):
    rows = [
        ("a", "x|y", "z", 0.2),
        ("a", "x", "y|z", 0.0),
        ("a", "x", None, 0.21),
        (None, None, "q", None),
        (None, "flat", "1", -1.0),
        ("", "flat", "2", -1.0),
    ]
    df = spark.createDataFrame(rows, "id string, plan string, part string, rate double")
    checks = [
        NotNull("id"),
        Unique("id"),
        Unique("part"),
        GrainUnique(("plan", "part")),
    ]
    checks += [ValueBetween("rate", 0, 0.2), NotConstant("rate", per="plan")]
    assert sorted(format_rows(run_checks({"table": df}, {"table": checks}))) == [
        "table grain_unique grain 2 False",
        "table not_flat rate 3 False",
        "table not_null id 2 False",
        "table unique id 1 False",
        "table unique part 0 True",
        "table value_between rate 3 False",
    ]


def test_only_exact_duplicates_count_as_resent(spark, tmp_path):
    def make_feature_event(event_id, **overrides):
        return make_event(
            "feature_used",
            "2024-01-01",
            event_id=event_id,
            **{"channel": "a"} | overrides
        )

    events = [
        make_feature_event("original", ingested_ts="2023-12-31"),
        make_feature_event("copy"),
        make_feature_event("other microsecond", event_ts="2024-01-01 00:00:00.000001"),
        make_feature_event("empty for null", device=""),
        make_feature_event("shifted", channel=None, device="a"),
        make_feature_event("other payload", raw_payload="{}"),
    ]
    resent = resent_events(spark, create_data_folder(tmp_path, product_events=events))
    assert to_sorted_rows(resent.select("event_id", "original_event_id")) == [
        ("copy", "original")
    ]
