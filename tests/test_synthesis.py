"""Tests for synthetic populations and product usage: fidelity to the seed data, consistency and reproducibility."""

import json
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from tallyhouse.cli import main
from tallyhouse.entities.cleaning import HistoryWindow, clean_customers
from tallyhouse.entities.synthesis import SEED_TABLES, synthesize
from tallyhouse.plans.loading import set_aside
from tallyhouse.schemas import ENTITY_SCHEMAS, PRODUCT_LOG
from tallyhouse.sources.entity_files import read_entity_file, write_entity_file
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows

WINDOW = HistoryWindow(date(2024, 12, 31))
AS_OF_ARGS = ["--as-of", "2024-12-31"]
ORDINAL_COLUMNS = ["signup_date", "team_size", "engagement_score", "churn_propensity"]
CATEGORICAL_COLUMNS = ["country", "channel", "plan_id", "industry", "device_preference"]


@pytest.fixture(scope="module")
def seed_dir(spark, large_data, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seeds"))
    for table_name in SEED_TABLES:
        write_entity_file(read_table(spark, large_data, table_name), folder, table_name)
    return folder


def read_distinct_rows(spark, folder, table_name):
    df = read_entity_file(spark, folder, table_name)
    df = clean_customers(df, WINDOW) if table_name == "customers" else df
    return df.toArrow().to_pandas(date_as_object=False).drop_duplicates()


def max_distribution_difference(seed_values, synthetic_values, cumulative=False):
    frequency_diffs = (
        seed_values.value_counts(normalize=True)
        .sub(synthetic_values.value_counts(normalize=True), fill_value=0)
        .sort_index()
    )
    return (frequency_diffs.cumsum() if cumulative else frequency_diffs).abs().max()


def assert_uniform(values, low, high):
    assert set(values) == set(range(low, high + 1)) or (
        len(values) < 5_000 and values.between(low, high).all()
    )
    assert abs(values.mean() - (low + high) / 2) < 5 * (high - low + 1) / np.sqrt(
        12 * len(values)
    )


def test_synthetic_population_matches_seed_distributions(
    spark, seed_dir, large_data, tmp_path
):
    assert main(["synthesize", seed_dir, large_data, str(tmp_path), *AS_OF_ARGS]) == 0
    seed_customers, seed_users, seed_invoices = (
        read_distinct_rows(spark, seed_dir, table_name) for table_name in SEED_TABLES
    )
    customers, users, subscriptions, invoices = (
        read_distinct_rows(spark, str(tmp_path), table_name)
        for table_name in ENTITY_SCHEMAS
    )

    assert sorted(customers.customer_id) == [
        f"CUST-{number:06d}" for number in range(1, 25_001)
    ]
    assert all(
        max_distribution_difference(
            seed_customers[column].fillna("?"), customers[column].fillna("?")
        )
        < 0.02
        for column in CATEGORICAL_COLUMNS
    )
    assert all(
        max_distribution_difference(
            seed_customers[column], customers[column], cumulative=True
        )
        < 0.02
        for column in ORDINAL_COLUMNS
    )
    assert (
        seed_customers[ORDINAL_COLUMNS].rank().corr()
        - customers[ORDINAL_COLUMNS].rank().corr()
    ).abs().max(axis=None) < 0.08
    assert len(
        customers.merge(
            seed_customers[ORDINAL_COLUMNS + CATEGORICAL_COLUMNS].drop_duplicates()
        )
    ) < 0.01 * len(customers)

    users = users.merge(customers)
    subscriptions = subscriptions.merge(customers)
    assert len(subscriptions) == users.customer_id.nunique() == len(customers)
    assert len(users) / customers.team_size.sum() == pytest.approx(0.65, abs=0.05)
    assert_uniform((users.created_date - users.signup_date).dt.days, 0, 15)
    assert_uniform((subscriptions.start_date - subscriptions.signup_date).dt.days, 0, 7)
    assert (
        max_distribution_difference(
            seed_users.user_role.fillna("?"), users.user_role.fillna("?")
        )
        < 0.01
    )
    assert (
        max_distribution_difference(
            seed_invoices.final_status.str.lower() == "failed",
            invoices.final_status == "failed",
        )
        < 0.01
    )
    assert (
        invoices.failure_reason.notna() == (invoices.final_status == "failed")
    ).all()


def test_synthesis_is_independent_of_seed_table_partitioning(spark, awkward_data):
    seed_tables = read_tables(spark, awkward_data, *SEED_TABLES)
    prices_df = read_table(spark, awkward_data, "plan_prices")
    baseline_result = synthesize(seed_tables, prices_df, WINDOW, 50, 7)
    repartitioned_result = synthesize(
        {table_name: df.repartition(3) for table_name, df in seed_tables.items()},
        prices_df,
        WINDOW,
        50,
        7,
    )
    for table_name in ENTITY_SCHEMAS:
        assert_same_rows(baseline_result[table_name], repartitioned_result[table_name])


def test_rank_rounding_does_not_drop_customers(spark, small_data):
    seed_tables = read_tables(spark, small_data, *SEED_TABLES)
    prices_df = read_table(spark, small_data, "plan_prices")
    # Use 49 rows because 49 * (1 / 49) is slightly less than 1 in floating point.
    seed_tables["customers"] = seed_tables["customers"].orderBy("customer_id").limit(49)
    assert (
        synthesize(seed_tables, prices_df, WINDOW, 20_000, 1)["customers"].count()
        == 20_000
    )


def test_product_events_match_customer_attributes_and_load_is_idempotent(
    spark, seed_dir, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    row_counts = []
    for _ in range(2):
        assert (
            main(
                [
                    "load-product",
                    store.root,
                    f"{seed_dir}/customers.csv",
                    f"{seed_dir}/app_users.csv",
                    *AS_OF_ARGS,
                ]
            )
            == 0
        )
        row_counts.append(store.read(PRODUCT_LOG.name).count())
    product_log = store.read(PRODUCT_LOG.name).toArrow().to_pandas()
    seed_users = read_distinct_rows(spark, seed_dir, "app_users")
    users = seed_users.merge(read_distinct_rows(spark, seed_dir, "customers")).rename(
        columns={"device_preference": "device"}
    )
    events = product_log.merge(users)
    assert row_counts == [len(events), product_log.event_id.nunique()]
    unmatched_users_df = (
        set_aside(store, PRODUCT_LOG, "app_users").read().select("user_id").distinct()
    )
    assert unmatched_users_df.count() == len(seed_users) - len(users) > 0

    events["after"] = events.event_ts.dt.tz_localize(None) - events.signup_date
    event_names = ("session_started", "feature_used", "cancel_intent")
    session_starts, feature_uses, cancel_intents = (
        events[events.event_name == name] for name in event_names
    )
    assert_uniform(session_starts.after.dt.days, 0, 300)
    assert_uniform(cancel_intents.after.dt.days, 60, 330)
    session_start_offsets = feature_uses.session_id.map(
        session_starts.set_index("session_id").after
    )
    assert_uniform(
        (feature_uses.after - session_start_offsets).dt.total_seconds() / 60, 1, 45
    )

    expected_sessions_by_score = {
        score: 2 + sum(1 - NormalDist(score / 6, 2).cdf(n) for n in range(3, 40))
        for score in range(101)
    }
    assert len(session_starts) == pytest.approx(
        users.engagement_score.map(expected_sessions_by_score).sum(),
        abs=10 * np.sqrt(len(users)),
    )
    expected_uses_per_session = (
        (session_starts.engagement_score // 20).clip(lower=1) + 1
    ) / 2
    assert len(feature_uses) == pytest.approx(
        expected_uses_per_session.sum(), abs=5 * np.sqrt(len(session_starts))
    )
    expected_cancel_count = users.churn_propensity[users.churn_propensity > 0.55].sum()
    assert len(cancel_intents) == pytest.approx(
        expected_cancel_count, abs=3 * np.sqrt(expected_cancel_count)
    )
    assert json.loads(session_starts.raw_payload.iloc[0]) == {
        "engagement_score": session_starts.engagement_score.iloc[0]
    }
    assert json.loads(cancel_intents.raw_payload.iloc[0]) == {
        "churn_propensity": cancel_intents.churn_propensity.iloc[0]
    }
