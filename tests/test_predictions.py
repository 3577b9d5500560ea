"""Test models for holdout accuracy, absence of data leakage, and optimality where an exact solution exists."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import start_of_day
from tallyhouse.marts.staging import StagedLogs
from tallyhouse.predictions import queries, risk_scores
from tallyhouse.predictions.failure_odds import fit_failure_odds
from tallyhouse.predictions.forecast import forecast_revenue_by_plan
from tallyhouse.predictions.queries import CUTOFF
from tallyhouse.predictions.segments import (
    BEHAVIOUR_FEATURES,
    customer_behavior_clusters,
)
from tallyhouse.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.builders import create_data_folder, make_event
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

AFTER_CUTOFF = "event_ts >= TIMESTAMPTZ '2024-10-01 00:00:00Z'"
# Model name -> (query, label column, score column, minimum ROC AUC, reference SQL for the non-predicted columns).
SCORING_CASES = {
    "payment failure": (
        queries.predict_payment_failure,
        "failed",
        "failure_probability",
        0.62,
        "SELECT invoice_id, customer_id, if(first_failed_ts NOTNULL, 1, if(paid_ts NOTNULL, 0, NULL)) AS failed "
        "FROM {{issued_invoices}} LEFT JOIN {{invoice_outcomes}} USING (invoice_id) WHERE "
        + AFTER_CUTOFF,
    ),
    "retry recovery": (
        queries.predict_retry_recovery,
        "recovered",
        "recovery_probability",
        0.65,
        "SELECT invoice_id, amount_usd, if(paid_ts NOTNULL, 1, if(first_failed_ts NOTNULL, 0, NULL)) AS recovered "
        "FROM {{declined_invoices}} WHERE " + AFTER_CUTOFF,
    ),
    "cancel intent": (
        queries.predict_cancel_intent,
        "cancels_next_month",
        "cancel_probability",
        0.65,
        "SELECT month, customer_id, ((customer_id, (month + INTERVAL 1 MONTH)::DATE) IN "
        "(SELECT (customer_id, month) FROM {{customer_months}} WHERE cancel_intents > 0))::INT AS cancels_next_month "
        "FROM {{customer_months}} WHERE month BETWEEN '2024-09-01' AND '2024-11-01'",
    ),
}


def before_cutoff(events):
    return events.where(F.col("event_ts") < F.lit(start_of_day(CUTOFF)))


def area_under_roc(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", SCORING_CASES)
def test_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, large_data, model
):
    query, label_col, score_col, min_auc, _ = SCORING_CASES[model]
    labelled = query(spark, large_data).toArrow().to_pandas().dropna(subset=label_col)
    assert labelled[label_col].value_counts().min() >= 200
    assert area_under_roc(labelled[label_col], labelled[score_col]) >= min_auc
    assert 1 / 1.5 <= labelled[score_col].mean() / labelled[label_col].mean() <= 1.5


@pytest.mark.parametrize("model", SCORING_CASES)
def test_holdout_rows_have_expected_labels_and_valid_probabilities(
    spark, awkward_data, model
):
    query, _, score_col, _, reference_sql = SCORING_CASES[model]
    scored = query(spark, awkward_data).toArrow()
    expected = run_sql(reference_sql, awkward_data)
    assert_same_rows(scored.select(expected.column_names), expected)
    assert scored.num_rows and all(
        0 <= probability <= 1 for probability in scored[score_col].to_pylist()
    )


def test_invoice_scores_do_not_leak_own_or_future_events(spark, tmp_path):
    def score_invoices(folder_name, *extra_payments):
        tables = generate_edge_case_tables()
        tables["billing_events"].append(
            make_event("invoice_created", "2024-10-05", "C0", invoice_id="NEW")
        )
        decline = make_event(
            "payment_attempted", "2024-10-05", invoice_id="DECLINED", status="failed"
        )
        tables["payment_events"] += [decline, *extra_payments]
        data_dir = create_data_folder(tmp_path / folder_name, **tables)
        failure = (
            queries.predict_payment_failure(spark, data_dir)
            .where("invoice_id = 'NEW'")
            .first()
        )
        recovery = (
            queries.predict_retry_recovery(spark, data_dir)
            .where("invoice_id = 'DECLINED'")
            .first()
        )
        return failure.failure_probability, recovery.recovery_probability

    same_invoice_events = [
        make_event(name, "2024-10-04", "C0", invoice_id="NEW", status="failed")
        for name in ("payment_attempted", "payment_failed")
    ]
    future_events = [
        make_event(name, "2024-10-05", "C0", invoice_id=invoice_id)
        for name in ("payment_failed", "payment_succeeded")
        for invoice_id in ["DECLINED", *[f"I{index}" for index in range(90)]]
    ]
    assert score_invoices(
        "with", *same_invoice_events, *future_events
    ) == pytest.approx(score_invoices("without"), rel=1e-6)


def test_september_cancel_scores_do_not_leak_future_events(spark, awkward_data):
    logs = StagedLogs(spark, awkward_data)
    customers = read_table(spark, awkward_data, "customers")

    def score_september(*staged_logs):
        return risk_scores.predict_cancel_intent(
            *staged_logs, customers, CUTOFF, months=1
        ).drop("cancels_next_month")

    full_logs = [logs.billing, logs.payments, logs.product]
    assert_same_rows(
        score_september(*full_logs), score_september(*map(before_cutoff, full_logs))
    )


def test_single_class_training_data_falls_back_to_smoothed_base_rate(spark, tmp_path):
    billing = [
        make_event("invoice_created", "2024-01-01"),
        make_event("invoice_created", "2024-11-01", invoice_id="NEW"),
    ]
    data_dir = create_data_folder(
        tmp_path,
        billing_events=billing,
        payment_events=[make_event("payment_succeeded", "2024-01-02")],
    )
    assert to_sorted_rows(queries.predict_payment_failure(spark, data_dir)) == [
        ("NEW", "C1", None, pytest.approx(1 / 3))
    ]


@pytest.fixture
def many_levels(tmp_path):
    """Create invoices with 600 distinct countries to mimic uncleaned free text, some with country-specific channels."""
    rng = Random(5)

    def make_invoice(index):
        country = index % 600
        return {
            "invoice_id": f"I{index}",
            "subscription_id": "S1",
            "customer_id": "C1",
            "plan_id": rng.choice("ABC"),
            "country": f"country {country}",
            "channel": (
                f"own {country}"
                if country < 20 and rng.random() < 0.8
                else rng.choice("xy")
            ),
            "final_status": (
                "failed" if rng.random() < 0.1 + country / 1_500 else "succeeded"
            ),
        }

    return create_data_folder(tmp_path, invoices=map(make_invoice, range(4_000)))


@pytest.mark.parametrize("data", ["large_data", "awkward_data", "many_levels"])
def test_penalised_likelihood_gradient_is_zero_at_fitted_odds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fitted = {
        (row.factor, row.factor_level): row
        for row in queries.failure_factor_odds(spark, data_dir).collect()
    }
    gradient = {level: np.log(row.odds_factor) for level, row in fitted.items()}
    counts = defaultdict(lambda: np.zeros(2, int))
    for invoice in {
        row.invoice_id: row for row in read_table(spark, data_dir, "invoices").collect()
    }.values():
        factor_values = {
            "baseline": "all",
            "plan": invoice.plan_id and invoice.plan_id.upper(),
            "country": invoice.country and invoice.country.upper(),
            "channel": invoice.channel and invoice.channel.lower(),
            "month": invoice.invoice_date and f"{invoice.invoice_date:%Y-%m}",
        }
        levels = [
            (factor, "(none)" if value is None else value)
            for factor, value in factor_values.items()
        ]
        odds = np.prod([fitted[level].odds_factor for level in levels])
        failed = (invoice.final_status or "").lower() == "failed"
        for level in levels:
            gradient[level] += odds / (1 + odds) - failed
            counts[level] += (1, failed)
    assert {level: row[2:4] for level, row in fitted.items()} == {
        level: tuple(counts[level]) for level in counts
    }
    assert max(map(abs, gradient.values())) < 1e-6


def test_fit_failure_odds_raises_when_not_converged(spark, awkward_data):
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_failure_odds(read_table(spark, awkward_data, "invoices"), max_steps=1)


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_clusters_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, request, data
):
    clustered = (
        queries.customer_behavior_clusters(spark, request.getfixturevalue(data))
        .toArrow()
        .to_pandas()
    )
    log_features = np.log1p(clustered[list(BEHAVIOUR_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clustered.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[clustered.index, clustered.cluster_id].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert clustered.groupby(list(BEHAVIOUR_FEATURES)).cluster_id.nunique().max() == 1


def test_clusters_have_correct_feature_counts_and_are_independent_of_partitioning(
    spark, awkward_data, configure
):
    baseline = queries.customer_behavior_clusters(spark, awkward_data).toArrow()
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in BEHAVIOUR_FEATURES
    )
    source = "customers LEFT JOIN {{customer_months}} USING (customer_id)"
    expected_counts = run_sql(
        f"SELECT customer_id, {sum_exprs} FROM {source} GROUP BY 1", awkward_data
    )
    assert_same_rows(baseline.drop(["cluster_id"]), expected_counts)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    logs = StagedLogs(spark, awkward_data)
    customers = read_table(spark, awkward_data, "customers").repartition(3)
    assert_same_rows(
        customer_behavior_clusters(
            logs.billing, logs.payments, logs.product, customers
        ),
        baseline,
    )


@pytest.mark.parametrize(("active", "groups"), [("", {"ABC"}), ("A", {"A", "BC"})])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, active, groups
):
    sessions = [
        make_event("session_started", "2024-01-01", customer_id)
        for customer_id in active
    ]
    data_dir = create_data_folder(
        tmp_path,
        customers=[{"customer_id": customer_id} for customer_id in "ABC"],
        product_events=sessions,
    )
    members = defaultdict(str)
    for customer_id, *_, cluster_id in to_sorted_rows(
        queries.customer_behavior_clusters(spark, data_dir)
    ):
        members[cluster_id] += customer_id
    assert set(members.values()) == groups


def test_forecast_is_flat_for_new_plan_and_never_negative(spark, tmp_path):
    invoices = [
        ("2024-09-09", "NEW", "50"),
        ("2024-09-09", "CREDITS", "-50"),
        ("2023-01-01", "RETIRED", "50"),
    ]
    events = [
        make_event("invoice_created", day, plan_id=plan, amount_usd=amount)
        for day, plan, amount in invoices
    ]
    forecast = queries.forecast_revenue_by_plan(
        spark, create_data_folder(tmp_path, billing_events=events)
    )
    expected = [("CREDITS", 0.0), ("NEW", 50.0), ("RETIRED", 0.0)]
    assert to_sorted_rows(forecast.select("plan_id", "forecast_usd")) == sorted(
        expected * 3
    )


def test_forecast_is_within_ten_percent_and_does_not_leak_future_events(
    spark, large_data
):
    billing = StagedLogs(spark, large_data).billing
    forecast = forecast_revenue_by_plan(billing, CUTOFF)
    error, actual = forecast.agg(
        F.sum(F.abs(F.col("forecast_usd") - F.col("actual_usd"))), F.sum("actual_usd")
    ).first()
    assert error <= 0.1 * float(actual)
    history_only_forecast = forecast_revenue_by_plan(before_cutoff(billing), CUTOFF)
    assert_same_rows(
        history_only_forecast.drop("actual_usd"), forecast.drop("actual_usd")
    )


def test_fix_impact_estimates_known_churn_effect(spark, tmp_path):
    # After January, 1 of 10 healthy customers churns, compared with 6 of 10 customers with an expired card.
    billing, payments = [], []
    for group, churned_count in (("healthy", 1), ("expired", 6)):
        for index in range(10):
            customer_id = f"{group}{index}"
            months = ["01"] if index < churned_count else ["01", "02", "03"]
            billing += [
                make_event(
                    "invoice_created",
                    f"2024-{month}-01",
                    customer_id,
                    invoice_id=customer_id + month,
                )
                for month in months
            ]
            if group == "expired":
                failure_fields = {
                    "invoice_id": customer_id + "01",
                    "raw_payload": '{"failure_reason": "expired_card"}',
                }
                payments.append(
                    make_event(
                        "payment_failed", "2024-01-02", customer_id, **failure_fields
                    )
                )
    data_dir = create_data_folder(
        tmp_path, billing_events=billing, payment_events=payments
    )

    (impact,) = queries.failure_fix_impact(spark, data_dir, fix_rate=0.5).collect()
    assert (impact.failure_reason, impact.lost_invoices, impact.recovered_usd) == (
        "expired_card",
        10,
        50,
    )
    assert (
        impact.churn_rate,
        impact.peer_churn_rate,
        impact.churn_avoided,
    ) == pytest.approx((0.6, 0.1, 2.5))
    assert impact.future_revenue_kept_usd == pytest.approx(
        2.5 * 10 * sum(0.9**month for month in range(12))
    )
