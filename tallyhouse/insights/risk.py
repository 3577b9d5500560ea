"""From the ``customer_360`` mart: who is at risk, and whether payment failures go with disengagement."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio, sum_counts, sum_usd
from tallyhouse.functions.times import month_index
from tallyhouse.marts.customers import CUSTOMER_MONTH_KEYS
from tallyhouse.operators.monthly import value_at_month_offset

HIGH, MEDIUM, LOW, INACTIVE = RISK_STATES = ("high", "medium", "low", "inactive")


def customer_risk_segments(customer_360: DataFrame) -> DataFrame:
    """Each customer-month's risk: high with both a payment failure and a cancel intent, medium with one, else low."""
    has_failure = (F.col("failed_invoices") > 0).cast("int")
    signal_count = has_failure + F.col("has_cancel_intent")
    segment = (
        F.when(signal_count == 2, HIGH).when(signal_count == 1, MEDIUM).otherwise(LOW)
    )
    return customer_360.select(
        *CUSTOMER_MONTH_KEYS,
        has_failure.alias("has_failure"),
        "has_cancel_intent",
        segment.alias("risk_segment"),
        "revenue_usd",
    )


def highest_risk_customers(customer_360: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` customers ranked by high-risk months, then medium-risk months, then revenue."""
    metrics = {
        "high_risk_months": F.count_if(F.col("risk_segment") == HIGH),
        "medium_risk_months": F.count_if(F.col("risk_segment") == MEDIUM),
        "revenue_usd": sum_usd("revenue_usd"),
    }
    sort_order = [*map(F.desc, metrics), F.asc("customer_id")]
    return (
        customer_risk_segments(customer_360)
        .groupBy("customer_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"), "*"
        )
    )


def engagement_after_failure(customer_360: DataFrame) -> DataFrame:
    """Compare the next-month change in sessions for customer-months with and without a payment failure.

    A missing row in the next month counts as 0 sessions. The latest month is excluded because it has no next month.
    """
    monthly_totals = (
        customer_360.withColumn(
            "next_sessions",
            F.zeroifnull(value_at_month_offset("sessions", 1, ["customer_id"])),
        )
        .groupBy("month", (F.col("failed_invoices") > 0).alias("had_failure"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("sessions").alias("sessions"),
            F.sum("next_sessions").alias("next_sessions"),
            F.count_if(F.col("next_sessions") < F.col("sessions")).alias("declines"),
        )
    )
    eligible_months = _with_latest_month(monthly_totals).filter("month < latest_month")
    customer_month_count = F.sum("customers")
    return eligible_months.groupBy("had_failure").agg(
        customer_month_count.alias("customer_months"),
        ratio(F.sum("sessions"), customer_month_count).alias("avg_sessions"),
        ratio(F.sum("next_sessions"), customer_month_count).alias("avg_next_sessions"),
        ratio(F.sum("next_sessions") - F.sum("sessions"), customer_month_count).alias(
            "avg_session_change"
        ),
        ratio(F.sum("declines"), customer_month_count).alias("decline_share"),
    )


def failure_cancel_correlation(customer_360: DataFrame) -> DataFrame:
    """Customer-months by whether they hold a failure and a cancel intent, and the phi coefficient of the two."""
    has_failure = F.col("failed_invoices") > 0
    has_cancel_intent = F.col("has_cancel_intent") == 1
    contingency_table = customer_360.agg(
        F.count_if(has_failure & has_cancel_intent).alias("both_months"),
        F.count_if(has_failure & ~has_cancel_intent).alias("failure_only_months"),
        F.count_if(~has_failure & has_cancel_intent).alias("cancel_only_months"),
        F.count_if(~has_failure & ~has_cancel_intent).alias("neither_months"),
    )
    # Cast to double because these products overflow 64-bit integers from about 100,000 customer-months.
    a, b, c, d = [F.col(name).cast("double") for name in contingency_table.columns]
    return contingency_table.withColumn(
        "phi", ratio(a * d - b * c, F.sqrt((a + b) * (c + d) * (a + c) * (b + d)))
    )


def count_risk_transitions(customer_360: DataFrame) -> DataFrame:
    """Count customer transitions between risk states in consecutive months.

    After their first month, a customer is ``inactive`` in any month without a row. Rows with a null ``destination``
    count the customers in each state in the latest month.
    """
    window = Window.partitionBy("customer_id").orderBy("month")
    transition_counts = (
        customer_risk_segments(customer_360)
        .withColumns(
            {
                "next_month": F.lead("month").over(window),
                "next_segment": F.lead("risk_segment").over(window),
            }
        )
        .groupBy("month", "risk_segment", "next_month", "next_segment")
        .count()
    )
    inactive_until = F.coalesce(F.add_months("next_month", -1), "latest_month")
    monthly_steps = (
        _with_latest_month(transition_counts)
        .withColumn("idle_months", month_index(inactive_until) - month_index("month"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "idle_months")))
    )
    origin = F.when(F.col("step") == 0, F.col("risk_segment")).otherwise(INACTIVE)
    destination = F.when(
        F.col("step") == F.col("idle_months"), F.col("next_segment")
    ).otherwise(INACTIVE)
    return monthly_steps.groupBy(
        origin.alias("origin"), destination.alias("destination")
    ).agg(F.sum("count").alias("moves"))


def forecast_risk_states(customer_360: DataFrame, months: int = 12) -> DataFrame:
    """Forecast monthly customer counts per risk state using a Markov chain fitted to historical transitions."""

    def sum_transitions(origin: str, destination: str | None) -> Column:
        return sum_counts(
            "moves",
            (F.col("origin") == origin) & F.col("destination").eqNullSafe(destination),
        )

    def estimate_transition_probs(origin: str) -> Column:
        counts = {state: sum_transitions(origin, state) for state in RISK_STATES}
        total = reduce(add, counts.values())
        # Treat a state with no observed transitions (including self-transitions) as absorbing.
        probs = [
            F.coalesce(ratio(counts[state], total), F.lit(float(state == origin)))
            for state in RISK_STATES
        ]
        return F.array(*probs)

    def advance_one_month(state_counts: Column, _: Column) -> Column:
        outflows = F.zip_with(
            state_counts,
            "chances",
            lambda count, row: F.transform(row, lambda prob: count * prob),
        )
        return F.aggregate(
            outflows,
            F.lit([0.0] * len(RISK_STATES)),
            lambda acc, flow: F.zip_with(acc, flow, add),
        )

    markov_chain = count_risk_transitions(customer_360).agg(
        F.array(
            *[sum_transitions(state, None).cast("double") for state in RISK_STATES]
        ).alias("today"),
        F.array(*map(estimate_transition_probs, RISK_STATES)).alias("chances"),
    )
    expected_counts = F.aggregate(
        F.array_repeat(F.lit(0), "months_ahead"), "today", advance_one_month
    )
    counts_by_state = F.map_from_arrays(F.lit(list(RISK_STATES)), expected_counts)
    horizons = markov_chain.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    )
    return horizons.select(
        "months_ahead",
        F.explode(counts_by_state).alias("risk_state", "expected_customers"),
    )


def _with_latest_month(summary: DataFrame) -> DataFrame:
    """Add ``latest_month`` via an unpartitioned window. Use only on aggregates that grow with months, not customers."""
    return summary.withColumn("latest_month", F.max("month").over(Window.partitionBy()))
