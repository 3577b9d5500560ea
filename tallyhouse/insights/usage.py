"""Product usage reports. A customer is active in a month if they start a session or use a feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.events import (
    EVENT_ORDER_COLUMNS,
    count_events,
    event_month,
    has_event_name,
)
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between
from tallyhouse.vocabulary import FEATURE_USED, SESSION_STARTED, USAGE_EVENTS


def engagement_trend(engagement: DataFrame) -> DataFrame:
    """Aggregate the ``engagement`` mart into active customers, sessions and feature usage per month."""
    return engagement.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.sum("sessions").alias("sessions"),
        F.sum("feature_actions").alias("feature_actions"),
        ratio(F.sum("sessions"), F.count("*")).alias("sessions_per_customer"),
        F.sum("has_cancel_intent").alias("cancel_intent_customers"),
    )


def session_summary(product: DataFrame) -> DataFrame:
    """Return duration and feature usage per session. Sessions are not split on inactivity or month boundaries."""
    feature = F.when(has_event_name(FEATURE_USED), F.col("feature_name"))
    first_ts = F.min("event_ts")
    last_ts = F.max("event_ts")
    events = product.filter(has_event_name(*USAGE_EVENTS) & F.isnotnull("session_id"))
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    sessions = events.groupBy("session_id", "user_id", "customer_id").agg(
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        (micros_between(first_ts, last_ts) / MICROS_PER_SECOND).alias(
            "duration_seconds"
        ),
        (count_events(SESSION_STARTED) > 0).alias("has_start"),
        count_events(FEATURE_USED).alias("feature_actions"),
        F.count_distinct(feature).alias("distinct_features"),
        F.min_by(
            feature, F.when(feature.isNotNull(), F.struct(*EVENT_ORDER_COLUMNS))
        ).alias("first_feature"),
    )
    return sessions.select(
        "customer_id", "user_id", "session_id", *sessions.columns[3:]
    )


def feature_adoption(product: DataFrame) -> DataFrame:
    """Return monthly usage, exact distinct users and customers, and adoption among active customers per feature."""
    # Pre-aggregate per user so the two distinct counts expand the aggregated rows instead of the raw events.
    feature_usage = (
        product.filter(has_event_name(FEATURE_USED))
        .groupBy(event_month(), "feature_name", "customer_id", "user_id")
        .count()
        .groupBy("month", "feature_name")
        .agg(
            F.sum("count").alias("feature_actions"),
            F.count_distinct("user_id").alias("feature_users"),
            F.count_distinct("customer_id").alias("feature_customers"),
        )
    )
    by_month = product.filter(has_event_name(*USAGE_EVENTS)).groupBy(event_month())
    # Small enough to broadcast: one row per calendar month.
    active_counts = F.broadcast(
        by_month.agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    return feature_usage.join(active_counts, "month").withColumn(
        "adoption_rate", ratio("feature_customers", "active_customers")
    )
