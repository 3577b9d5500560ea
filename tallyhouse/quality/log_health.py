"""Ingestion audits on the raw event logs: duplicates, late arrivals and payload schema drift."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import concat_length_prefixed
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.payloads import mask_payload_values, get_payload_field_types
from tallyhouse.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
    utc_month,
)
from tallyhouse.operators.group_minimum import with_group_minimum
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import find_hot_keys
from tallyhouse.operators.medians import compute_median_duration
from tallyhouse.schemas import AMOUNT
from tallyhouse.session import materialize


def _union_logs(
    logs: Mapping[str, DataFrame], projection: Callable[[DataFrame], list[Column | str]]
) -> DataFrame:
    return union_all(
        events.select(F.lit(name).alias("log_name"), *projection(events))
        for name, events in logs.items()
    )


def _fingerprint_columns(events: DataFrame) -> list[Column | str]:
    unhashed = ["event_id", "ingested_ts", "customer_id", "event_ts"]
    hash_input = concat_length_prefixed(
        *[F.col(name) for name in events.columns if name not in unhashed]
    )
    amount = (
        F.col("amount_usd")
        if "amount_usd" in events.columns
        else F.lit(None).cast(AMOUNT)
    )
    return [
        *unhashed,
        "event_name",
        amount.alias("amount_usd"),
        F.unhex(F.sha2(hash_input, 256)).alias("fingerprint"),
    ]


def resent_events(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return events that were re-ingested into the same log under a new ID, each with the original event's ID.

    Customer and event time are compared directly and other content by SHA-256 hash, so payloads are never shuffled.
    """
    events = _union_logs(logs, _fingerprint_columns)
    # Duplicates share a customer and event time, so these two narrow columns are enough to detect hot keys.
    keys = ["event_ts", "customer_id"]
    ingest_order = F.struct("ingested_ts", "event_id")
    hot_keys = find_hot_keys(events, keys)
    with_original = with_group_minimum(
        events,
        [*keys, "log_name", "fingerprint"],
        ingest_order,
        "original",
        hot_keys,
        "event_id",
    )
    original_id = F.col("original.event_id")
    return with_original.filter(F.col("event_id") != original_id).select(
        "log_name",
        "event_id",
        original_id.alias("original_event_id"),
        "event_name",
        "customer_id",
        "amount_usd",
    )


def ingestion_lag_daily(
    logs: Mapping[str, DataFrame], late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize lag per log and ingestion date, including the number of events that restate a prior month."""
    keys = ["log_name", "ingest_date"]
    timestamps = _union_logs(logs, lambda _: ["event_ts", "ingested_ts"])
    # The counts and each median pass reuse these columns, so materialize them to scan the logs only once.
    lags = materialize(
        timestamps.select(
            "log_name",
            utc_date("ingested_ts").alias("ingest_date"),
            micros_between("event_ts", "ingested_ts").alias("lag"),
            (utc_month("event_ts") < utc_month("ingested_ts")).alias("restates"),
        )
    )
    daily_stats = lags.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("lag") > late_after_seconds * MICROS_PER_SECOND).alias(
            "late_events"
        ),
        F.count_if(F.col("lag") < 0).alias("future_events"),
        F.count_if("restates").alias("earlier_month_events"),
        F.max("lag").alias("max_micros"),
    )
    lag_seconds = {
        f"{stat}_lag_seconds": F.col(f"{stat}_micros") / MICROS_PER_SECOND
        for stat in ("median", "max")
    }
    return (
        daily_stats.join(compute_median_duration(lags, keys, "lag"), keys)
        .withColumns(lag_seconds)
        .drop("median_micros", "max_micros")
    )


def payload_key_profile(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile top-level payload keys and JSON types per log and event name, with frequency and first/last seen times."""
    group_keys = ["log_name", "event_name"]
    events = _union_logs(
        logs,
        lambda _: [
            "event_name",
            "event_ts",
            mask_payload_values(F.col("raw_payload")).alias("shape"),
        ],
    )
    shapes = events.groupBy(*group_keys, "shape").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    parsed = shapes.withColumn("entries", get_payload_field_types(F.col("shape")))
    entries = parsed.select("*", F.inline(_deduplicate_payload_keys("entries")))
    profile = entries.groupBy(
        *group_keys, F.col("key").alias("payload_key"), "json_type"
    ).agg(
        F.sum("events").alias("event_count"),
        F.min("first_ts").alias("first_event_ts"),
        F.max("last_ts").alias("last_event_ts"),
    )
    return profile.join(events.groupBy(*group_keys).count(), group_keys).select(
        *group_keys,
        "payload_key",
        "json_type",
        "event_count",
        ratio("event_count", "count").alias("event_share"),
        "first_event_ts",
        "last_event_ts",
    )


def _deduplicate_payload_keys(entries_col: str) -> Column:
    """Keep only the last entry for each key in a payload."""
    keys = F.col(f"{entries_col}.key")
    deduplicated = F.filter(
        entries_col,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry.key
        ),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(F.col(entries_col))
