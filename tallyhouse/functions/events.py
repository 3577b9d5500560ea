"""Column expressions for event logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.payloads import get_payload_value
from tallyhouse.functions.times import utc_month
from tallyhouse.vocabulary import UNKNOWN_REASON

# Timestamps are not unique, so event ordering always uses the id as a tiebreaker.
EVENT_ORDER_COLUMNS = ("event_ts", "event_id")


def has_event_name(*event_names: str) -> Column:
    """Return whether the event name exactly matches one of ``event_names``."""
    return F.col("event_name").isin(*event_names)


def count_events(*event_names: str) -> Column:
    """Aggregate: count the events whose name is in ``event_names``."""
    return F.count_if(has_event_name(*event_names))


def event_month() -> Column:
    """Return the UTC month of the event timestamp, aliased as ``month``."""
    return utc_month("event_ts").alias("month")


def normalise_failure_reason(reason: Column) -> Column:
    """Trim and lowercase a failure reason, defaulting to ``unknown`` if it is null or blank."""
    return F.regexp_replace(
        F.lower(F.trim(F.coalesce(reason, F.lit("")))), r"\A\z", UNKNOWN_REASON
    )


def gateway_failure_reason() -> Column:
    """Return the normalised failure reason from the gateway payload, which takes precedence over the log column."""
    return normalise_failure_reason(
        get_payload_value(F.col("raw_payload"), "failure_reason")
    ).alias("failure_reason")
