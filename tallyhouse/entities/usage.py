"""The product events that a population of users stands for: sessions, feature use and cancel intents.

They fill a product log for demonstrations and load tests. Use follows a customer's engagement score, and cancel intent
its churn propensity. With one seed the events and their ids are always the same.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.events import to_event_schema
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.identifiers import hashed_id
from tallyhouse.functions.payloads import to_payload
from tallyhouse.functions.times import utc_midnight
from tallyhouse.schemas import PRODUCT_LOG
from tallyhouse.vocabulary import CANCEL_INTENT, FEATURE_USED, SESSION_STARTED

# Usage model parameters: the available features and the inclusive ranges that event times are sampled from.
FEATURES = ("dashboard", "reports", "exports", "integrations", "settings")
SESSION_DAYS_AFTER_SIGNUP = (0, 300)
FEATURE_MINUTES_INTO_SESSION = (1, 45)
CANCEL_DAYS_AFTER_SIGNUP = (60, 330)
MIN_SESSIONS = 2
SESSION_COUNT_STDDEV = 2
SCORE_PER_SESSION = 6
SCORE_PER_FEATURE_USE = 20
CANCEL_PROPENSITY_THRESHOLD = 0.55


def generate_usage_events(users: DataFrame, seed: int) -> DataFrame:
    """Generate usage events. ``users`` must have one row per user, joined with the cleaned customer columns."""
    users = users.withColumns(
        {"device": F.col("device_preference"), "seed": F.lit(seed)}
    )
    return _generate_session_events(users, seed).unionByName(
        _generate_cancel_intents(users, seed)
    )


def _generate_session_events(users: DataFrame, seed: int) -> DataFrame:
    key_columns = ("user_id", "session", "step")
    user_rng, session_rng, step_rng = (
        KeyedRandom(seed, key_columns[:depth]) for depth in (1, 2, 3)
    )
    score = F.col("engagement_score")
    session_count = F.floor(
        user_rng.normal("sessions", score / SCORE_PER_SESSION, SESSION_COUNT_STDDEV)
    )
    feature_use_count = session_rng.integer(
        "uses", 1, F.greatest(F.floor(score / SCORE_PER_FEATURE_USE), F.lit(1))
    )
    session_start_ts = utc_midnight(
        F.date_add(
            "signup_date", session_rng.integer("day", *SESSION_DAYS_AFTER_SIGNUP)
        )
    )

    # Step 0 is the session start event; each later step is a feature usage event.
    is_feature_use = F.col("step") > 0
    feature = F.lit(list(FEATURES))[step_rng.integer("feature", 0, len(FEATURES) - 1)]
    session_steps = (
        users.withColumn(
            "session",
            F.explode(
                F.sequence(F.lit(1), F.greatest(session_count, F.lit(MIN_SESSIONS)))
            ),
        )
        .withColumn(
            "session_id", hashed_id("SES-", *map(F.col, ("seed", "user_id", "session")))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), feature_use_count)))
        .withColumns(
            {
                "feature_name": F.when(is_feature_use, feature),
                "feature_action": F.when(is_feature_use, "click"),
            }
        )
    )
    offset_minutes = F.when(
        is_feature_use, step_rng.integer("minute", *FEATURE_MINUTES_INTO_SESSION)
    ).otherwise(0)
    event_ts = F.timestamp_seconds(
        F.unix_seconds(session_start_ts) + offset_minutes * 60
    )
    event_name = F.when(is_feature_use, FEATURE_USED).otherwise(SESSION_STARTED)
    return to_event_schema(
        session_steps,
        PRODUCT_LOG,
        event_name,
        ["seed", *key_columns],
        event_ts,
        to_payload("engagement_score"),
    )


def _generate_cancel_intents(users: DataFrame, seed: int) -> DataFrame:
    rng = KeyedRandom(seed, ("user_id",))
    propensity = F.col("churn_propensity")
    cancelling_users = users.filter(
        (propensity > CANCEL_PROPENSITY_THRESHOLD)
        & (rng.uniform("cancels") < propensity)
    )
    cancel_intents = cancelling_users.withColumns(
        {"feature_name": F.lit("billing"), "feature_action": F.lit("view_cancel")}
    )
    event_ts = utc_midnight(
        F.date_add("signup_date", rng.integer("cancel day", *CANCEL_DAYS_AFTER_SIGNUP))
    )
    return to_event_schema(
        cancel_intents,
        PRODUCT_LOG,
        CANCEL_INTENT,
        ["seed", "user_id"],
        event_ts,
        to_payload("churn_propensity"),
    )
