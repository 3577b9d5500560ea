"""Generate a realistic synthetic population of any size for data sharing, demos and load tests.

Customers are sampled from a smoothed empirical copula. Each copies the text attributes of a random real customer, and
gets its date and numeric attributes by jittering that customer's ranks. This preserves each attribute's marginal
distribution and approximately preserves correlations, while rarely reproducing a whole row. It provides no formal
privacy guarantee: free text is copied verbatim.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import (
    CUSTOMER_BOUNDS,
    HistoryWindow,
    clean_customers,
    get_invoice_cleaning_rules,
)
from tallyhouse.entities.schedule import build_invoice_schedule
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.identifiers import hashed_id, zero_padded_id
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import with_row_numbers
from tallyhouse.schemas import ENTITY_ID_COLUMNS, ENTITY_SCHEMAS
from tallyhouse.session import materialize, run_concurrently

SEED_TABLES = ("customers", "app_users", "invoices")
DEFAULT_POPULATION_SIZE = 25_000
# Fraction of seats assigned to a user, and inclusive ranges of days after signup.
SEAT_SHARE, SEAT_SHARE_DEVIATION = 0.65, 0.1
USER_CREATED_DAYS = (0, 15)
SUBSCRIPTION_START_DAYS = (0, 7)
# Maximum rank jitter, as a fraction of the customer count.
RANK_NOISE = 0.1
_NUM_QUANTILES = 4_096


def synthesize(
    seed_tables: Mapping[str, DataFrame],
    prices: DataFrame,
    window: HistoryWindow,
    size: int | None,
    seed: int,
) -> dict[str, DataFrame]:
    """Generate the four entity tables for ``size`` customers, sampling from all rows of the ``SEED_TABLES``.

    If ``size`` is None, use the larger of the real customer count and ``DEFAULT_POPULATION_SIZE``. If there are no real
    customers to sample from, all output tables are empty.
    """
    source_tables = {
        "customers": clean_customers(seed_tables["customers"], window),
        "app_users": seed_tables["app_users"].select("user_id", "user_role"),
        "invoices": seed_tables["invoices"].select(
            "invoice_id", *get_invoice_cleaning_rules()
        ),
    }
    sample_pools = run_concurrently(
        prices.sparkSession,
        lambda name: _number_distinct_rows(
            source_tables[name], ENTITY_ID_COLUMNS[name]
        ),
        SEED_TABLES,
    )
    profiles, roles, outcomes = sample_pools

    size = max(DEFAULT_POPULATION_SIZE, profiles.count()) if size is None else size
    customers = materialize(
        _generate_customers(profiles, size, KeyedRandom(seed, ("customer_id",)))
    )
    start_delay_days = KeyedRandom(seed, ("customer_id",)).integer(
        "start", *SUBSCRIPTION_START_DAYS
    )
    subscriptions = customers.withColumns(
        {
            "subscription_id": hashed_id("SUB-", F.col("customer_id")),
            "start_date": F.date_add("signup_date", start_delay_days),
            "status": F.lit("active"),
        }
    )
    invoice_schedule = build_invoice_schedule(subscriptions, customers, prices, window)
    invoices = _join_random_row(
        invoice_schedule,
        outcomes,
        KeyedRandom(seed, ("invoice_id",)).uniform("outcome"),
        "left",
    )
    tables = {
        "customers": customers,
        "app_users": _generate_users(customers, roles, seed),
        "subscriptions": subscriptions,
        "invoices": invoices.withColumns(get_invoice_cleaning_rules()),
    }
    return {name: df.select(ENTITY_SCHEMAS[name].names) for name, df in tables.items()}


def _generate_customers(profiles: DataFrame, size: int, rng: KeyedRandom) -> DataFrame:
    customer_ids = profiles.sparkSession.range(1, size + 1).select(
        zero_padded_id("CUST-", "id", digits=6).alias("customer_id")
    )
    customers = _join_random_row(
        customer_ids, profiles, rng.uniform("profile"), "inner"
    )
    for attribute in ("signup_date", *CUSTOMER_BOUNDS):
        # Each cleaned attribute has at most a few thousand distinct values, which bounds the window and broadcast sizes.
        cumulative_count, total_count = F.sum("count").over(
            Window.orderBy(attribute)
        ), F.sum("count").over(Window.partitionBy())
        low, high = (
            rank * _NUM_QUANTILES / total_count
            for rank in (cumulative_count - F.col("count"), cumulative_count)
        )
        rank_ranges = (
            profiles.groupBy(attribute)
            .count()
            .select(attribute, low.alias("low"), high.alias("high"))
        )
        quantile_index = F.explode(
            F.sequence(F.floor("low"), F.floor("high") - 1)
        ).alias("quantile")
        quantile_lookup = rank_ranges.filter(F.floor("low") < F.floor("high")).select(
            attribute, quantile_index
        )

        source_rank = F.col("low") + rng.uniform(f"{attribute} tie") * (
            F.col("high") - F.col("low")
        )
        jittered_rank = (
            source_rank
            + (2 * rng.uniform(f"{attribute} noise") - 1) * RANK_NOISE * _NUM_QUANTILES
        )
        # Reflect at both boundaries to keep the ranks uniformly distributed.
        reflected_rank = _NUM_QUANTILES - F.abs(_NUM_QUANTILES - F.abs(jittered_rank))
        customers = (
            customers.join(F.broadcast(rank_ranges), attribute)
            .withColumn(
                "quantile", F.least(F.floor(reflected_rank), F.lit(_NUM_QUANTILES - 1))
            )
            .drop(attribute, "low", "high")
            .join(F.broadcast(quantile_lookup), "quantile")
        )
    return customers.drop("quantile")


def _generate_users(customers: DataFrame, roles: DataFrame, seed: int) -> DataFrame:
    customer_rng = KeyedRandom(seed, ("customer_id",))
    user_rng = KeyedRandom(seed, ("user_id",))
    seats = F.col("team_size")
    assigned_seats = seats * customer_rng.normal(
        "seats", SEAT_SHARE, SEAT_SHARE_DEVIATION
    ) + customer_rng.uniform("rounding")
    user_count = F.greatest(F.least(F.floor(assigned_seats), seats), F.lit(1))
    users = (
        customers.withColumn("seat", F.explode(F.sequence(F.lit(1), user_count)))
        .withColumn(
            "user_id",
            zero_padded_id(F.concat("customer_id", F.lit("-U")), "seat", digits=3),
        )
        .withColumn(
            "created_date",
            F.date_add("signup_date", user_rng.integer("created", *USER_CREATED_DAYS)),
        )
    )
    return _join_random_row(users, roles, user_rng.uniform("role"), "left")


def _number_distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    return materialize(
        with_row_numbers(df.distinct(), [], [id_column], "number").drop(id_column)
    )


def _join_random_row(
    df: DataFrame, sample_pool: DataFrame, uniform_draw: Column, how: str
) -> DataFrame:
    """Join each row to a random row of a numbered sample pool. A large pool distributes the join keys evenly."""
    row_number = F.floor(uniform_draw * sample_pool.count()) + 1
    return (
        df.withColumn("number", row_number)
        .join(broadcast_if_small(sample_pool), "number", how)
        .drop("number")
    )
