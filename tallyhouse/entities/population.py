"""Assign sequential customer and user IDs, and downsample the user table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identifiers import zero_padded_id
from tallyhouse.operators.grouping import union_all
from tallyhouse.operators.joins import find_hot_keys, salted_lookup_join
from tallyhouse.operators.running import with_row_numbers
from tallyhouse.operators.sampling import sample_fixed_size
from tallyhouse.session import materialize


def assign_entity_ids(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Map old IDs to new consecutive IDs, such as ``CUST-000007`` and ``CUST-000007-U012``.

    Customers are ordered by their old ID, and each customer's users by creation date (nulls last), then old ID.
    Users with no matching customer are excluded.
    """
    customer_ids = with_row_numbers(
        customers.select("customer_id"), [], ["customer_id"], "number"
    ).select(
        "customer_id",
        zero_padded_id("CUST-", "number", digits=6).alias("new_customer_id"),
    )
    distinct_users = users.select("user_id", "customer_id", "created_date").distinct()
    oldest_first = [F.asc_nulls_last("created_date"), "user_id"]
    numbered_users = with_row_numbers(
        distinct_users, ["customer_id"], oldest_first, "number"
    )
    hot_keys = find_hot_keys(users, ["customer_id"])
    matched_users = salted_lookup_join(
        numbered_users, customer_ids, ["customer_id"], "inner", "user_id", hot_keys
    )

    new_user_id = zero_padded_id(
        F.concat("new_customer_id", F.lit("-U")), "number", digits=3
    )
    mapping = customer_ids.select(
        F.lit("customer"), "customer_id", "new_customer_id"
    ).union(matched_users.select(F.lit("user"), "user_id", new_user_id))
    return mapping.toDF("entity", "old_id", "new_id")


def cap_users(users: DataFrame, caps: Sequence[int], seed: int) -> DataFrame:
    """Return a reproducible random sample of at most ``cap`` users for each cap, numbered by customer and user ID.

    For a given seed, each sample is a subset of every larger sample.
    """
    distinct_users = materialize(users.distinct())
    samples = union_all(
        sample_fixed_size(distinct_users, "user_id", cap, seed).select(
            F.lit(cap).alias("cap"), "*"
        )
        for cap in sorted(set(caps))
    )
    return with_row_numbers(
        samples, ["cap"], ["customer_id", "user_id"], "sort_position"
    )
