"""Profile raw entity tables. Rows are not deduplicated, strings are matched exactly, and rounding is half to even."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import decimal_ratio, ratio
from tallyhouse.operators.grouping import union_all
from tallyhouse.vocabulary import FAILED

PROFILED_COLUMNS = {
    "customers": ("plan_id", "channel"),
    "app_users": ("user_role",),
    "invoices": ("plan_id", "amount_usd", "final_status", "failure_reason"),
}


def _rounded_ratio(
    numerator: Column, denominator: Column, decimals: int | None
) -> Column:
    if decimals is None:
        return ratio(numerator, denominator)
    return F.bround(decimal_ratio(numerator, denominator), decimals).cast("double")


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count as ``null_values``, along with the table's ``row_count``."""
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in df.columns]
    counts = df.agg(F.count("*").alias("row_count"), *null_counts)
    return counts.unpivot("row_count", df.columns, "column_name", "null_values")


def compute_category_shares(
    df: DataFrame, column: str, decimals: int | None = None
) -> DataFrame:
    """Return each distinct value's share of the column's non-null values."""
    counts = (
        df.filter(F.isnotnull(column)).groupBy(F.col(column).alias("value")).count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "value", _rounded_ratio(F.col("count"), total, decimals).alias("share")
    )


def failure_rate(invoices: DataFrame) -> DataFrame:
    """Return the share of invoice rows whose status is exactly ``failed``."""
    failed_count = F.count_if(F.col("final_status") == FAILED)
    return invoices.select(
        F.lit(FAILED).alias("final_status"),
        _rounded_ratio(failed_count, F.count("*"), 3).alias("share"),
    )


def top_failure_reasons(invoices: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequent reasons for failed invoices, breaking ties by reason in ascending order."""
    failed_invoices = invoices.filter(
        (F.col("final_status") == FAILED) & F.isnotnull("failure_reason")
    )
    counts = failed_invoices.groupBy("failure_reason").agg(
        F.count("*").alias("invoices")
    )
    return counts.orderBy(F.desc("invoices"), "failure_reason").limit(top)


def amount_by_plan(invoices: DataFrame) -> DataFrame:
    """Return the mean invoice amount per plan."""
    mean = _rounded_ratio(F.sum("amount_usd"), F.count("amount_usd"), 2)
    return (
        invoices.filter(F.isnotnull("plan_id"))
        .groupBy("plan_id")
        .agg(mean.alias("mean_amount_usd"))
    )


def profile_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the profiling metrics into one report with ``section``, ``label`` and ``figure`` columns."""
    customers = tables["customers"]
    invoices = tables["invoices"]
    sections = {
        "row_count": count_rows(tables),
        "plan_mix": compute_category_shares(customers, "plan_id", decimals=3),
        "channel_mix": compute_category_shares(customers, "channel", decimals=3),
        "role_mix": compute_category_shares(tables["app_users"], "user_role"),
        "failure_rate": failure_rate(invoices),
        "top_failure_reasons": top_failure_reasons(invoices),
        "amount_by_plan": amount_by_plan(invoices),
    }
    return union_all(
        df.toDF("label", "figure").select(
            F.lit(section).alias("section"), "label", F.col("figure").cast("double")
        )
        for section, df in sections.items()
    )
