"""Publish dashboard metrics as one long-format table from a built warehouse, without scanning the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_usd, usd_or_zero
from tallyhouse.insights import failures, leakage, revenue, risk, usage
from tallyhouse.marts.warehouse import MARTS, PLAN_MONTH_KEYS, Warehouse
from tallyhouse.operators.grouping import union_all
from tallyhouse.sources.versioned import VersionedTable

# These two reports cannot be derived from the marts alone, so a full build stores them alongside the marts.
SUMMARIES = {
    "executive_kpis": revenue.executive_kpis,
    "recoverable_revenue": lambda billing, payments, _: leakage.recoverable_revenue(
        billing, payments
    ),
}
_LABEL_COLUMNS = ("plan_id", "failure_reason", "customer_id", "risk_segment")


def get_dashboard_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the most recently published metrics."""
    return VersionedTable(
        warehouse.store.spark,
        f"{warehouse.root}/dashboard",
        ("report", "month", "label", "measure"),
    )


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dashboard with metrics from the latest build, which must be a full build with ``SUMMARIES``."""
    tables = {name: warehouse.table(name) for name in MARTS} | {
        name: warehouse.summary(name) for name in SUMMARIES
    }
    snapshots = {name: table.read_with_progress() for name, table in tables.items()}
    if any(
        progress != snapshots["executive_kpis"][1] for _, progress in snapshots.values()
    ):
        raise ValueError(
            "The stored marts come from different builds. Build them all before publishing."
        )
    reports = _build_reports({name: df for name, (df, _) in snapshots.items()})
    table = get_dashboard_table(warehouse)
    table.replace(
        union_all(_unpivot_measures(name, *report) for name, report in reports.items())
    )
    return table.read()


def _build_reports(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Map each report name to a tuple of its DataFrame followed by the measure columns shown on the dashboard."""
    plan_revenue_df = tables["revenue_monthly"].select(
        *PLAN_MONTH_KEYS, usd_or_zero("revenue_usd").alias("revenue_usd")
    )
    monthly_revenue_df = plan_revenue_df.groupBy("month").agg(
        sum_usd("revenue_usd").alias("revenue_usd")
    )
    reliability_df = failures.reliability_trend(tables["payment_reliability"])
    reasons_df = failures.compute_failure_reason_shares(
        tables["failure_reason_monthly"]
    )
    engagement_df = usage.engagement_trend(tables["engagement"])
    by_segment = risk.customer_risk_segments(tables["customer_360"]).groupBy(
        "month", "risk_segment"
    )
    return {
        "executive_kpis": (tables["executive_kpis"], *tables["executive_kpis"].columns),
        "revenue_trend": (
            revenue.with_revenue_growth(monthly_revenue_df),
            "revenue_usd",
            "growth_rate",
        ),
        "revenue_by_plan": (
            revenue.with_plan_shares(plan_revenue_df),
            "revenue_usd",
            "revenue_share",
        ),
        "reliability_trend": (reliability_df, "failure_rate_pct", "avg_attempts"),
        "failure_rate_by_plan": (
            failures.failure_rate_by_plan(tables["payment_reliability_by_plan"]),
            "failure_rate",
        ),
        "failure_reason_breakdown": (reasons_df, "failed_invoices", "failure_share"),
        "engagement_trend": (
            engagement_df,
            "active_customers",
            "sessions",
            "feature_actions",
        ),
        "customer_risk_segments": (
            by_segment.agg(F.count("*").alias("customers")),
            "customers",
        ),
        "highest_risk_customers": (
            risk.highest_risk_customers(tables["customer_360"]),
            "risk_rank",
        ),
        "recoverable_revenue": (tables["recoverable_revenue"], "recoverable_usd"),
    }


def _unpivot_measures(report_name: str, df: DataFrame, *measures: str) -> DataFrame:
    month = F.col("month") if "month" in df.columns else F.lit(None).cast("date")
    label = next(
        (F.col(name) for name in _LABEL_COLUMNS if name in df.columns),
        F.lit(None).cast("string"),
    )
    structs = [
        F.struct(
            F.lit(name).alias("measure"), F.col(name).cast("double").alias("figure")
        )
        for name in measures
    ]
    keys = [
        F.lit(report_name).alias("report"),
        month.alias("month"),
        label.alias("label"),
    ]
    return df.select(*keys, F.inline(F.array(*structs)))
