"""Declare the warehouse's data quality checks and run them as a single job."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.marts.warehouse import MARTS, Warehouse
from tallyhouse.operators.grouping import union_all
from tallyhouse.quality.checks import (
    Check,
    GrainUnique,
    UniqueKeyCheck,
    NotConstant,
    NotNull,
    RowCheck,
    Unique,
    ValueBetween,
)
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.vocabulary import MAX_FAILURE_RATE

logger = logging.getLogger(__name__)

REPORT_KEYS = ("model", "check_name", "target")

FAILURE_RATE_RANGE_CHECK = ValueBetween("failure_rate_pct", 0, MAX_FAILURE_RATE)
AVG_ATTEMPTS_RANGE_CHECK = ValueBetween("avg_attempts", 1, 5)


def _build_staging_checks(*required_columns: str) -> list[Check]:
    return [Unique("event_id"), *map(NotNull, ("event_id", *required_columns))]


def _build_mart_checks(name: str, *extra_checks: Check) -> dict[str, list[Check]]:
    grain = MARTS[name].grain
    return {name: [GrainUnique(grain), *map(NotNull, grain), *extra_checks]}


WAREHOUSE_CHECKS: dict[str, list[Check]] = {
    "stage_billing": _build_staging_checks("event_name", "customer_id"),
    "stage_payments": _build_staging_checks("invoice_id", "attempt_number"),
    "stage_product": _build_staging_checks("user_id"),
    **_build_mart_checks("revenue_monthly", NotConstant("revenue_usd", per="plan_id")),
    **_build_mart_checks(
        "payment_reliability", FAILURE_RATE_RANGE_CHECK, AVG_ATTEMPTS_RANGE_CHECK
    ),
    **_build_mart_checks(
        "payment_reliability_by_plan",
        FAILURE_RATE_RANGE_CHECK,
        AVG_ATTEMPTS_RANGE_CHECK,
        NotConstant("failure_rate_pct", per="plan_id"),
    ),
    **_build_mart_checks(
        "failure_reason_monthly",
        FAILURE_RATE_RANGE_CHECK,
        *map(NotNull, ("failed_invoices", "total_invoices", "failure_rate_pct")),
    ),
    **_build_mart_checks("engagement"),
    **_build_mart_checks("customer_360"),
    **_build_mart_checks("failure_to_churn_signal"),
}


def run_checks(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per declared check with its ``failures`` count. A failing check does not stop the others."""
    counts = union_all(
        df.select(F.lit(model).alias("model"), "*")
        for model in checks
        for df in _count_failures(models[model], checks[model])
    )
    return counts.withColumn("passed", F.col("failures") == 0)


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield failure counts. Row checks and the first unique key check share a scan; other checks scan separately."""
    counts = {
        check: F.count_if(check.is_violated())
        for check in checks
        if isinstance(check, RowCheck)
    }
    agg_input = df
    if key_check := next(
        (check for check in checks if isinstance(check, UniqueKeyCheck)), None
    ):
        per_key_counts = [
            count.alias(f"violations_{index}")
            for index, count in enumerate(counts.values())
        ]
        agg_input = df.groupBy(key_check.key().alias("key")).agg(
            F.count("*").alias("rows"), *per_key_counts
        )
        counts = {
            check: sum_counts(f"violations_{index}")
            for index, check in enumerate(counts)
        }
        counts[key_check] = F.count_if(
            key_check.is_repeated(F.col("key"), F.col("rows"))
        )
    if counts:
        result_structs = [
            F.struct(*check.labels(), count.alias("failures"))
            for check, count in counts.items()
        ]
        yield agg_input.agg(F.array(*result_structs).alias("checks")).select(
            F.inline("checks")
        )
    for check in checks:
        if check not in counts:
            yield check.violations(df).select(
                *check.labels(), F.count("*").alias("failures")
            )


@dataclass(frozen=True)
class QualityResult:
    """The persisted report and number of failed checks from a data quality run."""

    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def check_warehouse(warehouse: Warehouse) -> QualityResult:
    """Validate a built warehouse's views and materialized marts, and write the report under the warehouse root."""
    table = VersionedTable(
        warehouse.store.spark, f"{warehouse.root}/quality_report", REPORT_KEYS
    )
    table.replace(run_checks(warehouse.models(), WAREHOUSE_CHECKS))
    report = table.read()
    result = QualityResult(report, report.filter("NOT passed").count())
    if result.passed:
        logger.info("Data tests passed")
    else:
        logger.warning(
            "Data tests failed: %d checks found violations", result.failed_checks
        )
    return result
