"""A store's processing cycle: ingest the inboxes, rebuild the marts, run quality checks and report restatements.

Every step is idempotent, so a cycle interrupted at any point can be recovered by rerunning it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_usd
from tallyhouse.ingest.intake import ingest_batches, summarise_receipts
from tallyhouse.marts.warehouse import MARTS, SummaryBuilders, Warehouse
from tallyhouse.operators.grouping import union_all
from tallyhouse.quality.report import QualityResult, check_warehouse
from tallyhouse.schemas import EVENT_LOGS, EventLog
from tallyhouse.session import run_concurrently
from tallyhouse.sources.locks import sole_writer
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versioned import VersionedTable


@dataclass(frozen=True)
class CycleResult:
    """A cycle's restatements per mart and month, data quality results and number of rejected batches."""

    restatements: DataFrame
    quality: QualityResult
    refused_batches: int


def run_cycle(
    warehouse: Warehouse,
    inbox_dir: str,
    file_format: str = "parquet",
    summaries: SummaryBuilders | None = None,
) -> CycleResult:
    """Run one cycle on an already built warehouse. Concurrent cycles are rejected.

    Failed quality checks do not block publishing. Superseded builds are deleted if this run wrote them.
    """
    store = warehouse.store
    spark = warehouse.store.spark
    report = VersionedTable(spark, f"{warehouse.root}/restatements", ("model", "month"))

    def ingest_inbox(log: EventLog) -> int:
        receipts = ingest_batches(
            store, log, read_table(spark, inbox_dir, log.inbox_name, file_format)
        )
        return summarise_receipts(receipts)["refused_batches"]

    with sole_writer(report.versions.folder):
        before = {name: warehouse.table(name).read() for name in MARTS}
        refused_batches = sum(run_concurrently(spark, ingest_inbox, EVENT_LOGS))
        quality = check_warehouse(warehouse.build(summaries=summaries))
        report.replace(
            union_all(
                _summarize_restatements(
                    name, before[name], warehouse.table(name).read()
                )
                for name in MARTS
            )
        )
        for name in MARTS:
            warehouse.table(name).versions.expire(kept_commits=1)
    return CycleResult(report.read(), quality, refused_batches)


def _summarize_restatements(
    name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a mart's inserted, updated and unchanged row counts per month, with control totals before and after."""
    grain = MARTS[name].grain
    control_column = MARTS[name].control_column
    values = F.struct(*[column for column in after.columns if column not in grain])
    combined_df = union_all(
        [
            before.select(*grain, values.alias("old")),
            after.select(*grain, values.alias("new")),
        ]
    )
    comparison_df = combined_df.groupBy(*grain).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    monthly_df = comparison_df.groupBy(
        F.lit(name).alias("model"), F.col(grain[0]).alias("month")
    ).agg(
        F.count_if(F.isnull("old")).alias("inserted_rows"),
        F.count_if(F.col("old") != F.col("new")).alias("updated_rows"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged_rows"),
        sum_usd(f"old.{control_column}").alias("total_before"),
        sum_usd(f"new.{control_column}").alias("total_after"),
    )
    return monthly_df.filter("inserted_rows + updated_rows + unchanged_rows > 0")
