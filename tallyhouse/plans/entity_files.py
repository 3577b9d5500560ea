"""Jobs that clean entity CSV files into base files, profile them and generate synthetic data from them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import (
    HistoryWindow,
    count_changed_values,
    get_customer_cleaning_rules,
    get_invoice_cleaning_rules,
)
from tallyhouse.entities.profile import PROFILED_COLUMNS, count_nulls, profile_entities
from tallyhouse.entities.synthesis import SEED_TABLES, synthesize
from tallyhouse.functions.numbers import sum_counts
from tallyhouse.operators.grouping import union_all
from tallyhouse.schemas import ENTITY_SCHEMAS
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.entity_files import (
    CsvLayout,
    read_entity_csv,
    read_entity_file,
    write_entity_csv,
    write_entity_file,
)


def prepare_entity_files(
    spark: SparkSession,
    raw_dir: str,
    base_dir: str,
    as_of: date,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Write cleaned copies of the four raw files, preserving every row and overwriting any existing base files.

    Returns, per table and column, the row and null counts read back from the base file and the changed value count.
    """
    rules = {
        "customers": get_customer_cleaning_rules(HistoryWindow(as_of)),
        "invoices": get_invoice_cleaning_rules(),
    }

    def prepare_table(name: str) -> DataFrame:
        raw_df = read_entity_file(spark, raw_dir, name, layout)
        if name in rules:
            # Read twice below, so materialize to parse the CSV only once.
            raw_df = materialize(raw_df)
        write_entity_file(raw_df.withColumns(rules.get(name, {})), base_dir, name)
        count_dfs = [count_nulls(read_entity_file(spark, base_dir, name))]
        if name in rules:
            count_dfs.append(count_changed_values(raw_df, rules[name]))
        return union_all(count_dfs).withColumn("table_name", F.lit(name))

    by_column = union_all(
        run_concurrently(spark, prepare_table, list(ENTITY_SCHEMAS))
    ).groupBy("table_name", "column_name")
    return by_column.agg(
        *[
            sum_counts(metric).alias(metric)
            for metric in ("row_count", "null_values", "changed_values")
        ]
    )


def profile_entity_files(
    spark: SparkSession, entity_dir: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Profile entity files: row counts, category distributions, failure rate, top failure reasons and mean amounts."""

    def load_table(name: str) -> DataFrame:
        df = read_entity_file(spark, entity_dir, name, layout)
        return (
            materialize(df.select(*PROFILED_COLUMNS[name]))
            if name in PROFILED_COLUMNS
            else df
        )

    names = list(ENTITY_SCHEMAS)
    return profile_entities(
        dict(zip(names, run_concurrently(spark, load_table, names)))
    )


def synthesize_entity_files(
    seed_files: Mapping[str, str],
    output_files: Mapping[str, str],
    prices_df: DataFrame,
    as_of: date,
    size: int | None = None,
    seed: int = 42,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Export synthetic data based on the customer, user and invoice files. Both mappings are table name to path."""
    spark = prices_df.sparkSession

    def load_seed_table(name: str) -> DataFrame:
        return materialize(read_entity_csv(spark, seed_files[name], name, layout))

    seed_tables = dict(
        zip(SEED_TABLES, run_concurrently(spark, load_seed_table, SEED_TABLES))
    )
    tables = synthesize(seed_tables, prices_df, HistoryWindow(as_of), size, seed)
    run_concurrently(
        spark,
        lambda name: write_entity_csv(tables[name], output_files[name], name),
        list(tables),
    )
