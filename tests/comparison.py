"""Helpers for inspecting results and query plans, and for comparing results with DuckDB SQL on the same data."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.sql_definitions import expand_includes


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over views of the tables in ``data_dir``, expanding any included SQL definitions."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(expand_includes(statement)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def format_rows(df: DataFrame) -> list[str]:
    """Format each row as space-separated values, preserving row order, for comparison with a hand-written table."""
    return [" ".join(map(str, row.values())) for row in df.toArrow().to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a shuffle-free query and sum a metric, such as rows or files read, across its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())
    )


@contextmanager
def scans_in_writes() -> Iterator[Callable[[str], int]]:
    """Capture the plans of Parquet writes in the block, and yield a function counting scan nodes that contain a string."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield lambda text: sum(
            ") Scan " in node and text in node
            for plan in plans
            for node in plan.split("\n\n")
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, type_names))


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, f"{value:024.6f}" if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
