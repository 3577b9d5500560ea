"""End-to-end tests for routine CLI workflows."""

from datetime import date

import pytest

from tallyhouse.cli import EXIT_DATA_QUALITY_FAILURE, main
from tallyhouse.reports import discover_queries, parse_options
from tallyhouse.schemas import ENTITY_SCHEMAS
from tallyhouse.sources.entity_files import write_entity_file
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql


def test_builds_report_from_raw_files(spark, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    raw_dir, base_dir, store_dir, report_dir = [
        str(tmp_path / name) for name in ("raw", "base", "store", "report")
    ]
    for name in ENTITY_SCHEMAS:
        write_entity_file(read_table(spark, data_dir, name), raw_dir, name)

    assert main(["prepare", raw_dir, base_dir, "--as-of", "2024-12-31"]) == 0
    assert main(["bootstrap", store_dir]) == 0
    assert main(["load-billing", store_dir, base_dir]) == 0
    assert main(["load-payments", store_dir, f"{base_dir}/invoices.csv"]) == 0
    assert main(["ingest", store_dir, "product", data_dir]) == EXIT_DATA_QUALITY_FAILURE
    assert "refused batches: " in capsys.readouterr().out
    assert main(["build", store_dir]) == 0

    all_passed = all(run_sql("{{quality_report}}", store_dir)["passed"].to_pylist())
    assert main(["check", store_dir]) == (
        0 if all_passed else EXIT_DATA_QUALITY_FAILURE
    )
    assert (
        main(
            [
                "query",
                store_dir,
                "highest_risk_customers",
                "--set",
                "top=5",
                "--output",
                report_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(report_dir),
        run_sql("FROM {{highest_risk_customers}} WHERE risk_rank <= 5", store_dir),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("refresh", "incremental/customer_360"), ("follow", "live/engagement")],
)
def test_incremental_and_live_tables_can_be_exported(
    spark, data_root, tmp_path, job, table
):
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "export")
    name = table.split("/")[1]
    assert main(["bootstrap", store_dir, "--history", str(data_root / "sf0.001")]) == 0
    assert main([job, store_dir, name]) == 0
    assert main(["show", store_dir, table, "--output", export_dir]) == 0
    assert_same_rows(
        spark.read.parquet(export_dir).drop("last_load"),
        run_sql("{{" + name + "}}", store_dir),
    )


def test_showing_unbuilt_mart_is_a_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["show", str(tmp_path), "engagement"])
    assert "has not been built yet" in capsys.readouterr().err


def test_option_types_are_inferred_from_defaults():
    queries = discover_queries()
    assert parse_options(queries["cap_users"], ["caps=5,10", "seed=1"]) == {
        "caps": (5, 10),
        "seed": 1,
    }
    assert parse_options(queries["clean_customers"], ["as_of=2025-03-31"]) == {
        "as_of": date(2025, 3, 31)
    }
    with pytest.raises(ValueError, match="no option colour"):
        parse_options(queries["cap_users"], ["colour=red"])


def test_every_query_is_listed_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
