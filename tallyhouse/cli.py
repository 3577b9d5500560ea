"""Command-line interface with one subcommand per job, for scheduled or interactive use.

The exit code is 0 on success, 1 on job failure, 2 on a usage error, and 3 if the job completed but data quality
checks failed or batches were rejected.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.synthesis import SEED_TABLES
from tallyhouse.ingest.history import bootstrap
from tallyhouse.ingest.intake import ingest_batches, summarise_receipts
from tallyhouse.marts.warehouse import MARTS, Warehouse
from tallyhouse.plans import entity_files, loading
from tallyhouse.plans.cycle import run_cycle
from tallyhouse.plans.dashboard import SUMMARIES, publish_dashboard
from tallyhouse.plans.refresh import INCREMENTAL_MARTS
from tallyhouse.quality.report import QualityResult, check_warehouse
from tallyhouse.reports import discover_queries, parse_options, get_query_options
from tallyhouse.schemas import BILLING_LOG, ENTITY_SCHEMAS, PAYMENT_LOG, PRODUCT_LOG
from tallyhouse.session import build_session
from tallyhouse.sources.entity_files import CsvLayout, get_entity_path
from tallyhouse.sources.event_store import EventStore
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import FORMAT_OPTIONS, read_table
from tallyhouse.sources.versioned import VersionStore
from tallyhouse.streaming.alerts import CHURN_ALERTS, read_alerts, start_churn_alerts
from tallyhouse.streaming.ingest import start_ingest
from tallyhouse.streaming.live_tables import LIVE_TABLES
from tallyhouse.streaming.runner import TriggerConfig

EVENT_LOGS = {"billing": BILLING_LOG, "payment": PAYMENT_LOG, "product": PRODUCT_LOG}
STREAMING_TABLES = (*LIVE_TABLES, CHURN_ALERTS)
MAX_DISPLAY_ROWS = 100
EXIT_DATA_QUALITY_FAILURE = 3


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.error(str(error))


def _cmd_prepare(args: argparse.Namespace) -> None:
    """Clean raw entity CSV files and write the results as base files."""
    spark = build_session(args.master)
    _write_or_show(
        entity_files.prepare_entity_files(
            spark, args.raw_dir, args.base_dir, args.as_of, _create_csv_layout(args)
        ),
        args,
    )


def _cmd_profile(args: argparse.Namespace) -> None:
    """Profile a directory of entity CSV files."""
    _write_or_show(
        entity_files.profile_entity_files(
            build_session(args.master), args.entity_dir, _create_csv_layout(args)
        ),
        args,
    )


def _cmd_synthesize(args: argparse.Namespace) -> None:
    """Export a synthetic dataset modelled on a directory of entity CSV files."""
    layout = _create_csv_layout(args)
    prices = read_table(build_session(args.master), args.price_dir, "plan_prices")
    seed_files = {
        name: get_entity_path(args.entity_dir, name, layout) for name in SEED_TABLES
    }
    output_paths = {
        name: get_entity_path(args.output_dir, name) for name in ENTITY_SCHEMAS
    }
    entity_files.synthesize_entity_files(
        seed_files, output_paths, prices, args.as_of, args.size, args.seed, layout
    )


def _cmd_bootstrap(args: argparse.Namespace) -> None:
    """Create the event logs if they do not exist, and optionally backfill them from exported history."""
    store = _create_store(args).create_logs()
    if args.history:
        bootstrap(store, args.history)


def _cmd_load_billing(args: argparse.Namespace) -> None:
    """Load subscriptions and invoices into the billing log."""
    sources = [args.only] if args.only else loading.BILLING_SOURCES
    loading.load_billing_events(
        _create_store(args), args.entity_dir, sources, _create_csv_layout(args)
    )


def _cmd_load_payments(args: argparse.Namespace) -> None:
    """Load payment attempts and outcomes from an invoice file into the payment log."""
    loading.load_payment_events(
        _create_store(args), args.invoice_file, _create_csv_layout(args)
    )


def _cmd_load_product(args: argparse.Namespace) -> None:
    """Draw sessions, feature use and cancel intents for a file of users, and load them into the product log."""
    loading.load_product_events(
        _create_store(args),
        args.customer_file,
        args.user_file,
        args.as_of,
        args.seed,
        _create_csv_layout(args),
    )


def _cmd_ingest(args: argparse.Namespace) -> int:
    """Ingest an inbox into its event log in atomic batches."""
    store = _create_store(args)
    log = EVENT_LOGS[args.log]
    inbox_df = read_table(store.spark, args.inbox_dir, log.inbox_name, args.format)
    totals = summarise_receipts(ingest_batches(store, log, inbox_df))
    print(
        ", ".join(
            f"{name.replace('_', ' ')}: {count}" for name, count in totals.items()
        )
    )
    return EXIT_DATA_QUALITY_FAILURE if totals["refused_batches"] else 0


def _cmd_stream_ingest(args: argparse.Namespace) -> None:
    """Stream records from an inbox into its event log as they arrive."""
    start_ingest(
        _create_store(args),
        EVENT_LOGS[args.log],
        args.inbox_dir,
        _create_trigger_settings(args),
        args.format,
    ).awaitTermination()


def _cmd_build(args: argparse.Namespace) -> None:
    """Publish the staging views and rebuild the marts."""
    _create_warehouse(args).build(
        args.mart or list(MARTS), None if args.mart else SUMMARIES
    )


def _cmd_cycle(args: argparse.Namespace) -> int:
    """Ingest all three inboxes, rebuild and test the marts, and show the months that were restated."""
    result = run_cycle(_create_warehouse(args), args.inbox_dir, args.format, SUMMARIES)
    _write_or_show(result.restatements, args)
    return _get_exit_code(result.quality) or (
        EXIT_DATA_QUALITY_FAILURE if result.refused_batches else 0
    )


def _cmd_dashboard(args: argparse.Namespace) -> None:
    """Publish dashboard metrics from the latest full build."""
    _write_or_show(publish_dashboard(_create_warehouse(args)), args)


def _cmd_check(args: argparse.Namespace) -> int:
    """Run data quality checks on the views and the built marts."""
    return _get_exit_code(check_warehouse(_create_warehouse(args)))


def _cmd_run(args: argparse.Namespace) -> int:
    """Load entity files, then build and test the warehouse."""
    warehouse = _create_warehouse(args)
    product_events = (
        read_table(warehouse.store.spark, args.product_dir, PRODUCT_LOG.name)
        if args.product_dir
        else None
    )
    return _get_exit_code(
        loading.build_marts_from_entity_files(
            warehouse, args.entity_dir, product_events, _create_csv_layout(args)
        )
    )


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Merge newly ingested events into an incremental mart."""
    merged = INCREMENTAL_MARTS[args.mart](_create_store(args), args.store).refresh(
        args.until
    )
    print("Merged a new load." if merged else "Already up to date.")


def _cmd_follow(args: argparse.Namespace) -> None:
    """Run a streaming query that updates a live table or the churn alerts from the event logs."""
    start_stream = (
        start_churn_alerts
        if args.table == CHURN_ALERTS
        else LIVE_TABLES[args.table].start
    )
    start_stream(
        build_session(args.master),
        args.store,
        args.store,
        _create_trigger_settings(args),
    ).awaitTermination()


def _cmd_show(args: argparse.Namespace) -> None:
    """Show or export a stored table: a built mart sorted by its grain, an incremental mart or a live table."""
    store = _create_store(args)
    table_type, _, name = args.table.rpartition("/")
    if table_type == "incremental":
        df = INCREMENTAL_MARTS[name](store, args.store).read()
    elif table_type == "live" and name == CHURN_ALERTS:
        df = read_alerts(store.spark, args.store)
    elif table_type == "live":
        df = LIVE_TABLES[name].table(store.spark, args.store).read()
    else:
        df = Warehouse(store, args.store).read_sorted(name)
    _write_or_show(df, args)


def _cmd_superseded(args: argparse.Namespace) -> None:
    """List a versioned table's superseded directories, which readers no longer need."""
    for folder in VersionStore(
        Folder(build_session(args.master), args.table_dir)
    ).superseded():
        print(folder.path)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a report, audit or model on a store or any other data directory."""
    query = discover_queries()[args.name]
    options = parse_options(query, args.set)
    _write_or_show(query(build_session(args.master), args.data_dir, **options), args)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the available queries and their options."""
    for name, query in discover_queries().items():
        options = (
            f" Options: {', '.join(get_query_options(query))}."
            if get_query_options(query)
            else ""
        )
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}{options}")


def _create_store(args: argparse.Namespace) -> EventStore:
    return EventStore(build_session(args.master), args.store, args.database)


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_store(args), args.store)


def _create_csv_layout(args: argparse.Namespace) -> CsvLayout:
    return CsvLayout(args.file_name, quoted_line_breaks=not args.one_line_rows)


def _create_trigger_settings(args: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(args.interval, args.files_per_batch)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.orderBy(*map(F.asc_nulls_last, args.order_by or df.columns)).show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def _get_exit_code(result: QualityResult) -> int:
    if result.passed:
        return 0
    result.report.filter("NOT passed").show(result.failed_checks, truncate=False)
    return EXIT_DATA_QUALITY_FAILURE


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--database", help="catalog database in which to publish logs, views and marts"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        help="new folder for all rows as Parquet; without it the first rows are shown",
    )
    output_opts.add_argument(
        "--order-by", action="append", metavar="COLUMN", help="order of the shown rows"
    )
    trigger_opts = argparse.ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--interval",
        help='keep running, e.g. every "1 minute"; without it, catch up and stop',
    )
    trigger_opts.add_argument(
        "--files-per-batch",
        type=int,
        help="most files of each input in one micro-batch",
    )
    csv_opts = argparse.ArgumentParser(add_help=False)
    csv_opts.add_argument(
        "--file-name",
        default=CsvLayout.file_name,
        help="the files' names, e.g. base_{table}.csv",
    )
    csv_opts.add_argument(
        "--one-line-rows",
        action="store_true",
        help="no value has a line break, so files can be split",
    )
    as_of_opts = argparse.ArgumentParser(add_help=False)
    as_of_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="last day of the history window",
    )
    seed_opts = argparse.ArgumentParser(add_help=False, parents=[as_of_opts])
    seed_opts.add_argument(
        "--seed", type=int, default=42, help="the same seed gives the same rows"
    )

    def add_command(
        name: str,
        handler: Callable,
        *path_args: str,
        parents: Sequence[argparse.ArgumentParser] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command(
        "prepare",
        _cmd_prepare,
        "raw_dir",
        "base_dir",
        parents=[output_opts, csv_opts, as_of_opts],
    )
    synthesize = add_command(
        "synthesize",
        _cmd_synthesize,
        "entity_dir",
        "price_dir",
        "output_dir",
        parents=[csv_opts, seed_opts],
    )
    synthesize.add_argument(
        "--size",
        type=int,
        help="number of customers; by default the input's, at least 25,000",
    )
    add_command("profile", _cmd_profile, "entity_dir", parents=[output_opts, csv_opts])
    add_command("bootstrap", _cmd_bootstrap, "store").add_argument(
        "--history", help="data folder with the three logs"
    )
    load_billing = add_command(
        "load-billing", _cmd_load_billing, "store", "entity_dir", parents=[csv_opts]
    )
    load_billing.add_argument("--only", choices=loading.BILLING_SOURCES)
    add_command(
        "load-payments", _cmd_load_payments, "store", "invoice_file", parents=[csv_opts]
    )
    add_command(
        "load-product",
        _cmd_load_product,
        "store",
        "customer_file",
        "user_file",
        parents=[csv_opts, seed_opts],
    )
    batch_ingest = add_command("ingest", _cmd_ingest, "store")
    for ingest in batch_ingest, add_command(
        "stream-ingest", _cmd_stream_ingest, "store", parents=[trigger_opts]
    ):
        ingest.add_argument("log", choices=EVENT_LOGS)
        ingest.add_argument("inbox_dir", help="data folder with the log's inbox")
        ingest.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    add_command("build", _cmd_build, "store").add_argument(
        "--mart", action="append", choices=MARTS, help="by default all"
    )
    add_command("check", _cmd_check, "store")
    cycle = add_command(
        "cycle", _cmd_cycle, "store", "inbox_dir", parents=[output_opts]
    )
    cycle.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    add_command("dashboard", _cmd_dashboard, "store", parents=[output_opts])
    run = add_command("run", _cmd_run, "store", "entity_dir", parents=[csv_opts])
    run.add_argument("--product-dir", help="data folder with product events")
    refresh = add_command("refresh", _cmd_refresh, "store")
    refresh.add_argument("mart", choices=INCREMENTAL_MARTS)
    refresh.add_argument(
        "--until",
        type=_parse_timestamp,
        help="merge only events ingested before this time (UTC)",
    )
    add_command("follow", _cmd_follow, "store", parents=[trigger_opts]).add_argument(
        "table", choices=STREAMING_TABLES
    )
    table_names = [
        *MARTS,
        *[f"incremental/{name}" for name in INCREMENTAL_MARTS],
        *[f"live/{name}" for name in STREAMING_TABLES],
    ]
    add_command("show", _cmd_show, "store", parents=[output_opts]).add_argument(
        "table", choices=table_names
    )
    add_command("superseded", _cmd_superseded, "table_dir")
    query = add_command("query", _cmd_query, "data_dir", parents=[output_opts])
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="e.g. cutoff=2025-04-01",
    )
    add_command("list", _cmd_list)
    return parser
