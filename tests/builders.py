"""Builders for small test data folders. Each row specifies only the values relevant to its test."""

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import AMOUNT, DATE, TIMESTAMP, TABLE_SCHEMAS

_id_counter = count(1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    name: str, event_ts: str, customer: str = "C1", **overrides: object
) -> dict:
    """Build an event that is valid in all three event tables. Each table ignores columns outside its schema."""
    defaults = {
        "event_id": f"e{next(_id_counter):06d}",
        "event_ts": event_ts,
        "ingested_ts": event_ts,
        "event_name": name,
        "event_version": 1,
        "source_system": "test",
        "environment": "prod",
        "customer_id": customer,
        "user_id": "U1",
        "invoice_id": "I1",
        "payment_id": "P1",
        "attempt_number": 1,
        "amount_usd": "10.00",
    }
    return defaults | overrides


def make_delivery(
    delivery_id: int, batch_id: int, event_id: str | None, **overrides: str | None
) -> dict:
    """Build a delivery that is valid in all three inbox tables, unless ``overrides`` make it invalid."""
    event_fields = {
        column: str(value)
        for column, value in make_event("test_event", "2025-01-02T03:04:05Z").items()
    }
    delivery_metadata = {
        "delivery_id": delivery_id,
        "batch_id": batch_id,
        "received_ts": "2025-01-03",
    }
    return event_fields | delivery_metadata | {"event_id": event_id} | overrides


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Write the rows as the table's newest Parquet file. Timestamps, dates and amounts may be given as strings."""
    schema = TABLE_SCHEMAS[table]
    parsers = {TIMESTAMP: at, DATE: date.fromisoformat, AMOUNT: Decimal}

    def cast_to_schema(row: Mapping) -> dict:
        values = {
            field.name: (parsers.get(field.dataType, str), row.get(field.name))
            for field in schema
        }
        return {
            name: parse(value) if isinstance(value, str) else value
            for name, (parse, value) in values.items()
        }

    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [cast_to_schema(row) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    # Streaming file sources order files by modification time, so set it explicitly to avoid ties.
    mtime = at("2025-01-01").timestamp() + part_number
    os.utime(path, (mtime, mtime))


def create_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data folder with the given rows and return its path. All other tables are empty."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)
