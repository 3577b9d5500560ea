"""Ingest a small number of events from Python objects, for example for corrections or smoke tests."""

import json
from collections.abc import Mapping, Sequence

from tallyhouse.ingest.intake import deduplicate_deliveries
from tallyhouse.ingest.validation import DeliveryValidator
from tallyhouse.schemas import EventLog
from tallyhouse.sources.event_store import EventStore


def submit_events(
    store: EventStore, log: EventLog, events: Sequence[Mapping[str, object]]
) -> int:
    """Submit the events as one batch and return the number of new event ids inserted.

    Raises ``ValueError`` with details and inserts nothing if any event is invalid. Each call writes a file, so use an
    inbox for bulk loads.
    """
    if unknown_columns := {name for event in events for name in event} - set(
        log.event_columns
    ):
        raise ValueError(f"{log.name} takes no {', '.join(sorted(unknown_columns))}.")
    rows = [
        {"delivery_id": index}
        | {name: _to_optional_str(value) for name, value in event.items()}
        for index, event in enumerate(events)
    ]
    deliveries = store.spark.createDataFrame(rows, log.inbox_schema)
    validator = DeliveryValidator(log, repair_nan=True)
    if invalid_row := validator.rejected(deliveries).first():
        error_details = ", ".join(
            f"{error.column_name} is {error.problem}" for error in invalid_row.problems
        )
        raise ValueError(f"Event {invalid_row.delivery_id}: {error_details}.")
    return store.appended_at(
        log, store.append(log, deduplicate_deliveries(validator.typed(deliveries)))
    ).count()


def _to_optional_str(value: object) -> str | None:
    if isinstance(value, Mapping):
        return json.dumps(value, default=str)
    return None if value is None else str(value)
