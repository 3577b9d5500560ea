"""Validate deliveries before ingestion, parsing valid rows into events and reporting errors for invalid ones.

The rules are derived from the log's schema. Unknown event names and duplicate ids are not validation errors.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.functions.parsing import parse_amount, parse_instant, parse_int
from tallyhouse.functions.payloads import is_json, nan_to_json_null
from tallyhouse.schemas import AMOUNT, TIMESTAMP, INT, STRING, EventLog

PROBLEMS_FIELD = StructField(
    "problems",
    ArrayType(
        StructType(
            [
                StructField(name, STRING)
                for name in ("column_name", "problem", "bad_value")
            ]
        )
    ),
)

_PARSERS = {TIMESTAMP: parse_instant, INT: parse_int, AMOUNT: parse_amount}


@dataclass(frozen=True)
class DeliveryValidator:
    """Classifies every delivery for ``log`` as either valid or rejected.

    Batch exports come from tools that write missing numbers as unquoted ``NaN``. With ``repair_nan`` these are
    converted to JSON null; otherwise the payload is invalid JSON and the delivery is rejected.
    """

    log: EventLog
    repair_nan: bool

    def valid(self, deliveries: DataFrame) -> DataFrame:
        """Return the valid deliveries, cast to the log's column types."""
        return self.typed(deliveries.filter(self._first_problem().isNull()))

    def rejected(self, deliveries: DataFrame) -> DataFrame:
        """Return the raw invalid deliveries, with each column's validation error listed in ``problems``."""
        error_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                error.alias("problem"),
                F.col(name).alias("bad_value"),
            )
            for name, error in self._problems.items()
        ]
        errors = F.filter(
            F.array(*error_structs), lambda entry: entry["problem"].isNotNull()
        )
        return deliveries.filter(self._first_problem().isNotNull()).withColumn(
            PROBLEMS_FIELD.name, errors
        )

    def typed(self, deliveries: DataFrame) -> DataFrame:
        """Parse already validated deliveries into events, keeping ``delivery_id`` and ``batch_id``."""
        parsed_columns = [value.alias(name) for name, value in self._values.items()]
        return deliveries.select("delivery_id", "batch_id", *parsed_columns)

    @cached_property
    def _values(self) -> dict[str, Column]:
        columns = {field.name: F.col(field.name) for field in self.log.event_fields}
        for field in self.log.event_fields:
            if field.dataType in _PARSERS:
                columns[field.name] = _PARSERS[field.dataType](columns[field.name])
        if self.repair_nan:
            columns["raw_payload"] = nan_to_json_null(columns["raw_payload"])
        return columns

    @cached_property
    def _problems(self) -> dict[str, Column]:
        """Map each validated column to an expression that evaluates to ``missing``, ``malformed`` or null."""
        errors = {}
        for field in self.log.event_fields:
            parsed_value = self._values[field.name]
            null_check = F.when(
                F.isnull(field.name), None if field.nullable else "missing"
            )
            if field.name == "raw_payload":
                errors[field.name] = null_check.when(
                    ~is_json(parsed_value), "malformed"
                )
            elif field.dataType in _PARSERS:
                errors[field.name] = null_check.when(parsed_value.isNull(), "malformed")
            elif not field.nullable:
                errors[field.name] = null_check
        return errors

    def _first_problem(self) -> Column:
        return F.coalesce(*self._problems.values())
