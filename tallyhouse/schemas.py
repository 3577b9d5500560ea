"""Explicit schemas for the entity files, event logs and inboxes. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(12, 2)
AMOUNT_TOTAL = DecimalType(22, 2)


def _required_fields(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def _optional_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


@dataclass(frozen=True)
class EventLog:
    """Definition of an insert-only event log. Non-nullable schema fields are required on every event."""

    name: str
    inbox_name: str
    schema: StructType

    @property
    def event_fields(self) -> list[StructField]:
        """The producer-supplied fields: all except ``ingested_ts``, which is set at ingestion."""
        return [field for field in self.schema if field.name != "ingested_ts"]

    @property
    def event_columns(self) -> list[str]:
        return [field.name for field in self.event_fields]

    @property
    def inbox_schema(self) -> StructType:
        """Delivery metadata (arrival sequence, batch, receipt time) plus the event fields as unvalidated strings."""
        metadata_fields = _optional_fields(
            delivery_id=LONG, batch_id=LONG, received_ts=TIMESTAMP
        )
        return StructType(
            metadata_fields
            + _optional_fields(**dict.fromkeys(self.event_columns, STRING))
        )


_ENVELOPE_FIELDS = _required_fields(
    event_id=STRING,
    event_ts=TIMESTAMP,
    ingested_ts=TIMESTAMP,
    event_name=STRING,
    event_version=INT,
    source_system=STRING,
    environment=STRING,
    customer_id=STRING,
)

BILLING_LOG = EventLog(
    "billing_events",
    "billing_inbox",
    StructType(
        _ENVELOPE_FIELDS
        + _optional_fields(user_id=STRING, subscription_id=STRING, invoice_id=STRING)
        + _optional_fields(
            plan_id=STRING,
            old_plan_id=STRING,
            new_plan_id=STRING,
            amount_usd=AMOUNT,
            raw_payload=STRING,
        )
    ),
)
PAYMENT_LOG = EventLog(
    "payment_events",
    "payment_inbox",
    StructType(
        _ENVELOPE_FIELDS
        + _optional_fields(user_id=STRING)
        + _required_fields(
            invoice_id=STRING, payment_id=STRING, attempt_number=INT, amount_usd=AMOUNT
        )
        + _optional_fields(status=STRING, failure_reason=STRING, raw_payload=STRING)
    ),
)
PRODUCT_LOG = EventLog(
    "product_events",
    "product_inbox",
    StructType(
        _ENVELOPE_FIELDS
        + _required_fields(user_id=STRING)
        + _optional_fields(
            session_id=STRING, feature_name=STRING, feature_action=STRING
        )
        + _optional_fields(
            channel=STRING, device=STRING, country=STRING, raw_payload=STRING
        )
    ),
)
EVENT_LOGS = (BILLING_LOG, PAYMENT_LOG, PRODUCT_LOG)

# Schemas of the raw entity exports, before cleaning. The first column of each is the primary key.
ENTITY_SCHEMAS = {
    "customers": StructType(
        _optional_fields(
            customer_id=STRING,
            country=STRING,
            channel=STRING,
            signup_date=STRING,
            plan_id=STRING,
            team_size=DOUBLE,
        )
        + _optional_fields(
            industry=STRING,
            device_preference=STRING,
            engagement_score=DOUBLE,
            churn_propensity=DOUBLE,
        )
    ),
    "app_users": StructType(
        _optional_fields(
            user_id=STRING, customer_id=STRING, user_role=STRING, created_date=DATE
        )
    ),
    "subscriptions": StructType(
        _optional_fields(
            subscription_id=STRING,
            customer_id=STRING,
            plan_id=STRING,
            start_date=DATE,
            status=STRING,
        )
    ),
    "invoices": StructType(
        _optional_fields(
            invoice_id=STRING,
            subscription_id=STRING,
            customer_id=STRING,
            invoice_date=DATE,
        )
        + _optional_fields(
            plan_id=STRING, country=STRING, channel=STRING, amount_usd=AMOUNT
        )
        + _optional_fields(
            attempts=DOUBLE,
            final_status=STRING,
            failure_reason=STRING,
            refund_flag=INT,
            chargeback_flag=INT,
        )
    ),
}
ENTITY_ID_COLUMNS = {name: schema.names[0] for name, schema in ENTITY_SCHEMAS.items()}

TABLE_SCHEMAS = {
    "plan_prices": StructType(_required_fields(plan_id=STRING, price_usd=AMOUNT)),
    **ENTITY_SCHEMAS,
    **{log.name: log.schema for log in EVENT_LOGS},
    **{log.inbox_name: log.inbox_schema for log in EVENT_LOGS},
}
