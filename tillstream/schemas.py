"""Explicit schemas for messages and archived tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(28, 2)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the named nullable `fields`."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


ORDER_SCHEMA = struct(
    order_id=STRING,
    store_id=STRING,
    channel=STRING,
    payment_method=STRING,
    order_ts=TIMESTAMP,
    currency=STRING,
    order_total=MONEY,
    items=ArrayType(struct(item_id=STRING, qty=INT, unit_price=MONEY)),
)
PAYMENT_SCHEMA = struct(
    payment_id=STRING,
    order_id=STRING,
    payment_ts=TIMESTAMP,
    status=STRING,
    amount=MONEY,
    method=STRING,
)
CUSTOMER_ORDER_SCHEMA = struct(
    order_id=STRING, customer=STRING, amount=DOUBLE, order_ts=LONG
)
LAB_ORDER_SCHEMA = struct(
    order_id=LONG, event_time=STRING, amount=INT, scenario=STRING, batch_no=INT
)

STORE_SCHEMA = struct(store_id=STRING, city=STRING, region=STRING)
STORE_CHANGE_SCHEMA = struct(STORE_SCHEMA, change_id=LONG, changed_at=TIMESTAMP)
MENU_ITEM_SCHEMA = struct(
    item_id=STRING, item_name=STRING, category=STRING, price=MONEY
)

# Ingestion metadata: a landed message's source and its timestamp at each hop.
DELIVERY = struct(
    file_name=STRING,
    line_no=LONG,
    landed_at=TIMESTAMP,
    partition_no=LONG,
    offset_no=LONG,
    produced_at=TIMESTAMP,
    consumed_at=TIMESTAMP,
)
LANDING_LINE_SCHEMA = struct(
    file_name=STRING, line_no=LONG, folder=STRING, line_text=STRING, landed_at=TIMESTAMP
)
BROKER_RECORD_SCHEMA = struct(
    record_key=BINARY,
    record_value=BINARY,
    partition_no=LONG,
    offset_no=LONG,
    produced_at=TIMESTAMP,
)

ARCHIVE_TABLE_SCHEMAS = {
    "order_events": struct(ORDER_SCHEMA, DELIVERY),
    "payment_events": struct(PAYMENT_SCHEMA, DELIVERY),
    "landing_lines": LANDING_LINE_SCHEMA,
    "topic_records": struct(BROKER_RECORD_SCHEMA, topic=STRING),
    "customer_records": BROKER_RECORD_SCHEMA,
    "offset_commits": struct(
        group_id=STRING,
        topic=STRING,
        partition_no=LONG,
        next_offset=LONG,
        committed_at=TIMESTAMP,
    ),
    "lab_orders": LAB_ORDER_SCHEMA,
    "stores": STORE_SCHEMA,
    "store_changes": STORE_CHANGE_SCHEMA,
    "menu_items": MENU_ITEM_SCHEMA,
    "ingest_runs": struct(
        run_id=LONG, started_at=TIMESTAMP, finished_at=TIMESTAMP, outcome=STRING
    ),
    "message_schemas": struct(schema_id=LONG, schema_json=STRING),
}


@dataclass(frozen=True)
class MessageKind:
    """A JSON message type. `name` is both its Kafka topic and its landing directory."""

    name: str
    schema: StructType
    time_field: str


ORDERS = MessageKind("orders", ORDER_SCHEMA, "order_ts")
PAYMENTS = MessageKind("payments", PAYMENT_SCHEMA, "payment_ts")
MESSAGE_KINDS = (ORDERS, PAYMENTS)
MESSAGE_TOPICS = tuple(kind.name for kind in MESSAGE_KINDS)
