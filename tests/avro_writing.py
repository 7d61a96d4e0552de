"""A minimal Avro encoder for building the input records of decoding tests."""

import json
import struct
from datetime import UTC, datetime, timedelta

MONEY_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}
TIMESTAMP_MILLIS_TYPE = {"type": "long", "logicalType": "timestamp-millis"}


def record_schema(name: str, **fields) -> dict:
    """Build an Avro record schema in which every field is nullable."""
    nullable_fields = [
        {"name": field, "type": ["null", avro_type]}
        for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": nullable_fields}


def _items_schema(qty_type: str) -> dict:
    line_schema = record_schema(
        "Line", item_id="string", qty=qty_type, unit_price=MONEY_TYPE
    )
    return {"type": "array", "items": ["null", line_schema]}


# Two synthetic versions of the order schema, keyed by schema id.
WRITER_SCHEMAS = {
    1: record_schema(
        "Order",
        order_id="string",
        order_ts=TIMESTAMP_MILLIS_TYPE,
        currency="string",
        items=_items_schema("int"),
    ),
    70000: record_schema(
        "Order",
        items=_items_schema("long"),
        coupon_code="string",
        order_total=MONEY_TYPE,
        order_id="string",
    ),
}
SCHEMA_ROWS = [
    {"schema_id": schema_id, "schema_json": json.dumps(schema)}
    for schema_id, schema in WRITER_SCHEMAS.items()
]


def encode_framed_message(schema_id: int, message: dict) -> bytes:
    """Encode `message` as a record value: magic byte, schema id and Avro payload."""
    return struct.pack(">bI", 0, schema_id) + encode(message, WRITER_SCHEMAS[schema_id])


def encode_varint(number: int) -> bytes:
    """Encode a long as a zigzag varint."""
    remaining = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def encode(value, schema) -> bytes:
    """Serialize `value` using Avro's binary encoding."""
    if isinstance(schema, list):
        return (
            encode_varint(0)
            if value is None
            else encode_varint(1) + encode(value, schema[1])
        )
    if schema in ("int", "long"):
        return encode_varint(value)
    if schema == "string":
        return encode_varint(len(value.encode())) + value.encode()
    if schema == TIMESTAMP_MILLIS_TYPE:
        return encode_varint(
            (value - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)
        )
    if schema == MONEY_TYPE:
        return encode_varint(8) + int(value * 100).to_bytes(8, signed=True)
    if schema["type"] == "array":
        elements = b"".join(encode(element, schema["items"]) for element in value)
        return (encode_varint(len(value)) + elements if value else b"") + encode_varint(
            0
        )
    return b"".join(
        encode(value.get(field["name"]), field["type"]) for field in schema["fields"]
    )
