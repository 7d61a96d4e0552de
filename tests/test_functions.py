"""Tests for column expressions. All malformed text and binary inputs are synthetic."""

import json
import struct as binary
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.avro_writing import (
    TIMESTAMP_MILLIS_TYPE,
    MONEY_TYPE,
    SCHEMA_ROWS,
    WRITER_SCHEMAS,
    encode,
    encode_framed_message,
    record_schema,
    encode_varint,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.messages import Feed, at, order, record, values
from tillstream.functions.avro import decode_avro
from tillstream.functions.columns import floor_div
from tillstream.functions.json_messages import (
    infer_field_types,
    parse_raw_fields,
    cast_fields,
)
from tillstream.functions.times import (
    MINUTE,
    time_bucket_start,
    business_date,
    from_epoch_millis,
    parse_iso_instant,
    parse_utc_clock,
)
from tillstream.plans.ingest.avro_orders import (
    COMMON_ORDER_SCHEMA,
    parse_and_validate_avro_orders,
)
from tillstream.plans.messages import hash_order, build_order_value_columns
from tillstream.schemas import (
    BINARY,
    CUSTOMER_ORDER_SCHEMA,
    DOUBLE,
    LONG,
    ORDER_SCHEMA,
    STRING,
    struct,
)


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    """Assert that `column_fn` maps each key of `expected` to its value."""
    input_df = spark.createDataFrame(
        [(key,) for key in expected], f"input {input_type}"
    )
    results = input_df.select(column_fn(F.col("input"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, results, strict=True)) == expected


def test_parse_iso_instant_requires_valid_timestamp_with_offset(spark):
    expected = {
        "2026-03-13T15:30:07.534+05:30": at("10:00:07.534"),
        "2026-03-13T10:00:00Z": at("10:00"),
        "2026-03-13T15:30+05:30": at("10:00"),
        "2026-03-13T10:00Z": at("10:00"),
        "2026-03-13T10:00.5Z": None,
        "2026-03-13T10:00:00": None,
        "2026-03-13 10:00:00Z": None,
        "2026-02-30T10:00:00Z": None,
        "2026-03-13T10:00:00Z\n": None,
        None: None,
    }
    assert_maps(spark, parse_iso_instant, expected)


def test_naive_timestamps_are_parsed_strictly_as_utc(spark):
    expected = {"2026-03-13 10:00:00": at("10:00")}
    expected |= dict.fromkeys(
        ["2026-3-13 10:00:00", "2026-03-13 25:00:00", "2026-03-13", ""]
    )
    assert_maps(spark, parse_utc_clock, expected)


def test_from_epoch_millis_is_exact_and_returns_null_on_overflow(spark):
    expected = {1773396000001: at("10:00:00.001"), 2**63 - 1: None, -(2**63): None}
    assert_maps(spark, from_epoch_millis, expected, "long")


def test_time_buckets_and_business_dates_are_start_inclusive(spark):
    before_boundary = at("18:30") - timedelta(milliseconds=1)
    expected_buckets = {at("18:30"): at("18:30"), before_boundary: at("18:29")}
    assert_maps(
        spark, lambda ts: time_bucket_start(ts, MINUTE), expected_buckets, "timestamp"
    )
    expected_dates = {
        at("18:30"): date(2026, 3, 14),
        before_boundary: date(2026, 3, 13),
    }
    assert_maps(spark, business_date, expected_dates, "timestamp")


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    expected = {number: number // 50 for number in (-51, -50, -1, 0, 49, 2**62 + 49)}
    assert_maps(spark, lambda number: floor_div(number, 50), expected, "long")


def test_order_totals_ignore_nulls(orders):
    items = [
        {"qty": 3, "unit_price": Decimal("0.10")},
        {"qty": -1},
        {"unit_price": 5},
        None,
    ]
    orders.deliver(order("A", "10:00", items=items), order("B", "10:00", items=None))
    assert values(orders.read().select("order_id", *build_order_value_columns())) == [
        ("A", Decimal("0.30"), 2),
        ("B", 0, 0),
    ]


def test_order_hashes_match_only_for_identical_messages(orders):
    variations = [
        {},
        {"channel": ""},
        {"channel": "UPI"},
        {"payment_method": "UPI"},
        {"order_ts": at("10:00:00.000001")},
    ]
    item_lists = (None, [], [None], [{}], [{"qty": 1}, {}], [{}, {"qty": 1}])
    variations += [{"items": items} for items in item_lists]
    orders.deliver(*(order("A", "10:00", **fields) for fields in variations * 2))
    assert values(orders.read().groupBy(hash_order()).count(), "count") == [2] * len(
        variations
    )


def test_parse_raw_fields_requires_exactly_one_json_object(spark):
    valid = [
        "{}",
        ' {"order_id": "A"}\t',
        '{\n"items": "wrong shape"}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        '{"order_id": "A"',
        "{} {}",
        "{},{}",
        "{} x",
        "{'a': 1}",
        "[{}]",
        "null",
        "7",
        "",
    ]
    invalid += ["{},null]} x", '{},{"_seal": "0"}]}', '{}],"values":[{}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda text: parse_raw_fields(text, ORDER_SCHEMA).isNotNull(), expected
    )


def test_cast_fields_nulls_only_invalid_fields(spark):
    null_row = dict.fromkeys(CUSTOMER_ORDER_SCHEMA.names)
    expected = {
        '{"customer": " Zoë", "amount": 3, "order_ts": "5"}': {
            "customer": " Zoë",
            "amount": 3.0,
        },
        '{"amount": "3", "order_ts": 9007199254740993}': {"order_ts": 2**53 + 1},
        '{"order_id": {"x": 1}, "customer": "{\\"x\\":1}"}': {"customer": '{"x":1}'},
        '{"order_id": 12, "customer": ["a"]}': {"order_id": "12"},
        '{"ORDER_ID": "A", "amount": true, "order_ts": 1.5}': {},
    }
    assert_maps(
        spark,
        lambda text: F.struct(
            *cast_fields(
                parse_raw_fields(text, CUSTOMER_ORDER_SCHEMA), CUSTOMER_ORDER_SCHEMA
            )
        ),
        {text: null_row | fields for text, fields in expected.items()},
    )


def test_cast_fields_preserves_item_order_and_nulls_invalid_values(spark):
    expected = {
        '{"items": []}': [],
        '{"items": "n/a"}': None,
        '{"items": [{"qty": 2.5, "unit_price": 1e2}, null, {"item_id": "x", "qty": true}]}': [
            {"item_id": None, "qty": None, "unit_price": 100},
            None,
            {"item_id": "x", "qty": None, "unit_price": None},
        ],
        '{"items": [{"qty": 3000000000, "unit_price": "n/a"}]}': [
            {"item_id": None, "qty": None, "unit_price": None}
        ],
    }
    assert_maps(
        spark,
        lambda text: cast_fields(parse_raw_fields(text, ORDER_SCHEMA), ORDER_SCHEMA)[
            -1
        ],
        expected,
    )


def test_field_types_are_inferred_from_json_values(spark):
    expected = {
        '{"a": "1", "b": 1, "c": "{}", "d": {}}': [
            "string",
            "number",
            "string",
            "object",
        ],
        '{"a": "\\"", "b": [1], "c": null, "d": false}': [
            "string",
            "array",
            "null",
            "boolean",
        ],
        '{"a": 1, "a": "last"}': ["string"],
        '{"a": 1': None,
    }
    assert_maps(
        spark, lambda text: F.sort_array(infer_field_types(text))["json_type"], expected
    )


def test_avro_orders_round_trip_with_every_writer_schema(spark, tmp_path, records):
    messages = generate_edge_case_tables(seed=3)["order_events"][:100]
    cases = [
        (schema_id, message) for schema_id in WRITER_SCHEMAS for message in messages
    ]
    records.deliver(
        *(
            record(offset, encode_framed_message(*pair))
            for offset, pair in enumerate(cases)
        )
    )
    schemas = Feed(spark, tmp_path, "message_schemas").deliver(*SCHEMA_ROWS)

    decoded_df = parse_and_validate_avro_orders(records.read(), schemas.read()).orderBy(
        "offset_no"
    )

    assert decoded_df.select(*COMMON_ORDER_SCHEMA.names).toArrow().to_pylist() == [
        dict.fromkeys(COMMON_ORDER_SCHEMA.names)
        | {
            field["name"]: message.get(field["name"])
            for field in WRITER_SCHEMAS[schema_id]["fields"]
        }
        for schema_id, message in cases
    ]


def test_undecodable_avro_records_have_rejection_reason(spark, tmp_path, records):
    payload = encode_framed_message(1, order("A", "10:00"))
    expected = {
        payload: None,
        None: "NO_VALUE",
        b"\1" + payload[1:]: "BAD_HEADER",
        b"\0": "BAD_HEADER",
    }
    expected[b"\0\xff\xff\xff\xff" + payload[5:]] = "UNKNOWN_SCHEMA"
    expected |= {payload[:length]: "BAD_BODY" for length in range(5, len(payload))}
    records.deliver(*(record(offset, value) for offset, value in enumerate(expected)))
    schemas = Feed(spark, tmp_path, "message_schemas").deliver(*SCHEMA_ROWS)

    validated_df = parse_and_validate_avro_orders(records.read(), schemas.read())

    assert dict(values(validated_df, "record_value", "reason")) == expected


def test_avro_fields_of_any_type_are_read_or_skipped(spark):
    field_types = {
        "size": {"type": "enum", "name": "Size", "symbols": ["S", "L"]},
        "tags": {"type": "map", "values": "Size"},
        "code": {"type": "fixed", "name": "Code", "size": 2},
        "vegan": "boolean",
        "weight": "double",
        "counts": {"type": "array", "items": "int"},
    }
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    schemas = {7: json.dumps({"type": "record", "name": "Dish", "fields": fields})}
    tags = (
        encode_varint(1) + encode_varint(1) + b"k" + encode_varint(0) + encode_varint(0)
    )
    sized_block = (
        encode_varint(-2)
        + encode_varint(2)
        + encode_varint(-3)
        + encode_varint(4)
        + encode_varint(0)
    )
    body = (
        encode_varint(1) + tags + b"AB" + b"\1" + binary.pack("<d", 0.25) + sized_block
    )
    target_schema = struct(
        counts=ArrayType(LONG), size=STRING, code=BINARY, weight=DOUBLE
    )

    expected = {body: {"counts": [-3, 4], "size": "L", "code": b"AB", "weight": 0.25}}
    expected[encode_varint(2) + body[1:]] = None
    assert_maps(
        spark,
        lambda raw: decode_avro(raw, F.lit(7), schemas, target_schema),
        expected,
        "binary",
    )


def test_invalid_avro_value_nulls_only_its_own_record(spark):
    schema = record_schema(
        "Order",
        order_id="string",
        order_total=MONEY_TYPE,
        order_ts=TIMESTAMP_MILLIS_TYPE,
    )
    valid_order = {
        "order_id": "é",
        "order_total": Decimal("-0.01"),
        "order_ts": at("10:00"),
    }
    expected = {
        encode(valid_order, schema): dict.fromkeys(COMMON_ORDER_SCHEMA.names)
        | valid_order
    }
    expected[encode(valid_order | {"order_total": Decimal(10**10)}, schema)] = None
    expected[encode(valid_order, schema).replace("é".encode(), b"\xc3(")] = None
    expected[encode_varint(0) * 2 + encode_varint(1) + encode_varint(2**62)] = None
    expected[encode_varint(1) + b"\xff" * 11] = None

    def decode(body):
        return decode_avro(
            body, F.lit(1), {1: json.dumps(schema), 2: "{"}, COMMON_ORDER_SCHEMA
        )

    assert_maps(spark, decode, expected, "binary")
