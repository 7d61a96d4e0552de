"""Small synthetic versions of all archive tables, covering the edge cases their schemas allow.

Timestamps fall on a coarse grid, plus or minus a millisecond, so rows often hit cutoffs, deadlines
and window boundaries exactly. One hot key accounts for a third of the rows, rows with the same id
have conflicting values, and every nullable field contains some nulls. Malformed JSON and corrupt
bytes are intentional. Some till clocks are reset to 1970, and the latest order has no items.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.avro_writing import SCHEMA_ROWS, WRITER_SCHEMAS, encode_framed_message
from tillstream.schemas import ARCHIVE_TABLE_SCHEMAS

SECOND = timedelta(seconds=1)
MILLISECOND = timedelta(milliseconds=1)

# Covers the start of a lookup period, a business-day boundary and an 8-hour pass boundary.
_PEAK_TIMES = [
    datetime(2026, 3, 13, 6, 30, tzinfo=UTC),
    datetime(2026, 3, 13, 18, 30, tzinfo=UTC),
    datetime(2026, 3, 14, 8, 0, tzinfo=UTC),
    datetime(2026, 3, 14, 8, 15, tzinfo=UTC),
]
_EPOCH_RESET_TIMES = [
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 18, 30, tzinfo=UTC),
]
_FIRST_LANDED_AT = _PEAK_TIMES[0] - timedelta(minutes=7)
_STORE_IDS = [
    "OUT-017",
    "OUT-017",
    "OUT-001",
    "OUT-002",
    "OUT-NEW",
    "out-017",
    "OUT-001 ",
    "",
]
_ITEM_IDS = ["MNU-1", "MNU-1", "MNU-2", "MNU-3", "MNU-4", "mnu-1", "MNU-é", "MNU-9"]
_LAG_SECONDS = [-10, 0, 0, 0, 10, 30, 60, 120, 130, 240, 300, 600, 1800, 40_000]
_PAYMENT_DELAY_SECONDS = [-10, 0, 10, 60, 120, 300, 600, 900, 900, 1200]
_MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "[1]",
    '{"order_id": "cut',
    "plain text",
    '{"test": true}',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every archive table to `output_dir`. Tables missing from `tables` are written empty."""
    for name, schema in ARCHIVE_TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int, num_rows: int = 600) -> dict[str, list[dict]]:
    """Generate all tables, with roughly `num_rows` rows in the larger ones."""
    gen = _RowGenerator(seed)
    orders = gen.with_repeats([gen.order() for _ in range(num_rows)])
    payments = gen.with_repeats(
        [gen.payment(gen.choice(orders)) for _ in range(num_rows)]
    )
    latest_order = {
        "order_id": "NEWEST",
        "order_ts": _PEAK_TIMES[-1] + timedelta(minutes=7),
        "items": [],
    }
    clock_reset_orders = [
        gen.order() | {"order_ts": reset_ts} for reset_ts in _EPOCH_RESET_TIMES * 8
    ]
    orders += [*clock_reset_orders, gen.order() | latest_order]
    payments += [gen.payment(order) for order in clock_reset_orders * 3]
    lines = gen.lines("orders", orders) + gen.lines("payments", payments)
    unknown_folder_lines = [
        line | {"landed_at": _PEAK_TIMES[0]}
        for line in gen.lines("elsewhere", orders[:5])
    ]
    records = gen.topic_records(orders, payments)
    return {
        "order_events": gen.landed(orders, "order_ts"),
        "payment_events": gen.landed(payments, "payment_ts"),
        "landing_lines": lines + unknown_folder_lines,
        "topic_records": records,
        "offset_commits": gen.with_repeats(gen.commits(records)),
        "customer_records": gen.records(
            [gen.customer_value() for _ in range(num_rows)]
        ),
        "lab_orders": gen.with_repeats([gen.lab_order() for _ in range(num_rows)]),
        "stores": [
            {"store_id": "OUT-001", "city": 'Old "Town", East', "region": None},
            {"store_id": "OUT-002", "city": "", "region": " Hills "},
            {"store_id": "OUT-017", "city": "Nāvpur", "region": "Coast"},
        ],
        "menu_items": [
            {
                "item_id": "MNU-1",
                "item_name": "Wrap",
                "category": "Wraps",
                "price": Decimal(9),
            },
            {"item_id": "MNU-2", "item_name": "Wrap", "category": None, "price": None},
            {"item_id": "MNU-3", "item_name": "Two\nlines\\", "category": "Sides"},
            {"item_id": "MNU-0", "item_name": None, "category": "Sides"},
        ],
        "store_changes": [
            gen.store_change(change_id) for change_id in gen.sample(range(99), 25)
        ],
        "ingest_runs": [gen.run(run_id) for run_id in gen.sample(range(999), 60)],
        "message_schemas": SCHEMA_ROWS,
    }


class _RowGenerator(random.Random):
    def instant(self, step_seconds: int = 10) -> datetime:
        offset = self.randrange(-360, 361, step_seconds) * SECOND
        return self.choice(_PEAK_TIMES) + offset + self.nudge()

    def recent_instant(self) -> datetime:
        return _PEAK_TIMES[2] + self.randrange(-900, 901, 60) * SECOND + self.nudge()

    def nudge(self) -> timedelta:
        return self.choice([-1, 0, 0, 0, 0, 1]) * MILLISECOND

    def with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.04 else value for name, value in row.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 3) + rows[:1] * 30

    def money(self) -> Decimal:
        return Decimal(
            self.choice(["0", "10", "10", "20", "10.01", "-5", "9999999999.99"])
        )

    def item(self) -> dict | None:
        qty = self.choice([1, 1, 2, 7, 0, -1, 2**31 - 1])
        item = {
            "item_id": self.choice(_ITEM_IDS),
            "qty": qty,
            "unit_price": self.money(),
        }
        return None if self.random() < 0.03 else self.with_nulls(item)

    def order(self) -> dict:
        return self.with_nulls(
            {
                "order_id": (
                    "HOT" if self.random() < 1 / 3 else f"QO-{self.randrange(400)}"
                ),
                "store_id": self.choice(_STORE_IDS),
                "channel": self.choice(["DINE_IN", "DELIVERY", "delivery"]),
                "payment_method": self.choice(["UPI", "CASH", "Card "]),
                "order_ts": self.instant(self.choice([10, 60])),
                "currency": "INR",
                "order_total": self.money(),
                "items": [self.item() for _ in range(self.randrange(4))],
            }
        )

    def payment(self, order: dict) -> dict:
        delay = self.choice(_PAYMENT_DELAY_SECONDS) * SECOND + self.nudge()
        return self.with_nulls(
            {
                "payment_id": f"PM-{self.randrange(300)}",
                "order_id": self.choice([order["order_id"]] * 9 + ["QO-UNKNOWN"]),
                "payment_ts": (order["order_ts"] or self.instant()) + delay,
                "status": self.choice(
                    ["SUCCESS"] * 4 + ["FAILED"] * 3 + ["PENDING", "success"]
                ),
                "amount": self.choice([order["order_total"], self.money()]),
                "method": order["payment_method"],
            }
        )

    def landed(self, messages: list[dict], time_field: str) -> list[dict]:
        rows = []
        for line_no, message in enumerate(messages, start=1):
            event_time = message[time_field] or self.instant()
            arrival_time = event_time + self.choice(_LAG_SECONDS) * SECOND
            landed_at = min(
                max(arrival_time, _FIRST_LANDED_AT),
                _PEAK_TIMES[-1] + timedelta(hours=1),
            )
            kafka_metadata = {
                "partition_no": self.choice([0, 0, 1, 7]),
                "offset_no": self.choice([0, 8000, 2**40]) + self.randrange(400),
                "produced_at": landed_at - self.choice([0, 10, 90]) * SECOND,
                "consumed_at": landed_at - self.choice([0, 10]) * SECOND,
            }
            file_metadata = {
                "file_name": f"file-{self.randrange(500)}.json",
                "line_no": line_no,
            }
            rows.append(
                message
                | self.with_nulls(kafka_metadata)
                | file_metadata
                | {"landed_at": landed_at}
            )
        return rows

    def json_text(self, message: dict) -> str:
        if self.random() < 0.08:
            return self.choice(_MALFORMED_JSON)
        fields = list(message.items())
        self.shuffle(fields)
        if self.random() < 0.15:
            name, value = fields.pop()
            fields.append(
                self.choice(
                    [(name.upper(), value), (name, "n/a"), ("note", {"a": "é"})]
                )
            )
        return json.dumps(dict(fields), default=self.json_value, ensure_ascii=False)

    def json_value(self, value: Decimal | datetime) -> float | str:
        if isinstance(value, Decimal):
            return float(value)
        local_iso = value.astimezone(timezone(timedelta(minutes=330))).isoformat()
        utc_iso = value.isoformat().removesuffix("+00:00")
        return self.choice(
            [local_iso] * 9 + [utc_iso + "Z"] * 9 + [utc_iso, "2026-02-30T10:00:00Z"]
        )

    def lines(self, folder: str, messages: list[dict]) -> list[dict]:
        return [
            {
                "file_name": f"{folder}-{line_no % 9}.json",
                "line_no": line_no,
                "folder": folder,
                "line_text": self.json_text(message),
                "landed_at": self.recent_instant(),
            }
            for line_no, message in enumerate(messages, start=1)
        ]

    def records(self, values: list[bytes], **extra_fields) -> list[dict]:
        offsets = self.sample(range(-len(values), 2 * len(values)), len(values))
        return [
            {
                "record_value": self.choice([value] * 30 + [None, b"\xc3(" + value]),
                "partition_no": self.choice([0, 0, 1, 7]),
                "offset_no": offset,
                "produced_at": self.recent_instant(),
                **extra_fields,
            }
            for offset, value in zip(offsets, values, strict=True)
        ]

    def topic_records(self, orders: list[dict], payments: list[dict]) -> list[dict]:
        def encode_json(messages: list[dict]) -> list[bytes]:
            json_texts = (
                self.json_text(message).replace(", ", self.choice([",", ",\r\n"]))
                for message in messages
            )
            return [text.encode() for text in json_texts]

        avro_values = [
            encode_framed_message(self.choice(list(WRITER_SCHEMAS)), order)
            for order in orders[:50]
        ]
        return (
            self.records(encode_json(orders), topic="orders")
            + self.records(encode_json(payments), topic="payments")
            + self.records(avro_values, topic="orders_avro")
        )

    def commits(self, records: list[dict]) -> list[dict]:
        return [
            {
                "group_id": self.choice(["bridge", "bridge", "audit", "Bridge"]),
                "topic": record["topic"],
                "partition_no": self.choice([0, 1, 99]),
                "next_offset": record["offset_no"],
                "committed_at": self.recent_instant(),
            }
            for record in self.sample(records, 120)
        ]

    def customer_value(self) -> bytes:
        millis = (self.recent_instant() - datetime.fromtimestamp(0, UTC)) // MILLISECOND
        message = {
            "order_id": f"QO-{self.randrange(50)}",
            "customer": self.choice(
                ["walk-in", "walk-in", "Walk-In", "", "zoë", "zoë"]
            ),
            "amount": self.choice([1, 2.5, -0.25, "3", "n/a"]),
            "order_ts": self.choice(
                [millis] * 12 + [millis // 1000, str(millis), 0.5, 0, -1]
            ),
        }
        return self.json_text(self.with_nulls(message)).encode()

    def lab_order(self) -> dict:
        batch_no = self.choice([-1, 2, 3, 10])
        minutes = {-1: 0, 2: 10, 3: 15, 10: 30}[batch_no] - self.randrange(22)
        event_time = (
            _PEAK_TIMES[2]
            + timedelta(minutes=minutes)
            - self.choice([0, 0, 1]) * SECOND
        )
        event_time = self.choice([event_time] * 30 + _EPOCH_RESET_TIMES)
        malformed_times = [
            "",
            "2026-03-14 25:61:00",
            "2026-3-14 08:00:00",
            "2026-03-14T08:00:00",
        ]
        row = {
            "order_id": self.choice([0, self.randrange(150), self.randrange(150)]),
            "event_time": self.choice(
                [f"{event_time:%Y-%m-%d %H:%M:%S}"] * 40 + malformed_times
            ),
            "amount": self.choice([5, -3, 2**31 - 1]),
            "scenario": self.choice(["app", " Kiosk é", ""]),
        }
        return self.with_nulls(row) | {"batch_no": batch_no}

    def store_change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "store_id": self.choice(["OUT-017", "OUT-001", "OUT-NEW"]),
            "city": self.choice(["Nāvpur", "Elsewhere", None]),
            "region": self.choice(["Coast", None]),
            "changed_at": self.instant(360),
        }

    def run(self, run_id: int) -> dict:
        started_at = self.instant(120)
        return {
            "run_id": run_id,
            "started_at": started_at,
            "finished_at": self.choice([started_at + 10 * SECOND] * 5 + [None]),
            "outcome": self.choice(["SUCCEEDED"] * 4 + ["FAILED", "SKIPPED"]),
        }
