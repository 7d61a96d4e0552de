"""Synthetic orders and payments, and a file-based source that streams them one file at a time."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA, ARCHIVE_TABLE_SCHEMAS
from tillstream.storage.tables import Table

_line_numbers = count(1)


def at(clock: str, day: int = 13) -> datetime:
    """Return the UTC timestamp for the given time and day in March 2026."""
    return datetime.fromisoformat(f"2026-03-{day}T{clock}").replace(tzinfo=UTC)


def order(order_id: str | None, clock: str, price: int = 10, **fields) -> dict:
    """Build a single-item order row with landing metadata."""
    item = {"item_id": "MNU-1", "qty": 1, "unit_price": Decimal(price)}
    message = {"order_id": order_id, "store_id": "OUT-001", "order_ts": at(clock)}
    return (
        message
        | {"order_total": Decimal(price), "items": [item]}
        | _landing_metadata(clock)
        | fields
    )


def payment(order_id: str, clock: str, status: str = "SUCCESS", **fields) -> dict:
    """Build a payment attempt row with landing metadata."""
    message = {
        "payment_id": f"PM-{clock}",
        "order_id": order_id,
        "payment_ts": at(clock),
    }
    return message | {"status": status} | _landing_metadata(clock) | fields


def record(
    offset_no: int, value: bytes | None, topic: str = "orders", **fields
) -> dict:
    """Build a broker record."""
    metadata = {
        "topic": topic,
        "partition_no": 0,
        "offset_no": offset_no,
        "produced_at": at("10:00"),
    }
    return metadata | {"record_value": value} | fields


def as_json(row: dict) -> str:
    """Serialize an `order` or `payment` row to the JSON payload its producer would send."""
    message = {
        name: value
        for name, value in row.items()
        if name in ORDER_SCHEMA.names + PAYMENT_SCHEMA.names
    }
    return json.dumps(message, default=_json_value)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or as scalars for a single column."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


class Feed(Table):
    """A Parquet directory with an archive table's schema. Each `deliver` call appends a file."""

    def __init__(self, spark: SparkSession, parent_dir: Path, name: str):
        self._folder = parent_dir / f"{name}.parquet"
        self._folder.mkdir()
        self._file_numbers = count()
        super().__init__(spark, str(self._folder), ARCHIVE_TABLE_SCHEMAS[name])

    def deliver(self, *rows: dict) -> "Feed":
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(self.schema))
        pq.write_table(table, self._folder / f"{next(self._file_numbers)}.parquet")
        return self


def _json_value(value: Decimal | datetime) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()


def _landing_metadata(clock: str) -> dict:
    return {
        "file_name": "made-up.json",
        "line_no": next(_line_numbers),
        "landed_at": at(clock),
    }
