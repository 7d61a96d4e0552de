"""Decode Avro binary records, using each row's schema ID to select the writer schema.

Spark's `from_avro` is not in the standard distribution and takes one constant schema per call.
This reader follows the binary encoding of the Apache Avro specification. It is vectorized: each
step reads one field from all records in an Arrow batch, with a cursor per record.
"""

import json
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    NotImplementedError,
    RecursionError,
)
_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_TIME_UNITS = {"timestamp-millis": "ms", "timestamp-micros": "us"}
_DECIMAL_BYTES = 16

_Schema = str | list | dict


def decode_avro(
    payload: Column,
    schema_id: Column,
    writer_schemas: Mapping[int, str],
    target_schema: StructType,
) -> Column:
    """Decode an Avro record into a `target_schema` struct, matching fields by name.

    Fields missing from the writer schema are null. The whole struct is null if the payload is null
    or truncated, its schema ID is not in `writer_schemas`, or a value does not fit `target_schema`.
    """
    arrow_type = to_arrow_type(target_schema)

    @F.arrow_udf(target_schema)
    def decode(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        reader = _BatchReader(payloads)
        ids = schema_ids.fill_null(-1).to_numpy()
        parts = []
        for writer_id in writer_schemas.keys() & set(np.unique(ids).tolist()):
            rows = np.flatnonzero(ids == writer_id)
            try:
                parts.append(
                    (
                        rows,
                        reader.read(
                            json.loads(writer_schemas[writer_id]), rows, arrow_type
                        ),
                    )
                )
            except _DECODE_ERRORS:
                reader.failed[rows] = True
        return _interleave(parts, reader.failed, arrow_type)

    return decode(payload, schema_id)


def _interleave(
    parts: list, null_mask: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Scatter `(indices, values)` parts into one array. Masked and unassigned slots are null."""
    positions = np.concatenate([np.empty(0, np.intp), *(idx for idx, _ in parts)])
    take_indices = np.full(len(null_mask), -1)
    take_indices[positions] = np.arange(len(positions))
    values = pa.concat_arrays(
        [pa.nulls(0, arrow_type), *(values for _, values in parts)]
    )
    return values.take(pa.array(take_indices, mask=null_mask | (take_indices < 0)))


class _BatchReader:
    """Vectorized reader for a batch of Avro records. Records marked `failed` read as zeros."""

    def __init__(self, payloads: pa.Array):
        filled = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        self._data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self._named: dict[str, dict] = {}
        self.failed = np.array(payloads.is_null())

    def read(
        self, schema: _Schema, rows: np.ndarray, arrow_type: pa.DataType
    ) -> pa.Array:
        """Read one value from each of `rows` as `arrow_type`. The null type skips the value."""
        self._register(schema)
        return self._value(schema, rows, arrow_type)

    def _register(self, schema: object) -> None:
        if isinstance(schema, dict):
            if schema.get("type") in ("record", "enum", "fixed"):
                self._named[schema["name"].rpartition(".")[2]] = schema
            schema = list(schema.values())
        if isinstance(schema, list):
            for child in schema:
                self._register(child)

    def _value(
        self, schema: _Schema, rows: np.ndarray, arrow_type: pa.DataType
    ) -> pa.Array:
        if schema == "null" or not len(rows):
            return pa.nulls(len(rows), arrow_type)
        if isinstance(schema, list):
            branch_ids = self._index(rows, len(schema))
            failed = self.failed[rows]
            positions = [
                np.flatnonzero((branch_ids == i) & ~failed) for i in range(len(schema))
            ]
            parts = [
                (idx, self._value(branch, rows[idx], arrow_type))
                for branch, idx in zip(schema, positions)
            ]
            return _interleave(parts, failed, arrow_type)
        if isinstance(schema, str):
            schema = self._named.get(schema.rpartition(".")[2], {"type": schema})
        match schema["type"]:
            case "record":
                return self._record(schema["fields"], rows, arrow_type)
            case "array":
                return self._repeated([schema["items"]], rows, arrow_type)
            case "map":
                return self._repeated(
                    ["string", schema["values"]], rows, pa.null()
                ).cast(arrow_type)
            case _:
                return self._convert(self._scalar(schema, rows), rows, arrow_type)

    def _record(
        self, fields: list[dict], rows: np.ndarray, arrow_type: pa.DataType
    ) -> pa.Array:
        target_types = (
            {}
            if arrow_type == pa.null()
            else {field.name: field.type for field in arrow_type}
        )
        columns = {
            name: pa.nulls(len(rows), field_type)
            for name, field_type in target_types.items()
        }
        for field in fields:
            name = field["name"]
            columns[name] = self._value(
                field["type"], rows, target_types.get(name, pa.null())
            )
        if not target_types:
            return pa.nulls(len(rows))
        return pa.StructArray.from_arrays(
            [columns[name] for name in target_types], fields=list(arrow_type)
        )

    def _repeated(
        self, entry_schemas: list[_Schema], rows: np.ndarray, arrow_type: pa.DataType
    ) -> pa.Array:
        """Read an array or map. Each iteration reads the next entry of every unfinished record."""
        if arrow_type != pa.null() and not pa.types.is_list(arrow_type):
            raise TypeError(f"an array cannot be read as {arrow_type}")
        element_type = arrow_type if arrow_type == pa.null() else arrow_type.value_type
        active, remaining_in_block = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        parent_chunks, value_chunks = [], []
        while len(active):
            at_header = active[remaining_in_block[active] == 0]
            counts = self._long(rows[at_header])
            self._long(rows[at_header[counts < 0]])
            remaining_in_block[at_header] = self._checked_size(
                rows[at_header], np.abs(counts)
            )
            active = active[
                (remaining_in_block[active] > 0) & ~self.failed[rows[active]]
            ]
            value_chunks.append(
                [
                    self._value(schema, rows[active], element_type)
                    for schema in entry_schemas
                ][-1]
            )
            parent_chunks.append(active)
            remaining_in_block[active] -= 1
        if arrow_type == pa.null():
            return pa.nulls(len(rows))
        parent_indices = np.concatenate(parent_chunks)
        offsets = np.append(
            0, np.cumsum(np.bincount(parent_indices, minlength=len(rows)))
        )
        elements = pa.concat_arrays(value_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), elements, arrow_type
        )

    def _scalar(self, schema: dict, rows: np.ndarray) -> pa.Array:
        avro_type = schema["type"]
        logical_type = schema.get("logicalType")
        if avro_type in ("int", "long"):
            unit = _TIME_UNITS.get(logical_type)
            return pa.array(
                self._long(rows), pa.timestamp(unit, "UTC") if unit else pa.int64()
            )
        if avro_type == "enum":
            return pa.array(schema["symbols"]).take(
                self._index(rows, len(schema["symbols"]))
            )
        if avro_type in _FIXED_WIDTH_DTYPES:
            dtype = _FIXED_WIDTH_DTYPES[avro_type]
            starts, _ = self._take(rows, np.full(len(rows), dtype.itemsize))
            raw = self._data.take(
                starts[:, None] + np.arange(dtype.itemsize), mode="clip"
            )
            return pa.array(
                raw.ravel() != 0 if avro_type == "boolean" else raw.view(dtype).ravel()
            )
        if avro_type not in ("string", "bytes", "fixed"):
            raise ValueError(f"unknown Avro type {avro_type}")
        declared_sizes = (
            np.full(len(rows), schema["size"])
            if avro_type == "fixed"
            else self._long(rows)
        )
        starts, sizes = self._take(rows, declared_sizes)
        if logical_type == "decimal":
            return self._decimals(rows, starts, sizes, schema.get("scale", 0))
        offsets = np.append(0, np.cumsum(sizes))
        content = self._data[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)

    def _decimals(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, scale: int
    ) -> pa.Array:
        """Byte-swap and sign-extend variable-length big-endian two's complement to decimal128."""
        self.failed[rows[sizes > _DECIMAL_BYTES]] = True
        byte_index = np.arange(_DECIMAL_BYTES)
        sign = np.where((sizes > 0) & (self._data[starts] >= 0x80), 0xFF, 0).astype(
            np.uint8
        )
        little_endian = self._data.take(
            (starts + sizes - 1)[:, None] - byte_index, mode="clip"
        )
        sign_extended = np.where(
            byte_index < sizes[:, None], little_endian, sign[:, None]
        )
        buffers = [None, pa.py_buffer(sign_extended.ravel())]
        return pa.Array.from_buffers(pa.decimal128(38, scale), len(rows), buffers)

    def _convert(
        self, values: pa.Array, rows: np.ndarray, arrow_type: pa.DataType
    ) -> pa.Array:
        """Cast all values at once, bisecting on failure to isolate the invalid ones."""
        try:
            return (
                pa.nulls(len(rows))
                if arrow_type == pa.null()
                else values.cast(arrow_type)
            )
        except pa.ArrowInvalid:
            if len(rows) == 1:
                self.failed[rows] = True
                return pa.nulls(1, arrow_type)
            halves = (slice(len(rows) // 2), slice(len(rows) // 2, None))
            return pa.concat_arrays(
                [self._convert(values[half], rows[half], arrow_type) for half in halves]
            )

    def _long(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        for shift in range(0, 70, 7):
            starts, sizes = self._take(rows[active], np.ones(len(active), np.int64))
            byte = self._data[starts] * sizes.astype(np.uint64)
            zigzag[active] |= (byte & np.uint64(0x7F)) << np.uint64(shift)
            if not len(active := active[byte >= 0x80]):
                break
        self.failed[rows[active]] = True
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _index(self, rows: np.ndarray, n_choices: int) -> np.ndarray:
        indices = self._long(rows)
        self.failed[rows[(indices < 0) | (indices >= n_choices)]] = True
        return np.where(self.failed[rows], 0, indices)

    def _checked_size(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        self.failed[rows[(sizes < 0) | (sizes > self._end[rows] - self._at[rows])]] = (
            True
        )
        return np.where(self.failed[rows], 0, sizes)

    def _take(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._at[rows]
        sizes = self._checked_size(rows, sizes)
        self._at[rows] += sizes
        return starts, sizes
