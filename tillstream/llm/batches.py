"""Arrow and NumPy helpers that keep task memory bounded regardless of text length."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shipping import ship_library

SLICE_BYTES = 512 << 10


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `limit`.

    An item that exceeds the limit gets its own range.
    """
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Group texts into index ranges of at most `limit` bytes. A longer text gets its own range."""
    return bounded_ranges(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def sanitize_utf8(name: str) -> Column:
    """Replace invalid UTF-8 in a string column with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(name).alias(name)


def make_text_udf(
    return_type: str, batch_fn: Callable[[pa.Array], pa.Array]
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `batch_fn` to size-bounded slices of whole texts.

    Invalid UTF-8 is replaced with U+FFFD first.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[start:stop]) for start, stop in text_ranges(texts)]
        )

    return lambda text: apply_in_slices(F.make_valid_utf8(text))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between adjacent offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is much faster here than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of non-negative 32-bit integers, in ascending order."""
    pairs = distinct((left.astype(np.int64) << 32) | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each group, returning the flat values and group offsets."""
    group_ids, values = distinct_pairs(group_ids, values)
    return values, np.searchsorted(group_ids, np.arange(n_groups + 1))
