"""Vectorised patched frame-of-reference (PFOR) encoding of 32-bit integers.

The method is from Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block holds
128 values as little-endian bit fields, and is padded to a byte boundary:

    32 bits             the block's minimum, which is subtracted from every value
    8 bits              width: enough bits for the chosen percentile of the differences
    8 bits              n: the number of exceptions (differences that need more than width bits)
    8 bits              extra: the additional bits needed by the largest exception
    128 x width bits    the low bits of every difference
    n x 7 bits          the positions of the exceptions
    n x extra bits      the high bits of the exceptions
"""

import math

import numpy as np

from tillstream.llm.batches import lengths_to_offsets, lengths_to_run_ids

BLOCK_SIZE = 128

_POSITION_BITS = 7
_HEADER_WIDTHS = np.array([32, 8, 8, 8])
_HEADER_STARTS = lengths_to_offsets(_HEADER_WIDTHS)


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode `values` and return the concatenated blocks and each block's size in bytes.

    The last block is padded by repeating the last value.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    minimum = blocks.min(axis=1)
    differences = blocks - minimum[:, None]
    sorted_differences = np.sort(differences, axis=1)
    width = _bit_length(
        sorted_differences[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    extra_width = _bit_length(sorted_differences[:, -1]) - width
    high_bits = differences >> width[:, None]
    block_ids, positions = np.nonzero(high_bits)
    num_exceptions = np.bincount(block_ids, minlength=len(blocks))

    block_bits = (
        _HEADER_STARTS[-1]
        + BLOCK_SIZE * width
        + num_exceptions * (_POSITION_BITS + extra_width)
    )
    block_sizes = (block_bits + 7) // 8
    block_offsets = lengths_to_offsets(block_sizes)[:-1]
    low_offsets, position_offsets, high_offsets = _body_fields(
        block_offsets, width, num_exceptions, extra_width
    )
    packed = _write_fields(
        int(block_sizes.sum()),
        (
            _header_fields(block_offsets),
            np.column_stack([minimum, width, num_exceptions, extra_width]),
        ),
        (low_offsets, differences & ((1 << width) - 1)[:, None]),
        (position_offsets, positions),
        (high_offsets, high_bits[block_ids, positions]),
    )
    return packed, block_sizes


def decode_blocks(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets in `data` into one flat array."""
    # View the data as overlapping 64-bit words, one per byte offset, so any field fits in one word.
    words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))

    def read_bits(bit_offsets: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << widths) - 1)

    minimum, width, num_exceptions, extra_width = read_bits(
        _header_fields(block_offsets), _HEADER_WIDTHS
    ).T
    low_offsets, position_offsets, high_offsets = _body_fields(
        block_offsets, width, num_exceptions, extra_width
    )
    values = read_bits(low_offsets, width[:, None]) + minimum[:, None]
    block_ids = lengths_to_run_ids(num_exceptions)
    values[block_ids, read_bits(position_offsets, _POSITION_BITS)] += (
        read_bits(high_offsets, extra_width[block_ids]) << width[block_ids]
    )
    return values.astype("<u4").ravel()


def _header_fields(block_offsets: np.ndarray) -> np.ndarray:
    return 8 * block_offsets[:, None] + _HEADER_STARTS[:-1]


def _body_fields(
    block_offsets: np.ndarray,
    width: np.ndarray,
    num_exceptions: np.ndarray,
    extra_width: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bit offsets for each value's low bits and each exception's position and high bits."""
    low_starts = 8 * block_offsets + _HEADER_STARTS[-1]
    position_starts = low_starts + BLOCK_SIZE * width
    high_starts = position_starts + _POSITION_BITS * num_exceptions
    block_ids = lengths_to_run_ids(num_exceptions)
    exception_index = (
        np.arange(len(block_ids)) - lengths_to_offsets(num_exceptions)[block_ids]
    )
    return (
        low_starts[:, None] + np.arange(BLOCK_SIZE) * width[:, None],
        position_starts[block_ids] + exception_index * _POSITION_BITS,
        high_starts[block_ids] + exception_index * extra_width[block_ids],
    )


def _write_fields(num_bytes: int, *fields: tuple[np.ndarray, np.ndarray]) -> bytes:
    """Bit-pack `(bit_offsets, values)` pairs into `num_bytes` bytes.

    Fields do not overlap, so addition acts as bitwise OR. Bits that overflow a 32-bit word carry
    into the next.
    """
    sums = np.zeros(num_bytes // 4 + 2, np.int64)
    for bit_offsets, values in fields:
        np.add.at(
            sums, (bit_offsets >> 5).ravel(), (values << (bit_offsets & 31)).ravel()
        )
    words = sums.astype("<u4")
    words[1:] |= (sums[:-1] >> 32).astype("<u4")
    return words.tobytes()[:num_bytes]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
