"""Vectorised word splitting and hashing for text batches, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillstream.llm.batches import binary_array, to_byte_buffer

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as a flat array. Text `i` starts at `offsets[i]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII `separators`, lowercasing only A to Z."""
    data, text_offsets = to_byte_buffer(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(raw)]
    is_start[text_starts] = in_word[text_starts]

    word_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    values = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return TokenizedTexts(
        values, np.searchsorted(np.flatnonzero(is_start), text_offsets)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection that avalanches every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_seeded_keys(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers, reproducible across machines and library versions."""
    return np.array(
        [xxh3_64_intdigest(f"{seed}/{i}".encode()) for i in range(count)], np.uint64
    )
