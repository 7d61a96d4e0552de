"""Encode text with a `tokenizers` file, caching the token ids of common words per worker."""

import os
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstream.llm.batches import (
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    text_ranges,
)
from tillstream.llm.words import generate_seeded_keys

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLOT_BITS = 20
_CACHED_IDS = 6_000_000
_KEY_BYTES = 24
# Cache keys are text pieces padded with 0xFF, which never occurs in UTF-8. One mask per length.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_SLOT_MULTIPLIERS = generate_seeded_keys(_KEY_BYTES // 8, 0) | np.uint64(1)
_PIECES_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "It's  12 o'clock ,\n\n of it.\nThe  \t ΟΔΟΣ é ́x,y.. naïve\n東京 's . . in a\n\nb  "

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
# UTF-8 leading bytes of control characters and all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_DELIMITER_TABLE = bytes(byte in b" \n.," for byte in range(256))


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file accessible to every executor, and the end-of-document token id.

    The tokenizer adds no special tokens. A special token that appears literally in a text is
    encoded as that token's id, unless `specials_as_text` is set.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Encoding":
        """Create an encoding from a file in `folder`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. Nulls are treated as empty."""
        encoder = _load_encoder(self.path, self.specials_as_text)
        all_ids = [np.empty(0, TOKEN_ID_DTYPE)]
        all_counts = [np.empty(0, np.int64)]
        for start, stop in text_ranges(texts):
            ids, offsets = encoder.encode(texts[start:stop])
            all_ids.append(np.insert(ids, offsets[1:], self.end_id))
            all_counts.append(np.diff(offsets) + 1)
        return np.concatenate(all_ids), np.concatenate(all_counts)


class _CachingEncoder:
    """Splits texts at word boundaries and calls the tokenizer only on cache misses.

    A tokenizer that pre-tokenises by word returns the same ids for the pieces as for the full
    text. This is checked on a probe text; on a mismatch, texts are encoded without splitting.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = "  ".join([*added_tokens, _PROBE_TEXT])
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = True
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
            # Boundaries one byte from either end of a text would depend on the adjacent text.
            is_boundary[np.clip([text_offsets - 1, text_offsets + 1], 0, len(data))] = (
                False
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, lengths = self._look_up(data, boundaries).T
        ids = self._ids[concat_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each piece's start and length in `_ids`. Slot collisions evict the older entry."""
        if self._used > _CACHED_IDS:
            self._forget()
        sizes = np.minimum(np.diff(boundaries), _KEY_BYTES)
        padded = np.pad(data, (0, _KEY_BYTES))
        windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
        keys = windows[boundaries[:-1], None].view(np.uint64) | _PADDING_MASKS.take(
            sizes, axis=0
        )
        slots = (keys @ _SLOT_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).astype(np.intp)

        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(reduce(or_, (self._keys.take(slots, axis=0) ^ keys).T))
        uncached = binary_array(data, boundaries).take(misses).dictionary_encode()
        spans[misses] = self._add(uncached.dictionary)[uncached.indices.to_numpy()]
        to_cache = misses[sizes[misses] < _KEY_BYTES]
        self._keys[slots[to_cache]], self._spans[slots[to_cache]] = (
            keys[to_cache],
            spans[to_cache],
        )
        return spans

    def _add(self, pieces: pa.Array) -> np.ndarray:
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        encoded = [
            self._tokenize(pieces[start : start + _PIECES_PER_CALL]) for start in starts
        ]
        ids = pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded])
        offsets = self._used + ids.offsets.to_numpy()
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]] = ids.values.to_numpy()
        self._used = int(offsets[-1])
        return np.column_stack([offsets[:-1], np.diff(offsets)])

    def _forget(self) -> None:
        self._keys = np.tile(_PADDING_MASKS[0], (1 << _SLOT_BITS, 1))
        self._spans = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._ids = np.empty(_CACHED_IDS, TOKEN_ID_DTYPE)
        self._used = 0

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([result.ids for result in results], _TOKEN_IDS_TYPE)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the text can be split without breaking a token.

    Boundaries fall before a word's leading space, before the full stop, comma or newline that
    ends a word, and after a single newline.
    """
    pos = (
        np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(_DELIMITER_TABLE), bool)
        )
        + 1
    )
    prev_byte = data[pos - 1]
    delimiter = data[pos]
    word_follows = ~_MAY_START_SPACE[data[pos + 1]]
    split_before = np.where(delimiter == ord(" "), word_follows, _IS_LETTER[prev_byte])
    split_after = (delimiter == ord("\n")) & _IS_VISIBLE[prev_byte] & word_follows
    return np.concatenate([pos[split_before], pos[split_after] + 1])


@lru_cache(maxsize=1)
def _load_encoder(path: str, specials_as_text: bool) -> _CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return _CachingEncoder(tokenizer)
