import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    reference_token_ids,
    edge_case_rows,
    generate_text,
    tokenizer,
)
from tillstream.llm import tokenizing
from tillstream.llm.tokenizing import Encoding

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r.,'aZ7é́ \u0085 　 \x1c\x00Σ—東😀",
    *("  ", "'s", " the", ".\n", "<|endoftext|>", "x" * 22, "y" * 23),
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
)


def encode(encoding: Encoding, texts: list) -> list[list[int]]:
    token_ids, token_counts = encoding.encode(pa.array(texts, pa.string()))
    return [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(token_counts))[:-1]
    ]


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(values=TEXTS_STRATEGY)
def test_cached_word_encoding_matches_full_text_encoding(file_name, values):
    expected = [reference_token_ids(file_name, text) for text in values]
    assert encode(Encoding.named(file_name, 2), values) == expected


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_cache_collisions_and_overflow_do_not_change_token_ids(file_name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 500)
    encoder = tokenizing._CachingEncoder(tokenizer(file_name))
    for text in [row[1] for row in edge_case_rows()] + [
        generate_text(seed % 3, 40) for seed in range(12)
    ]:
        token_ids, _ = encoder.encode(pa.array([text], pa.string()))
        assert token_ids.tolist() == reference_token_ids(file_name, text)[:-1]


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(tmp_path):
    prefix_tokenizer = Tokenizer.from_str(tokenizer(TOKENIZER_FILES[0]).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("^")
    prefix_tokenizer.save(str(tmp_path / "marking.json"))
    text = "one two, three.\nFour"
    encoding = Encoding.named("marking.json", 9, str(tmp_path))
    assert encode(encoding, [text]) == [[*prefix_tokenizer.encode(text).ids, 9]]


def test_special_tokens_can_be_encoded_as_plain_text():
    path = Encoding.named(TOKENIZER_FILES[0], 2).path
    assert 50256 in encode(Encoding(path, 2), ["a<|endoftext|>"])[0]
    assert (
        50256
        not in encode(Encoding(path, 2, specials_as_text=True), ["a<|endoftext|>"])[0]
    )
