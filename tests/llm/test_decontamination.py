import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    edge_case_documents,
    generate_text,
    make_documents,
)
from tillstream.llm import wu_manber
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(text, items, ngram_size) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), ngram_size)
        patterns = (
            [item[i : i + size] for i in range(len(item) - size + 1)] if item else []
        )
        for i in range(len(words)):
            if words[i : i + size] in patterns:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 7), st.integers(2, 6), st.integers(0, 900))
def test_wu_manber_matches_linear_scan(
    seed, pattern_length, alphabet_size, num_symbols
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(9, pattern_length)), axis=0)
    symbols = rng.integers(-1, alphabet_size, size=num_symbols)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = [tuple(symbols[i : i + pattern_length]) for i in range(num_symbols)]
    expected = [
        (i, pattern_ids[window])
        for i, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


def test_shift_table_skips_most_positions(monkeypatch):
    matcher = WuManber(np.arange(100).reshape(10, 10))
    original_hash = wu_manber._hash
    hash_counts = []
    monkeypatch.setattr(
        wu_manber,
        "_hash",
        lambda rows, bits: hash_counts.append(len(rows)) or original_hash(rows, bits),
    )
    matcher.search(np.arange(1000, 10_000))
    assert sum(hash_counts) < 9000 / 8


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        wu_manber, "_hash", lambda rows, bits: np.zeros(len(rows), np.int64)
    )
    starts, pattern_ids = WuManber(np.array([[1, 2, 3], [3, 2, 1]])).search(
        np.array([9, 3, 2, 1, 2])
    )
    assert (starts.tolist(), pattern_ids.tolist()) == ([1], [1])


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_match_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    rng = random.Random(2)

    def make_random_text(word_limit: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É", "c7"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [
        (rng.choice([None, 2, 9, 10, 11]), make_random_text(12)) for _ in range(16)
    ] + [(3, None)]
    texts = [make_random_text(20) for _ in range(120)] + [None, ""]
    result = find_contamination(
        make_documents(spark, texts),
        spark.createDataFrame(items * 2, BENCHMARK_SCHEMA),
        4,
        block_bytes,
    )
    assert [tuple(row)[1:] for row in result.orderBy("document.doc_id").collect()] == [
        brute_force_search(text, items, 4) for text in texts
    ]


def test_contamination_requires_ten_consecutive_words_in_one_document(spark):
    item_words = generate_text("item", 30).split()
    texts = [
        f"{generate_text(0, 20)} {', '.join(item_words[7:17]).upper()}",
        f"{generate_text(1, 20)} {' '.join(item_words[7:16])} {generate_text(2, 5)}",
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    clean_docs = drop_contaminated(make_documents(spark, texts).coalesce(1), benchmark)
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3]


def test_empty_benchmark_leaves_edge_case_rows_unchanged(spark):
    docs = edge_case_documents(spark)
    assert to_multiset(
        drop_contaminated(docs, spark.createDataFrame([], BENCHMARK_SCHEMA))
    ) == to_multiset(docs)
