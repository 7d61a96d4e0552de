import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    empty_documents,
    edge_case_documents,
    generate_text,
    make_documents,
)
from tillstream.llm import file_lookup, set_links
from tillstream.llm.minhash import MinHashScheme, lsh_bucket_keys
from tillstream.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillstream.llm.words import generate_seeded_keys
from tillstream.storage.workspace import materialize


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(shingle_sets: list[set]) -> list[int]:
    roots = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def assert_matches_brute_force(spark, texts):
    shingle_sets = [shingles(text) for text in texts]
    assert to_multiset(find_near_duplicates(make_documents(spark, texts))) == Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(brute_force_components(shingle_sets))
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_on_adversarial_corpus(spark, no_broadcast):
    rng = random.Random(4)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text("crowd", 100), rng.randrange(5), rng)
        for _ in range(90)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(4, 30))}" for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 9)]
    texts += [generate_text(seed, rng.randrange(1, 50)) for seed in range(1000, 1040)]
    texts += [generate_text("copied", 30)] * 50 + [
        "a b",
        "A  b\n",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(40):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    assert_matches_brute_force(spark, texts)
    assert len(set(brute_force_components([shingles(text) for text in texts]))) == 60


def test_minhash_collision_rate_matches_jaccard_prediction():
    scheme = MinHashScheme()
    full_texts = [generate_text(seed, 104) for seed in range(400)]
    full_sketches, truncated_sketches = (
        np.array(scheme.sketch(pa.array(texts)).field("collections").to_pylist())
        for texts in (full_texts, [" ".join(text.split()[:79]) for text in full_texts])
    )
    match_counts = (full_sketches == truncated_sketches).sum(axis=1)
    assert match_counts.mean() / scheme.collections == pytest.approx(0.75**3, abs=0.02)
    assert match_counts.var() == pytest.approx(
        scheme.collections * 0.75**3 * (1 - 0.75**3), rel=0.25
    )
    assert scheme.miss_probability(0.75) < 1e-5


def test_lsh_bucket_keys_use_only_pairs_of_shared_collections(spark):
    rows = [
        (1, [10, 20, 30, 40]),
        (2, [10, 21, 30, 40]),
        (3, [11, 21, 31, 41]),
        (4, [5, 6, 7, 8]),
    ]
    keys = lsh_bucket_keys(
        spark.createDataFrame(rows, "node long, collections array<long>")
    ).collect()
    assert Counter(row.node for row in keys) == {1: 3, 2: 6}
    assert sorted(Counter(row.key for row in keys).values()) == [1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize(
    ("shared", "own", "groups"), [(100, 3, 1), (100, 20, 1500), (80, 10, 1500)]
)
def test_clusters_hot_bucket_without_all_pairs_comparison(
    spark, monkeypatch, shared, own, groups
):
    pair_counts = []
    original_confirm_links = set_links.confirm_links

    def confirm_links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm_links(pairs, *args)

    monkeypatch.setattr(set_links, "confirm_links", confirm_links_spy)
    rng = random.Random(0)
    hashes = generate_seeded_keys(100 + 1500 * own, 0).view(np.int64).tolist()
    rows = [
        (n, rng.sample(hashes[:100], shared) + hashes[100 + n :: 1500])
        for n in range(1500)
    ]
    shingles_df = spark.createDataFrame(rows, "node long, shingles array<long>")
    empty_roots_df = spark.createDataFrame([], "node long, root long")
    roots_df = set_links.complete_components(shingles_df, empty_roots_df, 75)
    assert (
        set_links.with_root(shingles_df, roots_df).select("root").distinct().count()
        == groups
    )
    assert sum(pair_counts) < 40 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped_rows = to_multiset(docs_df) - to_multiset(deduplicated_df)
    assert Counter(row[:2] for row in dropped_rows.elements()) == Counter(
        (doc_id, generate_text("shared", 80)) for doc_id in (6, 7, None)
    )


def test_deduplicates_near_duplicates_with_same_doc_id(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)} {suffix}")
        for doc_id in (1, None)
        for suffix in "aab"
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {1: 1, None: 1}


def test_deduplicates_materialized_corpus_without_shuffling_text(spark, no_broadcast):
    docs_df = materialize(
        make_documents(
            spark, [f"{generate_text(n % 9, 60)} {n}" for n in range(30)]
        ).repartition(4)
    )
    deduplicated_df = drop_near_duplicates(docs_df.filter("doc_id > 0"))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(1, 10)]
    assert (
        "Exchange"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("most_per_file", [1000, 1])
def test_lookup_matches_rows_by_file_or_fallback_join(
    spark, monkeypatch, most_per_file
):
    monkeypatch.setattr(file_lookup, "_MOST_PER_FILE", most_per_file)
    monkeypatch.setattr(file_lookup, "_ROWS_PER_FOLDER", 3)
    source_df = materialize(spark.range(0, 120, 1, 12))
    key = F.col("id").cast("string").cast("binary").alias("key")
    keyed_df = source_df.select("id", file_lookup.source_file_hash(source_df), key)
    lookup_df = materialize(
        keyed_df.filter("id % 3 = 0 AND id < 60").withColumnRenamed("id", "finding")
    )

    assert keyed_df.select("origin").distinct().count() == 12
    assert to_multiset(
        file_lookup.with_file_lookup(keyed_df, lookup_df).select("id", "finding")
    ) == Counter((n, n if n % 3 == 0 and n < 60 else None) for n in range(120))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(empty_documents(spark)).collect() == []
