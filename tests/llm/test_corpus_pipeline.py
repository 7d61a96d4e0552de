from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    reference_token_ids,
    edge_case_documents,
    generate_text,
)
from tillstream.storage.workspace import materialize

STAGES_BY_NAME = dict(corpus_pipeline.PIPELINE_STAGES)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = "All rights reserved by nobody"
    benchmark_text = generate_text("item", 25)
    clean_texts = {n: generate_text(n, 80, "en" if n % 2 else "de") for n in range(20)}
    rows = [
        (n, f"{text}\n{footer}", "en" if n % 2 else "de")
        for n, text in clean_texts.items()
    ]
    rows += [
        (30, "too short", "en"),
        (31, " ".join(map(str, range(90))), None),
        (32, f"{clean_texts[3]} again", "en"),
        (33, f"{generate_text(33, 60)} {benchmark_text}", "en"),
    ]
    docs = spark.createDataFrame(
        [(*row, "a", len(row[1])) for row in rows], DOCUMENT_SCHEMA
    )
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    dropped_ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        dropped_ids[name] = [
            row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()
        ]
    assert list(dropped_ids.values()) == [[30], [31], [32], [33], []]
    assert {(row.doc_id, row.doc_tokens) for row in docs.collect()} == {
        (n, len(reference_token_ids("word_bpe_49k.json", text)))
        for n, text in clean_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 7),
        ("language_id", 9),
        ("near_duplicates", 11),
        ("decontamination", 8),
    ],
)
def test_filter_stage_handles_edge_cases_and_preserves_schema(
    spark, odd_corpus, name, kept
):
    docs = edge_case_documents(spark)
    result = STAGES_BY_NAME[name](spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    assert len(result.collect()) == kept


def test_pipeline_handles_edge_case_tables(spark, odd_corpus, tmp_path):
    corpus_pipeline.main([odd_corpus, f"{tmp_path}/pieces"])
    first_pieces = (
        spark.read.parquet(f"{tmp_path}/pieces").filter("start = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == {5: 1, 7: 1, None: 1}


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
