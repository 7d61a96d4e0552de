from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    empty_documents,
    edge_case_documents,
    generate_text,
    make_documents,
)
from tillstream.llm.language_id import (
    PresenceKernel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tillstream.llm.queries import document_languages, read_table


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 3 + seed, lang))
        for lang in SYLLABLES
        for seed in range(80)
    ]
    rows += [(None, generate_text(0, 9)), ("en", None), ("xx", "123")]
    train_df = spark.createDataFrame(rows, "lang string, text string")
    return fit_language_model(train_df, landmarks=24, texts_per_language=50)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    kernel = PresenceKernel(longest=3, bits=22)
    text_a = "Banana bandana"
    text_b = "ananas東"
    shared_count = np.count_nonzero(kernel.presence(text_a) & kernel.presence(text_b))
    assert shared_count == len(extract_ngrams(text_a) & extract_ngrams(text_b))


def test_predicts_language_of_unseen_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(("new", n), 5 + n**2, lang) for n, lang in enumerate(expected)
    ]
    rows = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in rows] == expected
    assert all(0.5 < row.score <= 1 for row in rows)


def test_learns_language_when_all_training_texts_are_duplicates(spark):
    rows = [(lang, generate_text(0, 30, lang)) for lang in SYLLABLES] * 500
    train_df = spark.createDataFrame(rows, "lang string, text string")
    assert fit_language_model(train_df, texts_per_language=20).languages == (
        "de",
        "en",
        "ru",
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 3)} " * 3000 + generate_text(1, 400, "ru")
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "ru"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(edge_case_documents(spark), model).collect()
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert Counter(row.doc_id for row in undetermined) == Counter([1, 2, 3, 4, None])
    assert {row.score for row in undetermined} == {0}


def test_drops_mixed_language_text(spark, model):
    mixed_text = " ".join(generate_text(0, 200, lang) for lang in SYLLABLES)
    result = filter_by_language_score(
        make_documents(spark, [mixed_text, generate_text(1, 60), "42", None]), model
    )
    assert result.collect() == [(1, generate_text(1, 60))]


def test_drops_text_in_unseen_script(spark):
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang in ("en", "de")
        for seed in range(20)
    ]
    latin_model = fit_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )
    docs = make_documents(
        spark,
        [
            generate_text("new", 60, "ru"),
            "東京は日本の首都です。" * 9,
            generate_text("new", 60),
        ],
    )
    assert [
        row.doc_id for row in filter_by_language_score(docs, latin_model).collect()
    ] == [2]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(empty_documents(spark))
    docs = make_documents(spark, ["word", "42", None])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert filter_by_language_score(docs, empty_model).collect() == [(0, "word")]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, recorded_dir, tmp_path
):
    docs = read_table(spark, recorded_dir, "documents")
    predictions = document_languages(spark, recorded_dir)
    rows = predictions.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled_docs = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(document_languages(spark, str(tmp_path))) == to_multiset(
        predictions
    )
