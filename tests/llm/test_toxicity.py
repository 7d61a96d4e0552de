"""Tests for toxicity scoring. The abusive words are made up for these tests."""

import os
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    make_documents,
)
from tillstream.llm import toxicity
from tillstream.llm.lasso import Examples, fit_lasso
from tillstream.llm.queries import document_toxicity, read_table
from tillstream.llm.toxicity import (
    fit_chain,
    labelled_sample,
    score_toxicity,
    with_seed_categories,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELLED_SCHEMA = "text string, insult int, threat int, toxic int"


def labelled_rows(seeds: range) -> list[tuple]:
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        words = generate_text(seed, rng.randrange(5, 60)).split()
        words += [f"Zorb{rng.choice(['ik', 'ul', 'ax', 'om'])}!"] * insult + [
            "“quux”"
        ] * threat
        rng.shuffle(words)
        rows.append((" ".join(words), insult, threat, max(insult, threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    rows = labelled_rows(range(500)) + [
        (None, 1, 1, 1),
        (generate_text("open", 9), None, 0, None),
    ]
    rows += [(generate_text(("wrongly labelled", n), 30), 0, 0, 1) for n in range(8)]
    return fit_chain(spark.createDataFrame(rows, LABELLED_SCHEMA), CATEGORIES)


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    binary_features = rng.random((600, 30)) < 0.1
    dense_features = rng.random((600, 1))
    labels = (
        3 * binary_features[:, 0] + 2 * dense_features[:, 0] + rng.logistic(size=600)
        > 3
    ).astype(float)
    examples = Examples(*np.nonzero(binary_features), 30, dense_features)
    model = fit_lasso(examples, labels, penalty=4, dense_penalty=4)

    residuals = labels - model.probabilities(examples)
    weights = np.append(model.weights, model.dense_weights)
    gradient = residuals @ np.hstack([binary_features, dense_features])
    assert residuals.sum() == pytest.approx(0, abs=0.05)
    assert gradient[weights != 0] == pytest.approx(
        4 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert np.abs(gradient[weights == 0]).max() <= 4 and weights.argmax() == 0


def test_predicts_each_category_on_unseen_texts(spark, chain):
    test_df = spark.createDataFrame(labelled_rows(range(1000, 1300)), LABELLED_SCHEMA)
    for row in score_toxicity(test_df, chain).collect():
        assert [int(row[f"{category}_score"] > 0.5) for category in CATEGORIES] == list(
            row[1:4]
        )


def test_chain_uses_earlier_predictions_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models.values()] == [0, 1, 2]
    assert chain.models["toxic"].dense_weights.min() > 0


def test_later_models_are_trained_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []

    def fit_lasso_spy(examples, labels, penalty):
        fit_calls.append((examples, labels, fit_lasso(examples, labels, penalty)))
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "fit_lasso", fit_lasso_spy)
    # Each text is a single unique word, so its label can be memorised but not predicted out of fold.
    rows = [(f"{n:03d}", int(n % 10 == 0), 0, int(n % 10 == 0)) for n in range(100)]
    monkeypatch.setattr(toxicity, "_LEAST_EXCESS", 0)
    fit_chain(
        spark.createDataFrame(rows, LABELLED_SCHEMA), ["insult", "toxic"], penalty=0.01
    )

    (first_examples, labels, first_model), (last_examples, _, _) = (
        fit_calls[0],
        fit_calls[-1],
    )
    assert first_model.probabilities(first_examples)[labels == 1].min() > 0.9
    assert last_examples.dense[labels == 1, 0].max() < 0.1


def test_detects_unseen_word_variant_at_end_of_long_text(spark, chain):
    texts = [
        generate_text("long", 20_000),
        f"{generate_text('long', 20_000)} ZORBESQUE",
    ]
    scored_rows = (
        score_toxicity(make_documents(spark, texts), chain).orderBy("doc_id").collect()
    )
    assert [row.insult_score > 0.5 for row in scored_rows] == [False, True]


def test_scores_edge_case_rows(spark, chain):
    docs_df = edge_case_documents(spark).withColumnRenamed("score", "toxic_score")
    rows = score_toxicity(docs_df, chain).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(0 <= row.toxic_score <= 1 for row in rows)
    assert {row.toxic_score for row in rows if not (row.text or "").strip()} == {0}


def test_sample_is_bounded_and_resolves_conflicts_to_max_label(spark):
    labels = [(n, label) for n in range(50) for label in (0, 1, None)] + [(None, 1)]
    sample_df = labelled_sample(
        make_documents(spark, ["You FOOL."] * 50),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        7,
    )
    assert to_multiset(with_seed_categories(sample_df)) == {
        ("You FOOL.", 1, 1, 0, 0): 7
    }


def test_accuracy_and_precision_on_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    labels_df = read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    rows = (
        document_toxicity(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.toxic == row.label for row in rows]) >= 0.93
    assert np.mean([row.label for row in rows if row.toxic]) >= 0.9
