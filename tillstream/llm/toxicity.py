"""Score toxicity categories with a classifier chain (Read et al., 2011).

Each category has a sparse linear model over the words and word stems of the full text, plus the
predicted probabilities of the preceding categories. Training uses out-of-fold predictions for
those probabilities, so that label leakage does not cause later models to overweight them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    distinct_pairs,
    distinct_by_group,
    list_array,
    lengths_to_run_ids,
    struct_array,
    make_text_udf,
)
from tillstream.llm.lasso import Examples, LinearModel, fit_lasso
from tillstream.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from tillstream.storage.workspace import materialize

SAMPLE_ROWS = 20_000

# Typical English words for three categories of abuse.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash vermin worthless".split(),
    "threat": "kill murder shoot stab strangle".split(),
}

_STEM_LENGTHS = (4, 6)
# Feature selection threshold: the z-score that a feature's positive count must exceed.
_LEAST_EXCESS = 1


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in chain order: each uses the predictions of those before it."""

    vocabulary: pa.Array
    models: dict[str, LinearModel]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of category probabilities per text. Texts with no words score 0."""
        examples, has_words = _build_examples(texts, self.vocabulary)
        for model in self.models.values():
            examples = examples.with_column(model.probabilities(examples))
        scores = np.round(examples.dense.T * has_words, 6)
        return struct_array(**dict(zip(self.models, map(pa.array, scores))))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `text` and the label columns for a hash-based sample of up to `rows` labelled ids.

    Conflicting labels resolve to the maximum. A broadcast join avoids shuffling the corpus.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna(subset="doc_id")
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def with_seed_categories(
    labelled: DataFrame,
    label_col: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Add a label per category, positive for toxic texts that contain one of its seed words."""
    words = F.split(F.lower("text"), r"\P{L}+")
    return labelled.withColumns(
        {
            category: F.col(label_col)
            * F.arrays_overlap(words, F.lit(list(terms))).cast("int")
            for category, terms in seeds.items()
        }
    )


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = 2048,
    n_folds: int = 4,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Fit a chain that predicts the 0/1 columns `categories`, in that order, from `text`.

    Spark samples up to `sample_rows` distinct texts and selects the `max_features` words and stems
    most associated with any category. Only that bounded feature matrix is collected to the driver.
    A null label excludes a row for that category only, and a category with no positive examples
    is never predicted.
    """
    labels = F.array(*(F.max(F.col(name).cast("double")) for name in categories)).alias(
        "labels"
    )
    texts = materialize(labelled.dropna(subset="text").groupBy("text").agg(labels))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    max_key = (
        keyed.select("key")
        .orderBy("key")
        .limit(sample_rows)
        .agg(F.max("key"))
        .first()[0]
    )
    sample = keyed.filter(F.col("key") <= F.lit(max_key))
    vocabulary = _select_features(sample, len(categories), max_features)
    examples, targets = _collect_examples(sample, vocabulary, len(categories))

    fold_ids = np.arange(len(targets)) % n_folds
    models = {}
    for category, target in zip(categories, targets.T):
        has_label = ~np.isnan(target)
        models[category] = fit_lasso(
            examples.subset(has_label), target[has_label], penalty
        )
        if len(models) < len(categories):
            oof_predictions = np.empty(len(target))
            for fold in range(n_folds):
                train_mask = has_label & (fold_ids != fold)
                holdout_mask = fold_ids == fold
                model = fit_lasso(
                    examples.subset(train_mask), target[train_mask], penalty
                )
                oof_predictions[holdout_mask] = model.probabilities(
                    examples.subset(holdout_mask)
                )
            examples = examples.with_column(oof_predictions)

    active = np.flatnonzero(
        np.any([model.weights for model in models.values()], axis=0)
    )
    pruned = {
        name: replace(model, weights=model.weights[active])
        for name, model in models.items()
    }
    return ClassifierChain(vocabulary.take(active), pruned)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `<category>_score` probability column for each category in the chain.

    A `text` that is null or has no words scores 0. Scores are not normalised by text length.
    Existing columns with these names are overwritten. Duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    fields = ", ".join(f"`{category}` double" for category in chain.models)
    scores = make_text_udf(fields, chain.predict)("text")
    return docs.withColumns(
        {f"{category}_score": scores[category] for category in chain.models}
    )


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and dictionary id, plus the features of the distinct words.

    Features are grouped by type. Whole words have a trailing space to distinguish them from stems.
    """
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    cleaned = pc.replace_substring_regex(
        encoded.dictionary.cast(pa.string()), r"[^\pL\pM\pN]+", ""
    )
    whole_words = pc.binary_join_element_wise(pc.utf8_lower(cleaned), "", " ")
    stems = [
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS
    ]
    return (
        lengths_to_run_ids(words.counts),
        encoded.indices.to_numpy(),
        pa.concat_arrays([whole_words, *stems]),
    )


def _features_per_word(feature_codes: pa.Array, word_ids: np.ndarray) -> np.ndarray:
    """Return a matrix of feature codes with one row per feature type and one column per word."""
    return np.stack(np.split(feature_codes.to_numpy(), 1 + len(_STEM_LENGTHS)))[
        :, word_ids
    ]


def _extract_features(texts: pa.Array) -> pa.Array:
    text_idx, word_ids, features = _word_features(texts)
    encoded = features.dictionary_encode()
    codes = _features_per_word(encoded.indices, word_ids)
    distinct, offsets = distinct_by_group(
        np.tile(text_idx, len(codes)), codes.ravel(), len(texts)
    )
    return list_array(encoded.dictionary.take(distinct), offsets)


def _build_examples(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[Examples, np.ndarray]:
    text_idx, word_ids, features = _word_features(texts)
    codes = _features_per_word(
        pc.index_in(features, vocabulary).fill_null(-1), word_ids
    )
    type_idx, word_idx = np.nonzero(codes >= 0)
    coords = distinct_pairs(text_idx[word_idx], codes[type_idx, word_idx])
    has_words = np.bincount(text_idx, minlength=len(texts)) > 0
    return Examples(*coords, len(vocabulary), np.empty((len(texts), 0))), has_words


def _select_features(sample: DataFrame, n_categories: int, limit: int) -> pa.Array:
    """Select the features whose positive rate most significantly exceeds the base rate.

    Long texts are down-weighted so that their many rare words do not displace informative ones.
    """
    weight = 1 / F.greatest(F.octet_length("text") / 2000, F.lit(1))
    weighted = sample.withColumn("weight", weight)
    positive_counts = [
        F.sum(F.col("weight") * F.coalesce(F.col("labels")[i], F.lit(0)))
        for i in range(n_categories)
    ]
    base_rates = weighted.agg(
        *(count / F.sum("weight") for count in positive_counts)
    ).first()
    z_scores = [
        (observed - rate * F.sum("weight")) / F.sqrt(rate * F.sum("weight") + 1)
        for observed, rate in zip(positive_counts, base_rates)
        if rate
    ]
    features = make_text_udf("array<string>", _extract_features)("text").alias(
        "features"
    )
    top_features = (
        weighted.select("labels", "weight", features)
        .select("labels", "weight", F.explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(F.array_max(F.array(F.lit(0.0), *z_scores)).alias("excess"))
        .filter(F.col("excess") > _LEAST_EXCESS)
        .orderBy(F.desc("excess"), "feature")
        .limit(limit)
    )
    return pa.array(
        [row.feature for row in top_features.collect()], pa.string()
    ).drop_null()


def _collect_examples(
    sample: DataFrame, vocabulary: pa.Array, n_categories: int
) -> tuple[Examples, np.ndarray]:
    """Collect the sample in key order, transferring features as bitmaps. Null labels become NaN."""

    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        examples, _ = _build_examples(texts, vocabulary)
        matrix = np.zeros((len(texts), len(vocabulary)), bool)
        matrix[examples.rows, examples.features] = True
        return pa.array(
            [row.tobytes() for row in np.packbits(matrix, axis=1)], pa.binary()
        )

    bitmap = make_text_udf("binary", encode_bitmaps)("text").alias("bitmap")
    rows = sorted(
        sample.select("key", bitmap, "labels").collect(), key=lambda row: row.key
    )
    packed = np.frombuffer(b"".join(row.bitmap for row in rows), np.uint8)
    matrix = np.unpackbits(packed.reshape(len(rows), -(-len(vocabulary) // 8)), axis=1)
    targets = np.array([row.labels for row in rows], np.float64).reshape(
        -1, n_categories
    )
    return (
        Examples(*np.nonzero(matrix), len(vocabulary), np.empty((len(rows), 0))),
        targets,
    )
