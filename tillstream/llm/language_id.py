"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, and is
normalised to 1 for identical texts (Ionescu, Popescu and Cahill, 2014). The n-grams are hashed
into a fixed number of features. Texts are compared only with a small set of landmark texts
(the Nyström method), and a one-vs-rest regression is fitted for each language.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import sanitize_utf8, struct_array, make_text_udf
from tillstream.storage.workspace import materialize

UNDETERMINED = "und"

_MATMUL_BATCH_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FITTING_TASKS = 16
# Raw scores sum to about 1 for a known language and to about 0 for an unseen script.
_MIN_SCORE_TOTAL = 0.5


@dataclass(frozen=True)
class PresenceKernel:
    """Blended spectrum kernel on n-grams of 1 to `longest` characters, in `2 ** bits` features."""

    longest: int = 4
    bits: int = 16

    def presence(self, text: str | None) -> np.ndarray:
        """Return the boolean vector of hashed n-gram features for the full lowercased text."""
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le"), "<u4"
        )
        features = np.zeros(1 << self.bits, bool)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            features[(hashes >> np.uint32(32 - self.bits)).astype(np.intp)] = True
        return features

    def project(
        self, texts: pa.Array, columns: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply L2-normalised presence vectors by `matrix`, which has rows only for `columns`."""
        product = np.empty((len(texts), matrix.shape[1]))
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = slice(start, start + _MATMUL_BATCH_SIZE)
            features = [self.presence(text) for text in texts[batch].to_pylist()]
            norms = np.sqrt([[np.count_nonzero(row)] for row in features])
            selected_features = np.array(
                [row.take(columns) for row in features], np.float32
            )
            product[batch] = selected_features @ matrix / norms
        return product


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier.

    The kernel is an inner product, so the landmark vectors are premultiplied by their coefficients.
    `columns` lists the features present in any landmark, and `weights` has one row per listed
    feature and one column per language.
    """

    kernel: PresenceKernel
    languages: tuple[str, ...]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, scored as its fraction of the positive raw scores.

        The denominator has a lower bound, so a text unlike any landmark always scores low.
        """
        if not self.languages:
            undetermined = pa.repeat(UNDETERMINED, len(texts))
            return struct_array(lang_pred=undetermined, score=np.zeros(len(texts)))
        raw_scores = self.kernel.project(texts, self.columns, self.weights)
        clipped = np.maximum(raw_scores, 1e-9)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        scores = np.round(
            clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), _MIN_SCORE_TOTAL), 4
        )
        return struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores, 0.0),
        )


def fit_language_model(
    labelled_df: DataFrame,
    kernel: PresenceKernel = PresenceKernel(),
    landmarks: int = 256,
    texts_per_language: int = 4000,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Up to `texts_per_language` distinct texts per language are sampled by text hash, and landmarks
    are selected round-robin across languages. The normal equations are aggregated per partition,
    so only the partial sums and landmarks are collected. If there are no usable rows, the model
    has no languages.
    """
    labelled_df = labelled_df.select(
        sanitize_utf8("lang"), sanitize_utf8("text")
    ).dropna(subset="lang")
    counts = dict(labelled_df.groupBy("lang").count().limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    sample_df = _training_sample(labelled_df, counts, texts_per_language)

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.packbits(kernel.presence(t)).tobytes() for t in texts.to_pylist()]
        )

    landmark_rows = (
        sample_df.orderBy("rank", "lang")
        .limit(landmarks)
        .select("lang", make_text_udf("binary", pack_features)("text").alias("present"))
        .collect()
    )
    if not landmark_rows:
        return LanguageModel(
            kernel, (), np.empty(0, np.intp), np.empty((0, 0), np.float32)
        )
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    features = np.array(
        [np.unpackbits(np.frombuffer(row.present, np.uint8)) for row in landmark_rows]
    )
    columns = np.flatnonzero(features.any(axis=0))
    basis = features[:, columns].T / np.sqrt(features.sum(axis=1, dtype=np.float32))

    gram, moments = _normal_equations(sample_df, kernel, columns, basis, languages)
    # Diagonal jitter keeps the system solvable when two landmarks are near-duplicates.
    penalty = ridge_penalty * (basis.T @ basis) + 1e-6 * np.eye(len(landmark_rows))
    coefficients = np.linalg.solve(gram + penalty, moments).astype(np.float32)
    return LanguageModel(kernel, languages, columns, basis @ coefficients)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) columns, computed only from each row's `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Existing `lang_pred` and `score`
    columns are overwritten. Duplicate rows are preserved, and empty input gives empty output.
    """
    prediction = _predict_language(docs_df.sparkSession, model)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least `min_score`.

    A model with no languages cannot score texts, so it only drops texts without letters.
    """
    if not model.languages:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    score = _predict_language(docs_df.sparkSession, model)["score"]
    return docs_df.filter((score > 0) & (score >= min_score))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        "lang_pred string, score double", lambda t: broadcast_model.value.predict(t)
    )
    return predict_udf("text")


def _training_sample(
    labelled_df: DataFrame, counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Downsample each language map-side, so that roughly only the sampled rows are shuffled.

    Retry with a larger sampling fraction for languages whose rows are mostly duplicates.
    """
    fractions = {lang: texts_per_language / count for lang, count in counts.items()}
    while True:
        sample_df = _downsample(labelled_df, fractions, texts_per_language)
        n_sampled = Counter(dict(sample_df.groupBy("lang").count().collect()))
        undersampled = [
            lang
            for lang in fractions
            if fractions[lang] < 1 and n_sampled[lang] < texts_per_language / 4
        ]
        if not undersampled:
            return sample_df
        fractions |= {
            lang: fractions[lang] * texts_per_language / (n_sampled[lang] + 0.5)
            for lang in undersampled
        }


def _downsample(
    labelled_df: DataFrame, fractions: dict[str, float], texts_per_language: int
) -> DataFrame:
    fraction = F.map_from_arrays(
        F.lit(list(fractions)).cast("array<string>"),
        F.lit(list(fractions.values())).cast("array<double>"),
    )[F.col("lang")]
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(uniform_hash))
    return materialize(
        labelled_df.filter((uniform_hash < fraction) & F.col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= texts_per_language)
    )


def _normal_equations(
    sample_df: DataFrame,
    kernel: PresenceKernel,
    columns: np.ndarray,
    basis: np.ndarray,
    languages: tuple[str, ...],
) -> list[np.ndarray]:
    """Compute `K.T @ K` and `K.T @ Y` for the text-landmark kernel K and one-hot labels Y."""
    broadcast_basis = sample_df.sparkSession.sparkContext.broadcast((columns, basis))
    n_landmarks = basis.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            similarities = kernel.project(batch["text"], *broadcast_basis.value)
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += similarities.T @ np.hstack(
                [similarities, np.eye(len(languages))[labels]]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partitioned_df = sample_df.repartition(_FITTING_TASKS).sortWithinPartitions(
        "rank", "lang"
    )
    partial_sums = partitioned_df.mapInArrow(
        compute_partial_sums, "sums binary"
    ).collect()
    broadcast_basis.destroy()
    total = sum(
        np.frombuffer(row.sums).reshape(n_landmarks, -1) for row in partial_sums
    )
    return np.hsplit(total, [n_landmarks])
