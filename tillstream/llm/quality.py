"""Rule-based quality filtering: text metrics and per-host boilerplate line removal.

Uses only built-in SQL functions. Counting lines shuffles only their hashes. The texts are not
shuffled unless they are needed in the output and the table of boilerplate line positions is too
large to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]+"
_HOST_TEXT_KEYS = ["host_key", "text_key"]
_HOST_LINE_KEYS = ["host_key", "line_key"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it appears in more than `line_documents` of the host's
    documents, regardless of the host's size.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `repeat_percent` of them are in repeated trigrams. It is flagged as `depleted` if more than
    `removed_percent` of its words were in boilerplate.
    """

    line_documents: int = 5
    min_words: int = 50
    repeat_percent: int = 50
    removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs`, using its `text` and `host_col` columns.

    The result nests the input row in the `document` struct to avoid name collisions, and adds:

    * `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` of the original text;
    * `clean_text` without the boilerplate lines, `n_removed_lines` and `n_removed_words`;
    * `base_failed`, `depleted`, and `kept`, which is true when both are false.

    Null or empty text has no words and fails; it passes through unchanged as `clean_text`. Rows
    with a null host are treated as one host. Duplicate rows each get the same result. Empty input
    returns an empty DataFrame.
    """
    keyed = docs.select(F.struct("*").alias("document"), *_text_keys(host_col))
    text = F.coalesce("document.text", F.lit(""))
    # The explode stops the optimizer from recomputing the metrics in pushed-down filters.
    # Compute them before the join, so that selecting only the flags carries no text through it.
    with_metrics = keyed.withColumn(
        "measures", F.explode(F.array(_quality_metrics(text)))
    )
    boilerplate = boilerplate_by_text(docs, thresholds, host_col)
    clean_text = _remove_lines(text, F.coalesce("places", F.array()))
    num_words = F.col("measures.n_words")
    num_removed_words = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = (
        100 * F.col("measures.n_repeat_words") > thresholds.repeat_percent * num_words
    )
    base_failed = (num_words < thresholds.min_words) | is_repetitive
    is_depleted = 100 * num_removed_words > thresholds.removed_percent * num_words
    # Use a single projection: a second would prevent nested column pruning on `document`.
    return lookup_join(
        with_metrics, boilerplate, _HOST_TEXT_KEYS, keys_like=keyed
    ).select(
        "document",
        "measures.*",
        F.when(F.col("document.text").isNotNull(), clean_text).alias("clean_text"),
        F.coalesce("n_removed_lines", F.lit(0)).alias("n_removed_lines"),
        num_removed_words.alias("n_removed_words"),
        base_failed.alias("base_failed"),
        is_depleted.alias("depleted"),
        (~base_failed & ~is_depleted).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return passing rows with all columns, cleaning `text` and updating `n_chars` if present."""
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", F.length("clean_text").cast("long"))
    passing_docs = evaluate_quality(docs, thresholds, host_col).filter("kept")
    return passing_docs.select(cleaned.alias("document")).select("document.*")


def boilerplate_by_text(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    """Return one row per `host_key` and `text_key` whose text contains boilerplate.

    Each row has the zero-based line indices in `places`, `n_removed_lines` and `n_removed_words`.
    Nothing is collected per host, so a row's size is bounded by its own document.

    Identical texts on a host count as one document. Otherwise a duplicated text would be removed
    entirely as boilerplate, when deduplication should keep one copy.
    """

    def summarize_line(line: Column) -> Column:
        return F.struct(
            _line_key(line).alias("line_key"), _count(_split_words(line)).alias("words")
        )

    line_summaries = F.transform(F.split("text", "\n"), summarize_line)
    distinct_texts = materialize(
        docs.select(*_text_keys(host_col), line_summaries.alias("lines")).distinct()
    )
    frequent_lines = materialize(
        distinct_texts.select(
            "host_key", F.explode(F.array_distinct("lines.line_key")).alias("line_key")
        )
        .filter(F.isnotnull("line_key"))
        .groupBy(*_HOST_LINE_KEYS)
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > thresholds.line_documents)
        .select(*_HOST_LINE_KEYS)
    )
    lines = (
        distinct_texts.select(
            *_HOST_TEXT_KEYS, F.posexplode("lines").alias("place", "line")
        )
        .select(*_HOST_TEXT_KEYS, "place", "line.*")
        .filter(F.isnotnull("line_key"))
    )
    return materialize(
        lookup_join(lines, frequent_lines, _HOST_LINE_KEYS, "inner")
        .groupBy(*_HOST_TEXT_KEYS)
        .agg(
            F.collect_list("place").alias("places"),
            F.count("*").alias("n_removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _text_keys(host_col: str) -> list[Column]:
    """Return the join keys. Lines are removed by index, so `text_key` must not collide."""
    return [
        F.xxhash64(host_col).alias("host_key"),
        F.unhex(F.sha2("text", 256)).alias("text_key"),
    ]


def _line_key(line: Column) -> Column:
    """Hash a line, ignoring case, whitespace and punctuation. Return null if nothing remains."""
    normalised = F.lower(F.regexp_replace(line, _NOT_ALPHANUMERIC, ""))
    return let(normalised, lambda content: F.when(content != "", F.xxhash64(content)))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(F.sort_array(remaining_indices), lambda i: F.get(lines, i)),
            "\n",
        )

    return let(F.split(text, "\n"), join_remaining)


def _quality_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    num_duplicate_lines = let(
        non_blank_lines, lambda lines: _count(lines) - _count_distinct(lines)
    )
    return let(
        _split_words(text),
        lambda words: F.struct(
            _count(words).alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            num_duplicate_lines.alias("n_dup_lines"),
            _count_repeated_trigram_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, in O(n log n)."""

    def hash_trigram(word: Column, start: Column) -> Column:
        key = F.xxhash64(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.struct(key.alias("key"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["key"] == previous["key"]) | (
                trigram["key"] == following["key"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        return _count_distinct(
            F.flatten(F.transform(starts, lambda i: F.sequence(i, i + 2)))
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(first_words, hash_trigram)), count_covered_words
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0)


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _count_distinct(values: Column) -> Column:
    return _count(F.array_distinct(values))
