"""Detect benchmark contamination in documents by matching word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The patterns
are all word n-grams of each benchmark item; an item shorter than n words is a single pattern. They
are compiled into Wu-Manber tables and broadcast, so the corpus is scanned without a shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    sanitize_utf8,
    distinct,
    distinct_pairs,
    distinct_by_group,
    list_array,
    concat_ranges,
    struct_array,
    make_text_udf,
)
from tillstream.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from tillstream.llm.wu_manber import WuManber
from tillstream.storage.workspace import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the `text` column of `docs` for n-grams from `benchmark` (`item_id`, `text`).

    The result contains the input row as the struct `document` (to avoid column name collisions),
    its word count `n_words`, the matched word positions `hit_words`, the sorted `item_ids` (as
    strings) of items with a matching n-gram, and a `contaminated` flag.

    About `block_bytes` of items are broadcast at a time. A larger benchmark is split into blocks,
    with one pass over the documents per block. This does not affect the result.

    Null and empty texts in either input have no words. Duplicate documents each produce a row.
    Item IDs are deduplicated, and an item with a null ID still matches but is not listed. An empty
    benchmark produces no matches, and an empty corpus produces no rows.
    """
    if ngram_size < 1:
        raise ValueError("a window must have at least one word")
    search_udfs = _build_search_udfs(benchmark, ngram_size, block_bytes)
    result_df = docs.select(
        F.struct("*").alias("document"), next(search_udfs)("text").alias("found")
    )
    result_df = result_df.select("document", "found.*")
    for search_udf in search_udfs:
        searched_df = materialize(result_df).withColumn(
            "found", search_udf("document.text")
        )
        merged_columns = {
            name: F.array_union(name, f"found.{name}")
            for name in ("hit_words", "item_ids")
        }
        result_df = searched_df.withColumns(merged_columns).drop("found")
    return result_df.withColumns(
        {
            "hit_words": F.sort_array("hit_words"),
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that have no benchmark match, with all columns unchanged."""
    flagged_df = find_contamination(docs, benchmark, ngram_size)
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


class BenchmarkIndex:
    """An n-gram index over benchmark items, with words encoded as vocabulary IDs.

    Each pattern length has its own Wu-Manber tables, since one short item would otherwise reduce
    every shift distance.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._tables: list[tuple[WuManber, np.ndarray, np.ndarray]] = []

        lengths = np.minimum(words.counts, ngram_size)
        for length in distinct(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = sliding_window_view(encoded.indices.to_numpy(), length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = distinct_by_group(
                pattern_ids.ravel(),
                np.repeat(item_indices, ngram_counts),
                len(patterns),
            )
            self._tables.append((WuManber(patterns), *postings))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        hit_mask = np.zeros(len(word_ids), bool)
        hit_texts = [np.empty(0, np.int64)]
        hit_items = [np.empty(0, np.int64)]
        for matcher, item_indices, item_offsets in self._tables:
            starts, pattern_ids = matcher.search(word_ids)
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = starts + matcher.length <= words.offsets[text_indices + 1]
            for i in range(matcher.length):
                hit_mask[starts[within_text] + i] = True
            text_indices, pattern_ids = distinct_pairs(
                text_indices[within_text], pattern_ids[within_text]
            )
            n_items = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            hit_texts.append(np.repeat(text_indices, n_items))
            hit_items.append(
                item_indices[concat_ranges(item_offsets[pattern_ids], n_items)]
            )

        positions = np.flatnonzero(hit_mask)
        bounds = np.searchsorted(positions, words.offsets)
        positions -= np.repeat(words.offsets[:-1], np.diff(bounds))
        matched_items, offsets = distinct_by_group(
            np.concatenate(hit_texts), np.concatenate(hit_items), len(texts)
        )
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(positions, bounds),
            item_ids=list_array(self._item_ids.take(matched_items), offsets),
        )


def _build_search_udfs(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[Callable[[str], Column]]:
    """Yield one search UDF per block of benchmark items. There is always at least one block."""
    item_id = F.col("item_id").cast("string")
    items = benchmark.select(item_id, sanitize_utf8("text")).dropna(subset="text")
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = (total_bytes or 0) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for i in range(n_blocks):
        block = items.filter(block_id == i).distinct().toArrow()
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in block.columns), ngram_size
        )
        index_bc = benchmark.sparkSession.sparkContext.broadcast(index)
        yield make_text_udf(
            _MATCH_SCHEMA, lambda texts, index_bc=index_bc: index_bc.value.search(texts)
        )
