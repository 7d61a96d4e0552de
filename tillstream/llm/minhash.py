"""Shingle sets, MinHash sketches and LSH bucket keys using tensored banding.

Standard banding needs independent hashes for every hash table. Here each text has `m` small
collections of minhashes, and each of the `m (m - 1) / 2` pairs of collections forms the key for
one table, so the number of hashes grows with the square root of the number of tables
(Andoni and Indyk, 2006; Christiani, 2019).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    struct_array,
)
from tillstream.llm.words import (
    WHITESPACE,
    splitmix64,
    generate_seeded_keys,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters and sketching.

    The defaults give 378 tables with six-hash keys from 84 minhashes instead of 2268. Two texts
    with a Jaccard similarity of 0.75 then share no bucket with a probability of about 5e-6.
    """

    shingle_words: int = 5
    collections: int = 28
    hashes_per_collection: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.collections <= 63:
            raise ValueError("there must be from 2 to 63 collections")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that fewer than two collections match at a Jaccard similarity."""
        match_prob = similarity**self.hashes_per_collection
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        hashes, offsets = self._shingle_sets(texts)
        return list_array(hashes.view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles` and one hash per collection (none if it has no words)."""
        hashes, offsets = self._shingle_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        keys = np.tile(np.arange(self.collections, dtype=np.uint64), (len(starts), 1))
        permuted = np.empty_like(hashes)
        multipliers = generate_seeded_keys(
            self.collections * self.hashes_per_collection, self.seed
        )
        for index, multiplier in enumerate(multipliers | np.uint64(1)):
            minhashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
            collection = index % self.collections
            keys[:, collection] = splitmix64(keys[:, collection] + minhashes)
        key_offsets = lengths_to_offsets((sizes > 0) * self.collections)
        return struct_array(
            n_shingles=sizes,
            collections=list_array(keys.ravel().view(np.int64), key_offsets),
        )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITESPACE)
        # Zero-pad each text so shingles never span two texts and a short text still fills one.
        pad_width = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        counts = np.where(words.counts > 0, np.maximum(words.counts - pad_width, 1), 0)
        shingle_starts = concat_ranges(
            lengths_to_offsets(words.counts + pad_width)[:-1], counts
        )
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * _HASH_MULTIPLIER + padded[shingle_starts + offset]
        hashes = splitmix64(hashes)

        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        text_ids = lengths_to_run_ids(counts)
        unique_mask = np.ones(len(hashes), bool)
        unique_mask[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        return hashes[unique_mask], lengths_to_offsets(
            np.bincount(text_ids[unique_mask], minlength=len(counts))
        )


def lsh_bucket_keys(sketches_df: DataFrame) -> DataFrame:
    """Return the bucket `key` of each `node` for every table where a collision is possible.

    A key can only collide if both of its collections do. Pruning unique collections does not
    affect buckets with two or more nodes, and leaves most texts with no keys to shuffle.
    """
    singleton_masks_df = (
        sketches_df.select(
            "node", F.posexplode("collections").alias("number", "collection")
        )
        .groupBy("collection")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("number").alias("number"),
        )
        .filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("unshared"))
    )
    mask = F.coalesce("unshared", F.lit(0))
    shared_collections = F.filter(
        "collections", lambda _, index: F.bit_get(mask, index) == 0
    )
    return (
        sketches_df.join(singleton_masks_df, "node", "left")
        .select("node", shared_collections.alias("shared"))
        .select("node", "shared", F.posexplode("shared").alias("number", "second"))
        .select(
            "node",
            "second",
            F.explode(F.slice("shared", 1, F.col("number"))).alias("first"),
        )
        .select("node", F.xxhash64("first", "second").alias("key"))
    )
