"""Exact Jaccard similarity join, limited to the edges that affect connected components.

`sets` has a `node` and its `shingles`. Edges (links) are rows of `node` and `other`, and `roots`
maps each `node` with at least one edge to the `root` of its component.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.components import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize

_INITIAL_BATCH_SIZE = 8
_BATCH_GROWTH_FACTOR = 16
_BITMAP_WORDS = 16


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate `pairs` whose exact Jaccard similarity meets the `percent` threshold."""
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    with_other_set = lookup_join(pairs, other_sets, ["other"], "inner")
    with_both_sets = lookup_join(
        with_other_set, sets, ["node"], "inner", keys_like=pairs
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("other_shingles"), percent
    )
    return materialize(with_both_sets.filter(is_similar).select("node", "other"))


def compute_component_roots(edges: DataFrame) -> DataFrame:
    """Compute and materialize the connected components of `edges`."""
    return materialize(connected_components(edges, "node", "other"))


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`. An isolated node is its own root."""
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def complete_components(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Update `roots` to reflect every similar pair in `sets`, without comparing all pairs.

    Similar sets must share one of their rarest shingles (the prefix and positional filters of Xiao
    et al., 2008). Sets containing such a shingle are compared with all the others that contain it,
    in exponentially growing batches. Only cross-component pairs are generated, and components merge
    after each batch, so a large cluster of similar sets is resolved long before all are sampled.
    Pairs whose bitmaps differ too much are also pruned (Sandes et al., 2020).
    """
    postings = _prefix_postings(sets, percent)
    batch_size = _INITIAL_BATCH_SIZE
    while not postings.filter("waiting").isEmpty():
        postings = _unresolved_postings(postings, roots)
        if postings.isEmpty():
            break
        hash_fraction = F.pmod(
            F.xxhash64("node", F.lit(batch_size)), F.lit(1 << 52)
        ) / (1 << 52)
        in_batch = F.col("waiting") & (hash_fraction * F.col("n_waiting") < batch_size)
        pairs = materialize(
            _cross_component_pairs(postings.filter(in_batch), postings, percent)
        )
        edges = confirm_links(pairs, sets, percent)
        if not edges.isEmpty():
            roots = compute_component_roots(edges.union(roots.select("node", "root")))
        still_waiting = (F.col("waiting") & ~in_batch).alias("waiting")
        postings = postings.select(
            "token", "node", "size", "rest", "bitmap", still_waiting
        )
        batch_size *= _BATCH_GROWTH_FACTOR
    return roots


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check `100 * overlap >= percent * union`, where the union is `total_size - overlap`."""
    return (100 + percent) * overlap.cast("long") >= percent * total_size.cast("long")


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for prefix tokens: those that can be the rarest shared with a similar set.

    Shingles that occur in exactly the same sets, such as those of one passage, form one token.
    `rest` counts a set's shingles from that token on, rarest first. In the smaller of two similar
    sets, the token comes early enough to meet the threshold even against a set of equal size.
    These postings are marked as `waiting` to be sampled into a batch.

    Each shingle flips one bit of its set's `bitmap`, so the Hamming distance between two bitmaps
    is a lower bound on the number of shingles in which the sets differ.
    """
    size = F.size("shingles").alias("size")
    node_shingles = sets.select("*", size).select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    tokens = materialize(
        node_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("token")
        )
        .filter(F.col("holders") > 1)
    )
    word_index = F.pmod("shingle", F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, shingle >>> 58)")
    words = (
        F.bit_xor(F.when(word_index == i, bit).otherwise(0))
        for i in range(_BITMAP_WORDS)
    )
    bitmaps = node_shingles.groupBy("node").agg(F.array(*words).alias("bitmap"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    return materialize(
        lookup_join(node_shingles, tokens, ["shingle"], "inner")
        .groupBy("node", "size", "holders", "token")
        .agg(F.sum(F.count("*")).over(frequency_window).alias("rest"))
        .filter(100 * F.col("rest") >= percent * F.col("size").cast("long"))
        .withColumn(
            "waiting",
            _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), percent),
        )
        .drop("holders")
        .join(bitmaps, "node")
    )


def _unresolved_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return postings for tokens that span multiple components and have a `waiting` posting."""
    with_roots = with_root(postings, roots)
    unresolved_tokens = materialize(
        with_roots.groupBy("token", "root")
        .agg(F.count("*").alias("members"), F.count_if("waiting").alias("n_waiting"))
        .groupBy("token")
        .agg(
            F.count("*").alias("components"),
            F.sum("n_waiting").alias("n_waiting"),
            F.max_by("root", "members").alias("largest"),
        )
        .filter((F.col("components") > 1) & (F.col("n_waiting") > 0))
    )
    return materialize(
        lookup_join(
            with_roots, unresolved_tokens, ["token"], "inner", keys_like=postings
        )
    )


def _cross_component_pairs(
    batch: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Generate candidate pairs that share a token but belong to different components.

    Including `side` in the join key avoids pairs within a token's largest component.
    """
    in_largest = F.col("root") == F.col("largest")
    sides = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    posting_cols = ("node", "root", "size", "rest", "bitmap")
    probes = postings.select("token", F.explode(sides).alias("side"), *posting_cols)
    other_postings = batch.select(
        "token",
        in_largest.alias("side"),
        *(F.col(name).alias(f"other_{name}") for name in posting_cols),
    )
    total_size = F.col("size") + F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    is_candidate = (
        (F.col("root") != F.col("other_root"))
        & _meets_jaccard_threshold(F.least("rest", "other_rest"), total_size, percent)
        & _meets_jaccard_threshold(
            F.shiftright(total_size - hamming_distance, 1), total_size, percent
        )
    )
    node_cols = ("node", "other_node")
    return (
        lookup_join(probes, other_postings, ["token", "side"], "inner", is_candidate)
        .select(
            F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
        )
        .distinct()
    )
