"""Near-duplicate detection on word shingles, using MinHash LSH with tensored banding.

1. Exact duplicates are collapsed into one node, so each distinct text counts once.
2. Nodes that share a bucket key are candidates, and only their texts are read a second time.
3. Two-node buckets are verified on their full shingle sets. In larger buckets the smallest node id
   is the leader, and each node is compared only with its most frequent leader across tables.
4. A bucket is resolved once all its members are in one connected component. Members of unresolved
   buckets go through an exact search, so no candidate is dropped and no bucket is expanded into
   all pairs.

Links have no false positives. The false negative rate is `MinHashScheme.miss_probability`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import make_text_udf
from tillstream.llm.file_lookup import source_file_hash, with_file_lookup
from tillstream.llm.minhash import MinHashScheme, lsh_bucket_keys
from tillstream.llm.set_links import (
    complete_components,
    confirm_links,
    compute_component_roots,
    with_root,
)
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize

SIMILARITY_THRESHOLD_PERCENT = 75

_DROP, _KEEP_ONE = 0, 1


def find_near_duplicates(
    docs_df: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Two texts are linked if the Jaccard similarity of their shingles is at least
    `threshold_percent`. `component_id` is the smallest `doc_id` in the connected component, and
    rows with that id are marked as kept.

    Null texts and texts without words are never linked, and long texts are not truncated.
    Duplicate rows are preserved and all get the same result. A null id is kept only if its
    component has no other id. Other columns are ignored. Empty input gives empty output.
    """
    sketches_df = _compute_sketches(docs_df, scheme)
    groups_df = _duplicate_groups(docs_df, sketches_df, scheme, threshold_percent)
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(sketches_df.drop("collections"), groups_df, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate to the row with the smallest `doc_id` per component, preserving all columns.

    Ties are broken by row content. Rows whose text is null or has no words are always kept.
    """
    sketches_df = _compute_sketches(docs_df, scheme)
    groups_df = _duplicate_groups(docs_df, sketches_df, scheme, threshold_percent)
    is_canonical = F.col("is_first_text") & F.col("doc_id").eqNullSafe(
        F.col("component_id")
    )
    action = (
        F.when(is_canonical, _KEEP_ONE).otherwise(_DROP).cast("long").alias("finding")
    )
    lookup_key = F.concat("digest", F.concat_ws("", "doc_id").cast("binary")).alias(
        "key"
    )
    actions_df = materialize(
        lookup_join(sketches_df.drop("collections"), groups_df, ["digest"], "inner")
        .filter(~is_canonical | F.col("repeats"))
        .select("origin", lookup_key, action)
        .distinct()
    )
    packed_df = docs_df.select(
        F.struct("*").alias("document"),
        source_file_hash(docs_df),
        _text_digest(),
        "doc_id",
    )
    flagged_df = with_file_lookup(
        packed_df.select("document", "origin", lookup_key), actions_df
    )
    deduped_df = flagged_df.filter(F.isnull("finding")).select("document")
    needs_tiebreak = F.col("finding") == _KEEP_ONE
    if not actions_df.filter(needs_tiebreak).isEmpty():
        canonical_doc = F.min_by("document", F.to_json("document")).alias("document")
        deduped_df = deduped_df.union(
            flagged_df.filter(needs_tiebreak)
            .groupBy("key")
            .agg(canonical_doc)
            .drop("key")
        )
    return deduped_df.select("document.*")


def _text_digest() -> Column:
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("digest")


def _compute_sketches(docs_df: DataFrame, scheme: MinHashScheme) -> DataFrame:
    sketch_udf = make_text_udf(
        "n_shingles long, collections array<long>", scheme.sketch
    )
    sketches_df = docs_df.select(
        "doc_id",
        source_file_hash(docs_df),
        _text_digest(),
        sketch_udf("text").alias("sketch"),
    )
    return materialize(sketches_df.select("doc_id", "origin", "digest", "sketch.*"))


def _duplicate_groups(
    docs_df: DataFrame,
    sketches_df: DataFrame,
    scheme: MinHashScheme,
    threshold_percent: int,
) -> DataFrame:
    """Return the `component_id` of each `digest` whose component has more than one row.

    `is_first_text` marks the canonical text of each component. `repeats` is true if the text
    occurs more than once with the same `doc_id`.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    nodes_df = materialize(
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "collections")
        .agg(F.min("origin").alias("origin"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    leader_pairs_df = _pair_with_bucket_leaders(nodes_df)
    candidates_df = materialize(
        nodes_df.drop("collections").join(
            _distinct_endpoints(leader_pairs_df), "node", "semi"
        )
    )
    roots_df = _find_components(
        leader_pairs_df,
        _shingle_sets(docs_df, candidates_df, scheme),
        threshold_percent,
    )
    return _assign_component_ids(
        sketches_df, candidates_df.join(roots_df, "node").select("digest", "root")
    )


def _pair_with_bucket_leaders(nodes_df: DataFrame) -> DataFrame:
    """Pair each `node` with the leader (`other`) of each of its buckets.

    `tables` counts the buckets that produced the pair, and `crowd` is true if any of them has
    more than two members.
    """
    keys_df = materialize(lsh_bucket_keys(nodes_df))
    leaders_df = materialize(
        keys_df.groupBy("key")
        .agg(F.min("node").alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return materialize(
        lookup_join(keys_df, leaders_df, ["key"], "inner")
        .filter(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(F.count("*").alias("tables"), (F.max("members") > 2).alias("crowd"))
    )


def _shingle_sets(
    docs_df: DataFrame, candidates_df: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    lookup_df = candidates_df.withColumnsRenamed({"digest": "key", "node": "finding"})
    joined_df = with_file_lookup(
        docs_df.select(source_file_hash(docs_df), _text_digest().alias("key"), "text"),
        lookup_df,
    )
    texts_df = joined_df.filter(F.isnotnull("finding")).select(
        F.col("finding").alias("node"), "text"
    )
    shingles = make_text_udf("array<long>", scheme.shingles)("text").alias("shingles")
    shingles_df = materialize(texts_df.distinct().select("node", shingles))
    if shingles_df.count() != candidates_df.count():
        raise RuntimeError(
            "the documents changed between two readings: write them down first"
        )
    return shingles_df


def _find_components(
    leader_pairs_df: DataFrame, shingles_df: DataFrame, threshold_percent: int
) -> DataFrame:
    large_bucket_pairs_df = leader_pairs_df.filter("crowd")
    top_pairs_df = large_bucket_pairs_df.groupBy("node").agg(
        F.max_by("other", "tables").alias("other")
    )
    pairs_df = materialize(
        top_pairs_df.union(
            leader_pairs_df.filter(~F.col("crowd")).select("node", "other")
        )
    )
    roots_df = compute_component_roots(
        confirm_links(pairs_df, shingles_df, threshold_percent)
    )

    # A leader is resolved when it and all nodes paired with it have the same component root.
    members_df = large_bucket_pairs_df.select(
        "other", F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    unresolved_leaders_df = materialize(
        with_root(members_df, roots_df)
        .groupBy("other")
        .agg((F.min("root") != F.max("root")).alias("split"))
        .filter("split")
    )
    if unresolved_leaders_df.isEmpty():
        return roots_df
    unresolved_nodes_df = materialize(
        _distinct_endpoints(
            lookup_join(
                large_bucket_pairs_df, unresolved_leaders_df, ["other"], "inner"
            )
        )
    )
    return complete_components(
        materialize(shingles_df.join(unresolved_nodes_df, "node", "semi")),
        roots_df,
        threshold_percent,
    )


def _distinct_endpoints(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(F.explode(F.array("node", "other")).alias("node")).distinct()


def _assign_component_ids(
    sketches_df: DataFrame, digest_roots_df: DataFrame
) -> DataFrame:
    texts_df = materialize(
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "doc_id")
        .count()
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("count").alias("rows"),
            (F.max("count") > 1).alias("repeats"),
        )
        .join(digest_roots_df, "digest", "left")
        .filter((F.col("rows") > 1) | F.isnotnull("root"))
    )
    canonical_doc = F.min(
        F.struct(F.isnull("doc_id").alias("last"), "doc_id", "digest")
    ).alias("first")
    canonical_df = materialize(
        texts_df.dropna(subset="root").groupBy("root").agg(canonical_doc)
    )
    return materialize(
        lookup_join(texts_df, canonical_df, ["root"]).select(
            "digest",
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            (F.coalesce("first.digest", "digest") == F.col("digest")).alias(
                "is_first_text"
            ),
            "repeats",
        )
    )
