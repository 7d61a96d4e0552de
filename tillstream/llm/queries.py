"""Named queries: each applies one operator to a whole corpus table.

`sf_dir` is a folder with `documents`, `pages`, `benchmark` and `labels`, each as `<name>.parquet`.
Queries that write files put them in a new folder under the shared `spark.checkpoint.dir`.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import find_contamination
from tillstream.llm.language_id import fit_language_model, identify_languages
from tillstream.llm.main_text import extract_main_text
from tillstream.llm.near_duplicates import find_near_duplicates
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import evaluate_quality
from tillstream.llm.sharding import assign_shards
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokenizing import Encoding
from tillstream.llm.toxicity import (
    SEED_WORDS,
    fit_chain,
    labelled_sample,
    score_toxicity,
    with_seed_categories,
)
from tillstream.llm.warc import index_records, read_archives, write_archives
from tillstream.storage.workspace import new_scratch_path

EOS_TOKEN_ID = 2
NUM_SHARDS = 40


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each one's offset and checksum."""
    output_dir = new_scratch_path(spark)
    encoding = Encoding.named("byte_bpe_50k.json", EOS_TOKEN_ID)
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir, encoding)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read back each page's record metadata."""
    output_dir = new_scratch_path(spark)
    write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    return index_records(read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, NUM_SHARDS).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for insults, contempt, threats and overall toxicity.

    The labels are binary, so seed words are used to derive the category labels. The classifier
    chain is not trained on labels from the 25% held-out split.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = (
        read_table(spark, sf_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~_is_held_out())
    )
    chain = fit_chain(
        with_seed_categories(labelled_sample(docs, labels)), [*SEED_WORDS, "toxic"]
    )
    return score_toxicity(docs, chain).select(
        "doc_id",
        (F.col("toxic_score") > 0.5).alias("toxic"),
        "toxic_score",
        *(f"{category}_score" for category in SEED_WORDS),
        _is_held_out(),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences."""
    return training_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4096-token sequences and return the pieces with token ids and checksums."""
    return pack_documents(
        docs, Encoding.named("word_bpe_49k.json", EOS_TOKEN_ID)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and the items they match."""
    docs = read_table(spark, sf_dir, "documents")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select(
        "document.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sql_statement(query_name: str) -> str:
    """Return the equivalent DuckDB statement for a query that has one in the `sql` folder."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    """Return whether a row is in the 25% held-out test split. False for a null `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
