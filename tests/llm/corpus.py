"""Small test corpora. All of the text is synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.queries import sql_statement

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th the ing wh ea ly sh ou ed st and of".split(),
    "de": "sch ung keit ei ü ä pf tz ver ich ge ß".split(),
    "ru": "ст но ко ра ов пр ый ть жи ще ль ю".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row key lane count digest node rank content origin place pool found payload score "
    "host_key boilerplate kept n_words start size shard sketch page sha1 weight"
).split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate a line of synthetic words. Different seeds share no long word n-grams."""
    rng = random.Random(f"{seed}/{lang}")
    lengths = rng.choices([2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, ties and duplicates."""
    shared_text = generate_text("shared", 80)
    return [
        (1, None, "en", "a", None),
        (2, "", "en", "a", 0),
        (3, " \t\r\n\v\f ", None, None, 7),
        (4, "12 + 34 = 46 | #$%", "de", "a", 18),
        (
            5,
            "\n".join(generate_text(("long", line), 400) for line in range(100)),
            "en",
            "b",
            1,
        ),
        (6, shared_text, "en", "a", 1),
        (6, shared_text, "en", "a", 1),
        (7, shared_text, None, None, None),
        (7, generate_text("same id", 70, "de"), "de", "b", 1),
        (None, shared_text, "en", "b", 1),
        (None, generate_text("no id", 60, "de"), "de", None, 1),
        (None, None, None, None, None),
        (
            -(2**63),
            "Émile ÉMILE a b c \x00 😀 東京 <|endoftext|> İ\r\n\r\nx\n",
            "fr",
            "",
            1,
        ),
        (2**63 - 1, "one", "en", "a", 3),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case rows with extra columns that conflict with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def run_reference_sql(query_name: str, corpus_dir: str) -> Counter:
    """Run a query's reference SQL in DuckDB against the tables in `corpus_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            path = f"{corpus_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.read_parquet(pattern).create_view(name)
        return Counter(conn.sql(sql_statement(query_name)).fetchall())


@cache
def tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    """Encode `text` directly with the tokenizer and append the EOS token id."""
    return [*tokenizer(file_name).encode(text or "", add_special_tokens=False).ids, 2]
