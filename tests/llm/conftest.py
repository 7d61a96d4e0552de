import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    edge_case_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def _tables(spark):
    pages = [
        (doc_id, source, text and f"<p>{text}")
        for doc_id, text, _, source, _ in edge_case_rows()
    ]
    items = [
        (1, generate_text("shared", 80)),
        (1, "One!"),
        (None, "34 46"),
        (2, None),
        (3, ""),
    ]
    labels = [
        (5, 1, 0),
        (6, 1, 1),
        (6, None, 0),
        (7, 0, None),
        (None, 1, 1),
        (1, 1, 1),
        (99, 1, 0),
    ]
    return {
        "documents": edge_case_documents(spark),
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    }


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Return a directory of corpus tables with edge-case rows and conflicting extra columns."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, df in _tables(spark).items():
        with_conflicting_columns(df).coalesce(3).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def misencoded_corpus(spark, tmp_path_factory) -> str:
    """Write the edge-case tables with a Latin-1 suffix (invalid UTF-8) added to texts and URLs."""
    corpus_dir = tmp_path_factory.mktemp("misencoded_corpus")
    for name, df in _tables(spark).items():
        misencoded_cols = {
            column: F.concat(F.col(column).cast("binary"), F.lit(b" caf\xe9")).cast(
                "string"
            )
            for column in {"text", "html", "url"}.intersection(df.columns)
        }
        df.withColumns(misencoded_cols).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Return a directory of empty corpus tables."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, df in _tables(spark).items():
        df.limit(0).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def many_partitions(spark):
    """Spread small inputs across many partitions and Arrow batches to simulate a large dataset."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
