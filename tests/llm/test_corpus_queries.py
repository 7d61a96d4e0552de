"""Tests for every named query against recorded, edge-case and empty tables."""

import pytest

from tests.llm.corpus import to_multiset, edge_case_rows, run_reference_sql
from tillstream.llm import queries

LEADING_COLUMNS = {
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.token_file_index: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.document_quality: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.near_duplicate_groups: (
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    ),
    queries.document_toxicity: "doc_id bigint, toxic boolean, toxic_score double",
    queries.packed_pieces: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
}
QUERIES_WITH_SQL = [
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result.collect() == []


@pytest.mark.parametrize(
    ("tables", "query"),
    [
        ("odd_corpus", query)
        for query in LEADING_COLUMNS
        if query not in QUERIES_WITH_SQL
    ]
    + [("misencoded_corpus", query) for query in LEADING_COLUMNS],
)
def test_query_returns_one_result_per_edge_case_row(spark, request, tables, query):
    rows = query(spark, request.getfixturevalue(tables)).collect()
    if query is queries.packed_pieces:
        rows = [row for row in rows if row.start == 0]
    assert sorted(str(row[0]) for row in rows) == sorted(
        str(row[0]) for row in edge_case_rows()
    )


@pytest.mark.parametrize("tables", ["recorded_dir", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    corpus_dir = request.getfixturevalue(tables)
    assert to_multiset(query(spark, corpus_dir)) == run_reference_sql(
        query.__name__, corpus_dir
    )
