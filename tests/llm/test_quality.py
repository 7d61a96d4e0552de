import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tillstream.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from tillstream.llm.queries import document_quality

FOOTER = "Subscribe to our newsletter today"


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_documents(spark, rows):
    doc_rows = [
        (doc_id, text, "en", host, 0) for doc_id, (host, text) in enumerate(rows)
    ]
    return spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA)


def verdicts(spark, rows, thresholds=QualityThresholds()):
    return (
        evaluate_quality(make_host_documents(spark, rows), thresholds)
        .orderBy("document.doc_id")
        .collect()
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é  \n\t", k=rng.randrange(120))) for _ in range(300)
    ]
    texts += [row[1] for row in edge_case_rows()] + [
        "a a a a",
        "a a a",
        "ab c d a bc d",
    ]
    for text, row in zip(
        texts, verdicts(spark, [("a", text) for text in texts]), strict=True
    ):
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == reference_metrics(text)


def test_base_rules_at_threshold_boundaries(spark):
    repeat_template = f"{generate_text('twice', 15)} {{}} {generate_text('twice', 15)}"
    texts = [
        generate_text(0, 49),
        generate_text(1, 50),
        repeat_template.format(generate_text(2, 30)),
        repeat_template.format(generate_text(3, 29)),
    ]
    results = verdicts(spark, [("a", text) for text in texts])
    assert [row.base_failed for row in results] == [True, False, False, True]
    assert [row.kept for row in results] == [False, True, True, False]


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_boilerplate_lines_per_host(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        f"  {FOOTER}!\r",
        FOOTER.replace(" ", " - "),
    ]
    hosts = ["a"] * 6 + ["b"] * 5 + [None] * 6
    rows = [
        (host, f"{generate_text(n, 60)}\n{footer_variants[n % 4]}\n\n---")
        for n, host in enumerate(hosts)
    ]
    for doc_id, row in enumerate(verdicts(spark, rows)):
        expected_text = (
            rows[doc_id][1]
            if hosts[doc_id] == "b"
            else f"{generate_text(doc_id, 60)}\n\n---"
        )
        assert (row.clean_text, row.kept) == (expected_text, True)


@pytest.mark.parametrize("broadcast", [True, False])
def test_line_frequency_threshold_is_independent_of_host_size(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    legal_notice = generate_text("legal", 60)
    texts = [f"{legal_notice}\n{generate_text(n, 10)}" for n in range(6)]
    texts += [f"{generate_text(n, 60)}\n{FOOTER}" for n in range(6, 11)]
    texts += [generate_text(n, 5) for n in range(11, 2000)]
    results = verdicts(spark, [("a", text) for text in texts])
    assert [(row.clean_text, row.n_removed_words, row.kept) for row in results[:6]] == [
        (generate_text(n, 10), 60, False) for n in range(6)
    ]
    assert [row.clean_text for row in results[6:]] == texts[6:]


def test_removes_every_occurrence_of_high_frequency_line(spark, no_broadcast):
    bodies = [
        f"{generate_text(n, 5)}\n\n{generate_text(-n, 5)}"
        for n in [*range(1, 1200), *[1200] * 1200]
    ]
    results = verdicts(
        spark, [("a", f"{FOOTER}\n{body}\n- {FOOTER}") for body in bodies]
    )
    assert [
        (row.clean_text, row.n_removed_lines, row.n_removed_words) for row in results
    ] == [(body, 2, 11) for body in bodies]


def test_line_frequency_counts_each_distinct_text_once(spark):
    rows = [("a", generate_text(0, 60))] * 20 + [
        ("a", generate_text(1, 200) + f"\n{FOOTER}" * 10)
    ]
    assert all(row.kept and not row.n_removed_lines for row in verdicts(spark, rows))


def test_flags_and_drops_mostly_boilerplate_documents(spark):
    legal_notice = generate_text("legal", 40)
    rows = [
        ("a", f"{legal_notice}\n{generate_text(num_words, num_words)}")
        for num_words in (38, 39, 40, 41, 42, 43)
    ]
    assert [row.depleted for row in verdicts(spark, rows)] == [True, True] + [False] * 4

    filtered_df = filter_by_quality(make_host_documents(spark, rows)).select(
        "text", "n_chars"
    )
    assert to_multiset(filtered_df) == Counter(
        (generate_text(n, n), len(generate_text(n, n))) for n in (40, 41, 42, 43)
    )


def test_filters_edge_case_rows_and_preserves_schema(spark, no_broadcast):
    docs_df = edge_case_documents(spark)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        5: 1,
        6: 2,
        7: 2,
        None: 2,
    }


def test_plan_has_no_python_udfs_or_text_shuffle(spark, odd_corpus):
    quality_df = evaluate_quality(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", plan)


def test_document_quality_prunes_text_from_shuffle_join(
    spark, odd_corpus, no_broadcast
):
    plan = document_quality(spark, odd_corpus)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "string" not in plan.schema().catalogString()
