from collections import Counter
from html import unescape
from re import findall, split, sub

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, generate_text
from tillstream.llm.main_text import extract_main_text, main_text
from tillstream.llm.queries import page_texts, read_table

ONE, TWO, THREE = (
    ", ".join(generate_text((n, part), 9) for part in range(6)) for n in range(3)
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 6)}, {generate_text(-n, 6)}</a>'
    for n in range(12)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
COMMENTS_HTML = "".join(
    f"<div><p>reader{n} wrote:</p><p>{THREE}</p></div>" for n in range(3)
)


def blocks(html: str) -> list[str]:
    return main_text(html).split("\n\n")


def test_extracts_article_blocks_from_recorded_pages(spark, recorded_dir):
    expected = Counter()
    for page in read_table(spark, recorded_dir, "pages").collect():
        parts = split(
            "</?p>|</?h1>", findall("(?s)<article>(.*)</article>", page.html)[0]
        )
        cleaned = (
            " ".join(unescape(sub("<b>|<br>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, cleaned))
        expected[page.page_id, page.url, text, len(text)] += 1
    assert to_multiset(page_texts(spark, recorded_dir)) == expected


def test_removes_all_boilerplate_types():
    html = f"""<!DOCTYPE html><html><head><title>Site</title><style>p>a{{}}</style></head>
    <body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul>{LINKS_HTML}</ul></nav>
    <div id="cookieNotice"><p>{THREE}</p></div>
    <main><article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}</p>
    <div class="ad-slot">{THREE}</div><script>document.write("</p><p>no")</script><!-- <p>no -->
    <h2 id="related-work">Related work</h2><p>{TWO}<span hidden>no</span></p><ul>{LINKS_HTML}</ul>
    <form><label>Your address, please</label><textarea>no</textarea><button>Go</button></form>
    <section id="comments">{f"<article><p>{THREE}</p></article>" * 9}</section>
    <footer>Filed under things</footer></article></main>
    <aside><p>{THREE}</p></aside><div class="site_footer">{THREE}</div>"""
    assert blocks(html) == ["Title", ONE, "Related work", TWO]


def test_finds_unmarked_article_by_score_and_link_density():
    html = f"""<div><ul>{LINKS_HTML}</ul></div>
    <div><div><h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p></div>
    <div><p>Some words about the author of it</p></div></div><div>All rights reserved</div>"""
    assert blocks(html) == ["Title", ONE, "Short.", TWO]


def test_unmarked_comments_do_not_outscore_shorter_article():
    comments = "".join(
        f"<div><p>reader{n} wrote:</p><p>{THREE}</p></div>" for n in range(12)
    )
    html = f"<div><div><h1>Title</h1><p>{ONE}</p></div><div><h3>Have your say</h3>{comments}</div>"
    assert blocks(html) == ["Title", ONE]


def test_comma_count_breaks_tie_between_equal_length_containers():
    without_commas = ONE.replace(",", "x")
    column_template = "<div><div><p>{0}</p><p>{0}</p></div><div>Label</div></div>"
    assert blocks(
        column_template.format(without_commas) + column_template.format(ONE)
    ) == [ONE, ONE]


def test_merges_siblings_of_top_candidate_except_link_lists():
    html = f"""<div><h1>Title</h1><div class="part">{f"<p>{ONE}</p>" * 4}</div>
    <div><ul>{LINKS_HTML}</ul></div><p>Between.</p><div class="x"><p>{TWO}</p><p>{THREE}</p></div>
    <div class="part"><p>End.</p></div><div class="y"><p>Print this page</p></div></div>"""
    assert blocks(html) == ["Title", *[ONE] * 4, "Between.", TWO, THREE, "End."]


def test_keeps_low_scoring_sections_lists_and_tables_in_article():
    html = f"""<article><h1>T</h1><section>{f"<p>{ONE}</p>" * 9}</section><div><p>End</div>
    <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><th>f</table><pre> g\n  h</pre>"""
    assert blocks(html) == ["T", *[ONE] * 9, "End", *"abcdef", "g h"]


def test_form_or_sidebar_layout_wrapper_is_not_boilerplate():
    html = f"""<form><div class="sidebar-left"><div class="post"><p>{ONE}</p></div>
    <div class="sidebar"><p>{TWO}</p></div></div></form>"""
    assert blocks(html) == [ONE]


@pytest.mark.parametrize(
    "html",
    [
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f'<article class="sponsored">{ARTICLE_HTML}</article><div class="ad">{THREE}</div>',
        f'<div class="entry-content share-enabled">{ARTICLE_HTML}</div><footer>{THREE}</footer>',
        f'<div class="ad-wrapper"><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></div>',
        f'<div id="text-and-comments"><div>{ARTICLE_HTML}</div><div id="comments">{THREE}</div></div>',
        f"<nav><ul>{LINKS_HTML}</ul><article>{ARTICLE_HTML}</article><footer>{THREE}</footer>",
        f'<div class="ad">{THREE}<article>{ARTICLE_HTML}</article>',
        f"<form><header><h1>Site</h1></header><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div></form>",
        f'<div class="layout-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{THREE}</div></div>',
    ],
    ids=lambda html: html[:30],
)
def test_finds_article_in_misnamed_or_unclosed_wrapper(html):
    assert blocks(html) == ["Title", ONE, TWO]


@pytest.mark.parametrize(
    "clutter",
    [
        f"<header><h1>Site</h1><p>{THREE}</p></header>",
        f'<div class="comments"><article><p>{THREE}</p></article></div>',
        f'<aside><div class="content"><p>{THREE}</p></div></aside>',
        f"<site-header><p>{THREE}</p></site-header><cookie-banner><p>{THREE}</p></cookie-banner>",
        f'<div aria-label="Advertisement">{THREE}</div>',
    ],
    ids=lambda html: html[:30],
)
def test_ignores_boilerplate_when_article_is_missing_or_short(clutter):
    assert main_text(clutter) == ""
    assert main_text(f"{clutter}<div><p>Short.</p></div>") == "Short."


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "thread",
    [
        f"<section><h2>3 Comments</h2><p>{THREE}</p><p>{THREE}</p></section>",
        f"<h3>Reader comments</h3><p>{THREE}</p><ul><li>{THREE}</ul>",
        f'<section aria-label="Comments"><p>{THREE}</p></section>',
        COMMENTS_HTML,
    ],
    ids=lambda html: html[:30],
)
def test_removes_comments_inside_article_container(container, thread):
    assert blocks(f"<{container}>{ARTICLE_HTML}{thread}</{container}>") == [
        "Title",
        ONE,
        TWO,
    ]


def test_keeps_article_content_resembling_comments_or_headers():
    quotes = "".join(
        f"<blockquote><p>{name} said:</p><p>{TWO}</p></blockquote>" for name in "AB"
    )
    html = f"""<article><div><header><hgroup><h1>Title</h1></hgroup><p>By someone</p></header>
    <h4>2 comments</h4><p>{ONE}</p>{quotes}<section class="discussion">
    <h2 class="section-header">Discussion</h2><p>See <a class="related" href="/">this</a>."""
    quote_blocks = ["A said:", TWO, "B said:", TWO]
    assert blocks(html) == [
        "Title",
        "2 comments",
        ONE,
        *quote_blocks,
        "Discussion",
        "See this.",
    ]


def test_prefers_article_over_sidebar_teaser_or_long_unmarked_column():
    teaser = '<div class="sidebar"><article><p>Read this next, too.</p></article></div>'
    assert blocks(f"{teaser}<div>{ARTICLE_HTML}</div>") == ["Title", ONE, TWO]
    column = f"<div>{f'<p>{THREE}</p>' * 9}</div>"
    assert blocks(f"{column}<article><h1>Title</h1><p>Short.</p></article>") == [
        "Title",
        "Short.",
    ]


def test_extracts_all_individually_wrapped_paragraphs():
    wrapped = "".join(
        f"<div><div><p>{text}</p></div></div>" for text in (ONE, TWO, THREE)
    )
    assert blocks(f"<div><h1>Title</h1>{wrapped}</div><div>Imprint") == [
        "Title",
        ONE,
        TWO,
        THREE,
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a&amp;lt;b &#233;&#xE9;&eacute; &nope; &#0;", ["a&lt;b ééé &nope; �"]),
        ("<P> a \n\t b&nbsp;c<br>d<BR/> <br>e</P>", ["a b c d", "e"]),
        (
            "<p>un<b>bro<i>k</b>en <a href='x>y' title=\"<p>\">link</a></i>",
            ["unbroken link"],
        ),
        ("<div>a<p>b</div>c</p>d<hr>e", [*"abcde"]),
        ("<p>1 < 2 <3 </ x><?php ?><![CDATA[no]]> end<b", ["1 < 2 <3 end"]),
        ("<p>kept<script>never closed <p>lost", ["kept"]),
        ("<article><b><p>a</b>b</p><h1>c</h2>d", ["ab", "c", "d"]),
        ("only text", ["only text"]),
        (f"<nav>{ONE}</nav><footer>{TWO}</footer>", [""]),
    ],
)
def test_handles_malformed_and_unusual_markup(html, expected):
    assert blocks(html) == expected


def test_handles_deeply_nested_and_long_pages_without_truncation():
    assert blocks("<div><span>" * 20_000 + ONE + "</u>" * 20_000) == [ONE]
    assert len(blocks("<p>word " * 50_000)) == 50_000
    assert main_text("<header><h1>a</h1>" * 20_000) == ""
    assert main_text("<p>&#" + "9" * 5000 + ";") == "�"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                f"<{slash}{tag}>"
                for slash in ("", "/")
                for tag in "p a b div li td h1 nav svg".split()
            ]
            + [
                "<a href=x>",
                "<article>",
                "<header>",
                "<br>",
                "<",
                "<!--",
                '="',
                "&#",
                " ",
                "x, y",
            ]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(block == " ".join(block.split()) for block in blocks("".join(fragments)))


def test_handles_null_html_duplicate_rows_and_existing_text_column(spark):
    rows = [(None, "old"), ("", "old"), ("<p>a", "old"), ("<p>a", None)]
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, "html string, text string")
    )
    assert to_multiset(extracted_df) == {(None, ""): 1, ("", ""): 1, ("<p>a", "a"): 2}
