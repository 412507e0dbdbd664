"""Tests for main-text extraction from synthetic HTML pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.html_lines import strip_markup
from tarn.llm.html_text import find_dense_ranges, extract_main_text, extract_article
from tarn.llm.queries import page_texts
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    run_reference_query,
    collect_sorted,
)
from tests.support import assert_same_rows

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 25)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title {FIRST} Yes. {SECOND} End."
LINKS_HTML = "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a>' for i in range(5))


def test_dense_ranges_span_from_density_increase_to_next_gap():
    lengths = [0, 5, 0, 0, 0, 9, 0, 0, 90, 7, 0, 0, 0, 0, 4]
    expected = [(slice(1, 2), 5), (slice(5, 10), 97), (slice(14, 15), 4)]
    assert list(find_dense_ranges(lengths, 3)) == expected


@pytest.mark.parametrize(
    "page",
    [
        BODY_HTML,
        f"""<html><head><title>No</title><style>p {{}}</style><script>a = "</p>{NOISE}"</script>
        </head><body class="sidebar-left"><header><h1>Site</h1></header><nav>{NOISE}</nav>
        <div id=cookieNotice>{NOISE}</div><main><article>{BODY_HTML}<footer>{NOISE}</footer></article>
        <section id="comments"><article>{NOISE * 9}</article></section></main>
        <aside><article>{NOISE}</article></aside><form>{NOISE}</form><footer>{NOISE}</footer>""",
        f"""<div><ul>{LINKS_HTML}</ul></div><div>{NOISE}</div><div>{BODY_HTML}</div>
        <div><h3>2 answers</h3><p>{NOISE}</p><p>{NOISE * 4}</p></div><div>{NOISE}</div>""",
        f"<form><div class='has-sidebar'><nav><ul>{LINKS_HTML}<ARTICLE>{BODY_HTML}",
        f"<div class=ad>{NOISE * 20}</div><p>{NOISE * 20}<article>{BODY_HTML}</article>",
        f"""<article><header><h1><a href=x>Title</a></h1></header><p>{FIRST}<p class="ad-slot">Buy
        <p>Yes.<ul>{LINKS_HTML}</ul><p hidden>No</p><!-- <p>No</p> --><div><p>{SECOND}<br>End.</div>
        <button>Share</button></article>""",
        f"""<div><section><h1>Title</h1><p>{FIRST}</section><section><h2>Yes.</h2><p>{SECOND}
        <p>End.</section></div><div><p>{NOISE}<p>{NOISE}</div>""",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<td>{NOISE}<br>{NOISE}</table>",
        f"<div><h1>Title</h1><p>Today</p></div><div>{BODY_HTML.partition('</h1>')[2]}</div>",
        f"<form><ul>{LINKS_HTML}</ul><div class='page sidebar-left'>{BODY_HTML}</div></form><p>Imprint",
    ],
    ids="bare marked unmarked unclosed outweighed interrupted sections table split wrapped".split(),
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_article(page) == EXPECTED_TEXT


LEAD = f"<h1>Title</h1><p>{FIRST}</p>"
REST = f"<p>Yes.</p><p>{SECOND}</p><p>End.</p>"
MISLEADING_PAGES = {
    "state class": f'<article class="post comments-open">{BODY_HTML}</article>',
    "section ids": f"""<article>{LEAD}<section id="related-work"><h2>Yes.</h2><p>{SECOND}</section>
        <section id="discussion"><p>End.</section><section id="comments">{NOISE}</article>""",
    "heading ids": f"""<article>{LEAD}<h2 id="binary-search">Yes.</h2><p>{SECOND}</p>
        <h2 id="market-share">End.</h2></article>""",
    "linked end": f"<article>{LEAD}<p>Yes. <a href=x>{SECOND}</a><p><a href=y>End.</a></article>",
    "lead and body": f'<div class="lead">{LEAD}</div><div class="body">{REST}</div>',
    "title apart": f"<div><h1>Title</h1><div id=lead>{FIRST}</div><div id=body>{REST}</div></div>",
    "inner thread": f'<article>{BODY_HTML}<div id="readers_thread"><p>{NOISE * 5}</div></article>',
    "named header": f'<article><div class="entry-header">{LEAD}</div><div>{REST}</div></article>',
    "inner box": f"<div>{LEAD}<div class=listing>{REST}</div></div>",
}


@pytest.mark.parametrize("page", MISLEADING_PAGES.values(), ids=MISLEADING_PAGES)
def test_preserves_article_text_despite_misleading_attributes_and_links(page):
    assert extract_article(page) == EXPECTED_TEXT
    assert (
        extract_article(
            f"<body><ul>{LINKS_HTML}</ul>{page}<footer>{NOISE * 9}</footer></body>"
        )
        == EXPECTED_TEXT
    )


def test_strip_markup_does_not_filter_boilerplate():
    lines = strip_markup(
        f"<nav>Menu</nav><p class=ad>Buy<article>{LEAD}</article><footer>Us"
    )
    assert [line.text for line in lines] == ["Menu", "Buy", "Title", FIRST, "Us"]


def reference_sliding_window(page_lines):
    """Return the text of the longest run, in characters, with a window sum of at least 80.

    Windows span three lines, and runs are delimited by windows that contain no text.
    """
    runs, run = [], []
    for i, line in enumerate(page_lines):
        if window_sum := sum(map(len, page_lines[i : i + 3])):
            run.append((line, window_sum))
        elif run:
            runs, run = [*runs, run], []
    dense_runs = [
        [line for line, _ in run if line]
        for run in runs
        if max(total for _, total in run) >= 80
    ]
    return " ".join(max(dense_runs, key=lambda lines: sum(map(len, lines))))


@pytest.mark.parametrize("seed", range(40))
def test_uses_window_sums_when_markup_has_no_semantic_hints(seed):
    rng = random.Random(seed)
    page = ""
    page_lines = []
    for block_index in range(rng.randint(2, 7)):
        if block_index and rng.random() < 0.3:
            page += f"<div><ul>{LINKS_HTML}</ul></div>"
        else:
            sizes = [
                rng.choice([1, 3, 8, 30]) if block_index else 15
                for _ in range(rng.randint(2, 7))
            ]
            lines = [generate_text(rng.randrange(10**6), size) for size in sizes]
            page += f"<div>{''.join(f'<p>{line}</p>' for line in lines)}</div>"
            page_lines += [*lines, "", "", ""]
    assert extract_article(page) == reference_sliding_window(page_lines)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x4e2d; &amp;lt; &nosuch;",
            "a&b <p> é中 &lt; &nosuch;",
        ),
        ("<p> in<b>line</b>\n\t<i>tags</i>&nbsp; <br/>next</p>", "inline tags next"),
        (
            "<p title='a > b'>1 < 2 and <a href=x>a link</a> stay",
            "1 < 2 and a link stay",
        ),
        ("plain</b> text</div><p class='cut off", "plain text"),
        ("<p>kept<script>never closed", "kept"),
        (f"<nav>{NOISE}</nav><ul>{LINKS_HTML}</ul>", ""),
        pytest.param("&#" + "9" * 5000, "�", id="endless reference"),
        pytest.param("<div><b>x" * 30_000, " ".join("x" * 30_000), id="deep"),
    ],
)
def test_strips_markup_and_decodes_character_references(page, text):
    assert extract_article(f"<article>{page}") == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <nav> <a|href> x < & "'.split()
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_article(" ".join(fragments).replace("|", " "))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("n_copies", [0, 2])
def test_handles_edge_case_rows(spark, n_copies):
    long_page = (3, BODY_HTML * 999, " ".join([EXPECTED_TEXT] * 999))
    cases = [(1, None, ""), (2, "", ""), (None, BODY_HTML, EXPECTED_TEXT), long_page]
    pages = make_documents_df(spark, [case[:2] for case in cases] * n_copies)
    pages = pages.withColumnRenamed("text", "html").withColumnRenamed("words", "text")
    assert collect_sorted(
        extract_main_text(pages), "doc_id", "html", "text"
    ) == sort_rows(cases * n_copies)


def test_page_texts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        page_texts(spark, sample_dir), run_reference_query("article_texts", sample_dir)
    )
