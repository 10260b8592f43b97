"""Tests for HTML text extraction. Pages defined here, with their comments and notices, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebreaker.llm.html_text import extract_main_text, with_main_text
from ratebreaker.llm.queries import html_extraction
from tests.builders import collect_sorted_rows
from tests.llm.corpora import generate_prose, read_stored_rows


def generate_line(num_words, seed):
    return " ".join(generate_prose(num_words, seed).split())


BLOCKS = [
    "Headline",
    generate_line(90, 1),
    "Part two",
    generate_line(120, 2),
    "first",
    "second",
    "Short.",
]
BODY_HTML = "<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS[1:]
)
WRAPPED_BODY_HTML = BODY_HTML.replace("<p>", "<div><p>").replace("</p>", "</p></div>")
ARTICLE = f"<h1>Headline</h1>{BODY_HTML}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_line(5, n)}</a></li>' for n in range(12))
    + "</ul>"
)
NOTE = f"<p>{generate_line(40, 'note')}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{generate_line(60, -n)}</p></div>" for n in range(8)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><nav>{LINKS}</nav>
        <main><article>{ARTICLE}<aside>{NOTE}</aside><footer>{NOTE}</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><form>{NOTE}<input></form>""",
    "named": f"""<div class="page with-sidebar"><div id="siteHeader">{NOTE}</div>
        <div class="cookie-bar">{NOTE}</div><div class="post">{ARTICLE}<div class="ad">{NOTE}</div>
        </div><div class="comment-list">{COMMENTS_HTML}</div>
        <div class="sidebar">{NOTE * 9}</div></div>""",
    "nameless": f"""<div class="a">{LINKS}</div><div class="b">{NOTE}</div>
        <div class="c">{ARTICLE}<div class="d">Buy now, pay later.</div></div>
        <div class="e">{COMMENTS_HTML}</div><div class="f">{NOTE}</div>""",
    "bare": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{COMMENTS_HTML}</div><div>{NOTE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{NOTE}<tr><td>Imprint.</table>",
    "headline apart": f"""<div><div class="t"><h1>Headline</h1></div><div class="x">{BODY_HTML}</div>
        <div class="y">{COMMENTS_HTML}</div></div>""",
    "own header": f"""<article><header><h1>Headline</h1><p>By someone</p></header>
        <div class="x">{BODY_HTML}</div></article>{f"<article>{NOTE}</article>" * 3}""",
    "wrapped blocks": f"""<div><div><h1>Headline</h1>{WRAPPED_BODY_HTML}</div><div>{COMMENTS_HTML}</div></div>""",
    "comments inside": f"<article>{ARTICLE}<div><h3>Say it</h3>{COMMENTS_HTML}</div></article>",
    "two parts": f"""<article><h1>Headline</h1><div class="x">
        {BODY_HTML.replace("<h2>", "</div><div>Buy now.</div><div class='y'><h2>")}</div></article>""",
    "site name first": f"<div><h1>Site</h1>{NOTE}</div><div>{ARTICLE}</div><div>{NOTE}</div>",
    "page sections": f"<section>{NOTE}</section><section>{ARTICLE}</section><section>{NOTE * 3}",
    "comment section": f"<main>{ARTICLE}<section><h2>Say it</h2>{COMMENTS_HTML}</section></main>",
    "no h1": f"<div>{NOTE}</div><div><h3>Headline</h3>{BODY_HTML}</div><div>{NOTE}</div>",
    "busy classes": f"""<article class="post has-comments tag-social">{ARTICLE}</article>
        <div id="comments">{COMMENTS_HTML * 3}</div>""",
    "post header": f"""<div><div class="post-header"><h1>Headline</h1></div><div>{BODY_HTML}</div></div>
        <div class="comments">{COMMENTS_HTML}</div>""",
    "listed comments": f"<div><div>{ARTICLE}</div><ol>{COMMENTS_HTML.replace('div>', 'li>')}</ol></div>",
    "article comments": f"<div>{ARTICLE}</div><div>{COMMENTS_HTML.replace('div>', 'article>')}</div>",
    "one big form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "no containers": f"<nav>{LINKS}</nav>{ARTICLE}<div>{generate_line(8, 0)}</div><footer>{NOTE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = (
        "<head><title>Title</title><style>p{}</style><script>s='</p>'</script></head>"
    )
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "layout",
    [name for name, page in LAYOUTS.items() if BODY_HTML in page and "Reader" in page],
)
@pytest.mark.parametrize("sizes", [[6], [25], [20, 30]])
def test_prefers_short_article_over_longer_comments(request, layout, sizes):
    if layout == "nameless" and sizes == [6]:
        reason = (
            "an unnamed advert inside an article of about its own length is taken along"
        )
        request.applymarker(pytest.mark.xfail(reason=reason, strict=True))
    paragraphs = [generate_line(size, "short") for size in sizes]
    page = LAYOUTS[layout].replace(
        BODY_HTML, "".join(f"<p>{text}</p>" for text in paragraphs)
    )
    assert extract_main_text(page).split("\n\n") == ["Headline", *paragraphs]


@pytest.mark.parametrize(
    "ending",
    [
        f"<ul>{'<li>Topic<ul><li>A point.</li></ul></li>' * 3}</ul>",
        f"<ol>{'<li>Topic<p>A point.</p></li>' * 3}</ol><p>The end.</p>",
        "<section><h2>Topic</h2><p>A point.</p></section>" * 3,
        f"<div><h4>Topic</h4><p>A point. {generate_line(90, 3)}</p></div>" * 3,
    ],
)
def test_repeated_article_sections_are_not_treated_as_comments(ending):
    assert (
        extract_main_text(f"<article>{ARTICLE}{ending}</article>").count(
            "Topic\n\nA point."
        )
        == 3
    )


POSTS = [generate_line(90, -n) for n in range(8)]
THREADS = {
    "one post": f"<h3>1 Comment</h3><div><b>Reader</b><p>{generate_line(300, 0)}</p></div>",
    "unsigned": "<h3>Replies (8)</h3>" + "".join(f"<p>{post}</p>" for post in POSTS),
    "signed below": "".join(
        f"<div><p>{post}</p><small>Reader</small></div>" for post in POSTS
    ),
    "signed inline": "".join(
        f"<p><b>Reader {n}</b>: {post}</p>" for n, post in enumerate(POSTS)
    ),
}


@pytest.mark.parametrize("thread", THREADS)
def test_prefers_short_article_over_comment_thread_without_class_hint(thread):
    page = f"<div><h1>Headline</h1><p>{generate_line(40, 1)}</p></div><div class=e>{THREADS[thread]}</div>"
    assert extract_main_text(page).split("\n\n") == ["Headline", generate_line(40, 1)]


@pytest.mark.parametrize("words", [15, 30, 60])
@pytest.mark.parametrize("title_end", ["</div>", ""])
def test_extracts_both_lead_paragraph_and_body(words, title_end):
    title = f"<div class=t><h1>Headline</h1><p>{generate_line(words, 4)}</p>{title_end}"
    page = f"<div>{NOTE}</div>{title}<div class=x>{BODY_HTML}</div><div class=y>{COMMENTS_HTML}</div>"
    assert extract_main_text(page).split("\n\n") == [
        "Headline",
        generate_line(words, 4),
        *BLOCKS[1:],
    ]


def test_interview_is_not_treated_as_comments():
    turns = [f"{'QA'[n % 2]}: {post}" for n, post in enumerate(POSTS)]
    page = f"<article><h1>Headline</h1><p>We asked.</p><div><p>{'<p>'.join(turns)}</div></article>"
    assert extract_main_text(page).split("\n\n") == ["Headline", "We asked.", *turns]


@pytest.mark.parametrize(
    "extra",
    [
        '<ins class="ad">Buy now.</ins>',
        '<span class="sponsored">Buy <span>now</span>.</span>',
        f'<section aria-label="Comments">{NOTE}</section>',
        f'<ol class="commentlist"><li>{POSTS[0]}</ol>',
    ],
    ids=lambda extra: extra[:20],
)
def test_removes_labelled_ads_and_comments_inside_article(extra):
    assert (
        extract_main_text(f"<article>{ARTICLE}{extra}</article>").split("\n\n")
        == BLOCKS
    )


def test_finds_content_by_density_when_page_has_no_hints():
    page = (
        f'<div>{LINKS}</div><div class="a">{BODY_HTML}</div><div class="b">{NOTE}</div>'
    )
    assert extract_main_text(page).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text &amp more", "plain text & more"),
        ("<p> a&nbsp;&lt;b&gt;\n\t&#233;&#x1F600; <i>c</i>d </p>", "a <b> é😀 cd"),
        ("<p><b>one<br>two<br> <br>three<p>four", "one two\n\nthree\n\nfour"),
        ("<p>see <a href=x>this</a> page<!-- not this --></p>", "see this page"),
        (
            "<p>a<span hidden>b</span><img hidden>c</p><p style='display: none'>d</p>",
            "ac",
        ),
        ("<div><p>kept<button>press</div><div><p>also", "kept\n\nalso"),
        ("<p>1 < 2<![odd[ x ]]> <a href='cut", "1 < 2"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<nav>menu</nav><div class=ad>advert</div><footer>end</footer>", ""),
        ("<h1>Only a headline</h1>", "Only a headline"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 50_000 + "deep" + "</span>" * 50_000) == "deep"
    assert extract_main_text("<p>One more." * 50_000).count("One more.") == 50_000


FRAGMENTS = [
    *"<>&/!-[]\"'= a.",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<h1>",
    "<td>",
    "<svg>",
    "&#",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_normalizes_block_whitespace_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_main_text(page).split("\n\n")
    )


def test_preserves_columns_and_returns_empty_text_for_null_html(spark):
    rows = [(1, None, "old"), (2, "", None), *[(None, "<p>Text.", "old")] * 2]
    pages_df = spark.createDataFrame(rows, "page_id LONG, html STRING, text STRING")
    expected = [(None, "Text."), (None, "Text."), (1, ""), (2, "")]
    assert collect_sorted_rows(with_main_text(pages_df), "page_id", "text") == expected
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_from_every_page(spark, small_dir):
    def extract_expected_text(page):
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected_rows = [
        (row["page_id"], row["url"], extract_expected_text(row["html"]))
        for row in read_stored_rows(small_dir, "pages")
    ]
    assert collect_sorted_rows(html_extraction(spark, small_dir)) == sorted(
        (*row, len(row[2])) for row in expected_rows
    )
