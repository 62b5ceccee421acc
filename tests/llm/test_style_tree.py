"""Tests for main-text extraction, using synthetic sites with known article text."""

import html
import math
import re

import pytest

from deedflow.llm.corpus import read_corpus
from deedflow.llm.page_outline import Outline
from deedflow.llm.style_tree import (
    extract_main_text,
    main_texts,
    outline_pages,
    build_site_style_tree,
)
from tests.llm.corpora import (
    collect_by_key,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.rows import largest_partition_fraction, values

PAGES_SCHEMA = "page_id long, url string, html string"

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
SMALL_PRINT = generate_prose(-1, 150)

# Layouts with placeholders for a headline, paragraphs, and other text that varies per page.
MARKED_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <div class="cookie-notice">We bake.</div>
        <main><article><header>{{headline}}</header>{{body}}
        <div class="adSlot">{{a}}</div><footer>{{b}}</footer></article>
        <section id="comments"><article><p>{{long}}</p></article></section></main>
        <aside>{{b}}</aside><form><label>Mail</label><input></form><footer>{{a}}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="header">Site</div><ul>{LINKS}</ul>
        <div class="post post-{{n}} category-social">{{headline}}<div class="entry">{{body}}</div>
        </div><div class="comment-list"><div>{{long}}</div></div><div class="sidebar">{{a}}</div>
        <p class="copyright">{SMALL_PRINT}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{{headline}}{{body}}<td>{{a}}
        <tr><td colspan=3>{{b}}</table>""",
    "teaser": "<div><div>{headline}{body}</div><div><article>Next</article></div></div>",
    "wrapped": f"""<form><div class="sidebar-layout"><div>{LINKS}</div><article>{{headline}}{{body}}
        </article><div>{{a}}</div></div></form>""",
}
# Layouts whose boilerplate can only be detected by its repetition across the site.
UNMARKED_LAYOUTS = {
    "bare": f"<div>Welcome to our site</div><div>{{body}}</div><div><p>{SMALL_PRINT}</p></div>",
    "inside": f"<article>{{headline}}{{body}}<div>{SMALL_PRINT}</div></article>",
    "box": f"""<div><div>{{body}}</div><div><div>Opening hours</div><div>Our address</div>
        <div>{SMALL_PRINT}</div><div>{{a}}</div></div></div>""",
}


def generate_page(layout, n):
    """Return the HTML of a synthetic page and its expected main text."""
    title = generate_prose(f"title {n}", 5).replace("\n", " ")
    paragraphs = [generate_prose(f"{n} {k}", 25) for k in range(2 + n % 4)] + [
        "Thanks for reading."
    ]
    page = layout.format(
        headline=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        a=generate_prose(f"a {n}", 12),
        b=generate_prose(f"b {n}", 12),
        long=generate_prose(f"long {n}", 300),
        n=n,
    )
    blocks = [title] * ("{headline}" in layout) + paragraphs
    return page, "\n\n".join(" ".join(block.split()) for block in blocks)


def assert_extracts_main_text(spark, sites):
    """Check each page's extracted text. ``sites`` maps hosts to (HTML, expected text) pairs."""
    cases = [
        (f"http://{host}/", *page) for host, pages in sites.items() for page in pages
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    results = collect_by_key(
        extract_main_text(with_clashing_columns(pages_df)), "page_id"
    )
    for n, (url, _, text) in enumerate(cases):
        assert (results[n]["url"], results[n]["text"]) == (url, text)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp; b&#33; &lt;p&gt; &#x1F600;&copy", ["a & b! <p> 😀©"]),
        ("<p> a\n\t<b>b</b><i>c</i> </p>d<div>e</div>f", ["a bc", "d", "e", "f"]),
        ("<p><b>a<br>b<br> <br>c<p>d</span></div>e", ["a b", "c", "de"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><span class=ad>d</span>",
            ["b"],
        ),
        (
            "<h2 id=related-work>a</h2><p><span id=search>b</span>&#" + "1" * 5000,
            ["a", "b�"],
        ),
        ("<pre><code>x <span class=comment># y</span></code></pre>", ["x # y"]),
        ("<table><tr><th>a<td>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<![x]><?y?><p a='>' b=\">\">c<p", ["c"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for _, text in Outline("site", page).blocks] == blocks


def test_importance_equals_entropy_of_styles_and_blocks(spark):
    bodies = ["aa", "aa<p>bbbb", "cc", "dd<div></div>"]
    rows = [
        (1, "http://a.example/", f"<div>same</div><div>{body}</div>") for body in bodies
    ]
    tree_df = build_site_style_tree(outline_pages(table(spark, PAGES_SCHEMA, rows * 2)))
    style_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    content_importance = 1 - 4 / 12 * math.log(2, 4)
    assert values(tree_df, "pages", "styles", "importance") == [
        (1, 1, 1.0),
        *[(4, 1, 0.0)] * 3,
        (4, 1, pytest.approx(content_importance)),
        (4, 2, pytest.approx(style_entropy)),
    ]


def test_removes_boilerplate_identified_by_markup_for_any_site_size(spark):
    sites = {
        f"{name}{size}.example": [generate_page(layout, n) for n in range(size)]
        for name, layout in MARKED_LAYOUTS.items()
        for size in (1, 2, 9)
    }
    assert_extracts_main_text(spark, sites)


def test_removes_subtrees_repeated_across_site(spark):
    sites = {
        f"{name}{size}.example": [generate_page(layout, n) for n in range(size)]
        for name, layout in UNMARKED_LAYOUTS.items()
        for size in (2, 9)
    }
    sites["bare9.example"].append((UNMARKED_LAYOUTS["bare"].format(body=""), ""))
    assert_extracts_main_text(spark, sites)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    page, text = generate_page(MARKED_LAYOUTS["semantic"], 1)
    plain_page = f"<div>{text}</div>", " ".join(text.split())
    near_duplicates = [(f"<div>Visitor {n}</div>{page}", text) for n in range(5)]
    assert_extracts_main_text(
        spark, {"a.example": near_duplicates, "b.example": [plain_page] * 3}
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(2, 100_000).replace("\n", " ")
    rows = [
        (1, None, "<a name=top><p>no host"),
        (2, "", None),
        (3, "http://a.example", ""),
        (4, "http://b.example", "<nav>only a menu</nav>"),
        (5, "http://c.example", "<div>" * 5000 + long_text),
        *[(None, "http://d.example", "no id")] * 2,
    ]
    actual = values(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert actual == [
        *[(None, "no id")] * 2,
        (1, "no host"),
        (2, ""),
        (3, ""),
        (4, ""),
        (5, long_text),
    ]
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()


def test_hot_host_does_not_skew_partitions(spark, as_if_large):
    html_expr = "concat('<div>menu</div><div>text ', id, '</div>') AS html"
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", "'http://hot.example/' AS url", html_expr
    )
    result_df = extract_main_text(pages_df).filter("text = concat('text ', page_id)")
    assert result_df.count() == 4000 and largest_partition_fraction(result_df) < 0.25


def test_extracts_article_text_from_sample_data(spark, sample_folder):
    results = collect_by_key(main_texts(spark, sample_folder), "page_id")
    for page_id, page in values(
        read_corpus(spark, sample_folder, "pages"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert (results[page_id]["text"], results[page_id]["n_chars"]) == (
            text,
            len(text),
        )
