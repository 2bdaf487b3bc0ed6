import html
import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, table, with_conflicting_columns
from tillcraft.llm import extraction
from tillcraft.llm.alignment import longest_common_subsequence
from tillcraft.llm.extraction import extract_main_text
from tillcraft.llm.markup import BoilerplateHint, Page
from tillcraft.llm.queries import page_texts
from tillcraft.llm.tables import read_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, pages):
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def make_unmarked_page(*paragraphs):
    """Build a page whose boilerplate and content use the same markup, so only diffing pages can separate them."""
    return "".join(
        f"<p>{line}</p>"
        for line in ["Welcome to our site", prose(0), *paragraphs, "Call us any day"]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_lcs_is_a_common_subsequence_of_maximum_length(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            lcs_length(i + 1, j + 1) + 1
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[i] in remaining for i in positions)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            '<script>x = "</p><p>y"</script><!-- <p>z --><p title="a>b">1 < 2 &amp;lt; &#233;',
            ["1 < 2 &lt; é"],
        ),
        (
            "<ul><li class=ad>buy<li>one</ul><table><tr><td>a<td>b</table>",
            ["one", "a", "b"],
        ),
        (
            '<p>x<span class="shareBar">share</span>y<div hidden>z</div><p>&nbsp;',
            ["xsharey"],
        ),
        (
            '<form><div class="has-sidebar"><main><p>text</main></div></form><form><p>Name</form>',
            ["text"],
        ),
        ("</div></p>text<a href='x", ["text"]),
        ("<div>" * 5000 + "deep<script>never closed", ["deep"]),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#{'0' * 5000};", ["\ufffd é \ufffd"]),
        (
            "<form><h1>Title</h1><p>text</p><div class=ad>buy</div></form>",
            ["Title", "text"],
        ),
        (
            "<div class=content-sidebar-wrap><h1>Title</h1><p>text<div class=sidebar>see also",
            ["Title", "text"],
        ),
        (
            '<article class="post comments-open"><h2>Title</h2><p>text<article class=comment>me too',
            ["Title", "text"],
        ),
        (
            "<div class=page-header><h1>Site</h1><p>A very long motto</div><p>text",
            ["text"],
        ),
        ("<form><h1>Log in</h1><p>Name</form><p>longer text", ["longer text"]),
    ],
    ids=range(13),
)
def test_parses_markup_into_lines(markup, lines):
    page = Page(markup)
    assert [
        line.text
        for line, hint in zip(page.lines, page.named)
        if hint is not BoilerplateHint.STRONG
    ] == lines


def test_keeps_article_text_despite_misleading_markup_with_or_without_neighbors(spark):
    layouts = {
        '<article><h1>T#</h1><p>Closed at <span class="share-price"># USD</span> today.': "Closed at # USD today.",
        '<div class="container sidebar-right"><h1>T#</h1><p>Prose #</p><ul><li>Point #': "Prose #\nPoint #",
        '<article><h1>T#</h1><p>A long lead #</p><section id="related-work"><p>Work #': "A long lead #\nWork #",
        '<article><h1>T#</h1><pre>x = # <span class="hljs-comment">// why</span></pre>': "x = # // why",
        "<main><article><h1>T#</h1><p>A long lead #</article><div>Body #</div></main>": "A long lead #\nBody #",
        '<main><h1>T#</h1><p>Long prose #</p><h2><a href="/a">Part #</a></h2></main>': "Long prose #\nPart #",
    }
    pages = {
        (
            f"http://{host}{layout_id}.example/{i}",
            markup.replace("#", str(i)),
        ): f"T#\n{text}".replace("#", str(i))
        for layout_id, (markup, text) in enumerate(layouts.items())
        for i, host in enumerate("abbbb")
    }
    assert extract_texts(spark, pages) == list(pages.values())


def test_removes_ambiguous_block_only_if_neighbors_have_one_in_same_position(spark):
    def make_page(i, has_promo):
        promo = f"<div class=promo-of-the-week>Offer {i}</div>" * has_promo
        return f"<main><h1>Title {i}</h1><p>{prose(i)}</p>{promo}</main>"

    pages = [
        (f"http://{host}.example/{i}", make_page(i, host == "a" or not i))
        for host in "ab"
        for i in range(4)
    ]
    assert ["Offer" in text for text in extract_texts(spark, pages)] == [False] * 4 + [
        True
    ] + [False] * 3


def test_pairing_alignment_and_deletion_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(extraction, "RUN_PAGES", 5)
    rng, n_neighbors, pages = random.Random(2), 3, {}
    for i in range(70):
        url = (
            rng.choice("aab"),
            f"/{rng.choice(['news', 'new', 'shop/x', 'shop/y'])}/{i}",
        )
        pages[url] = [f"line {n}" for n in range(12) if rng.random() < 0.5], prose(
            i, 40
        )

    def get_expected_text(url):
        host_urls = sorted(other for other in pages if other[0] == url[0])
        distance = {
            other: abs(position - host_urls.index(url))
            for position, other in enumerate(host_urls)
        }
        neighbors = [other for other in host_urls if 0 < distance[other] <= n_neighbors]
        neighbors = sorted(
            neighbors,
            key=lambda other: (-len(commonprefix([url[1], other[1]])), distance[other]),
        )[:n_neighbors]
        # Lines have the same order on every page, so the longest common subsequence of two pages is their intersection.
        content_lines = [
            line
            for line in pages[url][0]
            if 2 * sum(line in pages[other][0] for other in neighbors) < len(neighbors)
        ]
        return "\n".join([*content_lines, pages[url][1]])

    markup = {
        url: "".join(f"<div>{line}</div>" for line in lines) + f"<p>{body}"
        for url, (lines, body) in pages.items()
    }
    pages_df = table(
        spark,
        [
            (i, f"http://{url[0]}.example{url[1]}", markup[url])
            for i, url in enumerate(pages)
        ],
        PAGES_SCHEMA,
    )
    assert [
        row.text
        for row in extract_main_text(pages_df, n_neighbors).orderBy("page_id").collect()
    ] == [*map(get_expected_text, pages)]


def test_removes_shared_lines_across_run_boundaries_but_not_across_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "RUN_PAGES", 1)
    pages = [
        (
            f"http{'s' * (i % 2)}://One.example/news/{i}",
            make_unmarked_page(prose(i + 1), "", f"{i}"),
        )
        for i in range(9)
    ]
    result = extract_texts(
        spark, [*pages, ("http://two.example/news/1", make_unmarked_page("alone"))]
    )
    assert result[:9] == [f"{prose(i + 1)}\n{i}" for i in range(9)]
    assert result[9] == f"Welcome to our site\n{prose(0)}\nalone\nCall us any day"


def test_compares_pages_within_site_section_and_ignores_duplicates(spark):
    sections = [(name, i) for name in ("blog", "shop") for i in range(8)]
    pages = [
        (
            f"http://a.example/{name}/{i}",
            make_unmarked_page(f"All of the {name}", f"{name} {i}"),
        )
        for name, i in sections
    ]
    story = f"<title>Story</title><h1>Story</h1><p>{prose(9)}</p>"
    duplicates = [
        (f"http://b.example/{path}", story + suffix)
        for path, suffix in (("1", ""), ("1?print", ""), ("2", "more"))
    ]
    result = extract_texts(spark, pages + duplicates)
    assert result[:16] == [f"{name} {i}" for name, i in sections]
    assert result[16:] == [f"Story\n{prose(9)}"] * 2 + [f"Story\n{prose(9)}\nmore"]


def test_removes_boilerplate_but_keeps_coincidentally_repeated_text(spark):
    def make_page(i):
        return (
            f"<header><h1>Daily {i}</h1></header><div id=cookie-bar>Cookies {i}</div><aside>See {i}</aside>"
            f"<article><header><h1>Title {i}</h1></header><p>{prose(i)}<p>Saying {i // 2}</p>"
            f"<div>Tell a friend</div><article><p>Reader {i} writes</article></article><footer>{i}</footer>"
        )

    result = extract_texts(
        spark, [(f"http://a.example/{i}", make_page(i)) for i in range(4)]
    )
    assert result == [f"Title {i}\n{prose(i)}\nSaying {i // 2}" for i in range(4)]


def test_keeps_opening_lines_shared_by_articles(spark):
    texts = [["Story", prose(0, 10), prose(i + 1)] for i in range(9)]
    make_page = "<title>Story</title><article><h1>{}</h1><p>{}<p>{}</p><div>Tell a friend</div></article>".format
    result = extract_texts(
        spark,
        [(f"http://a.example/{i}", make_page(*lines)) for i, lines in enumerate(texts)],
    )
    assert result == ["\n".join(lines) for lines in texts]


def test_short_article_keeps_paragraph_shared_with_many_neighbors(spark):
    texts = [
        [f"A rather long headline {i}", f"Brief {i}", "Saying" if i % 4 else f"End {i}"]
        for i in range(9)
    ]
    make_page = (
        "<article><h1>{}</h1><p>{}<p>{}</p><div>Tell a friend</div></article>".format
    )
    result = extract_texts(
        spark,
        [(f"http://a.example/{i}", make_page(*lines)) for i, lines in enumerate(texts)],
    )
    assert result == ["\n".join(lines) for lines in texts]


def test_removes_only_menus_and_shared_lines_without_semantic_markup(spark):
    def make_page(i):
        menu = f"<div><a href=/>Home</a> <a href=/{i}>Topic {i}</a></div>"
        story = f"<div><h1>Title {i}</h1><p>{prose(i)}</div>"
        return f"{menu}<div>{story}<div>Offer {i}</div></div><div>{prose(99, 300)}"

    result = extract_texts(
        spark, [(f"http://a.example/{i}", make_page(i)) for i in range(3)]
    )
    assert result == [f"Title {i}\n{prose(i)}\nOffer {i}" for i in range(3)]


@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_keeps_all_sections_without_an_article_element(spark, wrapper):
    texts = [
        [f"Title {i}", prose(i, 120), f"Part {i}", prose(i + 10, 80)] for i in range(4)
    ]
    format_sections = "<section><h1>{}</h1><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>".format
    urls = ["http://alone.example/", *[f"http://a.example/{i}" for i in range(3)]]
    pages = [
        (url, f"<{wrapper}>{format_sections(*lines)}</{wrapper}>")
        for url, lines in zip(urls, texts)
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in texts]


def test_extracts_exact_article_text_from_sample_pages(spark, small):
    pages = dict(read_table(spark, small, "pages").select("page_id", "html").collect())
    result = page_texts(spark, small).collect()
    assert len(result) == len(pages)
    for row in result:
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1],
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert sum(row.shared_lines for row in result) > 5 * sum(
        row.marked_lines for row in result
    )


def test_handles_edge_case_pages(spark):
    many_lines = [f"line {i}" for i in range(20_000)]
    expected = {
        (1, None, "<p>no url</p><p>twice"): "no url\ntwice",
        (None, None, "<p>no id</p><p>twice"): "no id\ntwice",
        (2, "http://a.example/", None): "",
        (3, "%% not a url", ""): "",
        (4, "http://a.example/long", "<p>".join(many_lines)): "\n".join(many_lines),
        (
            5,
            "http://b.example/1",
            "<p>".join(["moved", *many_lines, "one"]),
        ): "moved\none",
        (
            6,
            "http://b.example/2",
            "<p>".join([*many_lines, "moved", "two"]),
        ): "moved\ntwo",
    }
    result = extract_main_text(
        with_conflicting_columns(table(spark, list(expected) * 2, PAGES_SCHEMA))
    ).collect()
    assert Counter((row.page_id, row.text, row.host) for row in result) == {
        (page[0], text, "extra"): 2 for page, text in expected.items()
    }
    assert extract_texts(spark, []) == []
