"""Tests for main text extraction by page diffing. All pages and URLs here are synthetic."""

import random
import re
from collections import Counter
from functools import cache
from html import unescape
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthcast.llm.page_diff import longest_common_subsequence, extract_main_text
from hearthcast.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
ITEMS = st.lists(st.integers(0, 5), max_size=25).map(tuple)


def make_plain_page(*lines):
    """Build an HTML page with one div per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    results = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert all(row.n_chars == len(row.text) for row in results)
    return [row.text for row in results]


@cache
def longest(left, right):
    if not left or not right:
        return 0
    if left[0] == right[0]:
        return 1 + longest(left[1:], right[1:])
    return max(longest(left[1:], right), longest(left, right[1:]))


@given(ITEMS, ITEMS)
def test_alignment_is_longest_common_subsequence(left, right):
    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == longest(left, right)
    assert all(left[left_idx] == right[right_idx] for left_idx, right_idx in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_extracts_text_using_markup_only(spark):
    cases = [
        (
            "<p>a &amp;lt; <b>b</b>c\n &#233;&nbsp;x<br>1 < 2",
            ["a &lt; bc é x", "1 < 2"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ('<div class="css-1ad3f">a</div><div id="top_ad2">b</div>', ["a"]),
        (
            '<title>t</title><script>s="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">c<p class="ad">d<p>e<p hidden>f<p>g<select><option>h',
            ["c", "e", "g"],
        ),
        (
            "<nav>a</nav><header>b</header>c<aside>d</aside><form>e</form><footer>f</footer>",
            ["c"],
        ),
        (
            "a<article><header><h1>b</h1></header>c<footer>d</footer></article>",
            ["b", "c"],
        ),
        ('<article>a</article><div id="comments"><article>b</article></div>', ["a"]),
        ('<body class="sidebar"><form><main class="has-ads">a</main>b</form>', ["a"]),
        (
            '<li><a href="/">a</a> | <a href=/b/>b</a><li>c <a href="/">d</a></div>',
            ["c d"],
        ),
        (
            '<h2 id="related-work">a</h2><p>b<i class="ad">c</i>d<p>e<a href="',
            ["a", "bd", "e"],
        ),
        (
            '<h1>a</h1><div>b</div><div id="comments"><article>longer</article></div>',
            ["a", "b"],
        ),
        (
            '<div class="sidebar"><article>teaser</article></div><article>a</article>',
            ["a"],
        ),
        (
            '<article>a<div class="ad col-4">b</div></article><article class="comment">cc',
            ["a"],
        ),
        ('<div class="cookie-notice">a</div><nav>b</nav><article></article>', []),
        ('<div class="gdpr-cookie-msg">a</div><p>story', ["story"]),
    ]
    actual = extract_texts(spark, [(None, html) for html, _ in cases])
    assert actual == ["\n".join(lines) for _, lines in cases]


@pytest.mark.parametrize("n_pages", [1, 3])
def test_class_and_id_filters_preserve_article_container(spark, n_pages):
    templates = [
        '<article class="post tag-cookies"><p>{}<p>{}</article>',
        '<article class="share"><p>{}<p>{}</article>',
        '<div class="page comments-open"><article><p>{}<p>{}</article></div>',
        '<div class="content-sidebar-wrap"><p>{}<p>{}<div class="sidebar">More</div></div>',
        '<div class="related"><h1>{}</h1><p>{}</div>',
        '<article><section id="related-work">{}</section><section id="market-share">{}</article>',
    ]
    pages = [
        (
            f"//{host}.example/{n}",
            f"<nav>Home</nav>{template.format(f'one {n}', f'two {n}')}",
        )
        for host, template in enumerate(templates)
        for n in range(n_pages)
    ]
    assert extract_texts(spark, pages) == [
        f"one {n}\ntwo {n}" for n in range(n_pages)
    ] * len(templates)


def test_alignment_detects_boilerplate_in_articles_and_content_in_sidebars(spark):
    notice = "Sign up for our weekly letter"
    page_counts = {
        f'<article><div class="x7">{notice}</div><p>STORY</article>': 2,
        f"<article><p>STORY<p>{notice}</article>": 2,
        f"<article><p>{notice}<p>STORY</article>": 3,
        f'<div>{notice}</div><div class="sidebar-left">STORY</div>': 2,
    }
    cases = [
        (host, html, n)
        for host, html in enumerate(page_counts)
        for n in range(page_counts[html])
    ]
    pages = [
        (f"//{host}.example/{n}", html.replace("STORY", f"story {n}"))
        for host, html, n in cases
    ]
    assert extract_texts(spark, pages) == [f"story {n}" for _, _, n in cases]


def reference_page_diff(pages):
    """Return the main text of one host's plain pages, assuming shared lines keep the same order."""
    texts = {}
    for path, lines in pages.items():
        same_first_line = [other for other in pages if pages[other][0] == lines[0]]
        candidates = sorted(
            set(same_first_line if len(same_first_line) > 1 else pages) - {path}
        )
        neighbors = [other for other in candidates if other < path][-1:]
        neighbors += [other for other in candidates if other > path][:1]
        nearest = max(
            neighbors, key=lambda other: len(commonprefix([path, other])), default=None
        )
        texts[path] = "\n".join(
            line for line in lines if line not in pages.get(nearest, [])
        )
    return texts


def test_random_hosts_match_reference(spark, either_join):
    rng, pages, expected = random.Random(8), [], []
    for host in range(30):
        lines = {}
        for path in (
            "".join(rng.choices("ab/", k=5)) for _ in range(rng.choice([1, 2, 5, 40]))
        ):
            lines[path] = [f"top {rng.randrange(4)}"]
            lines[path] += [f"line {n}" for n in range(8) if rng.random() < 0.6]
            lines[path].insert(rng.randint(1, len(lines[path])), f"the story at {path}")
        pages += [
            (f"//{host}.example/{path}", make_plain_page(*lines[path]))
            for path in lines
        ]
        expected += reference_page_diff(lines).values()
    assert extract_texts(spark, pages) == expected


def test_long_pages_are_aligned_without_truncation(spark):
    shared = [f"shared {n}" for n in range(6000)]
    orderings = shared, shared[1000:] + shared[:1000]
    pages = [
        [x for line in orderings[n] for x in (line, f"own {n} {line}")] for n in (0, 1)
    ]
    actual = extract_texts(
        spark,
        [(f"//a.example/{n}", make_plain_page(*page)) for n, page in enumerate(pages)],
    )
    aligned = set(shared[1000:])
    assert actual == [
        "\n".join(line for line in page if line not in aligned) for page in pages
    ]


def test_template_is_inferred_from_nearest_page_on_same_host(spark, either_join):
    pages = [
        (
            "https://a.example/blog/1",
            make_plain_page("Site", "Blog menu", "first post", "Bye"),
        ),
        (
            "http://user@A.example:80/blog/2#top",
            make_plain_page("Site", "Blog menu", "second post", "Bye"),
        ),
        (
            "https://a.example/shop/1",
            make_plain_page("Site", "Basket", "a teapot", "Basket", "Bye"),
        ),
        (
            "https://a.example/shop/2",
            make_plain_page("Site", "Basket", "Basket", "a kettle", "Bye"),
        ),
        ("https://b.example/blog/1", make_plain_page("Site", "alone on its host")),
    ]
    expected = [
        "first post",
        "second post",
        "a teapot",
        "a kettle",
        "Site\nalone on its host",
    ]
    assert extract_texts(spark, pages) == expected


def test_pairing_prefers_same_first_line_and_falls_back_to_nearest_page(spark):
    templates = [("Old menu", "Old footer"), ("New menu", "New footer")] * 2
    pages = [
        (f"//a.example/{n}", make_plain_page(a, f"story {n}", b))
        for n, (a, b) in enumerate(templates)
    ]
    pages += [
        (f"//a.example/print/{n}", make_plain_page(f"story {n}", "Printed"))
        for n in (4, 5)
    ]
    assert extract_texts(spark, pages) == [f"story {n}" for n in range(6)]


def test_large_host_pages_are_paired_across_blocks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stories = [f"story number {number}" for number in range(400)]
    pages = [
        (f"//a.example/{n}", make_plain_page("Menu", story, "Bye"))
        for n, story in enumerate(stories)
    ]
    assert extract_texts(spark, pages) == stories


def test_preserves_articles_with_duplicate_pages_or_shared_sentences(spark):
    story = "A long story that three addresses of this host all serve to their readers."
    pages = [
        ("//a.example/1", make_plain_page("Menu", story)),
        ("//a.example/1?from=feed", make_plain_page("Menu", story)),
        ("//a.example/2", make_plain_page("Menu", "Another story")),
        ("//b.example/1", make_plain_page(story, "9:00")),
        ("//b.example/2", make_plain_page(story, "9:01")),
        *(
            (f"//c.example/{n}", f"<article><p>Quoted twice<p>own {n}</article>")
            for n in (1, 2)
        ),
    ]
    assert extract_texts(spark, pages) == [
        *(story, story, "Another story", f"{story}\n9:00", f"{story}\n9:01"),
        *("Quoted twice\nown 1", "Quoted twice\nown 2"),
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    pages = spark.read.parquet(f"{sample_folder}/pages.parquet")
    rows = page_texts(spark, sample_folder).join(pages.drop("url"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article)
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    lines = [f"line {number}" for number in range(60_000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "/local", "<p>🙂"),
        (2, "/local", "<p>🙂"),
    ]
    rows += [(3, "//a.example/1", "<div>" * 20_000 + make_plain_page("Menu", *lines))]
    rows += [
        (4, "//a.example/2", make_plain_page("Menu", "short")),
        (5, "//a.example/15", None),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 text", "2 host", "3 page"
    )
    actual = extract_main_text(pages).select("page_id", "text", "n_chars").collect()
    expected = [(None, ""), (1, ""), (2, "🙂"), (2, "🙂")]
    expected += [(3, "\n".join(lines)), (4, "short"), (5, "")]
    assert Counter(map(tuple, actual)) == Counter(
        (*row, len(row[1])) for row in expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []
