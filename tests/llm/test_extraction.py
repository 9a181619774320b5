"""Test main-text extraction on synthetic pages, and LCS alignment against a dynamic programming reference."""

import html
import random
import re

import pytest

from staypipe.llm.alignment import longest_common_subsequence
from staypipe.llm.extraction import extract_main_text
from staypipe.llm.html_lines import LineRole, extract_text_lines
from staypipe.llm.queries import read_corpus_table, main_texts
from tests.comparison import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, random_text, with_clashing_columns


def non_semantic_page(site: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {site}",
        "Home",
        "Archive",
        *paragraphs,
        "Follow us",
        f"Run by {site}",
    ]
    return "".join(f'<div class="c{len(block)}">{block}</div>' for block in blocks)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b&#33;\n\t c&nbsp;d <b>e</b>f<br>g </p>",
            ["a &amp; b! c d ef g"],
        ),
        (
            '<script>var p = "</p><p>no";</script><style>p{}</style><title>no</title><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<nav><ul><li>no<li>no</ul></nav><p><b>one<p>two<aside>no</aside><footer>no",
            ["one", "two"],
        ),
        (
            '<div class="top ad-slot">no</div><div id="comments"><p>no</div><p class="shadow loaded">yes',
            ["yes"],
        ),
        (
            "<header>no</header><article><header><h1>title</h1></header><p>text<button>no</button>.",
            ["title", "text."],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><h2 id="related-work">yes</h2><p hidden>no',
            ["yes"],
        ),
        (
            '<P TITLE="a > b">1 < 2</P></div></span>&lt;p&gt;<a href="x',
            ["1 < 2", "<p>"],
        ),
        (
            '<ul><li class="promo">no<li>yes</ul><form><p>no</form><script>never closed',
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
        (
            "<div><a>no</a> | <a>no</a></div><h1><a>title</a></h1><p>see <a>this</a><p>***",
            ["title", "see this", "***"],
        ),
        (
            "<div>no</div><h1>title</h1><article><p><a>yes</a><article><p>no</article></article><p>no",
            ["title", "yes"],
        ),
        (
            "<article>tip</article><p>the story is told out here",
            ["tip", "the story is told out here"],
        ),
        ('<form><div class="layout-sidebar">no<main>yes</main></div></form>', ["yes"]),
        (
            '<p>no<div class="a"><h1>T</h1><p>most of it</div><div class="a">on</div><div>no',
            ["T", "most of it", "on"],
        ),
        (
            '<div class="a"><h1>T</h1><p>lead</div><div>most of it</div>',
            ["T", "lead", "most of it"],
        ),
        ("<div>" * 50_000 + "<h1>T</h1>" + "</div>" * 50_000 + "far", ["T", "far"]),
    ],
    ids=range(17),
)
def test_extracts_non_boilerplate_lines(page, expected):
    assert [
        line
        for line, role in extract_text_lines(page)
        if role is not LineRole.FURNITURE
    ] == expected


def test_alignment_is_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(400):
        left, right = (
            rng.choices(range(rng.randint(1, 6)), k=rng.randint(0, 25))
            for _ in range(2)
        )
        dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, left_item in enumerate(left):
            for j, right_item in enumerate(right):
                dp[i + 1][j + 1] = (
                    dp[i][j] + 1
                    if left_item == right_item
                    else max(dp[i][j + 1], dp[i + 1][j])
                )
        indices, remaining = sorted(longest_common_subsequence(left, right)), iter(
            right
        )
        assert len(indices) == dp[-1][-1]
        assert all(left[index] in remaining for index in indices)


def test_diff_removes_unmarked_boilerplate_regardless_of_partitioning(frame):
    articles = {
        page_id: [random_text(20, (page_id, n)) for n in range(1 + page_id % 3)]
        for page_id in range(300)
    }
    sites = {
        page_id: "big" if page_id % 3 else f"site{page_id % 30}" for page_id in articles
    }
    rows = [
        (
            n,
            f"https://{sites[n]}.example/{n % 7}/{n}",
            non_semantic_page(sites[n], articles[n]),
        )
        for n in articles
    ]
    baseline, partitioned = (
        extract_main_text(frame(rows, PAGES_SCHEMA), partitions).collect()
        for partitions in (1, 9)
    )
    assert {row.page_id: row.text for row in baseline} == {
        n: "\n\n".join(article) for n, article in articles.items()
    }
    assert {row.n_shared for row in baseline} == {5}
    assert_same_rows(partitioned, baseline)


def test_neighbour_is_nearest_non_duplicate_on_same_host(frame):
    def make_page(page_id: int, url: str, seed: str) -> tuple:
        return page_id, url, non_semantic_page("a", [random_text(200, seed)])

    rows = [
        make_page(1, "http://a.example/blog/1", "first"),
        make_page(2, "http://a.example/shop/1", "second"),
        make_page(3, "http://a.example/shop/20", "third"),
        make_page(4, "http://a.example/shop/20/print", "third"),
        make_page(5, "http://b.example/shop/20", "alone"),
    ]
    rows_by_id = {
        row.page_id: row
        for row in extract_main_text(frame(rows, PAGES_SCHEMA)).collect()
    }
    assert {page_id: row.neighbour_id for page_id, row in rows_by_id.items()} == {
        1: 2,
        2: 3,
        3: 2,
        4: 2,
        5: None,
    }
    assert rows_by_id[3].text == rows_by_id[4].text == random_text(200, "third")


@pytest.mark.parametrize("other", [0, 150, 299])
def test_consecutive_duplicates_are_diffed_across_partitions(frame, other):
    articles = {
        n: [random_text(200, "copied"), *[f"Visit {n}"] * (n % 3 == 0)]
        for n in range(300)
    }
    articles[other] = [random_text(200, "other")]
    rows = [
        (n, f"http://a.example/{n:03d}", non_semantic_page("a", article))
        for n, article in articles.items()
    ]
    baseline, partitioned = (
        extract_main_text(frame(rows, PAGES_SCHEMA), partitions).collect()
        for partitions in (1, 9)
    )
    assert {row.page_id: row.text for row in baseline} == {
        n: "\n\n".join(article) for n, article in articles.items()
    }
    assert {row.neighbour_id for row in baseline if row.page_id != other} == {other}
    assert_same_rows(partitioned, baseline)


def test_neighbour_search_skips_blank_pages_and_near_duplicates(frame):
    articles = [
        [
            random_text(200, "copied"),
            random_text(100, "addition") if n % 2 else "More soon",
        ]
        for n in range(100)
    ]
    pages = [
        *(non_semantic_page("a", article) for article in articles),
        None,
        non_semantic_page("a", [random_text(200, "other")]),
    ]
    rows = [(n, f"http://a.example/{n:03d}", page) for n, page in enumerate(pages)]
    actual_df = (
        extract_main_text(frame(rows, PAGES_SCHEMA), 3)
        .filter("page_id < 100")
        .select("page_id", "text", "neighbour_id")
    )
    assert_same_rows(
        actual_df,
        [(n, "\n\n".join(article), 101) for n, article in enumerate(articles)],
    )


def test_removes_large_boilerplate_from_short_untitled_articles(frame):
    articles = {n: random_text(200 if n in (40, 90) else 8, n) for n in range(130)}
    rows = [
        (
            n,
            f"http://a.example/{n:03d}",
            non_semantic_page("a", [random_text(300, "menu"), articles[n]]),
        )
        for n in articles
    ]
    baseline, partitioned = (
        extract_main_text(frame(rows, PAGES_SCHEMA), partitions).collect()
        for partitions in (1, 4)
    )
    assert {row.page_id: row.text for row in baseline} == articles
    assert_same_rows(partitioned, baseline)


def test_article_repeated_in_two_templates_is_not_boilerplate(frame):
    article = random_text(200, "copied")
    pages = [
        f"<div>{article}</div><div>Print</div>",
        *(non_semantic_page(random_text(30, n), [article]) for n in range(2)),
    ]
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    assert (
        extract_main_text(frame(rows, PAGES_SCHEMA)).filter("page_id = 0").first().text
        == f"{article}\n\nPrint"
    )


def test_article_repeated_under_same_title_is_not_boilerplate(frame):
    article = random_text(200, "copied")
    additions = ["More soon", random_text(100, 1), random_text(100, 2)]
    rows = [
        (
            n,
            f"http://a.example/{n}",
            non_semantic_page("a", ["<h1>T</h1>", article, additions[n]]),
        )
        for n in range(3)
    ]
    assert (
        article
        in extract_main_text(frame(rows, PAGES_SCHEMA))
        .filter("page_id = 0")
        .first()
        .text
    )


def test_short_article_with_distinct_title_is_not_duplicate(frame):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<p>{random_text(100, 'template')}<h1>Title {n}</h1><p>Text {n}",
        )
        for n in range(2)
    ]
    expected = [(n, f"Title {n}\n\nText {n}") for n in range(2)]
    assert_same_rows(
        extract_main_text(frame(rows, PAGES_SCHEMA)).select("page_id", "text"), expected
    )


def test_article_keeps_shared_paragraphs_but_drops_shared_divs(frame):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<article><p>{random_text(30, n)}<p>A quotation.</p><div>Tell a friend</div></article>",
        )
        for n in range(2)
    ]
    expected = [(n, f"{random_text(30, n)}\n\nA quotation.") for n in range(2)]
    assert_same_rows(
        extract_main_text(frame(rows, PAGES_SCHEMA)).select("page_id", "text"), expected
    )


def test_handles_edge_case_pages(frame):
    paragraphs = [random_text(5, n) for n in range(20_000)]
    cases = [
        (1, None, "<p>no url", "no url"),
        (2, "no host", "<p>no url", "no url"),
        (3, "http://a.example/1", None, ""),
        (4, "http://a.example/2", "", ""),
        (None, "http://a.example/3", "<p>no id", "no id"),
        *[(6, "http://b.example/", "<p>twice", "twice")] * 2,
        (7, "http://c.example/", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = with_clashing_columns(frame([case[:3] for case in cases], PAGES_SCHEMA))
    actual_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(actual_df, [(*case[:2], case[3]) for case in cases])
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_dataset(spark, sample_dir):
    expected = []
    for page_id, url, page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        main_texts(spark, sample_dir).drop("neighbour_id", "n_shared"), expected
    )
