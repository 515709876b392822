"""Tests that page diffing removes site boilerplate, even without markup hints, and preserves article text."""

import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdshort.llm import queries
from holdshort.llm.extraction import longest_common_subsequence, extract_main_text
from holdshort.llm.markup import LineLabel, parse_page
from tests.llm.samples import generate_text, with_conflicting_columns


def extract(spark, rows: list[tuple]) -> list[tuple]:
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    extracted = extract_main_text(
        with_conflicting_columns(pages, "key", "text", "range", "place")
    ).collect()
    return sorted(
        ((row.page_id, row.text) for row in extracted), key=lambda pair: pair[0] or 0
    )


def make_plain_page(*lines: str, title: str = "") -> str:
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 5), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(
        np.array(left, int), np.array(right, int)
    ).tolist()
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;\n  <b>b</b>c&#33;<br>d<script>x = '</p>'</script><!-- e --><p>f",
            ["a & bc!", "d", "f"],
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header><p>b<footer>f</footer></article>x",
            ["t", "b"],
        ),
        (
            "<nav>n</nav><div class='cookieNotice'>c</div><p>b</p><form>f</form><div id=comments><article>r",
            ["b"],
        ),
        (
            "<div class='has-sidebar'><h1>t</h1><div class=entry-content>b</div><aside>s</aside><p>x</div>",
            ["t", "b"],
        ),
        (
            "<ul><li><a href=/>home</a><li><a href=/b>shop</a></ul><p>see <a href=/>this</a> now",
            ["see this now"],
        ),
        (
            "<form><article>whole page in a form</article></form>",
            ["whole page in a form"],
        ),
        (
            "<p hidden>h</p><p style='display: none'>s</p></div><p>b<![odd x]> c</p><a href='cut",
            ["b c"],
        ),
        ("<nav>only a menu</nav>", []),
    ],
)
def test_parse_page_excludes_boilerplate_by_markup(page, expected):
    _, lines, labels = parse_page(page)
    assert [
        line for line, label in zip(lines, labels) if label != LineLabel.EXCLUDED
    ] == expected


def test_removes_unmarked_boilerplate_from_all_pages_of_large_host(spark):
    sections = ["blog"] * 148 + ["help"] * 2 + ["shop"] * 150
    rows = [
        (
            n,
            f"https://big.example.com/{section}/{n}",
            make_plain_page(
                "Welcome", f"All {section}", generate_text(n, 8), "Imprint"
            ),
        )
        for n, section in enumerate(sections)
    ]
    rows.append(
        (300, "https://other.example.com/blog/1", make_plain_page("Welcome", "Alone"))
    )
    assert extract(spark, rows) == [
        *((n, generate_text(n, 8)) for n in range(300)),
        (300, "Welcome\nAlone"),
    ]


def test_removes_article_line_only_if_on_all_compared_pages(spark):
    def make_lines(n: int) -> list[str]:
        return [generate_text(n, 8), *["A quotation"] * (n % 3 > 0)]

    rows = [
        (
            n,
            f"http://a.example.com/{n}",
            f"<article>{make_plain_page(*make_lines(n), 'Tell a friend')}",
        )
        for n in range(200)
    ]
    assert extract(spark, rows) == [(n, "\n".join(make_lines(n))) for n in range(200)]


def test_preserves_text_of_duplicates_revisions_and_edge_cases(spark):
    story = generate_text(0, 80)
    long_lines = [generate_text(n, 5) for n in range(20_000)]
    rows = [
        (None, "not a url", make_plain_page("Shared", "b")),
        (1, None, make_plain_page("Shared", "a")),
        (2, "http://a.example.com/x", None),
        (3, "http://a.example.com/y", make_plain_page(*long_lines)),
        *[(4, "http://b.example.com/x", make_plain_page("twice"))] * 2,
        (5, "http://c.example.com/x", make_plain_page(story, "first", title="News")),
        (
            6,
            "HTTP://C.example.com/x?v=2",
            make_plain_page(story, "second", title="News"),
        ),
    ]
    expected = ["Shared\nb", "Shared\na", "", "\n".join(long_lines), "twice", "twice"]
    expected += [f"{story}\nfirst", f"{story}\nsecond"]
    assert [text for _, text in extract(spark, rows)] == expected
    assert extract(spark, []) == []


def test_extracts_articles_from_generated_pages(spark, data_dir):
    def get_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = queries.read_corpus_table(spark, str(data_dir), "pages").collect()
    actual = {
        row.page_id: row[1:4]
        for row in queries.page_texts(spark, str(data_dir)).collect()
    }
    assert actual == {
        row.page_id: (row.url, get_article(row.html), len(get_article(row.html)))
        for row in pages
    }
