"""Tests for HTML parsing, line alignment and boilerplate removal on synthetic sites with known article text."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lossdev.llm.html_extraction import find_common_lines, extract_main_text
from lossdev.llm.html_lines import extract_text_lines
from lossdev.llm.queries import page_texts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import data_folder

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(template: str, *paragraphs: str) -> str:
    """Build a page of plain divs, so the markup does not distinguish content from boilerplate."""
    lines = [
        f"Welcome to {template}",
        "Home Contact",
        paragraphs[0],
        f"Buy {template}",
        *paragraphs[1:],
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;amp;b &copy;&#x41;\n\t c <b>d</b>e<br>f</p>", ["a&amp;b ©A c de f"]),
        (
            '<title>t</title><script>x="</p><p>";</script><style>p{}</style><!-- <p>no</p> --><p>yes',
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2<p><b>open<p>next<script>never closed',
            ["1 < 2", "open", "next"],
        ),
        (
            "<nav>menu</nav><div class='top-ad'><p>buy</div><form>q</form><p hidden>h</p>text<footer>f",
            ["text"],
        ),
        (
            "<p>outside</p><article><header><h1>A</h1></header><p>B<span class=ad>buy</span></article>",
            ["A", "B"],
        ),
        (
            "<main><p>Body</p><section id=comments><article><p>First!</p></article></section></main>",
            ["Body"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar><ul><li class=ad>x<li>y</ul><a href=/>Home</a>",
            ["y"],
        ),
        (
            "<h2 id=related-work>Others</h2><pre>x <span class=comment># why</span></pre>",
            ["Others", "x # why"],
        ),
        ("</div></p><table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ],
)
def test_extracts_text_lines_from_html(page, expected):
    assert [
        line.text for line in extract_text_lines(page) if not line.excluded
    ] == expected


def test_decodes_character_references_of_any_length():
    assert (
        extract_text_lines(f"&#{'0' * 9000}65;&#{'9' * 9000};")[0].text
        == "A\N{REPLACEMENT CHARACTER}"
    )


@given(
    st.lists(
        st.sampled_from(
            '<p>|</p>|<li>|<td>|<a |>|<|="|<!--|x|&|</div>|<div>'.split("|")
        )
    )
)
def test_accepts_malformed_html(fragments):
    assert all(line.text for line in extract_text_lines("".join(fragments)))


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_common_lines_form_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for line in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if line == candidate else max(prev_row[i + 1], row[i])
            )
    indices = find_common_lines(left, right)
    remaining = iter(right)
    assert len(indices) == row[-1]
    assert indices == sorted(set(indices))
    assert all(left[i] in remaining for i in indices)


def test_diffing_alone_extracts_articles_from_large_host_with_two_templates(cramped):
    articles = {n: (prose(n, 20), prose(n + 5000, 30)) for n in range(600)}
    sections = {n: ("shop", "news")[n % 2] for n in articles}
    rows = [
        (
            n,
            f"https://big.example/{sections[n]}/{n}",
            make_non_semantic_page(sections[n], *articles[n]),
        )
        for n in articles
    ]
    actual = extract_main_text(make_documents_df(cramped, rows, PAGE_SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: "\n\n".join(lines) for n, lines in articles.items()
    }
    assert all(
        sections[row.page_id] in row.neighbour_url and row.n_shared_lines == 4
        for row in actual
    )


def test_handles_duplicates_quotations_single_page_hosts_and_edge_cases(spark):
    quotation_template = (
        "<article><p>{}</p><p>A shared quotation</p><div>Read us daily</div></article>"
    )
    long_text = prose(1, 100_000)
    cases = [
        (1, "http://a.example/story", make_non_semantic_page("a", "Story"), "Story"),
        (1, "http://a.example/story", make_non_semantic_page("a", "Story"), "Story"),
        (
            2,
            "https://WWW.a.example:443/story?ref=feed",
            make_non_semantic_page("a", "Story"),
            "Story",
        ),
        (3, "http://a.example/other", make_non_semantic_page("a", "Other"), "Other"),
        (None, "http://a.example/third", make_non_semantic_page("a", "Third"), "Third"),
        (
            5,
            "http://b.example/story",
            "<div>Imprint</div><div>Alone</div>",
            "Imprint\n\nAlone",
        ),
        (
            6,
            "http://c.example/1",
            quotation_template.format("One"),
            "One\n\nA shared quotation",
        ),
        (
            7,
            "http://c.example/2",
            quotation_template.format("Two"),
            "Two\n\nA shared quotation",
        ),
        (8, None, f"<p>{long_text}", long_text),
        (9, "http://d.example/null", None, ""),
        (10, "", "", ""),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            make_documents_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
        )
    )
    assert sort_rows(
        result_df.select("page_id", "url", "html", "text").collect()
    ) == sort_rows(cases)
    assert_conflicting_columns_preserved(result_df)


def test_removes_boilerplate_from_consecutive_duplicate_pages(cramped):
    story = make_non_semantic_page("a", "Story")
    pages_by_host = {
        "equal": [story] * 7,
        "adverts": [f"<nav>Offer {n}</nav>" * n + story for n in range(7)],
        "replies": [story + f"<div>Reply {n}</div>" * (n != 12) for n in range(25)],
    }
    rows = [
        (n, f"http://{host}.example/story?ref={n:02}", page)
        for host in pages_by_host
        for n, page in enumerate(pages_by_host[host])
    ]
    rows += [
        (99, f"http://{host}.example/other", make_non_semantic_page("a", "Other"))
        for host in pages_by_host
    ]
    rows += [(99, f"http://alone.example/{n}", "<div>Alone</div>") for n in range(3)]
    actual = extract_main_text(make_documents_df(cramped, rows, PAGE_SCHEMA)).collect()
    duplicates = [row for row in actual if row.html.endswith(story)]
    assert [(row.text, row.neighbour_url) for row in duplicates] == [
        ("Story", row.url.split("story")[0] + "other") for row in duplicates
    ]
    assert len(duplicates) == 15
    assert [(row.text, row.neighbour_url) for row in actual if "alone" in row.url] == [
        ("Alone", None)
    ] * 3


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    data_dir = data_folder("sf0.01")
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, data_dir).collect()
    } == expected
