"""Tests for main text extraction by page diffing. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.execution import create_local_df
from meterline.llm.html_lines import FURNITURE, page_lines
from meterline.llm.page_diff import extract_main_text
from meterline.llm.subsequence import lcs_positions
from tests.llm.support import generate_text, with_conflicting_columns

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


def run_extraction(spark, pages):
    pages_df = create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)
    return extract_main_text(
        with_conflicting_columns(pages_df, "text", "main")
    ).collect()


def make_non_semantic_page(section, first_paragraph, second_paragraph):
    """Build a page whose markup does not distinguish content from boilerplate."""
    lines = [
        f"All about {section}",
        "Sign in",
        first_paragraph,
        f"Buy more {section}",
        second_paragraph,
        "Our terms",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


def test_diffing_alone_removes_per_section_boilerplate_on_large_host(spark):
    articles = {
        n: (generate_text(n, 12), generate_text(-n - 999, 9)) for n in range(600)
    }
    sections = {n: ("news", "sport", "shop")[n % 3] for n in articles}
    pages = [
        (
            n,
            f"https://Big.example/{sections[n]}/{n}",
            make_non_semantic_page(sections[n], *articles[n]),
        )
        for n in articles
    ]
    rows = run_extraction(spark, pages)
    assert {row.page_id: row.text for row in rows} == {
        n: "\n".join(articles[n]) for n in articles
    }
    assert {(row.n_shared, row.n_marked) for row in rows} == {(4, 0)} and len(
        rows
    ) == 600


def test_preserves_article_text_with_duplicate_pages_and_shared_quotes(spark):
    story_page = make_non_semantic_page("x", "First part", "Second part")
    other_page = make_non_semantic_page("x", "Else", "More")
    semantic_template = "<article><p>{}</p><p>Both say this</p><div class=q7>Tell a friend</div></article>"
    pages = [
        (1, "http://a.example/1", other_page),
        (2, "https://user@a.example:8080/story", story_page),
        (3, "http://a.example/story?ref=feed#top", story_page),
        (4, "a.example/z", other_page),
        (5, "http://b.example/1", semantic_template.format("One")),
        (6, "http://b.example/2", semantic_template.format("Two")),
    ]
    rows = {row.page_id: row for row in run_extraction(spark, pages)}
    assert rows[2].text == rows[3].text == "First part\nSecond part"
    assert (rows[2].partner_url, rows[3].partner_url) == (pages[0][1], pages[3][1])
    assert (rows[5].text, rows[6].text) == ("One\nBoth say this", "Two\nBoth say this")


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p>a &amp;\n b<b>c&#33;<br>d',
            ["a & bc!", "d"],
        ),
        (
            "<header>h</header><nav>n</nav><p>&lt;b&gt; 1 < 2</p><form>f</form><footer>f",
            ["<b> 1 < 2"],
        ),
        (
            "<p>x<article><header><h1>h</h1></header><div id=userComments><p>c</div>t</article>",
            ["h", "t"],
        ),
        (
            "<form><main><p>t<span class=ad>a</span></p><p hidden>h<aside>s</aside></main></form>",
            ["t"],
        ),
        (
            "<div class=has-sidebar><ul><li><a href=/>m</a><li>see <a href=/>this</a></ul>",
            ["see this"],
        ),
        (
            "<div>x</div><div><h1>h</h1><p>story<div>end</div></div><div>yes",
            ["h", "story", "end"],
        ),
        ("</div></p><![bad]>a" + "<div>" * 5000 + "b<p class='", ["a", "b"]),
    ],
)
def test_detects_boilerplate_from_markup_alone(html, lines):
    assert [
        line for line, label in zip(*page_lines(html)) if label != FURNITURE
    ] == lines


def test_edge_case_rows_and_empty_table(spark):
    long_page_lines = [generate_text(seed, 9) for seed in range(20_000)]
    duplicate_page = (4, "http://c.example/", "<p>same</p>")
    pages = [
        (1, None, "<p>a<p>b"),
        (2, None, "<p>a<p>c"),
        (None, "", ""),
        (3, "http://d.example", None),
        duplicate_page,
        duplicate_page,
    ]
    rows = run_extraction(
        spark, [*pages, (5, "http://d.example/long", "<p>".join(long_page_lines))]
    )
    expected = [
        (1, "a\nb"),
        (2, "a\nc"),
        (3, ""),
        (4, "same"),
        (4, "same"),
        (5, "\n".join(long_page_lines)),
        (None, ""),
    ]
    assert sorted(((row.page_id, row.text) for row in rows), key=repr) == expected
    assert run_extraction(spark, []) == []
