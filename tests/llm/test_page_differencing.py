"""Tests for main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, with_conflicting_columns
from tests.support import bag
from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.html_lines import FURNITURE, extract_lines
from tillhouse.llm.page_differencing import extract_main_text


def content(page: str) -> list[str]:
    ((lines, labels),) = extract_lines([page])
    return [
        line for line, label in zip(lines, labels, strict=True) if label != FURNITURE
    ]


def make_html_page(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_text_by_url(spark, pages: dict[str, str], **options) -> dict[str, str]:
    pages_df = table(
        spark, "pages", [(n, *page) for n, page in enumerate(pages.items())]
    )
    return dict(extract_main_text(pages_df, **options).select("url", "text").collect())


@settings(deadline=None, database=None)
@given(
    st.text("abcd", max_size=40),
    st.text("bcde", max_size=40),
    st.sampled_from([4, 10_000]),
)
def test_longest_common_subsequence_matches_reference(left, right, table_bits):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous = lengths[:]
        for n, right_char in enumerate(right, 1):
            lengths[n] = (
                previous[n - 1] + 1
                if right_char == left_char
                else max(previous[n], lengths[n - 1])
            )

    indices = longest_common_subsequence(left, right, table_bits)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x41;&copy; </p>", ["a bc &lt; éA©"]),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<P>one<p><b>two<br>three<LI>four</i></div>", ["one", "two", "three", "four"]),
        ("<p title='a > b' class=x>1 < 2 <3</p><p", ["1 < 2 <3"]),
        ("<nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>", ["a"]),
        (
            '<div class="ad">x</div><div id="userComments"><p>x</p></div><p class="lead">a',
            ["a"],
        ),
        ('<div class="has-sidebar"><p>a<span class="ad">x</span>b</div>', ["a b"]),
        ('<p hidden>x<p style="display: none">x<p>a<button>x</button>', ["a"]),
        ('<li><a href="/">Home</a><p>See <a href="/">this</a>.', ["See this."]),
        (
            "<header>x</header><div>x</div><article><header><h1>T</h1></header><p>a",
            ["T", "a"],
        ),
        ("<form><main><p>a</p></main><p>x</p></form>", ["a"]),
        ("<p>" + "long " * 300 + "<article>teaser", ["long " * 299 + "long", "teaser"]),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_lines_and_flags_boilerplate(page, lines):
    assert content(page) == lines


@pytest.mark.usefixtures("spread_out")
def test_removes_lines_shared_with_nearest_url_path(spark):
    pages = {
        f"https://shop.example/{section}/{n}": make_html_page(
            "Shop",
            f"All {section}",
            f"{section} {n}",
            "Like it?",
            f"End of {section} {n}",
            "Bye",
        )
        for section in ("help", "news")
        for n in range(12)
    }
    expected = {
        url: "{0} {1}\nEnd of {0} {1}".format(*url.split("/")[3:]) for url in pages
    }
    edge_cases = {
        "http://WWW.Shop.example:80/news/3/?from=feed#top": (
            "Shop",
            "All news",
            "new",
            "Bye",
        ),
        "http://alone.example": ("Shop", "new"),
        "http://twins.example/a": ("Twins", "other"),
        "http://twins.example/story": ("Twins", "new"),
        "http://twins.example/story/print": ("new",),
    }
    pages |= {url: make_html_page(*lines) for url, lines in edge_cases.items()}
    expected |= dict(
        zip(edge_cases, ["new", "Shop\nnew", "other", "new", "new"], strict=True)
    )
    assert extract_text_by_url(spark, pages) == expected


def test_markup_preserves_quoted_text_and_removes_dynamic_ads(spark):
    template = '<div class="ad">ad {0}</div><article><p>story {0}<p>quote<div>Print</div></article>'
    pages = {f"http://a.example/{n}": template.format(n) for n in "12"}
    assert sorted(extract_text_by_url(spark, pages).values()) == [
        "story 1\nquote",
        "story 2\nquote",
    ]
    without_markup = extract_text_by_url(spark, pages, use_markup=False)
    assert sorted(without_markup.values()) == ["ad 1\nstory 1", "ad 2\nstory 2"]


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    shared_lines = [f"shared {n}" for n in range(10_000)]
    unique_lines = [f"own {n}" for n in range(30_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        *[(3, "http://a.example/3", make_html_page("twice"))] * 2,
        (None, None, make_html_page("no url")),
        (5, "not a url", "no tags"),
        (6, "http://b.example/6", make_html_page(*shared_lines, *unique_lines)),
        (
            7,
            "http://b.example/7",
            make_html_page(shared_lines[-1], *shared_lines, "seven"),
        ),
    ]
    result = extract_main_text(with_conflicting_columns(table(spark, "pages", rows)))
    assert bag(result.select("page_id", "text", "lines")) == {
        (1, "", "extra"): 1,
        (2, "", "extra"): 1,
        (3, "twice", "extra"): 2,
        (None, "no url", "extra"): 1,
        (5, "no tags", "extra"): 1,
        (6, "\n".join(unique_lines), "extra"): 1,
        (7, "shared 9999\nseven", "extra"): 1,
    }
