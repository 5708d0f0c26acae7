"""Main text of web pages, on pages made up for these tests."""

import random
import time

import pytest

from scrubline.llm import line_alignment
from scrubline.llm.html_lines import ARTICLE, MAIN, PAGE, page_lines
from scrubline.llm.line_alignment import common_lines
from scrubline.llm.page_text import main_text

SCHEMA = "page_id long, url string, html string, text string, lines long"


@pytest.mark.parametrize(
    "page, place, lines",
    [
        ("<article><h1>A &amp; B</h1><p>one\n <b>two</b>&nbsp;three<br>four<p>five</article><p>after", ARTICLE, ["A & B", "one two three four", "five"]),
        ("<nav>Home</nav><header>Site</header><main><h2>T</h2>x</main><footer>(c)</footer>", MAIN, ["T", "x"]),
        ("<div class='cookie-notice'>We use cookies</div><div>Text</div><div id=comments>Nice!</div>", PAGE, ["Text"]),
        ("<div class='page has-sidebar'><article><header>T</header><aside>ad</aside>x<form>mail</form></article></div>", ARTICLE, ["T", "x"]),
        ("<article>story<article class='comment'>first!</article></article>", ARTICLE, ["story"]),
        ("<script>var t='</p>';</script><style>p{}</style><!-- <p>no</p> --><p title='a > b'>yes</p>", PAGE, ["yes"]),
        ("<ul><li>one<li>two</ul><table><tr><td>1<td>2</table>", PAGE, ["one", "two", "1", "2"]),
        ("a < b &lt; c &unknown; <", PAGE, ["a < b < c &unknown; <"]),
        ("text <b unfinished", PAGE, ["text"]),
        ("", PAGE, []),
    ],
)
def test_lines_of_a_page(page, place, lines):
    assert page_lines(page) == (place, lines)


@pytest.mark.parametrize("part", ["<", "<!--", "<p>", "<b>", "<div>", "<a ", "<script>", "</x>", "<a b='", "&"])
def test_long_broken_pages_take_one_pass(part):
    start = time.monotonic()
    page_lines(part * 100_000)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("traced", [1 << 26, 4])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, traced):
    monkeypatch.setattr(line_alignment, "TRACED_BITS", traced)
    rng = random.Random(4)
    for _ in range(2000):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found, rest = common_lines(a, b), iter(b)
        assert found == sorted(set(found)) and len(found) == longest[-1][-1]
        assert all(a[i] in rest for i in found)


def page(number, story, host="a.example"):
    body = f"<div>Menu</div><div>Home | News</div>{story}<div>Imprint</div>"
    return (number, f"https://{host}/x/{number:03}?ref=1", f"<html><body>{body}</body></html>", "other", 7)


def test_neighbours_show_what_belongs_to_the_layout(spark):
    rows = [page(i, f"<p>Story {i} has words of its own {i * 7}</p>") for i in range(1, 6)]
    copies = [page(i, "<p>One text under many addresses, long enough to matter</p>") for i in range(10, 40)]
    odd = [
        (50, "https://b.example/", "<p>alone on its host</p>", None, None), (51, None, "<p>no address</p>", None, None),
        (52, "not an address", None, None, None), (None, rows[0][1], rows[0][2], None, None), rows[1],
        (53, "https://a.example/x/003b", "<article><p>Menu</p></article>", None, None),
    ]
    got = main_text(spark.createDataFrame(rows + copies + odd, SCHEMA))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    want = [(i, f"Story {i} has words of its own {i * 7}") for i in (1, 2, 2, 3, 4, 5)]
    want += [(i, "One text under many addresses, long enough to matter") for i in range(10, 40)]
    want += [(50, "alone on its host"), (51, "no address"), (52, ""), (53, "Menu"), (-1, "Story 1 has words of its own 7")]
    found = got.collect()
    assert sorted((-1 if row.page_id is None else row.page_id, row.text) for row in found) == sorted(want)
    assert all(row.n_chars == len(row.text) for row in found)


def test_articles_lose_what_neighbours_share_outside_paragraphs(spark):
    rows = [
        (i, f"https://c.example/{i}", f"<article><h1>Title {i}</h1><p>A line that all quote</p><div>Read more on our site</div><div>Own {i}</div></article>", None, None)
        for i in range(4)
    ]
    found = main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Title {i}\nA line that all quote\nOwn {i}" for i in range(4)}


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
