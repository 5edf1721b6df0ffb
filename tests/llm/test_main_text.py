"""Test main text extraction across HTML layouts. The pages and reader comments are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from review_lakehouse.llm import queries
from review_lakehouse.llm.main_text import (
    extract_main_text,
    gaussian_smooth,
    main_text,
    two_means_threshold,
)
from tests.llm.prose import get_physical_plan, words
from tests.support import get_data_folder

RNG = random.Random(0)
FIRST, SECOND, NOISE = (" ".join(words(RNG, count)) for count in (90, 70, 25))
ARTICLE = f"The title\n{FIRST}\nShort.\n{SECOND}\nEnd."
PARTS = {
    "title": "<h1>The title</h1>",
    "first": f"<p>{FIRST}</p><p>Short.</p>",
    "second": f"<p>{SECOND}</p><p>End.</p>",
    "menu": "<ul>" + "<li><a href='/x'>Entry</a>" * 6 + "</ul>",
    "noise": NOISE,
    "rant": f"<p>{NOISE * 40}</p>",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{noise}</header><nav>{menu}</nav><main><article><header>{title}<p>By someone</p>
        </header>{first}<aside>{noise}</aside>{second}<footer>{noise}</footer><section id=comments><article>{rant}
        </article></section></article></main><footer>{noise}</footer>""",
    "classes": """<div class='page has-sidebar'><div class=cookieNotice>{noise}</div><div id=top-menu>{menu}</div>
        <div class=post>{title}{first}<div class='ad slot'>{noise}</div>{second}<form><p>{noise}</p></form></div>
        <div class=sidebar><p>{noise}</p></div></div>""",
    "no names": """<div><div>{menu}</div><div><p>{noise}</p></div><div>{title}{first}<div><a href=/y>{noise}</a></div>
        {second}</div><div><h3>Said</h3><div><b>A</b><p>{noise}</p></div><div><b>B</b><p>{noise}</p></div></div></div>
        <div>{noise}</div>""",
    "table": "<table><tr><td>{menu}<td>{title}{first}{second}<td>{noise}<tr><td>{noise}</table>",
    "in parts": """<div>{menu}</div><div>{title}<div class=k>{first}</div><div class=z><p>{noise}</p></div>
        <div class=k>{second}</div></div>""",
    "sections": "<main>{title}<section>{first}</section><section>{second}</section></main><div>{rant}</div>",
    "bare": "<div id=header><h1>Site</h1></div>{menu}{title}{first}{second}<div class=comments>{rant}</div>",
    "inside a form": "<form>{menu}<div>{title}{first}{second}</div></form>",
    "captions": "<article>{title}{first}{second}<div><h3>Comments (2)</h3><div>{rant}</div>{rant}</div></article>",
    "marked wrapper": "<div class='post with-comments'>{title}{first}{second}</div><ol id=comments>{rant}</ol>",
    "loose boxes": "<div>{noise}</div>{menu}{title}{first}{second}<div>{noise}</div>",
    "teasers": "<div>{title}{first}{second}</div><div><article><h2>More</h2><p>{noise}</p></article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>if (a < b) say('</p>')</script></head>"
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout].format(**PARTS)}</body></html>"
        )
        == ARTICLE
    )


def test_locates_article_by_heading_matching_page_title():
    page = "<title>The title - Site</title><div><h2>The title</h2>{first}{second}</div><div><h2>Said</h2>{said}</div>"
    assert main_text(page.format(**PARTS, said=PARTS["first"] * 4)) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41; &lt;p&gt;\n\t c", "a &amp; b éA <p> c"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><!-- no --><br>next<p><b>open<p>end",
            "unbroken link\nnext\nopen\nend",
        ),
        (
            "<article><p>Text here<ul><li>one<li>two</ul><p><a href=x>Link</a></article>",
            "Text here\none\ntwo\nLink",
        ),
        (
            "<p>shown<span hidden>no</span> <button>no</button>too<p style='display: none'>no<p>end",
            "shown too\nend",
        ),
        ("<pre>x = 1 <span class=comment># kept</span></pre>", "x = 1 # kept"),
        ("<b><p>bold</b> and plain</p>", "bold and plain"),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("</div></p>plain <![odd]> text &#" + "9" * 5000 + ";", "plain text �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_handles_random_malformed_html():
    rng = random.Random(1)
    tags = "p div li td tr table article main header nav form h1 a span script br body html svg".split()
    fragments = [
        f"<{slash}{tag}{attrs}>"
        for tag in tags
        for slash, attrs in (("", ""), ("/", ""), ("", " class=ad"))
    ]
    for _ in range(2000):
        assert set(
            main_text("".join(rng.choices([*fragments, *["text "] * 25], k=25))).split()
        ) <= {"text"}


def test_smoothed_threshold_keeps_short_line_and_excludes_menus():
    smoothed = gaussian_smooth(np.array([1, 1, 1, 6, 6, 1, 6, 6, 1, 1, 1.0]), 1.0)
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        ("<p>line" * 20_000, "\n".join(["line"] * 20_000)),
    ]
    pages = spark.createDataFrame(
        [(page, 0) for page, _ in rows], "html string, text int"
    )
    assert extract_main_text(
        pages
    ).collect() == rows and "Exchange" not in get_physical_plan(
        extract_main_text(pages)
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_returns_article_blocks(spark):
    def extract_article(page):
        blocks = re.split(
            "<(?:p|br|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = queries.read_corpus_table(
        spark, get_data_folder("sf0.1"), "pages"
    ).collect()
    expected = {
        (page.page_id, page.url, text, len(text))
        for page in pages
        for text in [extract_article(page.html)]
    }
    assert (
        set(queries.page_texts(spark, get_data_folder("sf0.1")).collect()) == expected
    )
