import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.html_extraction import extract_main_text, main_text
from orderloom.llm.inputs import read_table
from orderloom.llm.queries import page_main_texts
from tests.llm.corpus import generate_prose
from tests.support import make_df, rows

# All pages are synthetic.
ONE, TWO, OTHER = (generate_prose(seed, 60) for seed in range(3))
FRAGMENTS = "< > </ <p> </p> <li> <a </a> <b> <h1> <td> <tr> ' \" = <!-- x &".split()
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">More about {n}</a>' for n in range(4))
    + "</ul>"
)


def test_removes_all_boilerplate_types():
    page = f"""<!DOCTYPE html><html><head><title>{OTHER}</title><style>p>b{{}}</style>
        <script>if (a<b) x="</p>{OTHER}"</script></head><body class="has-sidebar comments-open">
        <header><h1>Site</h1><p>{OTHER}</header><nav>{LINKS}</nav>
        <div id="cookieNotice">{OTHER}</div><!-- <p>{OTHER}</p> -->
        <main><article class="post tag-social"><header><h1>Title</h1></header><p>{ONE}
        <div class="inline-ad"><p>{OTHER}</div><p>Short.<p hidden>{OTHER}<p>{TWO}</p>
        <h3>Related</h3>{LINKS}<form><p>{OTHER}</p><textarea>x</textarea></form>
        <section class="comments"><article><p>{OTHER}</article></section></article>
        <p>{OTHER}</p></main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert main_text(page).split("\n") == ["Title", ONE, "Short.", TWO]


def test_falls_back_to_block_heuristics_without_semantic_markup():
    no_stop_words = " ".join(["tag"] * 40)
    page = f"""<div><div>Welcome</div>{LINKS}</div><div>{no_stop_words}</div>
        <div><h2>Title</h2><div>{ONE}</div><div>In between.</div><div>{TWO}</div><p>The end.</div>
        <div><div>Follow us</div>{LINKS}<div>All rights reserved</div></div>"""
    assert main_text(page).split("\n") == ["Title", ONE, "In between.", TWO, "The end."]


def test_falls_back_to_title_container_without_article_tag():
    page = f"""<div class="page sidebar-left"><div><p>{OTHER}</div>
        <div><h1>Title</h1><div><p>{ONE}<p><a href="/">A source</a><p>{TWO}<div>{"7 " * 50}
        </div></div></div><div class="sidebar"><p>Subscribe</div></div>"""
    assert main_text(page).split("\n") == [
        "Title",
        ONE,
        "A source",
        TWO,
        " ".join("7" * 50),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{story}<article><p>{other}</article></article>",
        "<article>{story}</article><article><h2>Next</h2><p>{other} {other} {other}</article>",
        "<article>{story}<h2>2 Comments</h2><h3>Jo</h3><p>{other}<h2>Leave a reply</h2></article>",
        "<div>{story}<div><h3>Kommentare (1)</h3><div><p>{other}</div></div></div>",
        "<div>{story}</div><h2>Reader comments</h2><p>{other}",
    ],
)
def test_removes_comments_and_teasers_without_class_hints(layout):
    page = layout.format(story=f"<h1>Title</h1><p>{ONE}<p>{TWO}</p>", other=OTHER)
    assert main_text(page).split("\n") == ["Title", ONE, TWO]


def test_keeps_nested_article_with_main_content():
    page = f"<article><h1>Title</h1><p>By Jo<article><p>{ONE}</article></article>"
    assert main_text(page).split("\n") == ["Title", "By Jo", ONE]


def test_keeps_content_section_titled_comments():
    page = f"<article><h1>Syntax</h1><h2>Comments</h2><p>{ONE}<h2>Names</h2><p>{TWO}</article>"
    assert main_text(page).split("\n") == ["Syntax", "Comments", ONE, "Names", TWO]


def test_keeps_text_of_short_page():
    page = f"<div>{LINKS}</div><div><h1>Closed</h1><p>Back on Monday.</div><footer>{OTHER}</footer>"
    assert main_text(page) == "Closed\nBack on Monday."


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<p>a&amp;b &#233;&#x1F642; &lt;p&gt; &amp;amp;", "a&b é🙂 <p> &amp;"),
        ("<p> a \n\t b&nbsp; c </p><p> </p><p>d", "a b c\nd"),
        ("<p>un<b>bro</b>ken <a href='x>y'>a</a> link", "unbroken a link"),
        ("<p>one<br>line<br> <br/>next", "one line\nnext"),
        ("<ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>", "a\nb\n1\n2\n3"),
        ("<P>1 < 2 <button>Share</button>always</div></span>", "1 < 2 always"),
        ("<h2 id='comments-in-code'>Comments in code</h2>", "Comments in code"),
        (
            "<pre><code>x = 1 <span class='comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<pre><button>Copy</button><span hidden>1</span>x</pre>", "x"),
        ("<p>a<!-->b<!--->c<!-- x --!>d<!-- y -->", "abcd"),
    ],
)
def test_extracts_article_text(inside, expected):
    assert main_text(f"<form><article>{inside}</article></form>") == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert "\n\n" not in main_text("<article>" + " ".join(fragments))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x", "<a x='", "<!--", "<script>", "<i><div></i>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 30_000)
    assert time.process_time() - start_time < 10


def test_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{ONE}" * 5000
    records = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", LINKS),
        *[(3, "u", long_page)] * 2,
    ]
    pages = make_df(spark, "page_id long, url string, html string", records)
    long_row = (3, "u", "\n".join([ONE] * 5000))
    actual = rows(extract_main_text(pages.selectExpr("*", "1 as text")))
    assert actual == [(None, "u", ""), (1, None, ""), (2, "u", ""), long_row, long_row]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_full_articles_from_sample_pages(spark, data_root):
    expected = []
    for page_id, page in rows(
        read_table(spark, f"{data_root}/sf0.1", "pages"), "page_id", "html"
    ):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        expected.append((page_id, text := "\n".join(filter(None, lines)), len(text)))
    actual = page_main_texts(spark, f"{data_root}/sf0.1")
    assert rows(actual, "page_id", "text", "n_chars") == expected
