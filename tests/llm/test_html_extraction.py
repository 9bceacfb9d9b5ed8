"""All pages here are made up for the tests."""

import html
import os
import re

import pytest

from tillroll.llm.html_extraction import extract_main_text, main_blocks

TEXT = ["First, a paragraph with some commas, and enough words to count as text.",
        "Then another one, which is longer still, and says a little more than the first did.",
        "And a last one, just as long as the others, so that nobody can miss it."]
BODY = "".join(f"<p>{p}</p>" for p in TEXT)

LAYOUTS = {
    "article in the page": f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{BODY}</article><footer>Imprint</footer>",
    "only containers": f"<div class=top><a href=/>Home</a> <a href=/b>B</a></div><div><h1>Title</h1>{BODY}</div><div>Imprint</div>",
    "title beside the text": f"<div><h1>Title</h1><div>{BODY}</div></div>",
    "sections of one text": f"<div><h1>Title</h1><section><p>{TEXT[0]}</p></section><section><p>{TEXT[1]}</p><p>{TEXT[2]}</p></section></div>",
    "unclosed paragraphs": "<main><h1>Title</h1><p>" + "<p>".join(TEXT) + "</main>",
    "wrapper named after its sidebar": f"<div class='with-sidebar'><article><header><h1>Title</h1></header>{BODY}</article><div id=sidebar>Latest posts, and more</div></div>",
    "notices, forms and comments": (
        f"<div class='cookie-notice'><p>We use cookies, as everybody does, to count you.</p></div><article><h1>Title</h1>{BODY}"
        "<form><p>Your mail, please</p><input></form><div class=advert>Buy, buy, buy</div></article>"
        "<div id=comments><article class=comment><p>I think, therefore, I comment, at length, on this.</p></article></div>"),
    "scripts and hidden parts": f"<div><script>if (a<b) x='<p>no</p>'</script><h1>Title</h1>{BODY}<p hidden>Nothing, to see</p><style>p{{}}</style></div>",
    "a menu without a name": f"<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul><h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_text_is_kept_and_nothing_else(layout):
    page = f"<!DOCTYPE html><html><head><title>Page</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_blocks(page) == ["Title", *TEXT]


def test_references_white_space_and_inline_markup():
    assert main_blocks("<p>a &amp;&nbsp;<b>b</b>c\n\t d<br>e &eacute;&#33; <button>no</button>f</p>") == ["a & bc d e é! f"]


def test_pages_without_structure():
    assert main_blocks("just words") == ["just words"]
    assert main_blocks(None) == main_blocks("") == main_blocks("<!-- x --><nav>a</nav>") == []
    assert main_blocks("</div></p><td>cell") == ["cell"]


def test_deep_and_unbalanced_markup_is_read_to_its_end():
    assert main_blocks("<div>" * 20_000 + "deep" + "</i>" * 20_000 + "</div><p>end") == ["deep", "end"]


def test_articles_of_a_table_of_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    expected = {}
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        parts = [html.unescape(re.sub("<[^>]*>", " ", part)) for part in re.split("</?(?:p|h1)>", article)]
        expected[row["page_id"]] = "\n".join(" ".join(p.split()) for p in parts if p.split())
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == expected


def test_odd_rows_and_no_rows(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, None, None, "x", "y"), (None, "u", "", "x", "y"), (2, "u", "<p>é</p>", "x", "y"), (2, "u", "<p>é</p>", "x", "y")]
    got = [tuple(r) for r in extract_main_text(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(1, None, "", 0), (None, "u", "", 0), (2, "u", "é", 1), (2, "u", "é", 1)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
