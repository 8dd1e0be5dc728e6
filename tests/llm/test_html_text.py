"""Main text extraction on small pages made up for the tests."""

import pytest

from oreglint.llm.html_text import extract, main_text

LONG = "A sentence of an article that goes on for quite some time, with commas, and then ends. "


def page(body, head="<title>T</title><style>p{margin:0}</style><script>var t='</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


@pytest.mark.parametrize("before, after", [
    ("<nav><ul><li><a href='/a'>Home</a></li></ul></nav><div class=\"ad\">Buy this now.</div>", "<footer>&copy; x</footer>"),
    ("<header><h1>Site name</h1></header><div id='cookie-notice'>We use cookies on this site.</div>",
     "<aside>Other things to read here.</aside><form><label>Mail</label><input></form>"),
    ("<div class='top-menu'>One Two</div>", f"<section id='comments'><p>{LONG * 9}</p></section><div class='siteFooter'>end</div>"),
])
@pytest.mark.parametrize("wrap", ["article", "main", "div"])
def test_article_is_kept_whole(before, after, wrap):
    story = f"<h1>Head &amp; line</h1><p><b>{LONG}<br><p>{LONG * 4}</p>\n<p>Short.</p><p>A <i>b</i>c\n  d</p><p>{LONG * 6}</p><p>End.</p>"
    want = f"Head & line {LONG}{LONG * 4}Short. A bc d {LONG * 6}End."
    assert main_text(page(f"{before}<{wrap}>{story}</{wrap}>{after}")) == want


def test_comments_within_the_article_and_cut_off_pages():
    text = f"<article><h2>T</h2><p>{LONG}</p><div class='comments'><p>{LONG * 3}</p></div></article>"
    assert main_text(page(text)) == f"T {LONG}".strip()
    assert main_text(f"<html><body><article><p>{LONG}</p><p>Cut off he") == f"{LONG}Cut off he"
    assert main_text(f"<article><p>{LONG}</p><img src='x") == LONG.strip()


@pytest.mark.parametrize("name", ["layout has-sidebar", "header-fixed", "no-comments", "page menu-open"])
@pytest.mark.parametrize("wrap", ["article", "main", "div"])
def test_wrappers_named_after_the_layout_keep_the_article(name, wrap):
    side = f"<div class='sidebar'><p>Other.</p></div><section class='comments'><article><p>{LONG * 2}</p></article></section>"
    text = f"<div class='{name}'><{wrap}><h1>Head</h1><p>{LONG * 4}</p></{wrap}>{side}</div>"
    assert main_text(page(text)) == f"Head {LONG * 4}".strip()


@pytest.mark.parametrize("wrap", ["article", "div"])
def test_long_comments_stay_out(wrap):
    text = f"<{wrap}><p>{LONG * 2}</p></{wrap}><section id='comments'><article><p>{LONG * 3}</p></article><article><p>{LONG * 3}</p></article></section>"
    got = main_text(page(text))
    assert got == (LONG * 2).strip()


@pytest.mark.parametrize("between", ["", "<h2>More</h2>", "<ul>" + "<li><a href='/x'>Link</a></li>" * 5 + "</ul>"])
def test_one_very_long_paragraph_leaves_the_other_sections(between):
    parts = [f"<div><p>{LONG * n}</p><p>{LONG}</p></div>" for n in (2, 3, 200, 2)]
    got = main_text(page(f"<div>{between.join(parts)}</div>"))
    assert got.count(LONG.strip()) == 2 + 3 + 200 + 2 + 4


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<nav>menu</nav>"), (5, "<p>a &lt;b&gt; &#233;</p>"),
            (6, "<script>var x = 1;"), (7, "<p>" + "word " * 200_000 + "</p>")]
    got = {r.id: r.text for r in spark.createDataFrame(rows, "id long, page string").select("id", extract("page").alias("text")).collect()}
    assert [got[k] for k in range(1, 7)] == ["", "", "plain words", "", "a <b> é", ""]
    assert got[7] == ("word " * 200_000).strip()
