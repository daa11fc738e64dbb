"""Main text of made-up pages, single ones and whole hosts."""

import random

import pytest

from orderpay.llm.page_text import page_texts, text_of
from tests.llm.made_up import sentence

PAGE = "page_id long, url string, html string, text string, host string, path string"

LONG = "word " * 40


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("no markup  at\n all", "no markup at all"),
        ("a < b &lt;p&gt; &amp;amp; &eacute;&#233;&#xe9; &nbsp; &bogus; 1<2", "a < b <p> &amp; ééé &bogus; 1<2"),
        ("<p>one<p>two<br>lines<p>th<b>re</b>e</p><p> </p>", "one\ntwo lines\nthree"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        ("x<!-- <p>no</p> --><!-->y<script>if (a</b) '<p>no'</script>z<style>p{}</style>", "xyz"),
        ("<title>no</title><p title='a>b' class=x data-y=\"<p>\">yes</p>", "yes"),
        ("<p class=ad>no<p>yes", "yes"),
        ("<nav><div>no</nav>yes<aside>no</aside><footer>no", "yes"),
        ("<div class='cookie-notice'>no</div><div class='has-sidebar'>yes</div><div id=siteNavbar>no</div>", "yes"),
        ("<p>yes</p><div hidden>no</div><p style='display: none'>no</p><div role=navigation>no</div>", "yes"),
        ("<form>no<article>yes</article>no</form><p>too", "yes\ntoo"),
        ("<div class=page-with-sidebar><article class='post sidebar-left'>yes</article></div>", "yes"),
        ("<article>yes<div class='comments'><article>no</article></div></article>", "yes"),
        ("<b><div>yes</b> still</div></div></p>", "yes still"),
        ("<p>cut off in a <a href=", "cut off in a <a href="),
        ("<script>never closed <p>no", ""),
        (f"<div class=x>no</div><div class=post><h1>Title</h1><div>{LONG}</div></div>", f"Title\n{LONG.strip()}"),
        (f"<div class=x>no</div><div class=post><div>{LONG}</div><div>{LONG}</div></div>", f"{LONG.strip()}\n{LONG.strip()}"),
        ("<div>" * 30000 + "deep" + "</div>" * 30000, "deep"),
    ],
)
def test_blocks_of_one_page(html, text):
    assert text_of(html) == text


def page(article, advert):
    return f"<body><div class=top-7>Name of the site</div><div class='post p{len(article)}'><p>{article}</p><p>End.</p></div><div class=x>{advert}</div>"


def test_pages_of_a_host_agree_on_a_container(spark):
    rng = random.Random(2)
    long, short = [sentence(rng, 80) for _ in range(12)], [sentence(rng, 5) for _ in range(4)]
    made = [(f"http://A.org/{i}", page(t, sentence(rng, 20)), f"{t}\nEnd.") for i, t in enumerate(long + short)]
    # Another template on the same host, one page that has neither, and a host of its own.
    made += [(f"https://a.org/b{i}", f"<main><p>{t}</p><p>End.</p></main><div class=y>no</div>", f"{t}\nEnd.") for i, t in enumerate(long[:5])]
    made += [("http://a.org", f"<section>{long[0]}</section>", long[0]), ("http://b.org", f"<p>{short[0]}</p>", short[0])]
    made += [(None, "<p>no url</p>", "no url"), ("x", None, ""), ("http://a.org/", "", ""), ("http://a.org/", "<p> </p>", "")]
    rows = [(i, url, html, "t", "h", "p") for i, (url, html, _) in enumerate(made)] + [(None, None, None, None, None, None)] * 2
    got = page_texts(spark.createDataFrame(rows, PAGE).repartition(4)).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == {i: text for i, (*_, text) in enumerate(made)} | {None: ""}
    assert {r.page_id: r.url for r in got} == {i: url for i, (url, *_) in enumerate(made)} | {None: None}
    assert text_of(page(short[0], long[0])) != f"{short[0]}\nEnd."  # alone, the advert outweighs the article


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], PAGE)).collect() == []
