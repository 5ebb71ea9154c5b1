from __future__ import annotations

import time

import pytest

from tickflow.llm.page_template import extract_main_text, main_text

PAGES = "page_id bigint, url string, html string, text string"


def page(i, body, menu="<div class='x1'><a href=/a>Home</a> <a href=/b>About</a></div>"):
    return (
        f"<!DOCTYPE html><html><head><title>T {i}</title><script>var t='</p>';</script></head><body>{menu}"
        f"<div class='content'><h1>Title {i}</h1>{body}</div><div class='comments'><p>First!</p></div>"
        f"<aside>More</aside><form>Mail <input></form><footer>&copy; site</footer></body></html>"
    )


def test_the_shared_template_finds_the_article(spark):
    long = "<p>One &amp; two\n <b>th</b>ree.<br>Four<p>Five " + "word " * 60 + "</p>"
    want = "One & two three. Four Five " + "word " * 59 + "word"
    rows = [(i, f"https://a.example/p{i}", page(i, long), "x") for i in range(8)]
    rows += [(20, "https://a.example/short", page(20, "<p>Hi.</p>"), "x"), (20, "https://a.example/short", page(20, "<p>Hi.</p>"), "x")]
    rows += [(21, None, page(21, long), "x"), (22, "https://b.example/", None, "x"), (23, "https://a.example/e", "", "x"),
             (24, "https://a.example/n", "plain text, no tags", "x"), (None, "https://a.example/o", "<nav>only", "x")]
    out = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(out) == len(rows)
    found = {r.page_id: r.text for r in out}
    assert all(found[i] == f"Title {i} {want}" for i in range(8))
    assert found[20] == "Title 20 Hi."
    assert want in found[21]
    assert (found[22], found[23], found[24], found[None]) == ("", "", "plain text, no tags", "")


def texts_of(spark, bodies):
    rows = [(i, f"https://c.example/{i}", f"<html><body>{b}</body></html>", "x") for i, b in enumerate(bodies)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_texts_on_every_page_of_a_host_are_no_article(spark, words):
    articles = [" ".join(words(i, 30)) for i in range(8)]
    links = "<div class=x7><ul><li><a href=/a>Prices</a> | <a href=/b>Terms</a></li><li>Read on</li><li>Read on</li></ul></div>"
    found = texts_of(spark, [
        f"<div class=c><h1>T{i}</h1><p>Written by <i>N{i}</i></p>{links if i else ''}<p>{a}</p><p>All prices in euros.</p></div>"
        for i, a in enumerate(articles)
    ])
    assert found == [f"T{i} N{i} {a}" for i, a in enumerate(articles)]


def test_copies_of_one_page_keep_their_article(spark):
    assert texts_of(spark, ["<div class=c><h1>T</h1><p>One two.</p></div>"] * 8) == ["T One two."] * 8


def test_wrappers_named_after_a_part_keep_the_article(spark, words):
    articles = [" ".join(words(i, 30)) for i in range(6)]
    side = "<div class=sidebar>Side</div>"
    for before, after in (
        ("<div class='layout has-sidebar'><div class=c>", f"</div>{side}</div>"),
        ("<div id=page-with-comments>", f"{side}</div>"),
        ("<form id=f><div class=c>", f"</div>{side}</form>"),
        ("<div class='layout has-sidebar'><article>", f"</article>{side}</div>"),
    ):
        found = texts_of(spark, [f"{before}<h1>T{i}</h1><p>{a}</p>{after}" for i, a in enumerate(articles)])
        assert found == [f"T{i} {a}" for i, a in enumerate(articles)], before


def test_broken_pages():
    assert main_text("<article><p>a<p>b</article>c", "/article") == "a b"
    assert main_text("<body><article>a<!-- x", "/body/article") == "a"
    assert main_text("a < b <i>c</i>d", None) == "a < b cd"


def test_tags_are_read_as_browsers_do():
    for page, want in (
        ("<a href=/o'neil>O'Neil</a> <i title='a>b'>says</i>", "O'Neil says"),
        ('<p title="5" 6">text', "text"),
        ("<p class = 'x' data-id=ad>a</p><p class=>b</p>", "a b"),
        ("<p class=alert-level>Level 3.</p><p id=share-price>5 euros.</p>", "Level 3. 5 euros."),
        ("<p>a</p><div class='x comment-list'>b</div><div id=cookie_notice>c</div><ul class=site-nav>d</ul>", "a"),
        ("<p>a</p><p never closed", "a"),
    ):
        assert main_text(page, None) == want, page


@pytest.mark.parametrize("part", ["<a ", "<!a ", "<a b='", '<a b="x" \'', "<", "</a", "<script ", "<a =", "<!-- "])
def test_a_long_page_of_open_tags_takes_linear_time(part):
    began = time.perf_counter()
    main_text(part * (1_000_000 // len(part)), None)
    assert time.perf_counter() - began < 10


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0
