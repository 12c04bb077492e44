"""Main text of pages made up for these tests."""

import random
import time

import pytest

from logweave.llm import htmltext

LONG = "Long text of the article. " * 9


def page(title="Title", text=LONG, extra=""):
    return f"<body><nav>Menu</nav><article><h1>{title}</h1><p>{text}</p>{extra}</article></body>"


@pytest.mark.parametrize("name", [
    "ad-slot", "cookie-bar", "newsletter-signup", "related-links", "discussion", "reader-comments", "site-footer",
])
@pytest.mark.parametrize("length", [1, 50])
def test_named_parts_are_left_out_however_long(name, length):
    extra = f"<div class='{name}'><p>{'Not the article. ' * length}</p></div>"
    assert htmltext.main_text(page(extra=extra)) == f"Title\n{LONG.strip()}"
    assert htmltext.main_text(f"<div>{LONG}</div>{extra}") == LONG.strip()


@pytest.mark.parametrize(("source", "text"), [
    ("<p>Hello</p><3 you all", "Hello\n<3 you all"),
    ("<p class=it's>Hello that's fine</p>", "Hello that's fine"),
    ("<p title='a > b'>x</p>", "x"),
    ('<p title="a>b</p><p>c', "b\nc"),
    ("a < b &lt; c &amp;lt; d", "a < b < c &lt; d"),
    ("<p>one<br>two <b>thr</b>ee<!-- no --></p><!doctype x><script>if (a < b) '</p>'</script>four", "one two three\nfour"),
    ("cut <a href=", "cut"),
    ("<title>T</title>", ""),
])
def test_odd_markup(source, text):
    assert htmltext.main_text(source) == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<script ", "<!", "<!--", "</", "<", '<p a="b" ', "<div>", "&lt;"])
def test_a_megabyte_of_odd_markup_takes_seconds(piece):
    start = time.monotonic()
    htmltext.main_text("<p>x</p>" + piece * (200_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_hosts_settle_what_single_pages_get_wrong(spark):
    """Untitled pages inside a form.  On one, a box of remarks is longer than the text."""
    def untitled(text, remarks):
        return f"<form class=page><div class=story><p>{text}</p></div><div class=remarks><p>{remarks}</p></div></form>"

    def shown(text, comments):
        return f"<div class=has-comments><div class=story>{text}</div><div class=comments>{comments}</div></div>"

    rows = [(i, f"https://A.example/{i}", untitled(LONG, "Short.")) for i in range(3)]
    rows += [(10 + i, f"http://b.example/{i}", shown(LONG, "So true! " * n)) for i, n in enumerate((1, 1, 90))]
    rows += [(20, None, page()), (21, "no url", None), (22, "http://a.example/x", "")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, path string, host string")
    paths = {r.host: r.path for r in htmltext.host_paths(pages).collect()}
    assert set(paths) == {"a.example", "b.example"} and "story" in paths["b.example"]
    found = {r.page_id: r.text for r in htmltext.extract_main_text(pages).collect()}
    assert [found[i] for i in range(3)] == [f"{LONG.strip()}\nShort."] * 3
    assert {found[10], found[11], found[12]} == {LONG.strip()}
    assert found[20] == f"Title\n{LONG.strip()}" and found[21] == found[22] == ""


def test_generated_pages_give_back_their_articles(spark):
    """Articles of known blocks between parts of many kinds, whose places differ by host."""
    draw = random.Random(6)
    words = lambda n: " ".join(draw.choice("ka lo mi ru te &amp; é".split()) for _ in range(n)) + "."
    rows, expected = [], {}
    for i in range(120):
        host = i % 4
        article = [words(draw.randrange(1, 60)) for _ in range(draw.randrange(1, 6))]
        other = lambda: f"<div class=ad-{i}>{words(draw.randrange(1, 80))}</div><aside>{words(9)}</aside>"
        inner = f"<h1>{words(3)}</h1>" if host % 2 else ""
        body = inner + "".join(f"<p>{a}" + draw.choice(["</p>", "\n"]) + (other() if draw.random() < 0.3 else "") for a in article)
        wrapper = ["div class='has-sidebar main-col'", "form", "article", "section id=c"][host]
        rows.append((i, f"http://h{host}.example/", f"<html><body><header>{words(5)}</header>{other()}<{wrapper}>{body}</{wrapper.split()[0]}>{other()}"))
        titles = [inner[4:-5]] if inner else []
        expected[i] = "\n".join(titles + article).replace("&amp;", "&")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in htmltext.extract_main_text(pages).collect()}
    assert found == expected
