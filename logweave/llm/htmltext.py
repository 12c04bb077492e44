"""Main text of web pages, found by what the pages of a host have in common.

Menus, adverts, comments and the like are known by their tags and names, but a name may
also tell what a wrapper around the whole page contains: a form, or ``has-sidebar``.  So
each page scores its containers and names the path of the best one, as tags and classes.
Spark counts these votes per host.  The pages are then read again, and what lies around
the container at the winning path is no longer taken for an advert or comment.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.operators.joins import broadcast_if_small
from logweave.session import table_path

# A tag with its attributes.  A quote only opens a value after an equals sign.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""")
OTHER_MARKUP = re.compile(r"<[!?/][^>]*+>")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

# Elements whose content is no text.
RAW = {
    tag: re.compile(rf"</{tag}\b[^>]*+>", re.IGNORECASE)
    for tag in "script style noscript template textarea svg iframe title".split()
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
# Elements, and names in class, id and role, of what is not the page's own text.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disclaimer discussion footer header menu modal nav navbar navigation newsletter notice notices popup promo"
    " promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NEVER_ASIDE = frozenset("html body article main".split())
ASIDE_WEIGHT = 10


class Element(NamedTuple):
    """An open element: a number, its tag and classes with those around it, whether it looks
    like no part of the main text, and whether neither it nor one around it has such a name
    or tag, forms excepted."""

    number: int
    path: str
    aside: bool
    clean: bool


class Block(NamedTuple):
    """A run of text between block tags, the elements around it and whether it is a title."""

    text: str
    around: tuple[Element, ...]
    title: bool


def _element(number: int, tag: str, attributes: str, around: list[tuple[str, Element]]) -> Element:
    names, classes = set(), []
    for match in NAMES.finditer(attributes):
        # Numbers at the end of a name differ from page to page.
        found = [re.sub(r"[\d_-]+$", "", n) for n in (match[2] or match[3] or match[4] or "").lower().split()]
        names.update(found)
        if match[1].lower() == "class":
            classes += filter(None, found)
    parts = {part for name in names for part in re.split(r"[_-]", name)}
    aside = tag not in NEVER_ASIDE and (tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(parts))
    step = ".".join([tag, *sorted(set(classes))])
    outer = around[-1][1] if around else Element(0, "", False, True)
    clean = outer.clean and (not aside or (tag == "form" and ASIDE_NAMES.isdisjoint(parts)))
    return Element(number, f"{outer.path}/{step}", aside, clean)


def blocks(source: str) -> Iterator[Block]:
    """The text blocks of a page in order, white space reduced and references decoded.

    Takes time in proportion to the page.  As in a browser, a tag that the page's end cuts
    off is dropped, and a ``<`` that starts no tag is text.
    """
    stack: list[tuple[str, Element]] = []
    text: list[str] = []
    at = number = 0

    def flush() -> Iterator[Block]:
        found = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if found:
            yield Block(found, tuple(e for _, e in stack), any(tag == "h1" for tag, _ in stack))

    while at < len(source):
        start = source.find("<", at)
        if start < 0:
            start = len(source)
        text.append(source[at:start])
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(source)
            continue
        match = TAG.match(source, start)
        if not match:
            other = OTHER_MARKUP.match(source, start)
            if other:
                at = other.end()
            elif source[start + 1 : start + 2].isalpha() or source[start + 1 : start + 2] in ("/", "!", "?"):
                break
            else:
                text.append(source[start : start + 1])
                at = start + 1
            continue
        at, tag = match.end(), match[2].lower()
        if tag in RAW and not match[1]:
            close = RAW[tag].search(source, at)
            at = close.end() if close else len(source)
            continue
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS and tag not in ASIDE_TAGS:
            continue
        yield from flush()
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if tag not in VOID:
            number += 1
            stack.append((tag, _element(number, tag, match[3], stack)))
    yield from flush()


def best_container(found: list[Block]) -> str | None:
    """The path of the container that holds most text and least of anything else.

    A container scores the characters in it, less those inside further elements that look
    like adverts, menus or comments.  It holds the page's title, if there is one.  On a page
    without, what itself lies in such an element needs ``ASIDE_WEIGHT`` times the text.
    """
    scores: Counter[int] = Counter()
    elements: dict[int, tuple[int, Element]] = {}
    titled: set[int] = set()
    for block in found:
        inside_aside = False
        for depth in range(len(block.around) - 1, -1, -1):
            element = block.around[depth]
            weight = 1 if element.clean else 1 / ASIDE_WEIGHT
            elements[element.number] = depth, element
            scores[element.number] += (-len(block.text) if inside_aside else len(block.text)) * weight
            inside_aside |= element.aside
        if block.title and not titled:
            titled = {element.number for element in block.around}
    best = max(scores, key=lambda n: (n in titled, scores[n], elements[n][0]), default=None)
    return None if best is None else elements[best][1].path


def main_text(source: str, path: str | None = None) -> str:
    """The page's main blocks, one per line, given the ``path`` of its host's containers.

    A page without such a container, or without text in it, uses its own best one.
    """
    found = list(blocks(source))
    own = best_container(found)
    for container in (path, own):
        wrappers = {
            around.number
            for block in found
            for depth, element in enumerate(block.around)
            if element.path == container
            for around in block.around[: depth + 1]
        }
        kept = [b for b in found if all(not e.aside or e.number in wrappers for e in b.around)]
        if kept and (wrappers or container == own):
            return "\n".join(block.text for block in kept)
    return "\n".join(block.text for block in found if not block.around)


def host(url: str = "url") -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of a host name: (host, path)."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: defaultdict[str, Counter[str]] = defaultdict(Counter)
            for name, source in zip(batch["host"], batch["html"], strict=True):
                path = best_container(list(blocks(source))) if source else None
                if path:
                    votes[name][path] += 1
            rows = [(name, path, n) for name, paths in votes.items() for path, n in paths.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "pages"])

    votes = pages.select(host().alias("host"), "html").mapInPandas(vote, "host string, path string, pages long")
    counts = votes.where("host <> ''").groupBy("host", "path").agg(F.sum("pages").alias("pages"))
    return counts.groupBy("host").agg(F.max_by("path", F.struct("pages", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with their main text: page_id, url, text.

    Null and empty pages have an empty text.  Pages without a host in their URL each use
    their own container.  Very long pages are read whole.  Repeated rows and ids each give
    a row, and vote each; an empty table gives none.
    """
    corpus_session(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sources, paths = batch.pop("html"), batch.pop("path")
            batch["text"] = [main_text(s, p) if s else "" for s, p in zip(sources, paths, strict=True)]
            yield batch

    named = pages.select("page_id", "url", "html", host().alias("host"))
    winners = broadcast_if_small(stored(host_paths(pages), "host-paths"))
    return named.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInPandas(
        extract, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each of the ``pages`` and its length in characters."""
    texts = extract_main_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
