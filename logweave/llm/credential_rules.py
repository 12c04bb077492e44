"""Rules for credentials in text, and the trigrams a match must contain."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

# Alternatives followed at once while working out a rule's trigrams.
MOST_TEXTS = 64


class Rule(NamedTuple):
    """A pattern, and the least length of one of its groups (0: the whole match).

    A length can stand in the pattern itself where a match that is too short cannot
    hide a longer one.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# In the order in which spans that start together are listed.  The first three are
# the base kinds; the others are public formats with a fixed beginning.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{20,}"),
)

# A query is a set of alternatives; a document matches one if it has all its trigrams.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _both(a: Query, b: Query) -> Query:
    joined = {x | y for x, y in product(a, b)}
    return frozenset(x for x in joined if not any(y < x for y in joined))


def _of_text(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _texts(node) -> list[str] | None:
    """All texts a pattern element can match, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.SUBPATTERN:
        return _all_texts(value[-1])
    if kind is op.BRANCH:
        found = [_all_texts(x) for x in value[1]]
        return None if None in found else [t for x in found for t in x]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 2:
        inner = _all_texts(value[2])
        return None if inner is None else ["".join(p) for n in range(value[0], value[1] + 1) for p in product(inner, repeat=n)]
    return None


def _all_texts(nodes) -> list[str] | None:
    texts = [""]
    for node in nodes:
        more = _texts(node)
        if more is None or len(texts) * len(more) > MOST_TEXTS:
            return None
        texts = [a + b for a in texts for b in more]
    return texts


def _query(nodes) -> Query:
    """What every match of a pattern's elements, one after the other, contains."""
    needed, texts = ANY, [""]

    def closed() -> Query:
        options = {_of_text(t) for t in texts}
        return ANY if frozenset() in options else frozenset(options)

    for node in nodes:
        more = _texts(node)
        if more is not None and len(texts) * len(more) <= MOST_TEXTS:
            texts = [a + b for a in texts for b in more]
            continue
        needed, texts = _both(needed, closed()), [""]
        kind, value = node
        if kind is op.SUBPATTERN:
            needed = _both(needed, _query(value[-1]))
        elif kind is op.BRANCH:
            options = [_query(x) for x in value[1]]
            needed = _both(needed, ANY if ANY in options else frozenset().union(*options))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            needed = _both(needed, _query(value[2]))
    return _both(needed, closed())


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text with a match must contain.

    ``ANY`` means the pattern has no mandatory trigram.
    """
    return _query(parser.parse(pattern))
