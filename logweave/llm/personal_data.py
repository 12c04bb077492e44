"""Personal data in whole texts: patterns, and candidates judged by boosted trees.

The base patterns for e-mail and IP addresses, card and phone numbers always count.
Looser generators propose further spans that may overlap them.  A small gradient
boosting model, fitted on candidates that a strict check can settle, judges the
others by their form and the words around them; a span is added where the model is
at least as precise as asked for on held-out candidates.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session
from logweave.session import table_path

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that starts inside a run of digits was part of an earlier match, so only
# the start of a run is tried.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Loose generators: obscured e-mail addresses, and digits in groups.
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?[(\[]\s?at\s?[)\]]\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[A-Za-z0-9-]{1,63}){1,4}", re.IGNORECASE)
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])")

WORDS = {
    "phone": re.compile(r"\b(?:tel|phone|call|mobile|cell|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b", re.IGNORECASE),
}
CONTEXT_CHARS = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] < "\x7f" and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the base patterns, by kind and then by start."""
    spans = list(_emails(text))
    spans += [
        Span("ip", m.start(), m.end())
        for m in IP.finditer(text)
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    ]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", m.start(), m.end()))
    if "+" in text:
        spans += [Span("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def candidates(text: str) -> Iterator[tuple[Span, list[float], int]]:
    """Loose spans with features and what a strict check says: 1, 0, or -1 for undecided."""
    if "at" in text and ("(" in text or "[" in text):
        for m in LOOSE_EMAIL.finditer(text):
            yield Span("email", m.start(), m.end()), features(text, m.start(), m.end()), -1
    for m in LOOSE_NUMBER.finditer(text):
        start = m.start() - (m.start() > 0 and text[m.start() - 1] == "+")
        digits, found = _digits(m[0]), text[start : m.end()]
        if found.count(".") == 3:
            continue
        if found[0] == "+":
            yield Span("phone", start, m.end()), features(text, start, m.end()), 1
        elif len(digits) >= 13:
            yield Span("card", start, m.end()), features(text, start, m.end()), int(luhn(digits))
        else:
            yield Span("phone", start, m.end()), features(text, start, m.end()), -1


def features(text: str, start: int, end: int) -> list[float]:
    """Form of a span and its surroundings, without the checks that label it."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + 1]
    digits = _digits(span)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    return [
        len(digits), len(groups), max(groups, default=0), min(groups, default=0), span.count(" "), span.count("-"),
        span.count("."), span.count("("), float(digits[:1] or -1), len(set(digits)),
        float(bool(WORDS["phone"].search(before))), float(bool(WORDS["card"].search(before))),
        float(before[-1:].isspace() or not before), float(after.isspace() or not after), float("@" in span or "at" in span),
    ]


class BoostedTrees:
    """Gradient boosting of small regression trees on the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.2, least: int = 20):
        self.rounds, self.depth, self.rate, self.least = rounds, depth, rate, least
        self.trees: list = []
        self.start = 0.0

    def _grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
        value = gradient.sum() / (weight.sum() + 1.0)
        best = (1e-6, None, None)
        if depth and len(x) >= 2 * self.least:
            base = gradient.sum() ** 2 / (weight.sum() + 1.0)
            for column in range(x.shape[1]):
                order = np.argsort(x[:, column], kind="stable")
                values = x[order, column]
                g, w = np.cumsum(gradient[order])[:-1], np.cumsum(weight[order])[:-1]
                gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1) - base
                gain[values[1:] == values[:-1]] = 0
                gain[: self.least - 1] = gain[len(gain) - self.least + 1 :] = 0
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best = (gain[at], column, (values[at] + values[at + 1]) / 2)
        if best[1] is None:
            return value
        low = x[:, best[1]] <= best[2]
        return (
            best[1], best[2],
            self._grow(x[low], gradient[low], weight[low], depth - 1),
            self._grow(x[~low], gradient[~low], weight[~low], depth - 1),
        )

    def _apply(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        low = x[:, tree[0]] <= tree[1]
        out = np.empty(len(x))
        out[low], out[~low] = self._apply(tree[2], x[low]), self._apply(tree[3], x[~low])
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(x), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(self._grow(x, y - p, p * (1 - p), self.depth))
            score += self.rate * self._apply(self.trees[-1], x)
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.start + self.rate * sum(self._apply(t, x) for t in self.trees)


class SpanModel:
    """Judges loose spans; without enough settled candidates it adds none."""

    def __init__(self, rows: list[tuple[list[float], int]], precision: float):
        self.trees, self.least = None, np.inf
        x, y = np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=float)
        if len(rows) < 200 or len(np.unique(y)) < 2:
            return
        held_out = np.arange(len(x)) % 4 == 0
        self.trees = BoostedTrees().fit(x[~held_out], y[~held_out])
        # The lowest score from which on the held-out spans are as precise as asked for.
        scores = self.trees.scores(x[held_out])
        order = np.argsort(-scores, kind="stable")
        share = np.cumsum(y[held_out][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(share >= precision)
        if len(good):
            self.least = float(scores[order][good[-1]])

    def keeps(self, rows: list[list[float]]) -> np.ndarray:
        if self.trees is None or not rows:
            return np.zeros(len(rows), dtype=bool)
        return self.trees.scores(np.array(rows, dtype=float)) >= self.least


# Documents the model is fitted on at most, drawn by hash, and the precision asked for.
FIT_DOCUMENTS = 20_000
PRECISION = 0.95


def fit_span_model(docs: DataFrame, documents: int = FIT_DOCUMENTS, precision: float = PRECISION) -> SpanModel:
    """Fit the model on the settled candidates of a bounded sample of ``docs(text)``."""

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(f, y) for t in batch.column(0).to_pylist() for _, f, y in candidates(t or "") if y >= 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.int64())],
                names=["features", "label"],
            )

    corpus_session(docs.sparkSession)
    share = min(1.0, documents / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)).select("text")
    rows = drawn.mapInArrow(settled, "features array<double>, label long").limit(5 * documents).collect()
    return SpanModel(sorted((list(r.features), r.label) for r in rows), precision)


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The base spans, and with them the loose ones the model keeps; each by kind and start.

    What a strict check has turned down stays out.
    A loose span that overlaps a base span or an earlier loose one adds nothing.
    """
    base = base_spans(text)
    loose = [c for c in candidates(text) if c[2] != 0]
    kept = [s for (s, _, _), keep in zip(loose, model.keeps([f for _, f, _ in loose]), strict=True) if keep]
    spans = list(base)
    for span in kept:
        if all(span.end <= s.start or span.start >= s.end for s in spans):
            spans.append(span)
    return base, sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def listed(spans: list[Span]) -> str:
    """Spans as text: kind:start:end, separated by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans as one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


FOUND = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"])


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: counts and a digest of the base spans, and all spans.

    Null texts count as empty.
    """
    spark = corpus_session(docs.sparkSession)
    held = spark.sparkContext.broadcast(model or fit_span_model(docs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, spans = all_spans(text or "", held.value)
                kinds = [s.kind for s in base]
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                rows.append((*(kinds.count(k) for k in KINDS), digest, listed(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[x.split()[0] for x in FOUND.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def redacted(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with all found spans replaced in ``text``; other columns stay."""
    spark = corpus_session(docs.sparkSession)
    held, at = spark.sparkContext.broadcast(model or fit_span_model(docs)), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, all_spans(t, held.value)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.names[at], pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each of the ``documents``."""
    return find_personal_data(spark.read.parquet(table_path(folder, "documents")))


def redaction_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redacted(docs)
