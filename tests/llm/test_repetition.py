"""Periodic runs against a search of all periods, on texts made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from logweave.llm import repetition


def all_runs(words):
    """Every run, by comparing the text with itself at every distance."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period and i - start + period >= 12:
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end, period) for (start, end), period in runs.items())


def repeating_words(draw):
    """Few or many different words, with up to three periodic stretches in them."""
    n, different = draw.choice([1, 11, 12, 40, 100, 700]), draw.choice([1, 2, 3, 8, 90])
    words = [draw.randrange(different) for _ in range(n)]
    for _ in range(draw.randrange(4)):
        start = draw.randrange(n)
        period = 1 + draw.randrange(max(1, (n - start) // 2))
        for i in range(start, draw.randrange(start, n + 1)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(11)
    for _ in range(150):
        words = repeating_words(draw)
        assert repetition.find_runs(np.array(words)) == all_runs(words)


@pytest.mark.parametrize("size", [4, 32, 1024])
def test_transform_multiplies_polynomials(size):
    draw = np.random.default_rng(size)
    a = draw.integers(0, repetition.PRIME, (size, 3), dtype=np.uint64)
    b = np.zeros_like(a)
    b[[0, 1, size - 1]] = draw.integers(0, repetition.PRIME, (3, 3), dtype=np.uint64)
    found = repetition.inverse_transform(repetition.transform(a) * repetition.transform(b) % repetition.PRIME)
    for column in range(3):
        expected = [0] * size
        for i in range(size):
            for j in (0, 1, size - 1):
                expected[(i + j) % size] += int(a[i, column]) * int(b[j, column])
        assert found[:, column].tolist() == [e % repetition.PRIME for e in expected]


def test_documents(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b " * 4000, "x " * 11, "x " * 12]
    texts += ["  ".join(f"w{i}" for i in repeating_words(draw)) for _ in range(60)]
    rows = [(i, t, "r", "c") for i, t in enumerate(texts)] + [(None, "x " * 12, "r", "c")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    found = repetition.periodic_runs(docs)
    short = {r.doc_id: r for r in repetition.run_digests(found).collect()}
    result = found.collect()
    assert len(result) == len(rows)
    for row in result:
        words = (texts[row.doc_id] if row.doc_id is not None else "x " * 12) or ""
        words = words.split()
        runs = sorted(((s, e - s, p) for s, e, p in all_runs(words)) if len(words) < 5000 else [(0, 8000, 2)],
                      key=lambda r: (r[0], r[2]))
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert [tuple(r) for r in row.runs] == runs and row.collapsed == " ".join(kept)
        digest, best = short[row.doc_id], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digest)[1:] == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(row.collapsed.encode()).hexdigest(),
        )
    assert repetition.periodic_runs(docs.limit(0)).count() == 0
