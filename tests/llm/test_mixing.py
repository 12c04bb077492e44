"""Mixing on small documents made up for these tests."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string"


@pytest.fixture(scope="module")
def docs(spark):
    """Four sources and a missing one, of very different sizes; odd and repeated rows."""
    rows = [(i, "w " * (1 + i % 50), "big", 1, "t") for i in range(600)]
    rows += [(1000 + i, "w\tx\n" * (i % 7), name, 1, "t") for i, name in enumerate(["é", "Z", "small", None] * 20)]
    rows += [(None, "one two", "big", 1, "t"), (5, None, "Z", 1, "t"), (5, "", "nothing", 1, "t")] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_each_source_gives_exactly_its_target(docs):
    weights = {"Z": 3, "big": 1, "nothing": 2, "small": 3, "é": 1, None: 2}
    ranked = F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") % 3).cast("int"))
    mixed = mixing.mix_sources(docs, ranked, keep=["text", "source"])
    rows = mixed.collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    expected, rest, open_names = {}, 1.5 * sum(sizes.values()), set(weights)
    while True:
        level = rest / sum(weights[s] for s in open_names)
        over = {s for s in open_names if weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        expected |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        open_names -= over
    expected |= {s: weights[s] * level for s in open_names}
    assert targets == pytest.approx(expected)
    assert dict(taken) == {s: round(t) for s, t in expected.items()}
    assert all(r.source_size == sizes[r.source] for r in rows)

    again = mixing.mix_sources(docs.repartition(3), ranked, keep=["text", "source"])
    key = lambda r: str(tuple(r))
    assert sorted(map(key, again.collect())) == sorted(map(key, rows))
    texts = mixing.mixed_texts(mixed)
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(taken.values())


def test_weights_by_name_and_a_share_beyond_the_repeats(docs):
    web_only = F.when(F.col("source") == "big", 1).otherwise(0)
    taken = mixing.mix_sources(docs, web_only, share=9.0, most_repeats=3, keep=["source"])
    for r in taken.collect():
        assert r.taken == (3 * r["size"] if r.source == "big" else 0)


def test_no_documents_and_no_words(docs):
    assert mixing.mix_sources(docs.limit(0), F.lit(1)).count() == 0
    silent = mixing.mix_sources(docs.withColumn("text", F.lit(None).cast("string")), F.lit(1))
    assert silent.agg(F.sum("taken"), F.max("target")).first() == (0, 0.0)
