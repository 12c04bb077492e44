import collections
import itertools
import os
from fractions import Fraction

import pyarrow.parquet as pq

from logweave.operators import words
from logweave.plans import words as word_jobs
from logweave.streaming.jobs import start_word_count
from logweave.streaming.runner import latest_per_key, read_batches
from logweave.functions.codecs import bytes_to_count
from logweave.functions.text import decode_utf8
from conftest import envelope_rows


def java_split(text):
    if text == "":
        return [""]
    tokens = text.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def brute_counts(path):
    counts = collections.Counter()
    for v in pq.read_table(path, columns=["value"]).column("value").to_pylist():
        if v is not None:
            counts.update(java_split(v.decode("utf-8", "replace").lower()))
    return counts


def test_sample_lines(spark):
    lines = envelope_rows(
        spark,
        [(None, "Kafka kafka KAFKA", "t", 0, 0), (None, "Kafka is my fav", "t", 0, 1), (None, None, "t", 0, 2)],
    )
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"kafka": 4, "is": 1, "my": 1, "fav": 1}


def test_word_count_equals_brute_force(spark, sf001):
    got = {r.word: r["count"] for r in word_jobs.word_count(spark, sf001).collect()}
    assert got == dict(brute_counts(os.path.join(sf001, "text_line_records.parquet")))


def test_top_words_ranks(spark, sf001):
    top = word_jobs.top_words(spark, sf001).orderBy("rank").collect()
    counts = brute_counts(os.path.join(sf001, "text_line_records.parquet"))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r.rank, r.word, r["count"]) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_approximations_within_bounds(spark, sf001):
    counts = brute_counts(os.path.join(sf001, "text_line_records.parquet"))
    n, d = sum(counts.values()), len(counts)
    est = word_jobs.approx_distinct_words(spark, sf001).first().approx_words
    assert abs(est - d) <= 0.05 * d
    heavy = {r.word: r.est_count for r in word_jobs.approx_top_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in heavy
    for w, e in heavy.items():
        assert counts[w] >= 0.0005 * n
        assert abs(e - counts[w]) <= 0.0005 * n


def test_merge_equals_whole(spark, sf001):
    merged = {r.word: r["count"] for r in word_jobs.merge_word_counts(spark, sf001).collect()}
    assert merged == dict(brute_counts(os.path.join(sf001, "text_line_records.parquet")))


def test_merge_into_versioned_table_refuses_replay(spark, workdir):
    from logweave.sinks.files import VersionedTable

    first = envelope_rows(spark, [(None, "a b", "t", 0, 0)])
    second = envelope_rows(spark, [(None, "b c", "t", 0, 1)])
    table = VersionedTable(spark, f"{workdir}/counts")
    table.create(words.word_count(first))
    assert word_jobs.merge_word_counts_into(table, second, "batch-1")
    assert not word_jobs.merge_word_counts_into(table, second, "batch-1")
    got = {r.word: r["count"] for r in table.current().collect()}
    assert got == {"a": 1, "b": 2, "c": 1}


def test_streaming_counts_survive_restart(spark, sf001, workdir):
    source = spark.read.parquet(os.path.join(sf001, "text_line_records.parquet"))
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=7)
    # The log grows by one file per run; each run restarts from the same checkpoint.
    for i in range(3):
        grow = f"{workdir}/grow"
        parts[i].coalesce(1).write.mode("overwrite").parquet(f"{grow}/f{i}")
        stream = spark.readStream.schema(source.schema).option("recursiveFileLookup", "true").parquet(grow)
        start_word_count(stream, f"{workdir}/cp", f"{workdir}/out2")
    latest = latest_per_key(read_batches(spark, f"{workdir}/out2"), ["key"])
    got = {r.word: r["count"] for r in latest.select(decode_utf8("key").alias("word"), bytes_to_count("value").alias("count")).collect()}
    assert got == dict(brute_counts(os.path.join(sf001, "text_line_records.parquet")))
    per_batch = read_batches(spark, f"{workdir}/out2").select("batch_id").distinct().count()
    assert per_batch == 3


def test_malformed_count_records_are_written(spark, tmp_path):
    good = [(b"one", b"\x00" * 7 + b"\x05")]
    # Made-up broken records: a short value, a missing value, a missing key.
    bad = [(b"short", b"\x01" * 7), (b"none", None), (None, b"\x00" * 8)]
    records = spark.createDataFrame(good + bad, "key binary, value binary")
    word_jobs.load_count_records(records, str(tmp_path))
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/counts").collect()] == [("one", 5)]
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert {(r.key and bytes(r.key), r.value and bytes(r.value)) for r in rejects} == set(bad)


def test_trending_words_equal_exact_fractions(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "text_line_records.parquet"), columns=["value", "timestamp"])
    days = collections.defaultdict(collections.Counter)
    for value, time in zip(table["value"].to_pylist(), table["timestamp"].to_pylist(), strict=True):
        if value is not None:
            days[time.date()].update(java_split(value.decode("utf-8", "replace").lower()))
    expected = []
    for earlier, day in itertools.pairwise(sorted(day for day in days if days[day])):
        now, before = days[day], days[earlier]
        rise = {w: Fraction(n, now.total()) - Fraction(before[w], before.total()) for w, n in now.items()}
        best = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w))[:10]
        expected += [(day, i + 1, w, now[w], before[w], float(rise[w])) for i, w in enumerate(best)]
    found = sorted(map(tuple, word_jobs.trending_words(spark, sf001).collect()))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert all(abs(a[5] - b[5]) < 1e-12 for a, b in zip(found, expected, strict=True))


def test_a_day_without_words_is_no_comparison(spark):
    rows = [(b"a b", 1), (b"a a", 2), (None, 3), (b"b b c", 4)]
    lines = spark.createDataFrame(rows, "value binary, day int")
    assert [tuple(r)[:5] for r in words.trending_words(lines, 1).collect()] == [(2, 1, "a", 2, 1), (4, 1, "b", 2, 0)]
