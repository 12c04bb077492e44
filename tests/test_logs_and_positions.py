import collections
import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweave.operators import logstats, positions, records
from logweave.operators.appends import append_round_robin, generate_messages, ingest_lines, keyed_append
from logweave.plans import logs as log_jobs
from logweave.sources.logs import EARLIEST, LATEST, scan_from_position, subscribe_pattern, subscribe_topics
from conftest import envelope_rows

ROWS = [
    ("k1", "a", "t", 0, 0),
    ("k1", "a", "t", 0, 0),
    ("k2", None, "t", 0, 3),
    (None, "b", "t", 0, 4),
    ("k1", "c", "t", 1, 10),
    ("k1", "c", "t", 1, 1000),
    ("k3", "d", "u-x", 0, 5),
]


def test_describe_gaps_duplicates(spark):
    log = envelope_rows(spark, ROWS)
    d = {(r.topic, r.partition): r for r in logstats.describe_log(log).collect()}
    assert (d[("t", 0)].rows, d[("t", 0)].records, d[("t", 0)].null_keys, d[("t", 0)].tombstones) == (4, 3, 1, 1)
    gaps = sorted((r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in logstats.offset_gaps(log).collect())
    assert gaps == [("t", 0, 1, 2, 2), ("t", 1, 11, 999, 989)]
    dups = [(r.offset, r.copies) for r in logstats.duplicate_deliveries(log).collect()]
    assert dups == [(0, 2)]
    split = [(bytes(r.key), r.partitions, r.records) for r in logstats.keys_split_across_partitions(log).collect()]
    assert split == [(b"k1", [0, 1], 3)]
    hot = [(r.topic, r.rank, bytes(r.key), r.rows) for r in logstats.hot_keys(log).orderBy("topic", "rank").collect()]
    assert hot == [("t", 1, b"k1", 4), ("t", 2, b"k2", 1), ("u-x", 1, b"k3", 1)]


def test_offset_gaps_across_buckets(spark):
    from logweave.operators import running

    offsets = [0, 1, 2, 70000, 70001, 200000, 1 << 40]
    log = envelope_rows(spark, [(None, "v", "t", 0, o) for o in offsets])
    gaps = sorted((r.gap_start, r.gap_end) for r in logstats.offset_gaps(log).collect())
    assert gaps == [(3, 69999), (70002, 199999), (200001, (1 << 40) - 1)]
    assert running.BUCKET_WIDTH < 70000


def test_topic_selection_and_positions(spark):
    log = envelope_rows(spark, [(None, "m", t, p, o) for t in ("demo-a", "demo_b", "x") for p in (0, 1) for o in range(3)])
    assert subscribe_topics(log, ["x", "demo-a"]).count() == 12
    assert {r.topic for r in subscribe_pattern(log, "demo-.*").collect()} == {"demo-a"}
    kept = scan_from_position(log, {("demo-a", 0): 2, ("demo-a", 1): LATEST, ("x", 0): EARLIEST})
    assert kept.where("topic = 'demo-a'").count() == 1
    assert kept.count() == 1 + 6 + 6


def test_route_partitions(spark):
    log = envelope_rows(spark, [("k", "v", "t", 0, 0), ("", "v", "t", 0, 1), (None, "v", "t", 0, 7)])
    got = [r.new_partition for r in records.route_partitions(log, 4).orderBy("offset").collect()]
    assert got == [int(hashlib.md5(b"k").hexdigest()[:8], 16) % 4, int(hashlib.md5(b"").hexdigest()[:8], 16) % 4, 3]


def test_consumer_positions(spark):
    log = envelope_rows(spark, [(None, "v", t, p, o) for t in ("a", "b") for p in (0, 1) for o in range(5)])
    pos = spark.createDataFrame(
        [("g1", "a", 0, 3), ("g1", "a", 1, 9), ("g2", "b", 0, 0), ("g2", "zz", 0, 4)],
        "group_id string, topic string, partition int, next_offset bigint",
    )
    pending = positions.pending_records(pos, log)
    got = collections.Counter((r.group_id, r.topic, r.partition) for r in pending.collect())
    assert got == {("g1", "a", 0): 2, ("g2", "b", 0): 5, ("g2", "b", 1): 5}
    advanced = {(r.group_id, r.topic, r.partition): r.next_offset for r in positions.advance_positions(pos, log).collect()}
    assert advanced == {("g1", "a", 0): 5, ("g1", "a", 1): 9, ("g2", "b", 0): 5, ("g2", "zz", 0): 4, ("g2", "b", 1): 5}
    again = positions.pending_records(positions.advance_positions(pos, log), log)
    assert again.count() == 0
    lag = {(r.group_id, r.topic, r.partition): (r.end_offset, r.lag, r.pending_records) for r in positions.consumer_lag(pos, log).collect()}
    assert lag[("g1", "a", 1)] == (5, -4, 0)
    assert lag[("g2", "zz", 0)] == (None, None, 0)
    assert lag[("g2", "b", 1)] == (5, None, 5)


def test_appends(spark):
    existing = envelope_rows(spark, [(None, "m", "first-topic", 0, 41), (None, "m", "first-topic", 2, 7)])
    out = append_round_robin(generate_messages(spark, 101), existing, "first-topic", 3).collect()
    by = {(r.partition, r.offset): bytes(r.value).decode() for r in out}
    assert len(by) == 101 and by[(0, 42)] == "Message 0" and by[(1, 0)] == "Message 1" and by[(2, 8)] == "Message 2"
    assert by[(1, 33)] == "Message 100"
    lines = spark.createDataFrame([(f"line {i}",) for i in range(10)], "value string").repartition(3)
    ingested = ingest_lines(lines, "ingest", 3).collect()
    per = collections.defaultdict(list)
    for r in ingested:
        per[r.partition].append(r.offset)
    assert sorted(len(v) for v in per.values()) == [3, 3, 4]
    assert all(sorted(v) == list(range(len(v))) for v in per.values())
    keyed = spark.createDataFrame([("a", "1", 0), ("b", "2", 1), ("a", "3", 2)], "key string, value string, o bigint")
    placed = keyed_append(keyed.withColumn("key", F.encode("key", "UTF-8")), "out", 2, order=["o"]).collect()
    a = sorted((r.o, r.offset, r.partition) for r in placed if bytes(r.key) == b"a")
    assert a[0][1] < a[1][1] and a[0][2] == a[1][2]


def test_records_per_key_and_text(spark, sf001):
    per_key = log_jobs.records_per_key(spark, sf001)
    total = 0
    for name in ("ledger_records", "text_line_records", "vote_records", "preference_changes", "message_records"):
        keys = pq.read_table(os.path.join(sf001, f"{name}.parquet"), columns=["key"]).column("key").to_pylist()
        total += sum(1 for k in keys if k is not None)
    assert per_key.agg(F.sum("rows")).first()[0] == total
    lines = log_jobs.log_records_as_text(spark, sf001).collect()
    raw = pq.read_table(os.path.join(sf001, "message_records.parquet")).to_pylist()
    assert len(lines) == len(raw)
    r = raw[0]
    text = lambda b: "null" if b is None else b.decode("utf-8", "replace")
    line = f"Topic: {r['topic']}, Partition: {r['partition']}, Offset: {r['offset']}, key: {text(r['key'])}, value: {text(r['value'])}"
    assert line in {x.line for x in lines}
    upper = log_jobs.uppercase_records(spark, sf001).collect()
    assert sorted(x.value for x in upper if x.value is not None) == sorted(
        text(v).upper() for v in (q["value"] for q in raw) if v is not None
    )


def test_late_record_timestamps(spark):
    from datetime import datetime, timedelta, timezone

    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    stamps = [0, 10, 5, 20, 20, 3, 30]
    rows = [(None, "v", "t", 0, o, base + timedelta(seconds=s)) for o, s in enumerate(stamps)]
    rows.append((None, "v", "t", 0, 2, base + timedelta(seconds=5)))  # a redelivered copy
    rows.append((None, "v", "t", 1, 0, base))
    late = logstats.late_record_timestamps(envelope_rows(spark, rows)).orderBy("offset").collect()
    assert [(r.partition, r.offset, r.seconds_behind) for r in late] == [(0, 2, 5.0), (0, 5, 17.0)]
