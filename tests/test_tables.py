import random

from pyspark.sql import functions as F

from logweave.operators import tables
from logweave.plans import tables as table_jobs
from conftest import envelope_rows

CHANGES = [("a", "x", 0), ("b", "x", 1), ("a", "y", 2), ("b", None, 3), ("c", None, 4), ("c", "y", 5)]


def change_log(spark, rows=CHANGES, partition=0):
    return envelope_rows(spark, [(k, v, "prefs", partition, o) for k, v, o in rows])


def test_latest_value_table_applies_deletes(spark):
    got = {r.key: r.value for r in tables.latest_value_table(change_log(spark)).collect()}
    assert got == {"a": "y", "c": "y"}


def test_compaction_keeps_last_record_and_table(spark):
    log = change_log(spark)
    compacted = tables.compact_log(log)
    assert sorted(r.offset for r in compacted.collect()) == [2, 3, 5]
    assert sorted(tables.latest_value_table(compacted).collect()) == sorted(tables.latest_value_table(log).collect())
    assert sorted(tables.compact_log(compacted).collect()) == sorted(compacted.collect())


def test_group_counts_keep_zero(spark):
    got = {r.value: r["count"] for r in tables.table_group_counts(change_log(spark)).collect()}
    assert got == {"x": 0, "y": 2}


def test_changelog_retracts_before_adding(spark):
    rows = tables.table_group_changelog(change_log(spark)).orderBy("offset", "step").collect()
    got = [(r.offset, r.step, r.value, r["count"]) for r in rows]
    assert got == [(0, 1, "x", 1), (1, 1, "x", 2), (2, 0, "x", 1), (2, 1, "y", 1), (3, 0, "x", 0), (5, 1, "y", 2)]


def test_merge_applies_newer_changes_only(spark):
    stored = table_jobs.stored_values(change_log(spark, CHANGES[:3]))
    batch = change_log(spark, CHANGES[3:] + [("a", "old", 1)])
    merged = tables.merge_latest_values(stored, batch)
    assert {r.key: r.value for r in tables.live_values(merged).collect()} == {"a": "y", "c": "y"}
    again = tables.merge_latest_values(merged, batch)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_merges_equal_the_whole_log_however_it_is_split(spark):
    """Random logs, deletes and equal offsets in two partitions included, arrive in
    random order and batches."""
    from conftest import envelope_rows

    draw = random.Random(8)
    for _ in range(8):
        positions = draw.sample([(p, o) for p in (0, 1) for o in range(20)], 30)
        rows = [(f"k{draw.randrange(6)}", draw.choice([None, "", "A", "B"]), "t", p, o) for p, o in positions]
        cuts = sorted(draw.sample(range(31), 2))
        merged = table_jobs.stored_values(envelope_rows(spark, rows[: cuts[0]]))
        for part in (rows[cuts[0] : cuts[1]], rows[cuts[1] :], rows[: cuts[1]]):
            merged = tables.merge_latest_values(merged, envelope_rows(spark, part))
        expected = {}
        for key, value, _, p, o in sorted(rows, key=lambda r: (r[4], r[3])):
            expected[key] = (value, p, o)
        live = [(k, *rest) for k, rest in expected.items() if rest[0] is not None]
        assert sorted(map(tuple, tables.live_values(merged).collect())) == sorted(live)


def test_a_deleted_key_is_not_revived_by_an_older_record(spark):
    stored = table_jobs.stored_values(change_log(spark, [("a", "x", 1), ("a", None, 10)]))
    merged = tables.merge_latest_values(stored, change_log(spark, [("a", "late", 5)]))
    assert tables.live_values(merged).isEmpty() and merged.first().offset == 10


def test_data_folder_laws(spark, sf001):
    table = table_jobs.latest_value_table(spark, sf001)
    assert sorted(table_jobs.merge_keyed_changes(spark, sf001).collect()) == sorted(table.collect())
    counts = {r.value: r["count"] for r in table_jobs.table_group_counts(spark, sf001).collect()}
    assert sum(counts.values()) == table.count()
    changelog = table_jobs.table_group_changelog(spark, sf001)
    last = changelog.groupBy("value").agg(F.max_by("count", F.struct("offset", "partition", "step")).alias("c"))
    assert {r.value: r.c for r in last.collect()} == counts
    log = table_jobs.changes(spark, sf001)
    compacted = tables.compact_log(log)
    assert sorted(tables.latest_value_table(compacted).collect()) == sorted(table.collect())


def test_publish_changelog_rebuilds_counts(spark, sf001):
    from logweave.functions.codecs import bytes_to_count

    published = table_jobs.publish_changelog(spark, sf001)
    ranks = published.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("m")).collect()
    assert all(r.m == r.n - 1 for r in ranks)
    last = published.groupBy("key").agg(F.max_by("value", "offset").alias("v"))
    rebuilt = {bytes(r.key).decode(): r.c for r in last.select("key", bytes_to_count("v").alias("c")).collect()}
    counts = {r.value: r["count"] for r in table_jobs.table_group_counts(spark, sf001).collect()}
    assert rebuilt == {k: v for k, v in counts.items() if k in rebuilt}
    assert set(rebuilt) <= set(counts)


def test_keys_with_different_invalid_bytes_stay_apart_in_merges(spark):
    from conftest import envelope_rows

    from logweave.operators import tables

    # Made-up keys that are not valid UTF-8 and decode to the same text.
    first = envelope_rows(spark, [(b"k\xff", "A", "t", 0, 1), (b"k\xfe", "B", "t", 0, 2)])
    later = envelope_rows(spark, [(b"k\xff", "C", "t", 0, 3), (b"k\xfe", None, "t", 0, 4)])
    stored = table_jobs.stored_values(first)
    merged = tables.live_values(tables.merge_latest_values(stored, later), key_bytes=True)
    assert [(bytes(r.key), r.value, r.offset) for r in merged.collect()] == [(b"k\xff", "C", 3)]
    whole = tables.latest_value_table(first.union(later), key_bytes=True)
    assert sorted(merged.collect()) == sorted(whole.collect())
