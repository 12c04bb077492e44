"""Properties of change-log tables on random logs, against a plain Python model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators import tables
from conftest import envelope_rows

changes = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "A", "a "]),
        st.one_of(st.none(), st.sampled_from(["RED", "red", "", "BLUE"])),
        st.integers(0, 2),
        st.integers(0, 30),
    ),
    min_size=1,
    max_size=30,
    unique_by=lambda r: (r[2], r[3]),
)


def model(rows):
    latest = {}
    for key, value, partition, offset in sorted(rows, key=lambda r: (r[3], r[2])):
        latest[key] = (value, partition, offset)
    return {k: v for k, v in latest.items() if v[0] is not None}


def log_of(spark, rows, copies=False):
    built = [(k, v, "prefs", p, o) for k, v, p, o in rows]
    if copies:
        built = built + built[::2]
    return envelope_rows(spark, built)


@settings(max_examples=6, deadline=None)
@given(changes, st.integers(1, 5))
def test_change_log_laws(spark, rows, spread):
    log = log_of(spark, rows, copies=True).repartition(spread)
    table = {r.key: (r.value, r.partition, r.offset) for r in tables.latest_value_table(log).collect()}
    assert table == model(rows)
    compacted = tables.compact_log(log)
    assert sorted(tables.latest_value_table(compacted).collect()) == sorted(tables.latest_value_table(log).collect())
    counts = {r.value: r["count"] for r in tables.table_group_counts(log).collect()}
    assert sum(counts.values()) == len(table)
    assert all(c >= 0 for c in counts.values())
    assert set(counts) == {v for _, v, _, _ in rows if v is not None}
    changelog = tables.table_group_changelog(log)
    assert changelog.where(F.col("count") < 0).count() == 0
    last = changelog.groupBy("value").agg(F.max_by("count", F.struct("offset", "partition", "step")).alias("c"))
    assert {r.value: r.c for r in last.collect()} == counts
