import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators.running import number_within, position_bucket, previous_value, running_totals


def naive(rows):
    """Running sum/max, prior max and previous value per group, computed in Python."""
    out, state = {}, {}
    for g, off, part, x in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        s, m, prev, n = state.get(g, (0, None, None, 0))
        prior = m
        s += x
        m = x if m is None else max(m, x)
        out[(g, off, part)] = (s, m, prior, prev, n > 0, n)
        state[g] = (s, m, x, n + 1)
    return out


def check(spark, rows, width, hot_rows=None):
    df = spark.createDataFrame(rows, "g string, offset bigint, partition int, x bigint")
    order = ["offset", "partition"]
    bucket = position_bucket("offset", width)
    totals = running_totals(
        df, ["g"], order, bucket, sums={"s": F.col("x")}, maxes={"m": F.col("x")}, prior_maxes={"p": F.col("x")},
        hot_rows=hot_rows,
    )
    prev = previous_value(df, ["g"], order, bucket, "x", hot_rows=hot_rows)
    numbered = number_within(df, ["g"], order, bucket, hot_rows=hot_rows)
    expected = naive(rows)
    for r in totals.collect():
        s, m, prior, _, _, _ = expected[(r.g, r.offset, r.partition)]
        assert (r.s, r.m, r.p) == (s, m, prior)
    for r in prev.collect():
        _, _, _, p, has, _ = expected[(r.g, r.offset, r.partition)]
        assert (r.previous, r.has_previous) == (p, has)
    for r in numbered.collect():
        assert r.position == expected[(r.g, r.offset, r.partition)][5]


def test_hot_group_spans_many_buckets(spark):
    rng = random.Random(3)
    rows = []
    for off in range(400):
        # One group takes most rows, as a clearing account would.
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        for part in range(rng.choice([1, 2])):
            rows.append((g, off * rng.choice([1, 1, 5]), part, rng.randint(-50, 50)))
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())
    # Only the hot group is cut into buckets; the others stay whole.
    check(spark, rows, width=7, hot_rows=100)
    check(spark, rows, width=7, hot_rows=None)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.integers(0, 2), st.integers(-9, 9)),
        min_size=1,
        max_size=40,
        unique_by=lambda r: (r[0], r[1], r[2]),
    ),
    st.sampled_from([1, 4, 1000]),
)
def test_matches_naive_for_any_bucket_width(spark, rows, width):
    check(spark, rows, width)
