"""Splitting records, on made-up bundles."""

from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.operators import split

GOOD = '{"amount":%d,"time":"2026-03-02T00:00:00Z"}'


def test_invalid_parts_are_left_out_alone(spark):
    bundle = f'[{GOOD % 1}, {{"amount":5.5}}, null, 7, {GOOD % 2}]'
    rows = [("a", bundle, "t", 0, 3)] * 2 + [("b", GOOD % 9, "t", 0, 4), ("b", "[]", "t", 0, 5), ("b", None, "t", 0, 6),
                                             ("c", f"[{GOOD % 1}", "t", 0, 7)]
    parts = split.split_transactions(envelope_rows(spark, rows))
    found = [(r.key, r.offset, r.position, r.amount) for r in split.valid_parts(parts).collect()]
    assert sorted(found) == [("a", 3, 0, 1), ("a", 3, 4, 2), ("b", 4, 0, 9)]
    left = [(r.offset, r.position, r.reason) for r in split.invalid_parts(parts).collect()]
    assert sorted(left) == [(3, 1, "bad_amount"), (3, 2, "null_value"), (3, 3, "bad_json"), (6, 0, "null_value"),
                            (7, 0, "bad_json")]


def test_functions_of_the_user(spark):
    log = envelope_rows(spark, [("a", "x|yy||z", "t", 0, 1), ("b", None, "t", 0, 2), ("c", "w", "t", 0, 3)])
    expected = [("a", 0, "x"), ("a", 1, "yy"), ("a", 2, ""), ("a", 3, "z"), ("c", 0, "w")]
    by_column = split.split_records(log, lambda value: F.split(value.cast("string"), r"\|"))

    def parts(value: bytes):
        yield from value.split(b"|")

    for found in (by_column, split.split_records(log, parts, python=True)):
        assert sorted((bytes(r.key).decode(), r.position, bytes(r.value).decode()) for r in found.collect()) == expected
        assert set(found.columns) == {*log.columns, "position"}
