"""Payloads that are nearly transactions, made up for this test, and why they are turned down."""

import pytest
from conftest import envelope_rows

from logweave.operators.transactions import decode_transactions, transaction_rejects

TIME = '"time": "2026-03-01T00:00:00Z"'
GOOD = '{"name": "a", "amount": 5, ' + TIME + "}"

CASES = [
    (GOOD, None),
    ("\n " + GOOD.replace(",", ",\n") + "\n", None),
    ("{" + TIME + "}", None),
    ('{"name": null, "amount": null, "tags": ["x", {"y": []}], ' + TIME + "}", None),
    (GOOD + " trailing", "bad_json"),
    (GOOD + GOOD, "bad_json"),
    (GOOD + "," + GOOD, "bad_json"),
    (GOOD + "] x", "bad_json"),
    (GOOD + "} x", "bad_json"),
    ("[" + GOOD + "]", "bad_json"),
    (GOOD.replace('"', "'"), "bad_json"),
    (GOOD.replace('"a"', "5"), "bad_json"),
    (GOOD.replace("5", "NaN"), "bad_json"),
    ("{bad", "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    (GOOD.replace("5", '"5"'), "bad_amount"),
    (GOOD.replace("5", "5.0"), "bad_amount"),
    (GOOD.replace("5", "5e0"), "bad_amount"),
    (GOOD.replace("5", "9223372036854775808"), "bad_amount"),
    (GOOD.replace('Z"', 'Z\\n"'), "bad_time"),
    ('{"amount": 5, "time": 7}', "bad_time"),
    ('{"amount": 5}', "bad_time"),
]


@pytest.fixture(scope="module")
def outcome(spark):
    log = envelope_rows(spark, [("k", value, "t", 0, i) for i, (value, _) in enumerate(CASES)])
    rejected = {r.offset: r.reason for r in transaction_rejects(log).collect()}
    accepted = {r.offset for r in decode_transactions(log).collect()}
    return accepted, rejected


def test_each_payload_has_one_outcome_with_its_reason(outcome):
    accepted, rejected = outcome
    assert accepted.isdisjoint(rejected) and len(accepted) + len(rejected) == len(CASES)
    got = [(value, rejected.get(i)) for i, (value, _) in enumerate(CASES)]
    assert got == CASES
