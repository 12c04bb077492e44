"""Repairing quarantined amounts, on made-up records."""

import random
from decimal import Decimal

from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.operators import balances, transactions
from logweave.operators.repairs import replay_rejects, whole_number
from logweave.sinks import VersionedTables

TIME = '"time":"2026-03-02T00:00:00Z"'


def exact(text):
    """The value of a JSON number by decimal arithmetic; null unless whole and 64 bits."""
    value = Decimal(text)
    if value.is_zero():
        return 0
    if value.adjusted() > 20 or value != value.to_integral_value():
        return None
    return int(value) if -(2**63) <= value < 2**63 else None


def test_whole_numbers_in_any_notation(spark):
    draw = random.Random(5)
    numbers = ["5.0", "5.5", "-0.0", "0e9999", "1e400", "9223372036854775807.0", "-9223372036854775808",
               "9223372036854775808", "1.2e1", "120e-1", "125e-1", "0.00001e5", "5." + "0" * 60, "5." + "0" * 60 + "1"]
    for _ in range(500):
        digits = "".join(draw.choice("0019") for _ in range(draw.randrange(1, 22))).lstrip("0") or "0"
        fraction = draw.choice(["", "." + "".join(draw.choice("005") for _ in range(draw.randrange(1, 6)))])
        numbers.append(draw.choice(["", "-"]) + digits + fraction + draw.choice(["", f"e{draw.randrange(-22, 22)}"]))
    # No exponent is too long to read.
    others = ["1e99999999999999999999", "", "five", "05", "+5", "5.", ".5", " 5", "5 ", "5\n", "1e", "0x5", "NaN", "5,0", None]
    table = spark.createDataFrame([(n,) for n in numbers + others], "n string").select("n", whole_number(F.col("n")))
    rows = table.collect()
    assert [tuple(r) for r in rows] == [(n, exact(n)) for n in numbers] + [(n, None) for n in others]


def test_replay_moves_repairable_records_once(spark, workdir):
    bodies = {
        "accepted": '{"amount":7,%s}', "text": '{"amount":"5",%s}', "fraction": '{"amount":5.0,%s}',
        "both": '{"amount":"5.0",%s}', "half": '{"amount":5.5,%s}', "empty": '{"amount":"",%s}',
        "word": '{"amount":"five",%s}', "list": '{"amount":[5],%s}', "name": '{"name":1,"amount":"5",%s}',
    }
    rows = [("a", body % TIME, "t", 0, i) for i, body in enumerate(bodies.values())]
    rows += [("a", '{"amount":"5","time":"soon"}', "t", 0, 50), (None, bodies["text"] % TIME, "t", 0, 51),
             ("big", '{"x":{"amount":1},"amount":9007199254740993.0,%s}' % TIME, "t", 0, 54),
             ("big", '{"amount":9007199254740993e0,%s}' % TIME, "t", 0, 55),
             ("big", '{"amount":1.00000000000000000000000001,%s}' % TIME, "t", 0, 56),
             ("new", bodies["both"] % TIME.replace("2026", "1960"), "t", 0, 52), ("a", None, "t", 0, 53)]
    log = envelope_rows(spark, rows * 2)
    stored = VersionedTables(spark, f"{workdir}/stored", ["balances", "rejects"])
    stored.create({
        "balances": balances.account_balances(transactions.decode_transactions(log)),
        "rejects": transactions.transaction_rejects(log),
    })
    before = stored.current()["rejects"].count()
    assert replay_rejects(stored, "one") and not replay_rejects(stored, "one") and stored.version() == 1
    for batch in ("two", "three"):
        now = stored.current()
        found = {r.key: (r["count"], r.balance, r.time.isoformat()[:10]) for r in now["balances"].collect()}
        assert found == {"a": (4, 22, "2026-03-02"), "new": (1, 5, "1970-01-01"),
                         "big": (2, 2 * 9007199254740993, "2026-03-02")}
        left = {r.offset for r in now["rejects"].collect()}
        assert left == {4, 5, 6, 7, 8, 50, 51, 53, 56} and before == len(left) + 6
        assert replay_rejects(stored, batch)
