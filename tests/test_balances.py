import json
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweave.operators import balances, transactions
from logweave.plans import ledger as ledger_jobs
from conftest import envelope_rows


def payload(name, amount, time, pretty=True):
    body = {"name": name, "amount": amount, "time": time}
    return json.dumps(body, indent=2 if pretty else None)


# Transactions of three accounts, including an offset time, a zero amount, a
# late negative one and one before the epoch.
TXNS = [
    ("john", payload("john", 10, "2021-01-01T00:00:00Z"), 0),
    ("smith", payload("smith", 99, "2021-01-01T05:30:01.5+05:30"), 1),
    ("john", payload("john", 0, "2021-01-01T00:00:02Z", pretty=False), 2),
    ("john", payload("john", -25, "2020-12-31T00:00:00Z"), 3),
    ("peter", payload("peter", 7, "1969-12-31T00:00:00Z"), 4),
]


def ledger_log(spark, rows):
    return envelope_rows(spark, [(k, v, "bank", 0, o) for k, v, o in rows])


def ts(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def test_running_and_final_balances(spark):
    txns = transactions.decode_transactions(ledger_log(spark, TXNS))
    running = balances.running_balances(txns).orderBy("offset").collect()
    got = [(r.key, r["count"], r.balance, r.time) for r in running]
    assert got == [
        ("john", 1, 10, ts("2021-01-01T00:00:00Z")),
        ("smith", 1, 99, ts("2021-01-01T00:00:01.5Z")),
        ("john", 2, 10, ts("2021-01-01T00:00:02Z")),
        ("john", 3, -15, ts("2021-01-01T00:00:02Z")),
        ("peter", 1, 7, ts("1970-01-01T00:00:00Z")),
    ]
    final = {r.key: (r["count"], r.balance, r.time) for r in balances.account_balances(txns).collect()}
    assert final == {
        "john": (3, -15, ts("2021-01-01T00:00:02Z")),
        "smith": (1, 99, ts("2021-01-01T00:00:01.5Z")),
        "peter": (1, 7, ts("1970-01-01T00:00:00Z")),
    }


def test_legacy_time_reads_seconds_as_millis(spark):
    txns = transactions.decode_transactions(ledger_log(spark, TXNS))
    got = {r.key: r.time for r in balances.account_balances_legacy_time(txns).collect()}
    assert got == {
        "john": ts("1970-01-19T15:04:19.202Z"),
        "smith": ts("1970-01-19T15:04:19.201Z"),
        "peter": ts("1970-01-01T00:00:00Z"),
    }


def test_reject_reasons(spark):
    # Made-up ledger payloads, one per reject rule.
    rows = [
        (None, payload("x", 1, "2021-01-01T00:00:00Z"), 0),
        ("k", None, 1),
        ("k", "{bad", 2),
        ("k", b"\xff\xfe{}", 3),
        ("k", '{"name": "k", "amount": "5", "time": "2021-01-01T00:00:00Z"}', 4),
        ("k", '{"name": "k", "amount": 5.0, "time": "2021-01-01T00:00:00Z"}', 5),
        ("k", '{"name": "k", "amount": 99999999999999999999, "time": "2021-01-01T00:00:00Z"}', 6),
        ("k", '{"name": "k", "amount": 5}', 7),
        ("k", '{"name": "k", "amount": 5, "time": null}', 8),
        ("k", '{"name": "k", "amount": 5, "time": "2021-02-30T00:00:00Z"}', 9),
        ("k", '{"name": "k", "amount": 5, "time": "2021-01-01 00:00:00"}', 10),
        ("k", '{"name": "K ", "time": "2021-01-01T00:00:00.123456789+01:00", "channel": "atm"}', 11),
        ("k", '[1, 2]', 12),
    ]
    log = ledger_log(spark, rows)
    reasons = {r.offset: r.reason for r in transactions.transaction_rejects(log).collect()}
    assert reasons == {
        0: "null_key",
        1: "null_value",
        2: "bad_json",
        3: "bad_json",
        4: "bad_amount",
        5: "bad_amount",
        6: "bad_amount",
        7: "bad_time",
        8: "bad_time",
        9: "bad_time",
        10: "bad_time",
        12: "bad_json",
    }
    accepted = transactions.decode_transactions(log).collect()
    assert [(r.offset, r.amount, r.name, r.time) for r in accepted] == [
        (11, 0, "K ", ts("2020-12-31T23:00:00.123456Z"))
    ]
    mismatches = balances.account_name_mismatches(transactions.decode_transactions(log)).collect()
    assert [(r.offset, r.name) for r in mismatches] == [(11, "K ")]


def test_redelivered_records_count_once(spark):
    rows = TXNS + [TXNS[0]]
    txns = transactions.decode_transactions(ledger_log(spark, rows))
    final = {r.key: r["count"] for r in balances.account_balances(txns).collect()}
    assert final["john"] == 3


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def brute_transactions(path):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(path).to_pylist()}
    out = {}
    for ident, r in records.items():
        if r["key"] is None or r["value"] is None:
            continue
        try:
            body = json.loads(r["value"].decode("utf-8"))
        except Exception:
            continue
        if not isinstance(body, dict):
            continue
        amount = body.get("amount")
        if amount is not None and not (type(amount) is int and -(2**63) <= amount < 2**63):
            continue
        t = body.get("time")
        if not isinstance(t, str) or not ISO.match(t):
            continue
        try:
            when = ts(re.sub(r"(\.\d{6})\d+", r"\1", t))
        except ValueError:
            continue
        out[ident] = (r["key"].decode("utf-8", "replace"), amount or 0, when)
    return out


def test_data_folder_balances_match_brute_force(spark, sf001):
    txns = brute_transactions(os.path.join(sf001, "ledger_records.parquet"))
    expected = {}
    for ident in sorted(txns, key=lambda i: (i[2], i[1])):
        key, amount, when = txns[ident]
        c, b, t = expected.get(key, (0, 0, ts("1970-01-01T00:00:00Z")))
        expected[key] = (c + 1, b + amount, max(t, when))
    got = {r.key: (r["count"], r.balance, r.time) for r in ledger_jobs.account_balances(spark, sf001).collect()}
    assert got == expected
    running = ledger_jobs.running_balances(spark, sf001)
    assert running.count() == len(txns)
    last = running.groupBy("key").agg(F.max_by(F.struct("count", "balance", "time"), F.struct("offset", "partition")).alias("r"))
    assert {r.key: (r.r["count"], r.r.balance, r.r.time) for r in last.collect()} == expected
    assert sorted(ledger_jobs.merge_balance_snapshot(spark, sf001).collect()) == sorted(
        ledger_jobs.account_balances(spark, sf001).collect()
    )


def test_overdrawn_and_late_match_brute_force(spark, sf001):
    txns = brute_transactions(os.path.join(sf001, "ledger_records.parquet"))
    state, late, overdrawn = {}, set(), {}
    for ident in sorted(txns, key=lambda i: (i[2], i[1])):
        key, amount, when = txns[ident]
        bal, seen, low, first = state.get(key, (0, None, None, None))
        if seen is not None and when < seen:
            late.add(ident)
        bal += amount
        low = bal if low is None else min(low, bal)
        if bal < 0 and first is None:
            first = (ident[1], ident[2])
        state[key] = (bal, when if seen is None else max(seen, when), low, first)
    for key, (bal, _, low, first) in state.items():
        if first is not None:
            overdrawn[key] = (first[0], first[1], low, bal)
    got_late = {(r.topic, r.partition, r.offset) for r in ledger_jobs.late_transactions(spark, sf001).collect()}
    assert got_late == late
    got = {
        r.key: (r.first_partition, r.first_offset, r.min_balance, r.final_balance)
        for r in ledger_jobs.overdrawn_accounts(spark, sf001).collect()
    }
    assert got == overdrawn


def test_encoded_balances_decode_back(spark, sf001):
    encoded = ledger_jobs.encode_balances_json(spark, sf001)
    decoded = encoded.select(
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), "count BIGINT, balance BIGINT, time STRING").alias("v"),
    ).select("key", "v.count", "v.balance", F.to_timestamp("v.time").alias("time"))
    assert sorted(decoded.collect()) == sorted(ledger_jobs.account_balances(spark, sf001).collect())


def test_quantiles_within_rank_bound(spark, sf001):
    values = sorted(r.balance for r in ledger_jobs.account_balances(spark, sf001).collect())
    n = len(values)
    for r in ledger_jobs.approx_balance_quantiles(spark, sf001).collect():
        below = sum(1 for v in values if v < r.balance)
        at_or_below = sum(1 for v in values if v <= r.balance)
        assert below - 0.01 * n <= r.q * n <= at_or_below + 0.01 * n


def test_custom_fold_matches_running_peak(spark, sf001):
    from logweave.streaming.jobs import custom_fold_by_key

    running = ledger_jobs.running_balances(spark, sf001)
    peak = running.groupBy("key").agg(
        F.max("count").alias("count"),
        F.max_by("balance", F.struct("offset", "partition")).alias("balance"),
        F.greatest(F.max("balance"), F.lit(0).cast("bigint")).alias("peak_balance"),
    )
    assert sorted(custom_fold_by_key(spark, sf001).collect()) == sorted(peak.collect())


def test_split_fold_derives_rows_once_and_combines_hot_keys_only(spark):
    from logweave.operators.fold import PEAK_SEED, PEAK_STATE, fold_by_key, peak_combine, peak_step
    from logweave.operators.running import HOT_GROUP_ROWS_CONF

    derived, combined = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def amount(batches):
        for pdf in batches:
            derived.add(len(pdf))
            yield pdf.assign(amount=pdf["offset"] % 7 - 3)

    def combine(earlier, later):
        combined.add(1)
        return peak_combine(earlier, later)

    # Key 0 has 300 rows over three slices of positions, keys 1 to 50 and the missing key two each.
    rows = [(0, i * 600) for i in range(300)] + [(k, i) for k in [*range(1, 51), None] for i in (5, 6)]
    plain = spark.createDataFrame(rows, "key long, offset long").repartition(3)
    txns = plain.mapInPandas(amount, "key long, offset long, amount long")
    spark.conf.set(HOT_GROUP_ROWS_CONF, "100")
    try:
        found = fold_by_key(txns, "key", ["offset"], PEAK_SEED, peak_step, PEAK_STATE, combine=combine)
        found = {r.key: tuple(r)[1:] for r in found.collect()}
    finally:
        spark.conf.unset(HOT_GROUP_ROWS_CONF)
    acc = PEAK_SEED
    for i in range(300):
        acc = peak_step(acc, {"amount": i * 600 % 7 - 3})
    assert found == {0: acc} | {k: (2, 5, 5) for k in [*range(1, 51), None]}
    assert (derived.value, combined.value) == (len(rows), 3)


def test_hot_accounts_sliced_on_real_data(spark, sf001):
    """With a low threshold the clearing account is cut into position slices;
    the results must not change."""
    from logweave.operators.running import HOT_GROUP_ROWS_CONF

    txns = ledger_jobs.decode_transactions(spark, sf001)
    whole_running = sorted(balances.running_balances(txns).collect())
    whole_late = sorted(balances.late_transactions(txns).collect())
    spark.conf.set(HOT_GROUP_ROWS_CONF, "500")
    try:
        hot = txns.groupBy("key").count().where("count > 500").count()
        assert hot >= 1
        assert sorted(balances.running_balances(txns).collect()) == whole_running
        assert sorted(balances.late_transactions(txns).collect()) == whole_late
    finally:
        spark.conf.unset(HOT_GROUP_ROWS_CONF)


def test_daily_statements_carry_the_balance_over(spark):
    rows = [("a", 5, "2026-03-02T23:59:59Z"), ("a", -9, "2026-03-01T00:00:00Z"), ("a", 0, "2026-03-04T00:00:00Z"),
            ("a", 2, "2026-03-02T00:00:00Z"), ("b", 1, "1969-12-31T23:00:00Z")]
    txns = spark.createDataFrame(rows, "key string, amount long, time string").selectExpr("key", "amount", "timestamp(time) AS time")
    found = balances.daily_statements(txns).orderBy("key", "day").collect()
    assert [(r.key, str(r.day), *r[2:]) for r in found] == [
        ("a", "2026-03-01", 1, 0, 0, -9, -9), ("a", "2026-03-02", 2, -9, 7, 0, -2),
        ("a", "2026-03-04", 1, -2, 0, 0, -2), ("b", "1969-12-31", 1, 0, 1, 0, 1),
    ]
