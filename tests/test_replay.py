"""The balance job fed in slices of record time, on made-up transactions."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.sinks.files import write_table
from logweave.streaming import jobs
from logweave.streaming.replay import replay_in_slices

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def ledger(spark, rows):
    """(account, amount, offset, day) as ledger records."""
    return envelope_rows(spark, [
        (key, None if amount is None else json.dumps({"amount": amount, "time": "2026-03-01T00:00:00Z"}), "ledger", 0,
         offset, START + day * DAY)
        for key, amount, offset, day in rows
    ])


ROWS = [("a", 5, 0, 0), ("b", 1, 1, 0), ("a", -5, 2, 3), ("a", 5, 0, 3), ("c", None, 3, 3), ("d", 2, 4, 6),
        ("b", 1, 1, 6), ("a", 9, 5, 8), ("a", "5", 6, 8)]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    spark.conf.set("spark.logweave.statePartitions", "2")
    yield
    spark.conf.unset("spark.logweave.statePartitions")


@pytest.mark.parametrize("days", [[3, 6], [1, 2, 7], []])
def test_update_log_holds_changed_accounts_with_their_totals(spark, workdir, days):
    write_table(ledger(spark, ROWS), f"{workdir}/ledger_records.parquet")
    bounds = [START + day * DAY for day in days]
    expected, totals, seen = {}, {}, set()
    for batch in range(len(days) + 1):
        low, high = ([-1, *days, 99][batch], [*days, 99][batch])
        for key, amount, offset, day in ROWS:
            if low <= day < high and isinstance(amount, int) and offset not in seen:
                seen.add(offset)
                count, balance = totals.get(key, (0, 0))
                totals[key] = expected[batch, key] = (count + 1, balance + amount)
    found = {}
    for row in jobs.balance_updates_log(spark, workdir, bounds).collect():
        value = json.loads(bytes(row.value))
        found[row.batch, bytes(row.key).decode()] = (value["count"], value["balance"])
    assert found == expected
    if days:
        changes = {r.key: (r.old_count, r.new_count) for r in jobs.balance_state_changes(spark, workdir, bounds).collect()}
        first = {key: n for (batch, key), (n, _) in expected.items() if batch == 0}
        assert changes == {k: (first.get(k), n) for k, (n, _) in totals.items() if n != first.get(k)}


def test_a_failed_slice_is_written_once(spark, workdir, monkeypatch):
    run, failed = [], []
    writer = jobs.batch_folder_writer

    def flaky(path, transform=None):
        def write(batch, batch_id):
            writer(path, transform)(batch, batch_id)
            if batch_id == 1 and not failed:
                failed.append(path)
                raise RuntimeError("made-up failure after the write")
        return write

    monkeypatch.setattr(jobs, "batch_folder_writer", flaky)

    def job(stream):
        run.append(stream)
        start = lambda: jobs.start_account_balances(stream, f"{workdir}/cp", f"{workdir}/out", f"{workdir}/rejects")
        try:
            start()
        except Exception:
            start()

    replay_in_slices(ledger(spark, ROWS), [START + 3 * DAY], f"{workdir}/inbox", job)
    out = spark.read.parquet(f"{workdir}/out")
    assert failed and len(run) == 2
    keys = [(r.batch_id, bytes(r.key).decode()) for r in out.collect()]
    assert sorted(keys) == [(0, "a"), (0, "b"), (1, "a"), (1, "d")]
    assert spark.read.parquet(f"{workdir}/rejects").agg(F.count_distinct("offset"), F.count("*")).first() == (2, 2)
