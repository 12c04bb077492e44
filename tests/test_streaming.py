import os
import random

import pytest
from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.operators import balances, running, tables, transactions
from logweave.plans import choices as choice_jobs
from logweave.plans import ledger as ledger_jobs
from logweave.plans import tables as table_jobs
from logweave.sources.logs import ENVELOPE
from logweave.streaming import carried, jobs
from logweave.streaming.runner import batch_folder_writer, latest_per_key, read_batches, run_available


def split_files(spark, folder, name, out, pieces=3, by_offset=True):
    """Write a log dump as ``pieces`` files: in offset order (log order) or at random."""
    df = spark.read.schema(ENVELOPE).parquet(os.path.join(folder, f"{name}.parquet"))
    if by_offset:
        bounds = df.approxQuantile("offset", [i / pieces for i in range(1, pieces)], 0.0)
        edges = [-1] + [int(b) for b in bounds] + [1 << 62]
        parts = [df.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1])) for i in range(pieces)]
    else:
        parts = df.randomSplit([1.0] * pieces, seed=11)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{out}/staging/{i}")
    return [f"{out}/staging/{i}" for i in range(pieces)]


def grow(spark, src, dst, i):
    spark.read.parquet(src).coalesce(1).write.mode("overwrite").parquet(f"{dst}/part{i}")


def stream(spark, path):
    return spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)


def test_balances_exactly_once_across_restarts_and_failure(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "ledger_records", workdir, by_offset=False)
    inbox, sink, cp = f"{workdir}/inbox", f"{workdir}/out", f"{workdir}/cp"
    failed = {"done": False}

    def flaky(batch, batch_id):
        batch_folder_writer(sink)(batch, batch_id)
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("injected failure after the sink write")

    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        updates = jobs.balance_updates(stream(spark, inbox))
        try:
            run_available(updates, cp, flaky)
        except Exception:
            run_available(jobs.balance_updates(stream(spark, inbox)), cp, flaky)
    # Every input file again, as a redelivery of the whole dump.
    grow(spark, os.path.join(sf001, "ledger_records.parquet"), inbox, 99)
    run_available(jobs.balance_updates(stream(spark, inbox)), cp, flaky)
    assert failed["done"]
    final = latest_per_key(read_batches(spark, sink), ["key"])
    expected = ledger_jobs.account_balances(spark, sf001)
    assert sorted(final.collect()) == sorted(expected.collect())
    state = jobs.balance_state_table(spark, cp)
    assert sorted(state.collect()) == sorted(expected.collect())


def test_running_balances_stream_equals_batch(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "ledger_records", workdir)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        jobs.start_running_balances(stream(spark, inbox), f"{workdir}/cp", f"{workdir}/out")
    got = read_batches(spark, f"{workdir}/out/rows").drop("batch_id")
    assert sorted(got.collect()) == sorted(ledger_jobs.running_balances(spark, sf001).collect())


def test_latest_value_table_any_order(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "preference_changes", workdir, by_offset=False)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(reversed(pieces)):
        grow(spark, piece, inbox, i)
        updates = jobs.latest_value_updates(stream(spark, inbox))
        run_available(updates, f"{workdir}/cp", batch_folder_writer(f"{workdir}/out"))
    table = latest_per_key(read_batches(spark, f"{workdir}/out"), ["key"]).where(F.col("value").isNotNull())
    got = table.select(F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset")
    assert sorted(got.collect()) == sorted(table_jobs.latest_value_table(spark, sf001).collect())


def test_group_counts_stream_equals_batch(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "preference_changes", workdir, by_offset=False)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        changes = jobs.keyed_changes(stream(spark, inbox))
        counts = jobs.start_retracting_counts(changes, f"{workdir}/cp", f"{workdir}/out")
    updates = read_batches(spark, f"{workdir}/out/counts/changes")
    assert updates.where(F.col("count") < 0).count() == 0
    got = {r.value: r["count"] for r in counts.latest(spark).collect()}
    assert got == {r.value: r["count"] for r in table_jobs.table_group_counts(spark, sf001).collect()}


def test_choice_changelog_stream_equals_batch(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "vote_records", workdir)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        jobs.start_value_changelog(jobs.choice_changes(stream(spark, inbox)), f"{workdir}/cp", f"{workdir}/out")
    got = spark.read.parquet(f"{workdir}/out/rows").drop("batch_id")
    assert sorted(got.collect()) == sorted(choice_jobs.favourite_choice_changelog(spark, sf001).collect())


def test_registered_streaming_queries_equal_batch(spark, sf001):
    assert sorted(jobs.favourite_choice_counts_streaming(spark, sf001).collect()) == sorted(
        choice_jobs.favourite_choice_counts(spark, sf001).collect()
    )
    assert sorted(jobs.read_balance_state(spark, sf001).collect()) == sorted(
        ledger_jobs.account_balances(spark, sf001).collect()
    )


def test_published_changelog_stream_equals_batch(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "preference_changes", workdir)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        jobs.start_publish_changelog(stream(spark, inbox), f"{workdir}/cp", f"{workdir}/out")
    rows = spark.read.parquet(f"{workdir}/out/rows").drop("batch_id")
    assert sorted(rows.collect()) == sorted(table_jobs.table_group_changelog(spark, sf001).collect())
    published = spark.read.parquet(f"{workdir}/out/published").drop("batch_id")
    assert sorted(published.collect()) == sorted(table_jobs.publish_changelog(spark, sf001).collect())


def test_keyed_balance_log_keeps_order_across_batches(spark, sf001, workdir):
    pieces = split_files(spark, sf001, "ledger_records", workdir)
    inbox = f"{workdir}/inbox"
    for i, piece in enumerate(pieces):
        grow(spark, piece, inbox, i)
        jobs.start_keyed_balance_log(stream(spark, inbox), f"{workdir}/cp", f"{workdir}/out")
    published = spark.read.parquet(f"{workdir}/out/published").drop("batch_id")
    expected = ledger_jobs.keyed_balance_updates(spark, sf001)
    assert sorted(published.collect()) == sorted(expected.collect())


def busy_ledger(spark, amounts, first=0, time="2026-03-01T00:00:00Z"):
    """Made-up transactions: nearly all of one account, spread over two partitions."""
    rows = [
        ("rare" if i % 40 == 7 else "busy", f'{{"amount":{amount},"time":"{time}"}}', "ledger", i % 2, i // 2)
        for i, amount in enumerate(amounts, first)
    ]
    return envelope_rows(spark, rows)


def test_busy_keys_are_sliced_in_every_micro_batch(spark, workdir, monkeypatch):
    """Slices of 16 positions, and a table of carried totals rewritten every second batch."""
    monkeypatch.setattr(running, "BUCKET_WIDTH", 16)
    monkeypatch.setattr(running.position_bucket, "__defaults__", ("offset", 16))
    monkeypatch.setattr(carried, "WHOLE_EVERY", 2)
    spark.conf.set(running.HOT_GROUP_ROWS_CONF, "20")
    slices = []
    cut = running._sliced

    def recorded(df, by, bucket, hot_rows):
        rows = cut(df, by, bucket, hot_rows)
        slices.append(rows.groupBy(*by, running._B).count().agg(F.max("count")).first()[0])
        return rows

    monkeypatch.setattr(running, "_sliced", recorded)
    draw = random.Random(1)
    amounts = [draw.randrange(-90, 99) for _ in range(600)]
    try:
        for i in range(5):
            busy_ledger(spark, amounts[i * 120 : i * 120 + 120], i * 120).write.parquet(f"{workdir}/in/{i}")
            jobs.start_running_balances(stream(spark, f"{workdir}/in"), f"{workdir}/cp", f"{workdir}/out")
            keyed = jobs.keyed_changes(stream(spark, f"{workdir}/in"))
            jobs.start_value_changelog(keyed, f"{workdir}/cp-v", f"{workdir}/changes")
        # 16 offsets of two partitions; per value up to two steps for each.
        assert max(slices) <= 64
    finally:
        spark.conf.unset(running.HOT_GROUP_ROWS_CONF)
    log = spark.read.parquet(f"{workdir}/in/*")
    expected = balances.running_balances(transactions.decode_transactions(log))
    assert sorted(read_batches(spark, f"{workdir}/out/rows").drop("batch_id").collect()) == sorted(expected.collect())
    changelog = read_batches(spark, f"{workdir}/changes/rows").drop("batch_id")
    assert sorted(changelog.collect()) == sorted(tables.table_group_changelog(log).collect())


def test_running_balances_hold_far_dates_and_refuse_overflow(spark, workdir):
    def run(amounts, first):
        rows = busy_ledger(spark, amounts, first, "9999-01-01T00:00:00Z")
        rows.write.mode("append").parquet(f"{workdir}/in")
        jobs.start_running_balances(stream(spark, f"{workdir}/in"), f"{workdir}/cp", f"{workdir}/out")

    run([5, -7], 0)
    run([2**62, 2**62 - 1], 2)
    rows = read_batches(spark, f"{workdir}/out/rows").orderBy("offset", "partition")
    assert [r.balance for r in rows.select("balance").collect()] == [5, -2, 2**62 - 2, 2**63 - 3]
    assert rows.where("year(time) = 9999").count() == 4
    with pytest.raises(Exception, match="overflow"):
        run([3], 4)


def test_a_repeated_micro_batch_is_staged_once(spark, workdir):
    def votes(lines, first):
        envelope_rows(spark, [(None, v, "votes", p, first + i) for i, v in enumerate(lines) for p in (0, 1)]).write.mode(
            "append"
        ).parquet(f"{workdir}/in")
        jobs.start_staged_choices(stream(spark, f"{workdir}/in"), f"{workdir}/cp", f"{workdir}/staged")

    votes(["ann,red", "bob,blue", "bob,pink"], 0)
    votes(["ann,green", "ann,green"], 2)
    # As if the job had failed after writing the files and before noting it.
    for name in ("1", ".1.crc"):
        os.remove(f"{workdir}/cp/commits/{name}")
    votes(["cat,red"], 9)
    staged = spark.read.parquet(f"{workdir}/staged")
    assert staged.count() == 10 and staged.select("topic", "partition", "offset").distinct().count() == 10
    counts = jobs.start_counts_from_staged(spark, f"{workdir}/staged", f"{workdir}/cp2", f"{workdir}/out")
    assert {r.value: r["count"] for r in counts.latest(spark).collect()} == {"RED": 1, "BLUE": 1, "GREEN": 1}
