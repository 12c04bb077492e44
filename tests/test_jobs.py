"""End-to-end jobs that write tables and logs, and streaming forms of the
record-level operators."""

import os

from pyspark.sql import functions as F

from logweave.plans import choices as choice_jobs
from logweave.plans import consumers, ledger
from logweave.sinks.files import VersionedTable, write_log
from logweave.sources.logs import ENVELOPE
from logweave.streaming import jobs
from logweave.streaming.runner import latest_per_key, read_batches
from conftest import envelope_rows


def test_balance_job_writes_rejects_table_and_log(spark, sf001, workdir):
    ledger.run_balance_job(spark, sf001, workdir)
    assert spark.read.parquet(f"{workdir}/rejects").count() == ledger.transaction_rejects(spark, sf001).count()
    balances = spark.read.parquet(f"{workdir}/balances")
    log = spark.read.parquet(f"{workdir}/balance_log")
    assert log.count() == balances.count()
    decoded = log.select(
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), "count BIGINT, balance BIGINT").alias("v"),
    ).select("key", "v.count", "v.balance")
    assert sorted(decoded.collect()) == sorted(balances.select("key", "count", "balance").collect())


def test_choice_job_counts_from_staged_log(spark, sf001, workdir):
    choice_jobs.run_choice_job(spark, sf001, workdir)
    counts = spark.read.parquet(f"{workdir}/counts").select(
        F.col("key").cast("string").alias("choice"), F.conv(F.hex("value"), 16, 10).cast("bigint").alias("count")
    )
    assert sorted(counts.collect()) == sorted(choice_jobs.favourite_choice_counts(spark, sf001).collect())


def test_staged_choices_two_streams(spark, sf001, workdir):
    votes = spark.readStream.schema(ENVELOPE).parquet(os.path.join(sf001, "vote_records.parquet").rsplit("/", 1)[0] + "/vote_records*")
    jobs.start_staged_choices(votes, f"{workdir}/cp-stage", f"{workdir}/staged")
    got = jobs.start_counts_from_staged(spark, f"{workdir}/staged", f"{workdir}/cp-count", f"{workdir}/out")
    assert {r.value: r["count"] for r in got.latest(spark).collect()} == {
        r.choice: r["count"] for r in choice_jobs.favourite_choice_counts(spark, sf001).collect()
    }


def test_commit_after_processing(spark, workdir):
    log = envelope_rows(spark, [(None, "v", "a", 0, o) for o in range(4)])
    table = VersionedTable(spark, f"{workdir}/positions")
    table.create(spark.createDataFrame([("g", "a", 0, 1)], "group_id string, topic string, partition int, next_offset bigint"))
    seen = []
    assert consumers.commit_after_processing(table, log, lambda pending: seen.append(pending.count()), "b1")
    assert seen == [3]
    assert [tuple(r) for r in table.current().collect()] == [("g", "a", 0, 4)]
    assert not consumers.commit_after_processing(table, log, lambda pending: seen.append(-1), "b1")
    assert seen == [3]


def test_split_fold_cuts_hot_keys(spark):
    from logweave.operators.running import HOT_GROUP_ROWS_CONF
    from logweave.operators.fold import PEAK_SEED, PEAK_STATE, fold_by_key, peak_combine, peak_step

    # A made-up hot account spread over many position buckets.
    rows = [("hot", (i * 37) % 101 - 50, i * 5000, 0) for i in range(300)] + [("cold", 7, 3, 0)]
    df = spark.createDataFrame(rows, "key string, amount bigint, offset bigint, partition int")
    whole = fold_by_key(df, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE)
    spark.conf.set(HOT_GROUP_ROWS_CONF, "10")
    try:
        split = fold_by_key(df, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE, combine=peak_combine)
        assert sorted(split.collect()) == sorted(whole.collect())
    finally:
        spark.conf.unset(HOT_GROUP_ROWS_CONF)


def test_stream_dedupe_and_uppercase(spark, workdir):
    rows = [("k", "straße", "t", 0, 0), ("k", "straße", "t", 0, 0), (None, None, "t", 0, 1)]
    for i in range(2):
        envelope_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{workdir}/in/{i}")
        stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(f"{workdir}/in")
        jobs.start_dedupe(stream, f"{workdir}/cp-d", f"{workdir}/dedup")
        jobs.start_uppercase(stream, f"{workdir}/cp-u", f"{workdir}/upper")
    assert read_batches(spark, f"{workdir}/dedup").count() == 2
    upper = read_batches(spark, f"{workdir}/upper")
    assert upper.count() == 6
    assert {r.value for r in upper.collect()} == {"STRASSE", None}


def test_streaming_fold_equals_batch(spark, workdir):
    from logweave.operators.fold import PEAK_SEED, PEAK_STATE, fold_by_key, peak_combine, peak_step
    from logweave.streaming.runner import batch_folder_writer, run_available

    data = [("a", 5, 0), ("a", -10, 1), ("b", 3, 2), ("a", 20, 3), ("b", -1, 4)]
    df = spark.createDataFrame(data, "key string, amount bigint, offset bigint").withColumn("partition", F.lit(0))
    batch = fold_by_key(df, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE)
    expected = {r.key: (r["count"], r.balance, r.peak_balance) for r in batch.collect()}
    assert expected == {"a": (3, 15, 15), "b": (2, 2, 3)}
    split = fold_by_key(df, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE, combine=peak_combine)
    assert {r.key: (r["count"], r.balance, r.peak_balance) for r in split.collect()} == expected
    for i, part in enumerate([data[:2], data[2:]]):
        spark.createDataFrame(part, "key string, amount bigint, offset bigint").withColumn(
            "partition", F.lit(0)
        ).coalesce(1).write.mode("overwrite").parquet(f"{workdir}/in/{i}")
        stream = spark.readStream.schema("key string, amount bigint, offset bigint, partition int").option(
            "recursiveFileLookup", "true"
        ).parquet(f"{workdir}/in")
        folded = fold_by_key(stream, "key", ["offset", "partition"], PEAK_SEED, peak_step, PEAK_STATE)
        run_available(folded, f"{workdir}/cp", batch_folder_writer(f"{workdir}/out"), "update")
    got = latest_per_key(read_batches(spark, f"{workdir}/out"), ["key"])
    assert {r.key: (r["count"], r.balance, r.peak_balance) for r in got.collect()} == expected


def test_compacted_log_and_text_lines_are_written(spark, sf001, workdir):
    from logweave.plans import logs as log_jobs
    from logweave.plans import tables as table_jobs
    from logweave.operators import tables as table_ops

    table_jobs.write_compacted_log(spark, sf001, f"{workdir}/compacted")
    from logweave.sources.logs import read_log

    written = read_log(spark, f"{workdir}/compacted")
    assert sorted(written.collect()) == sorted(table_jobs.compact_log(spark, sf001).collect())
    assert sorted(table_ops.latest_value_table(written).collect()) == sorted(
        table_jobs.latest_value_table(spark, sf001).collect()
    )
    log_jobs.write_records_as_text(spark, sf001, f"{workdir}/text")
    text = spark.read.option("wholetext", "true").text(f"{workdir}/text").collect()
    body = "".join(r.value for r in text)
    expected = log_jobs.log_records_as_text(spark, sf001).collect()
    assert body.count("Topic: ") == len(expected)


def test_one_log_partition_is_written_in_ranges(spark, tmp_path):
    rows = spark.range(20_000).selectExpr(
        "CAST(NULL AS BINARY) AS key", "CAST(uuid() AS BINARY) AS value", "'t' AS topic", "0 AS partition",
        "id AS offset", "TIMESTAMP'2026-03-01' AS timestamp",
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be merged
    try:
        write_log(rows, str(tmp_path / "log"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = spark.read.parquet(str(tmp_path / "log")).groupBy("_metadata.file_path").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), F.count("*").alias("n")
    ).collect()
    assert len(files) > 1 and sum(r.n for r in files) == 20_000
    assert all(r.high - r.low + 1 == r.n for r in files)
