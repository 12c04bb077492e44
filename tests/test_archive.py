"""Recorded appends, start positions, first deliveries and the archiving stream."""

import json

import numpy as np
import pytest
from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.sinks import AppendedLog, write_log
from logweave.sources.logs import EARLIEST, LATEST, read_log, scan_from_position, stream_log
from logweave.streaming import archive as archiving
from logweave.streaming.runner import batch_folder_writer, run_available
from logweave.streaming.seen import add_offsets, first_deliveries
from logweave.streaming.start import from_positions, start_positions


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    spark.conf.set("spark.logweave.statePartitions", "2")
    yield
    spark.conf.unset("spark.logweave.statePartitions")


def records(spark, partition, offsets, topic="audit"):
    return envelope_rows(spark, [(None, f"{partition}:{o}", topic, partition, o) for o in offsets])


def test_appended_log_lists_only_finished_appends(spark, workdir, monkeypatch):
    records(spark, 0, [3, 9], "t").write.parquet(f"{workdir}/dump")
    log = AppendedLog(spark, f"{workdir}/log")
    assert log.read().isEmpty() and log.ends().isEmpty()
    log.adopt(f"{workdir}/dump")
    log.adopt(f"{workdir}/dump")
    new = records(spark, 0, [0, 1], "t").union(records(spark, 1, [0], "t"))
    with monkeypatch.context() as failing:
        failing.setattr(AppendedLog, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.append("a", new)
    assert log.read().count() == 2
    assert log.append("a", new) and not log.append("a", new)
    assert log.append("nothing", new.limit(0)) and not log.append("nothing", new)
    places = lambda rows: sorted((r.partition, r.offset) for r in rows.collect())
    assert places(log.read()) == [(0, 3), (0, 9), (0, 10), (0, 11), (1, 0)]
    assert places(log.read("a")) == [(0, 10), (0, 11), (1, 0)]
    assert spark.read.parquet(f"{workdir}/dump").count() == 2


def test_start_positions_are_decided_once(spark, workdir):
    log = records(spark, 0, range(5)).union(records(spark, 1, range(3)))
    starts = {("audit", 0): LATEST, ("audit", 1): EARLIEST, ("audit", 2): LATEST, ("audit", 3): 7}
    start_positions(log, starts, f"{workdir}/start")
    later = log.union(records(spark, 0, [5, 6])).union(records(spark, 2, [0])).union(records(spark, 3, [6, 7]))
    kept = from_positions(later, start_positions(later, starts, f"{workdir}/start").current())
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [
        (0, 5), (0, 6), (1, 0), (1, 1), (1, 2), (2, 0), (3, 7),
    ]


def test_a_stream_cannot_take_its_end_from_a_moving_log(spark, workdir):
    records(spark, 0, [1]).write.parquet(f"{workdir}/log")
    with pytest.raises(ValueError, match="start_positions"):
        scan_from_position(stream_log(spark, f"{workdir}/log"), {("audit", 0): LATEST})


def test_offset_ranges():
    none = np.empty(0, dtype=np.int64)
    firsts, lasts = add_offsets(none, none, np.array([5, 3, 4, 9]))
    assert (firsts.tolist(), lasts.tolist()) == ([3, 9], [5, 9])
    firsts, lasts = add_offsets(firsts, lasts, np.array([7, 1]))
    assert (firsts.tolist(), lasts.tolist()) == ([1, 3, 7, 9], [1, 5, 7, 9])
    firsts, lasts = add_offsets(firsts, lasts, np.array([2, 8, 6]))
    assert (firsts.tolist(), lasts.tolist()) == ([1], [9])


def test_copies_are_dropped_whenever_they_arrive_and_state_follows_the_gaps(spark, workdir):
    """6,000 records in random order over three micro-batches, every one twice, one offset missing."""
    offsets = [o for o in range(6001) if o != 2500]
    rng = np.random.default_rng(2)
    arrivals = np.array_split(rng.permutation(offsets * 2), 3)
    for i, part in enumerate(arrivals):
        records(spark, 0, part.tolist()).write.parquet(f"{workdir}/log/part{i}")
        run_available(
            first_deliveries(stream_log(spark, f"{workdir}/log/*")), f"{workdir}/cp",
            batch_folder_writer(f"{workdir}/out"), "append",
        )
    out = spark.read.parquet(f"{workdir}/out")
    assert sorted(r.offset for r in out.select("offset").collect()) == offsets
    state = spark.read.format("statestore").load(f"{workdir}/cp").select(F.to_json("value").alias("v"))
    ranges = [json.loads(r.v)["groupState"]["firsts"] for r in state.collect()]
    assert sorted(len(json.loads(firsts)) for firsts in ranges) == [1, 2]


def test_archive_holds_later_records_once(spark, workdir, monkeypatch):
    source, archive = f"{workdir}/source", AppendedLog(spark, f"{workdir}/archive")
    records(spark, 0, [0, 4], "archive").write.parquet(f"{workdir}/existing")
    archive.adopt(f"{workdir}/existing")

    def run(new):
        write_log(new, source)
        archiving.archive_new_records(
            stream_log(spark, source), read_log(spark, source), archive.path, f"{workdir}/cp", "archive"
        )

    run(records(spark, 0, range(10)).union(records(spark, 1, [2, 3])))
    assert archive.read().count() == 2
    # Arrived while the job was stopped, with copies of old records and one another.
    run(records(spark, 0, [10, 11, 11, 3]).union(records(spark, 1, [7])))
    finish = AppendedLog._finish
    for fails_after_recording in (False, True):
        calls = []

        def flaky(self, segment, location):
            calls.append(segment)
            if fails_after_recording:
                finish(self, segment, location)
            raise RuntimeError("made-up failure")

        with monkeypatch.context() as failing:
            failing.setattr(AppendedLog, "_finish", flaky)
            with pytest.raises(Exception, match="made-up failure"):
                run(records(spark, 1, [8 + fails_after_recording, 7]))
        assert calls
    run(records(spark, 2, [0]).union(records(spark, 0, [12, 10])))
    rows = archive.read().where(F.col("source_offset").isNotNull()).orderBy("offset").collect()
    assert [r.offset for r in rows] == list(range(5, 5 + len(rows)))
    places = [(r.source_partition, r.source_offset) for r in rows]
    assert sorted(places) == [(0, 10), (0, 11), (0, 12), (1, 7), (1, 8), (1, 9), (2, 0)]
    assert all([o for q, o in places if q == p] == sorted(o for q, o in places if q == p) for p in (0, 1, 2))
    assert all(bytes(r.value).decode() == f"{r.source_partition}:{r.source_offset}" and r.key is None for r in rows)
