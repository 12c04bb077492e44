from conftest import envelope_rows
from pyspark.sql import functions as F

from logweave.operators.positions import pending_records
from logweave.sinks import write_log
from logweave.sources.fileindex import LogFileIndex, listed_name
from logweave.sources.logs import read_log

POSITIONS = "group_id string, topic string, partition int, next_offset long"


def test_only_files_with_pending_records_are_opened(spark, workdir):
    log, index = f"{workdir}/log", LogFileIndex(spark, f"{workdir}/log", f"{workdir}/index")
    for part in range(4):
        rows = [(None, str(o), topic, 0, o) for o in range(part * 10, part * 10 + 10) for topic in ("a", "b c")]
        write_log(envelope_rows(spark, rows).coalesce(1), log)
        assert index.refresh() > 0
    assert index.refresh() == 0
    for rows, ranges in (
        ([("late", "a", 0, 35)], [(30, 39)]),
        ([("late", "a", 0, 40)], []),
        ([("late", "b c", 0, 25), ("new", "b c", 1, 0)], [(0, 9), (10, 19), (20, 29), (30, 39)]),
    ):
        positions = spark.createDataFrame(rows, POSITIONS)
        found = index.pending(positions)
        assert sorted(map(str, found.collect())) == sorted(map(str, pending_records(positions, read_log(spark, log)).collect()))
        opened = set(map(listed_name, found.inputFiles()))
        held = index.ranges().where(F.col("file").isin(*opened)) if opened else index.ranges().limit(0)
        covered = {(r.first_offset // 10 * 10, r.last_offset // 10 * 10 + 9) for r in held.collect()}
        assert covered == set(ranges) and {r.topic for r in held.collect()} <= {rows[0][1]}
