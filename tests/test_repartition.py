"""No reader misses a record when logs move to other partitions; on made-up logs."""

import random

from conftest import envelope_rows

from logweave.operators.repartition import moved_positions, repartitioned


def test_groups_go_on_before_their_first_unread_record(spark):
    draw = random.Random(3)
    places = [(topic, p, o) for topic in "ab" for p in (0, 1) for o in draw.sample(range(60), 30)]
    log = envelope_rows(spark, [(draw.choice([None, "k", "l", "m"]), f"{t}{p}{o}", t, p, o) for t, p, o in places])
    stored = {("g", "a", 0): 20, ("g", "a", 1): 45, ("h", "a", 0): 99, ("h", "b", 1): 0, ("h", "none", 0): 5}
    positions = spark.createDataFrame(
        [(*k, n) for k, n in stored.items()], "group_id string, topic string, partition int, next_offset long"
    )
    moved = repartitioned(log.union(log), 4)
    rows = moved.collect()
    assert sorted((r.topic, r.old_partition, r.old_offset) for r in rows) == sorted(places)
    for key in "klm":
        assert all(len({r.partition for r in rows if r.topic == t and r.key == key.encode()}) == 1 for t in "ab")
    found = {(r.group_id, r.topic, r.partition): tuple(r)[3:] for r in moved_positions(positions, moved, 4).collect()}
    assert len(found) == 4 * 4
    for (group, topic, partition), (start, pending, again) in found.items():
        here = sorted((r.offset, r.old_offset < stored.get((group, topic, r.old_partition), 0))
                      for r in rows if (r.topic, r.partition) == (topic, partition))
        assert [offset for offset, _ in here] == list(range(len(here)))
        unread = [offset for offset, read in here if not read]
        assert start == min(unread, default=len(here)) and pending == len(unread)
        assert again == len(here) - start - pending
