import collections
import os

import pyarrow.parquet as pq

from logweave.operators import choices
from logweave.plans import choices as choice_jobs
from conftest import envelope_rows

# The sample votes plus edge lines, in log order.
VOTES = [
    "stephan,blue",
    "john,green",
    "stephan,red",
    "alice,red",
    "john,yellow",
    "ALICE,Red",
    "nocomma",
    "bob,",
    ",",
    "bob, red",
    "bob,green,extra",
    ",red",
]


def vote_log(spark, values):
    return envelope_rows(spark, [(None, v, "colour-votes", 0, i) for i, v in enumerate(values)])


def test_counts_follow_latest_valid_vote(spark):
    votes = choices.accepted_votes(vote_log(spark, VOTES))
    got = {r.choice: r["count"] for r in choices.favourite_choice_counts(votes).collect()}
    assert got == {"BLUE": 0, "GREEN": 2, "RED": 3}
    first_four = choices.accepted_votes(vote_log(spark, VOTES[:4]))
    got = {r.choice: r["count"] for r in choices.favourite_choice_counts(first_four).collect()}
    assert got == {"BLUE": 0, "GREEN": 1, "RED": 2}


def test_daily_standings_follow_log_order(spark):
    # The last vote for green was stamped a day before the one it follows in the log.
    rows = [("a", "RED", 0, 1), ("b", "RED", 1, 1), ("a", "BLUE", 2, 3), ("a", "GREEN", 3, 2), ("c", "BLUE", 4, 4)]
    votes = spark.createDataFrame([(*r[:3], 0, r[3]) for r in rows], "user string, choice string, offset long, partition int, day int")
    found = sorted(tuple(r) for r in choices.daily_choice_standings(votes).collect())
    assert found == [
        (1, "RED", 2), (2, "GREEN", 1), (2, "RED", 1), (3, "BLUE", 0), (3, "GREEN", 1), (3, "RED", 1),
        (4, "BLUE", 1), (4, "GREEN", 1), (4, "RED", 1),
    ]
    assert choices.daily_choice_standings(votes.where("false")).count() == 0


def test_changelog_rows(spark):
    votes = choices.accepted_votes(vote_log(spark, VOTES))
    rows = choices.favourite_choice_changelog(votes).orderBy("offset", "step").collect()
    got = [(r.offset, r.step, r.choice, r["count"]) for r in rows]
    assert got == [
        (0, 1, "BLUE", 1),
        (1, 1, "GREEN", 1),
        (2, 0, "BLUE", 0),
        (2, 1, "RED", 1),
        (3, 1, "RED", 2),
        (5, 0, "RED", 1),
        (5, 1, "RED", 2),
        (10, 1, "GREEN", 2),
        (11, 1, "RED", 3),
    ]


def test_rejects_and_transitions(spark):
    log = vote_log(spark, VOTES + [None, ";red"])
    rejects = {r.offset: r.reason for r in choices.choice_rejects(log).collect()}
    assert rejects == {
        4: "not_allowed",
        6: "no_comma",
        7: "missing_field",
        8: "missing_field",
        9: "not_allowed",
        12: "null_value",
        13: "no_comma",
    }
    votes = choices.accepted_votes(log)
    pairs = {(r.from_choice, r.to_choice): r["count"] for r in choices.choice_transitions(votes).collect()}
    assert pairs == {(None, "BLUE"): 1, (None, "GREEN"): 2, ("BLUE", "RED"): 1, (None, "RED"): 2, ("RED", "RED"): 1}
    assert sum(pairs.values()) == votes.count()


def brute_current(path):
    rows = pq.read_table(path).to_pylist()
    records = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    current = {}
    for ident in sorted(records, key=lambda i: (i[2], i[1])):
        v = records[ident]["value"]
        if v is None:
            continue
        text = v.decode("utf-8", "replace")
        parts = text.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) < 2 or parts[1] == "":
            continue
        choice = parts[1].upper()
        if choice in ("GREEN", "BLUE", "RED"):
            current[parts[0].upper()] = (choice, ident[1], ident[2])
    return current


def test_data_folder_matches_brute_force(spark, sf001):
    expected = brute_current(os.path.join(sf001, "vote_records.parquet"))
    got = {r.user: (r.choice, r.partition, r.offset) for r in choice_jobs.current_user_choices(spark, sf001).collect()}
    assert got == expected
    counts = {r.choice: r["count"] for r in choice_jobs.favourite_choice_counts(spark, sf001).collect()}
    assert counts == dict(collections.Counter(c for c, _, _ in expected.values()))
    changelog = choice_jobs.favourite_choice_changelog(spark, sf001)
    last = changelog.orderBy("offset", "partition", "step").collect()
    final = {}
    for r in last:
        final[r.choice] = r["count"]
    assert final == counts
