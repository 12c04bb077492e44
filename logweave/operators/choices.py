"""Current-choice counting over ``user,choice`` vote lines.

A vote is accepted when its value splits on ',' into a non-empty second field
and that field, upper-cased, is on the allow-list.  Validation happens before
the upsert, so a later invalid line leaves the user's earlier vote standing.
Nothing is trimmed, extra fields are ignored and an empty user is a user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8, upper_text
from logweave.operators.tables import value_changelog
from logweave.operators.running import position_bucket, previous_value

# The choices that count, upper-case.
ALLOWED_CHOICES = ("GREEN", "BLUE", "RED")

LOG_ORDER = ["offset", "partition"]


def parse_votes_columns(logs: DataFrame, allowed: Sequence[str] = ALLOWED_CHOICES) -> DataFrame:
    """Every vote row with decoded ``value``, ``user``, ``choice`` and
    ``reason`` (null when accepted, else null_value, no_comma, missing_field or
    not_allowed, the first that applies).  A narrow projection."""
    text = decode_utf8("value")
    fields = F.split(text, ",", -1)
    second = F.get(fields, 1)
    choice = upper_text(second)
    reason = (
        F.when(text.isNull(), F.lit("null_value"))
        .when(~text.contains(","), F.lit("no_comma"))
        .when(F.coalesce(second, F.lit("")) == F.lit(""), F.lit("missing_field"))
        .when(~choice.isin(list(allowed)), F.lit("not_allowed"))
    )
    parsed = logs.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        text.alias("value"),
        upper_text(F.get(fields, 0)).alias("user"),
        choice.alias("choice"),
        reason.alias("reason"),
    )
    return parsed


def parse_votes(logs: DataFrame, allowed: Sequence[str] = ALLOWED_CHOICES) -> DataFrame:
    """``parse_votes_columns`` with one row per record identity.  Copies parse to
    equal rows, so ``distinct`` de-duplicates them as a hash aggregate."""
    return parse_votes_columns(logs, allowed).distinct()


def accepted_votes(logs: DataFrame, allowed: Sequence[str] = ALLOWED_CHOICES, unique: bool = True) -> DataFrame:
    """Accepted votes: ``user, choice, topic, partition, offset, timestamp``, one per
    record identity.  ``unique=False`` skips the de-duplication shuffle for results a
    redelivered copy cannot change (latest choice per user, counts of users)."""
    parsed = parse_votes(logs, allowed) if unique else parse_votes_columns(logs, allowed)
    return parsed.where(F.col("reason").isNull()).select(
        "user", "choice", "topic", "partition", "offset", "timestamp"
    )


def choice_rejects(logs: DataFrame, allowed: Sequence[str] = ALLOWED_CHOICES) -> DataFrame:
    """Vote records the count ignores, each with its reason."""
    return (
        parse_votes(logs, allowed)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "value", "reason")
    )


def current_user_choices(votes: DataFrame) -> DataFrame:
    """Each user's choice from their latest accepted vote in (offset, partition)
    order, with that vote's position.  Combined map-side per user."""
    latest = votes.groupBy("user").agg(
        F.max_by(F.struct("choice", "partition", "offset"), F.struct(*LOG_ORDER)).alias("r")
    )
    return latest.select("user", "r.choice", "r.partition", "r.offset")


def favourite_choice_counts(votes: DataFrame) -> DataFrame:
    """For each choice some user ever held, the number of users holding it now
    (0 kept).  A user who changed their mind is counted once, under the new
    choice."""
    current = current_user_choices(votes).groupBy("choice").agg(F.count(F.lit(1)).alias("count"))
    held = votes.select("choice").distinct()
    return held.join(current, "choice", "left").select(
        "choice", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def favourite_choice_changelog(votes: DataFrame) -> DataFrame:
    """Every intermediate choice count: per accepted vote, the retraction from the
    user's previous choice (step 0, even when unchanged) and the addition to the
    new one (step 1)."""
    changes = value_changelog(votes, key="user", value="choice")
    return changes.select("partition", "offset", "step", "choice", "count")


def daily_choice_standings(votes: DataFrame) -> DataFrame:
    """How many users held each choice at the end of every day with votes.

    ``votes`` also has the ``day`` of each vote.  A user holds the choice of their
    last vote in log order among those of the day and earlier days; a choice is
    listed from the first day it got a vote, with 0 when nobody holds it any more.
    Votes are reduced to one per user and day first, so no step orders more of a
    user's rows than there are days.
    """
    last = votes.groupBy("user", "day").agg(F.max(F.struct(*LOG_ORDER, "choice")).alias("vote"))
    by_day = Window.partitionBy("user").orderBy("day")
    held = last.select("user", "day", F.max("vote").over(by_day)["choice"].alias("choice"))
    held = held.withColumn("previous", F.lag("choice").over(by_day))
    change = F.explode(
        F.array(
            F.struct(F.col("choice"), F.lit(1).alias("users")),
            F.struct(F.col("previous").alias("choice"), F.lit(-1).alias("users")),
        )
    )
    changes = held.select("day", change.alias("c")).where("c.choice IS NOT NULL")
    changes = changes.groupBy("day", "c.choice").agg(F.sum("c.users").alias("users"))
    # One row for each day and for each choice, so this join stays small.
    days, choices = votes.select("day").distinct(), votes.groupBy("choice").agg(F.min("day").alias("first"))
    listed = days.join(choices, F.col("first") <= F.col("day")).select("day", "choice")
    so_far = Window.partitionBy("choice").orderBy("day")
    return listed.join(changes, ["day", "choice"], "left").select(
        "day", "choice", F.coalesce(F.sum("users").over(so_far), F.lit(0)).alias("count")
    )


def stage_user_choices(votes: DataFrame) -> DataFrame:
    """Accepted votes as keyed staging records, user to choice, with the source
    position so a second job can read them back as a table."""
    return votes.select(
        "user",
        "choice",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def choice_transitions(votes: DataFrame) -> DataFrame:
    """How users move between choices: per accepted vote the pair (previous
    choice, new choice), previous null for a user's first vote, counted."""
    pairs = previous_value(
        votes, by=["user"], order=LOG_ORDER, bucket=position_bucket("offset"), value="choice"
    )
    return pairs.groupBy(F.col("previous").alias("from_choice"), F.col("choice").alias("to_choice")).agg(
        F.count(F.lit(1)).alias("count")
    )
