"""Favourite-choice jobs over the vote log (``vote_records``): ``user,choice``
lines counted by each user's current valid choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import count_to_bytes, hash_partition
from logweave.operators import choices
from logweave.plans.common import log
from logweave.sinks.files import write_log, write_table

VOTES = "vote_records"


def votes(spark: SparkSession, folder: str, unique: bool = True) -> DataFrame:
    """Accepted votes of the vote log."""
    return choices.accepted_votes(log(spark, folder, VOTES), unique=unique)


def favourite_choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per choice by their latest valid vote, zero counts kept."""
    return choices.favourite_choice_counts(votes(spark, folder, unique=False))


def favourite_choice_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every intermediate choice count, a retraction and an addition per vote."""
    return choices.favourite_choice_changelog(votes(spark, folder))


def daily_choice_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Users per choice at the end of every day, to show how the favourites developed."""
    accepted = votes(spark, folder, unique=False)
    return choices.daily_choice_standings(accepted.withColumn("day", F.to_date("timestamp")))


def current_user_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current choice."""
    return choices.current_user_choices(votes(spark, folder, unique=False))


def choice_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Vote lines the count ignores, with the reason."""
    return choices.choice_rejects(log(spark, folder, VOTES))


def stage_user_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted votes as keyed staging records."""
    return choices.stage_user_choices(votes(spark, folder))


def choice_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (previous choice, new choice) pairs."""
    return choices.choice_transitions(votes(spark, folder))


# More than any vote log has partitions.
SOURCE_PARTITIONS = 1000


def staged_choice_log(staged: DataFrame, topic: str = "user-choices", partitions: int = 3) -> DataFrame:
    """Staged votes as envelope rows of a keyed log: one user per partition (MD5 of the
    user).  Offsets are in source order and unique also where votes of two source
    partitions share an offset; they have gaps."""
    return staged.select(
        F.encode("user", "UTF-8").alias("key"),
        F.encode("choice", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        hash_partition(F.encode("user", "UTF-8"), partitions).alias("partition"),
        (F.col("source_offset") * SOURCE_PARTITIONS + F.col("source_partition")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def run_choice_job(spark: SparkSession, folder: str, out: str) -> None:
    """The batch favourite-choice job in two stages linked by a keyed log:
    accepted votes are staged as user-to-choice records, then read back as a
    table and counted; counts are published with 8-byte big-endian values."""
    write_table(choice_rejects(spark, folder), f"{out}/rejects")
    write_log(staged_choice_log(stage_user_choices(spark, folder)), f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged").select(
        F.col("key").cast("string").alias("user"),
        F.col("value").cast("string").alias("choice"),
        "topic",
        "partition",
        "offset",
    )
    counts = choices.favourite_choice_counts(staged)
    write_table(
        counts.select(F.encode("choice", "UTF-8").alias("key"), count_to_bytes("count").alias("value")),
        f"{out}/counts",
    )


# DuckDB statement of the vote rules.  DuckDB upper-cases 'ß' to 'ẞ' where
# Spark (full Unicode mapping) gives 'SS', hence the replacement.
ACCEPTED_VOTES_CTE = """
records AS (SELECT DISTINCT topic, "partition", "offset", value FROM vote_records),
parsed AS (
    SELECT "partition", "offset",
           upper(replace(split_part(decode(value), ',', 1), 'ß', 'ss')) AS "user",
           upper(replace(split_part(decode(value), ',', 2), 'ß', 'ss')) AS choice
    FROM records
    WHERE value IS NOT NULL AND contains(decode(value), ',') AND split_part(decode(value), ',', 2) <> ''
),
accepted AS (SELECT * FROM parsed WHERE choice IN ('GREEN', 'BLUE', 'RED'))
"""

FAVOURITE_CHOICE_COUNTS_SQL = f"""
WITH {ACCEPTED_VOTES_CTE},
latest AS (
    SELECT "user", arg_max(choice, ("offset", "partition")) AS choice FROM accepted GROUP BY "user"
)
SELECT h.choice, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT choice FROM accepted) h
LEFT JOIN (SELECT choice, count(*) AS n FROM latest GROUP BY choice) c USING (choice)
"""

DAILY_CHOICE_STANDINGS_SQL = f"""
WITH {ACCEPTED_VOTES_CTE},
dated AS (
    SELECT DISTINCT a.*, CAST(v."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
    FROM accepted a JOIN vote_records v ON v."partition" = a."partition" AND v."offset" = a."offset"
),
upto AS (SELECT d.day, v."user", v.choice, v."partition", v."offset" FROM (SELECT DISTINCT day FROM dated) d JOIN dated v ON v.day <= d.day),
held AS (SELECT day, "user", arg_max(choice, ("offset", "partition")) AS choice FROM upto GROUP BY day, "user")
SELECT s.day, s.choice, count(h.day) AS count
FROM (SELECT DISTINCT day, choice FROM upto) s LEFT JOIN held h ON h.day = s.day AND h.choice = s.choice
GROUP BY s.day, s.choice
"""

CURRENT_USER_CHOICES_SQL = f"""
WITH {ACCEPTED_VOTES_CTE}
SELECT "user", arg_max(choice, ("offset", "partition")) AS choice,
       arg_max("partition", ("offset", "partition")) AS "partition", max("offset") AS "offset"
FROM accepted GROUP BY "user"
"""

STAGE_USER_CHOICES_SQL = f"""
WITH {ACCEPTED_VOTES_CTE}
SELECT "user", choice, "partition" AS source_partition, "offset" AS source_offset FROM accepted
"""

CHOICE_TRANSITIONS_SQL = f"""
WITH {ACCEPTED_VOTES_CTE},
pairs AS (
    SELECT lag(choice) OVER (PARTITION BY "user" ORDER BY "offset", "partition") AS from_choice,
           choice AS to_choice
    FROM accepted
)
SELECT from_choice, to_choice, count(*) AS count FROM pairs GROUP BY from_choice, to_choice
"""

FAVOURITE_CHOICE_CHANGELOG_SQL = f"""
WITH {ACCEPTED_VOTES_CTE},
prev AS (
    SELECT *, lag(choice) OVER (PARTITION BY "user" ORDER BY "offset", "partition") AS previous FROM accepted
),
steps AS (
    SELECT "partition", "offset", 0 AS step, previous AS choice, -1 AS d FROM prev WHERE previous IS NOT NULL
    UNION ALL
    SELECT "partition", "offset", 1 AS step, choice, 1 AS d FROM prev
)
SELECT "partition", "offset", step, choice,
       CAST(sum(d) OVER (PARTITION BY choice ORDER BY "offset", "partition", step
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM steps
"""

CHOICE_REJECTS_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", value FROM vote_records),
texts AS (SELECT topic, "partition", "offset", decode(value) AS value FROM records),
classified AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT contains(value, ',') THEN 'no_comma'
                WHEN split_part(value, ',', 2) = '' THEN 'missing_field'
                WHEN upper(replace(split_part(value, ',', 2), 'ß', 'ss')) NOT IN ('GREEN', 'BLUE', 'RED')
                THEN 'not_allowed' END AS reason
    FROM texts
)
SELECT topic, "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL
"""
