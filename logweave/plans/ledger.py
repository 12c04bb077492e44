"""Account-balance jobs over the ledger log (``ledger_records``).

The ledger is a log of JSON transactions keyed by account.  Every job starts
from ``decode_transactions``: accepted transactions, one per record identity.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.codecs import format_instant, json_bytes
from logweave.operators import balances, transactions
from logweave.operators.appends import keyed_append
from logweave.operators.records import dedupe_records
from logweave.operators.repairs import replay_rejects
from logweave.operators.running import position_bucket
from logweave.plans.common import DEFAULT_CUTOFF, instant, log
from logweave.session import scratch_path
from logweave.sinks.files import VersionedTable, VersionedTables, write_log, write_table

LEDGER = "ledger_records"


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger dump."""
    return log(spark, folder, LEDGER)


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions decoded from the ledger's JSON payloads."""
    return transactions.decode_transactions(ledger(spark, folder))


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger records that cannot become transactions, with the reason."""
    return transactions.transaction_rejects(ledger(spark, folder))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Count, balance and latest time per account."""
    return balances.account_balances(decode_transactions(spark, folder))


def daily_account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A statement line per account and day, for account holders and audits."""
    return balances.daily_statements(decode_transactions(spark, folder))


def statement_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that must be issued again, because transactions came in late."""
    return balances.statement_corrections(decode_transactions(spark, folder))


def daily_branch_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and money per branch at the end of every day, while accounts move."""
    return balances.daily_branch_holdings(transactions.decode_transactions(log(spark, folder, "branch_ledger_records")))


def account_balances_legacy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Balances with times read as the older application read them."""
    return balances.account_balances_legacy_time(decode_transactions(spark, folder))


def account_balances_as_of(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Balances over the records whose record timestamp is before ``as_of``.
    The timestamp filter reaches the Parquet scan."""
    before = ledger(spark, folder).where(F.col("timestamp") < instant(as_of))
    return balances.account_balances(transactions.decode_transactions(before))


def merge_balance_snapshot(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The balance table stored at ``cutoff`` after merging the records that
    arrived at or after it; equals ``account_balances`` over the whole log."""
    stored = account_balances_as_of(spark, folder, cutoff)
    after = ledger(spark, folder).where(F.col("timestamp") >= instant(cutoff))
    return balances.merge_balances(stored, transactions.decode_transactions(after))


def merge_balances_into(table: VersionedTable, new_records: DataFrame, batch_id: str) -> bool:
    """Merge newly arrived ledger records into a stored balance table; a batch
    merged before is refused and leaves the table unchanged."""
    batch = transactions.decode_transactions(new_records)
    return table.merge(batch_id, lambda stored: balances.merge_balances(stored, batch))


def running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every intermediate balance, one row per transaction."""
    return balances.running_balances(decode_transactions(spark, folder))


def overdrawn_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose running balance went below zero."""
    return balances.overdrawn_accounts(running_balances(spark, folder))


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-order ledger entries per account."""
    return balances.late_transactions(decode_transactions(spark, folder))


def account_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose payload name is missing or differs from the key."""
    return balances.account_name_mismatches(decode_transactions(spark, folder))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of final balances across accounts."""
    return balances.balance_quantiles(account_balances(spark, folder))


def balance_records(rows: DataFrame) -> DataFrame:
    """Balances as keyed JSON records: key the account's UTF-8 bytes, value
    ``{"count": .., "balance": .., "time": "...Z"}``."""
    return rows.select(
        F.encode("key", "UTF-8").alias("key"),
        json_bytes(count=F.col("count"), balance=F.col("balance"), time=format_instant("time")).alias("value"),
    )


def encode_balances_json(spark: SparkSession, folder: str) -> DataFrame:
    """The balance table in the wire format of the balance output log."""
    return balance_records(account_balances(spark, folder))


def keyed_balance_updates(spark: SparkSession, folder: str, topic: str = "ledger-balances", partitions: int = 6) -> DataFrame:
    """Every intermediate balance appended to a keyed output log: one partition
    per account (MD5 of the key), offsets in source order within a partition."""
    running = running_balances(spark, folder)
    rows = running.select(
        F.encode("key", "UTF-8").alias("k"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        json_bytes(count=F.col("count"), balance=F.col("balance"), time=format_instant("time")).alias("v"),
    )
    appended = keyed_append(
        rows,
        topic=topic,
        partitions=partitions,
        order=["source_offset", "source_partition"],
        key="k",
        value="v",
        bucket=position_bucket("source_offset"),
    )
    return appended.select("key", "value", "topic", "partition", "offset", "source_partition", "source_offset")


def dedupe_retries(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger dump with redelivered copies removed."""
    return dedupe_records(ledger(spark, folder))


def replay_transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of the ledger and the branch ledger after repairing quarantined records
    whose amount is a whole number in another notation.

    Producers have sent amounts as text or with a fraction; their transactions belong in
    the balances once someone looks at the quarantine.
    """
    records = ledger(spark, folder).unionByName(log(spark, folder, "branch_ledger_records"))
    stored = VersionedTables(spark, scratch_path(spark, "replayed-rejects"), ["balances", "rejects"])
    stored.create({
        "balances": balances.account_balances(transactions.decode_transactions(records)),
        "rejects": transactions.transaction_rejects(records),
    })
    replay_rejects(stored, "first-replay")
    return stored.current()["balances"]


def run_balance_job(spark: SparkSession, folder: str, out: str) -> None:
    """The full batch balance job: quarantine rejects, write the balance table
    keyed by account and publish each balance as a JSON record to a log."""
    write_table(transaction_rejects(spark, folder), f"{out}/rejects")
    table = account_balances(spark, folder)
    write_table(table, f"{out}/balances")
    stored = balance_records(spark.read.parquet(f"{out}/balances"))
    # Spread the table over the log's partitions by key hash; within a
    # partition, number the records in key order (sliced by a hash bucket).
    slices = stored.withColumn("__slice", F.conv(F.substring(F.md5("key"), 9, 4), 16, 10).cast("bigint"))
    records = keyed_append(
        slices, topic="bank-balance", partitions=1, order=["__slice", "key"], bucket=F.col("__slice")
    ).select("key", "value", "topic", "partition", "offset", F.current_timestamp().alias("timestamp"))
    write_log(records, f"{out}/balance_log")


# DuckDB statement of the decoding rules: one row per record identity with its
# reject reason (null when accepted) and decoded fields.
CLASSIFIED_TRANSACTIONS_CTE = """
records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM ledger_records
),
texts AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM records
),
parsed AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
    FROM texts
),
fields AS (
    SELECT *,
           json_type(j, '$.amount') AS amount_type,
           json_extract(j, '$.amount')::VARCHAR AS amount_text,
           json_type(j, '$.time') AS time_type,
           json_extract_string(j, '$.time') AS time_text,
           json_extract_string(j, '$.name') AS name
    FROM parsed
),
typed AS (
    SELECT *,
           CASE WHEN amount_type IS NULL OR amount_type = 'NULL' THEN 0
                WHEN amount_type IN ('BIGINT', 'UBIGINT') THEN try_cast(amount_text AS BIGINT) END AS amount,
           CASE WHEN time_type = 'VARCHAR' AND regexp_full_match(time_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(regexp_replace(time_text, '([.][0-9]{6})[0-9]+', '\\1') AS TIMESTAMPTZ) END AS time
    FROM fields
),
classified AS (
    SELECT *,
           CASE WHEN key IS NULL THEN 'null_key'
                WHEN value IS NULL THEN 'null_value'
                WHEN j IS NULL THEN 'bad_json'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN time IS NULL THEN 'bad_time' END AS reason
    FROM typed
),
accepted AS (
    SELECT decode(key) AS key, name, amount, time, topic, "partition", "offset", "timestamp"
    FROM classified WHERE reason IS NULL
)
"""

DECODE_TRANSACTIONS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT key, name, amount, time, topic, "partition", "offset", "timestamp" FROM accepted
"""

TRANSACTION_REJECTS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT topic, "partition", "offset", key, value, reason FROM classified WHERE reason IS NOT NULL
"""

ACCOUNT_BALANCES_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM accepted GROUP BY key
"""

_BOTH_LEDGERS_CTE = CLASSIFIED_TRANSACTIONS_CTE.replace(
    "FROM ledger_records", "FROM (SELECT * FROM ledger_records UNION ALL SELECT * FROM branch_ledger_records)"
)

REPLAYED_BALANCES_SQL = f"""
WITH {_BOTH_LEDGERS_CTE},
numbers AS (
    SELECT decode(key) AS key, time, json_extract_string(j, '$.amount') AS amount
    FROM classified WHERE reason = 'bad_amount' AND time IS NOT NULL AND amount_type IN ('VARCHAR', 'DOUBLE')
),
repaired AS (
    SELECT key, CAST(CAST(amount AS DECIMAL(38, 9)) AS BIGINT) AS amount, time
    FROM numbers
    WHERE regexp_full_match(amount, '-?(0|[1-9][0-9]*)([.][0-9]+)?')
      AND try_cast(amount AS DECIMAL(38, 9)) % 1 = 0
)
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM (SELECT key, amount, time FROM accepted UNION ALL SELECT key, amount, time FROM repaired) GROUP BY key
"""

DAILY_ACCOUNT_STATEMENTS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
days AS (
    SELECT key, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
           coalesce(sum(amount) FILTER (amount < 0), 0) AS debits
    FROM accepted GROUP BY ALL
)
SELECT key, day, count,
       CAST(coalesce(sum(credits + debits) OVER (PARTITION BY key ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_balance,
       CAST(credits AS BIGINT) AS credits, CAST(debits AS BIGINT) AS debits,
       CAST(sum(credits + debits) OVER (PARTITION BY key ORDER BY day) AS BIGINT) AS closing_balance
FROM days
"""

ACCOUNT_BALANCES_AS_OF_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM accepted WHERE "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY key
"""

ACCOUNT_BALANCES_LEGACY_TIME_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       make_timestamp(CAST(greatest(max(floor(epoch(time))), 0) AS BIGINT) * 1000) AS time
FROM accepted GROUP BY key
"""

RUNNING_BALANCES_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT key, topic, "partition", "offset",
       count(*) OVER w AS count,
       CAST(sum(amount) OVER w AS BIGINT) AS balance,
       greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM accepted
WINDOW w AS (PARTITION BY key ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

OVERDRAWN_ACCOUNTS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
running AS (
    SELECT key, "partition", "offset",
           sum(amount) OVER (PARTITION BY key ORDER BY "offset", "partition"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM accepted
)
SELECT key,
       arg_min("partition", ("offset", "partition")) FILTER (WHERE balance < 0) AS first_partition,
       min("offset") FILTER (WHERE balance < 0) AS first_offset,
       CAST(min(balance) AS BIGINT) AS min_balance,
       CAST(arg_max(balance, ("offset", "partition")) AS BIGINT) AS final_balance
FROM running GROUP BY key HAVING min(balance) < 0
"""

LATE_TRANSACTIONS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
seen AS (
    SELECT key, topic, "partition", "offset", time,
           max(time) OVER (PARTITION BY key ORDER BY "offset", "partition"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time
    FROM accepted
)
SELECT key, topic, "partition", "offset", time, prior_max_time FROM seen WHERE time < prior_max_time
"""

ACCOUNT_NAME_MISMATCHES_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE}
SELECT topic, "partition", "offset", key, name FROM accepted WHERE name IS NULL OR name <> key
"""

# ISO-8601 UTC text with the fewest exact fraction digits (none, 3 or 6).
_ISO_TIME_SQL = """
strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
|| CASE WHEN epoch_us(time) % 1000000 = 0 THEN ''
        WHEN epoch_us(time) % 1000 = 0 THEN '.' || lpad(CAST((epoch_us(time) % 1000000) // 1000 AS VARCHAR), 3, '0')
        ELSE '.' || lpad(CAST(epoch_us(time) % 1000000 AS VARCHAR), 6, '0') END
|| 'Z'
"""

ENCODE_BALANCES_JSON_SQL = f"""
WITH balances AS ({ACCOUNT_BALANCES_SQL})
SELECT encode(key) AS key,
       encode('{{"count":' || count || ',"balance":' || balance || ',"time":"' || {_ISO_TIME_SQL} || '"}}') AS value
FROM balances
"""

BALANCE_UPDATES_LOG_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
batches AS (
    SELECT key, CASE WHEN "timestamp" < TIMESTAMPTZ '2026-03-11 00:00:00+00' THEN 0
                     WHEN "timestamp" < TIMESTAMPTZ '2026-03-21 00:00:00+00' THEN 1 ELSE 2 END AS batch,
           count(*) AS n, sum(amount) AS total, max(time) AS latest
    FROM accepted GROUP BY ALL
),
running AS (
    SELECT batch, key, CAST(sum(n) OVER w AS BIGINT) AS count, CAST(sum(total) OVER w AS BIGINT) AS balance,
           greatest(max(latest) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
    FROM batches WINDOW w AS (PARTITION BY key ORDER BY batch)
)
SELECT batch, encode(key) AS key,
       encode('{{"count":' || count || ',"balance":' || balance || ',"time":"' || {_ISO_TIME_SQL} || '"}}') AS value
FROM running
"""

BALANCE_STATE_CHANGES_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
early AS (SELECT * FROM accepted WHERE "timestamp" < TIMESTAMPTZ '2026-03-11 00:00:00+00'),
old AS (SELECT key, count(*) AS n, sum(amount) AS total, max(time) AS latest FROM early GROUP BY key),
new AS (SELECT key, count(*) AS n, sum(amount) AS total, max(time) AS latest FROM accepted GROUP BY key)
SELECT key, old.n AS old_count, CAST(old.total AS BIGINT) AS old_balance,
       CASE WHEN old.n > 0 THEN greatest(old.latest, TIMESTAMPTZ '1970-01-01 00:00:00+00') END AS old_time,
       new.n AS new_count, CAST(new.total AS BIGINT) AS new_balance,
       greatest(new.latest, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS new_time
FROM new LEFT JOIN old USING (key) WHERE new.n > coalesce(old.n, 0)
"""

KEYED_BALANCE_UPDATES_SQL = f"""
WITH running AS ({RUNNING_BALANCES_SQL}),
placed AS (
    SELECT encode(key) AS key,
           encode('{{"count":' || count || ',"balance":' || balance || ',"time":"' || {_ISO_TIME_SQL} || '"}}') AS value,
           CAST(('0x' || substr(md5(encode(key)), 1, 8))::BIGINT % 6 AS INTEGER) AS target,
           "partition" AS source_partition, "offset" AS source_offset
    FROM running
)
SELECT key, value, 'ledger-balances' AS topic, target AS "partition",
       row_number() OVER (PARTITION BY target ORDER BY source_offset, source_partition) - 1 AS "offset",
       source_partition, source_offset
FROM placed
"""

PEAK_BALANCES_SQL = f"""
WITH running AS ({RUNNING_BALANCES_SQL})
SELECT key, max(count) AS count, CAST(arg_max(balance, ("offset", "partition")) AS BIGINT) AS balance,
       CAST(greatest(max(balance), 0) AS BIGINT) AS peak_balance
FROM running GROUP BY key
"""

STATEMENT_CORRECTIONS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE},
dated AS (
    SELECT key, amount, CAST(time AT TIME ZONE 'UTC' AS DATE) AS booked,
           CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS recorded
    FROM accepted
)
SELECT d.key, d.day, count(*) FILTER (recorded > d.day) AS late_count,
       CAST(coalesce(sum(amount) FILTER (recorded <= d.day), 0) AS BIGINT) AS issued_balance,
       CAST(sum(amount) AS BIGINT) AS closing_balance
FROM (SELECT DISTINCT key, booked AS day FROM dated) d JOIN dated t ON t.key = d.key AND t.booked <= d.day
GROUP BY d.key, d.day HAVING count(*) FILTER (recorded > d.day) > 0
"""

DAILY_BRANCH_HOLDINGS_SQL = f"""
WITH {CLASSIFIED_TRANSACTIONS_CTE.replace("FROM ledger_records", "FROM branch_ledger_records")},
dated AS (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM accepted),
upto AS (
    SELECT d.day AS closed, t.* FROM (SELECT DISTINCT day FROM dated) d JOIN dated t ON t.day <= d.day
),
held AS (
    SELECT closed, key, arg_max("partition", ("timestamp", "partition")) AS branch, sum(amount) AS balance
    FROM upto GROUP BY closed, key
)
SELECT b.closed AS day, b.branch, count(h.key) AS accounts, CAST(coalesce(sum(h.balance), 0) AS BIGINT) AS balance
FROM (SELECT DISTINCT closed, "partition" AS branch FROM upto) b LEFT JOIN held h ON h.closed = b.closed AND h.branch = b.branch
GROUP BY b.closed, b.branch
"""
