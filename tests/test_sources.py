import json

from pyspark.sql import functions as F

from logweave.operators import balances, transactions
from logweave.operators.appends import generate_transactions
from logweave.sources.kafka import kafka_options
from logweave.sources.logs import EARLIEST, LATEST


def test_kafka_options():
    opts = kafka_options("b1:9092", topics=["a", "b"], starts={("a", 0): 5, ("a", 1): LATEST, ("b", 0): EARLIEST})
    assert opts["subscribe"] == "a,b"
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 5, "1": -1}, "b": {"0": -2}}
    assert kafka_options("b1:9092", pattern="demo-.*")["subscribePattern"] == "demo-.*"


def test_generated_transactions_decode_and_fold(spark):
    start = 1_609_459_200_000_000  # 2021-01-01T00:00:00Z
    log = generate_transactions(spark, 300, start, seed=5)
    txns = transactions.decode_transactions(log)
    assert txns.count() == 300
    rows = txns.collect()
    assert all(0 <= r.amount < 100 and r.name == r.key for r in rows)
    assert {r.key for r in rows} == {"john", "smith", "peter"}
    again = generate_transactions(spark, 300, start, seed=5).repartition(7)
    assert sorted(again.collect()) == sorted(log.collect())
    counts = {r.key: r["count"] for r in balances.account_balances(txns).collect()}
    assert counts == {"john": 100, "smith": 100, "peter": 100}


def test_generic_json_codec_round_trip(spark):
    from pyspark.sql import types as T

    from logweave.operators.records import decode_json_records, encode_json_records, snake_case
    from conftest import envelope_rows

    assert snake_case("transactionCount") == "transaction_count" and snake_case("time") == "time"
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.LongType())])
    log = envelope_rows(
        spark,
        [
            ("a", '{"name": "x", "qty": 3}', "t", 0, 0),
            ("b", '{"name": "y", "qty": "3"}', "t", 0, 1),
            ("c", None, "t", 0, 2),
            ("d", "{bad", "t", 0, 3),
        ],
    )
    decoded, rejects = decode_json_records(log, schema)
    got = {r.offset: (r.record.name, r.record.qty) if r.record else None for r in decoded.collect()}
    assert got == {0: ("x", 3), 2: None}
    assert sorted(r.offset for r in rejects.collect()) == [1, 3]
    typed = decoded.where("record IS NOT NULL").select("record.*", F.lit("k").alias("k"))
    encoded = encode_json_records(typed.withColumnRenamed("qty", "itemQty"), "k", ["name", "itemQty"]).first()
    assert json.loads(bytes(encoded.value)) == {"name": "x", "item_qty": 3}


def test_only_a_missing_table_reads_as_empty(spark, workdir):
    import os

    import pytest

    from logweave.sinks.files import read_if_written

    assert read_if_written(spark, f"{workdir}/none", "total bigint").count() == 0
    os.mkdir(f"{workdir}/broken")
    with open(f"{workdir}/broken/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_if_written(spark, f"{workdir}/broken", "total bigint").count()
