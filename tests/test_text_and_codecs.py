import hashlib

from pyspark.sql import functions as F

from logweave.functions.codecs import bytes_to_count, count_to_bytes, format_instant, hash_partition
from logweave.functions.text import decode_utf8, lower_text, space_tokens, upper_text


def test_space_tokens_follow_single_space_split(spark):
    cases = [
        ("a  b  ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb", ["a\tb"]),
        ("Hi, hi", ["Hi,", "hi"]),
        ("x\ny z", ["x\ny", "z"]),
        (None, []),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r.t for r in df.select(space_tokens("v").alias("t")).collect()]
    assert got == [t for _, t in cases]


def test_case_mapping_is_full_unicode(spark):
    df = spark.createDataFrame([("ΟΔΟΣ ΟΔΟΣ.", "straße ﬁx")], "a string, b string")
    row = df.select(lower_text("a").alias("l"), upper_text("b").alias("u")).first()
    assert row.l == "ΟΔΟΣ ΟΔΟΣ.".lower() == "οδος οδος."
    assert row.u == "STRASSE FIX"


def test_decode_replaces_each_maximal_invalid_subsequence(spark):
    raw = [b"\xff\xfeab\xe2\x82", b"a\xc3(b", b"", None, "ok ß".encode()]
    df = spark.createDataFrame([(r,) for r in raw], "v binary")
    got = [r.s for r in df.select(decode_utf8("v").alias("s")).collect()]
    assert got == [r.decode("utf-8", "replace") if r is not None else None for r in raw]


def test_count_bytes_round_trip(spark):
    values = [0, 1, 255, 256, -1, -5, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = df.select(count_to_bytes("n").alias("b")).select("b", bytes_to_count("b").alias("n")).collect()
    for v, r in zip(values, rows):
        assert bytes(r.b) == v.to_bytes(8, "big", signed=True)
        assert r.n == v
    short = spark.createDataFrame([(b"\x00" * 7,)], "b binary").select(bytes_to_count("b").alias("n")).first()
    assert short.n is None


def test_hash_partition_matches_md5_prefix(spark):
    keys = [b"", b"a", b"ord-17", "ß".encode(), b"\xff\x00"]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    got = [r.p for r in df.select(hash_partition("k", 6).alias("p")).collect()]
    assert got == [int(hashlib.md5(k).hexdigest()[:8], 16) % 6 for k in keys]


def test_format_instant_uses_fewest_exact_fraction_digits(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP'2021-01-01 00:00:00Z'), (TIMESTAMP'2021-01-01 00:00:01.5Z'),"
        " (TIMESTAMP'2021-01-01 00:00:01.000123Z'), (TIMESTAMP'1969-12-31 23:59:59.25Z') AS t(ts)"
    )
    got = [r.s for r in df.select(format_instant(F.col("ts")).alias("s")).collect()]
    assert got == [
        "2021-01-01T00:00:00Z",
        "2021-01-01T00:00:01.500Z",
        "2021-01-01T00:00:01.000123Z",
        "1969-12-31T23:59:59.250Z",
    ]
