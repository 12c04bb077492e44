import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from logweave.session import prepare


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-tests-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="logweave-run-")


def envelope_rows(spark, rows):
    """Build envelope rows from (key, value, topic, partition, offset[, ts]) tuples;
    text keys and values are encoded as UTF-8."""
    from datetime import datetime, timezone

    from logweave.sources.logs import ENVELOPE

    def enc(x):
        return x.encode("utf-8") if isinstance(x, str) else x

    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    built = []
    for r in rows:
        key, value, topic, partition, offset = r[:5]
        ts = r[5] if len(r) > 5 else base
        built.append((enc(key), enc(value), topic, partition, offset, ts))
    return spark.createDataFrame(built, ENVELOPE)
