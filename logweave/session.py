"""Session settings every job relies on, and the shared folder for written state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Runtime settings applied by every job.  Times are compared and formatted in UTC,
# 64-bit sums raise on overflow instead of wrapping (ANSI), AQE re-plans
# shuffles at run time and splits skewed join partitions.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming jobs save the changes of every micro-batch and not whole snapshots; the
    # changes can be read as a table.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Fixed once a streaming query ran; the session keeps its own value then.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas functions and
    stateful streaming functions run there): zip it once per Spark context and
    register the zip with ``addPyFile``, which copies it to every executor."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="logweave-code-"), "logweave.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to a session someone else built,
    and ship the package to the executors."""
    ship_package(spark)
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    try:
        spark.conf.set(*STATE_STORE)
    except PySparkException:
        pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.  Only
    in local mode may it be unset: the job then picks a fresh local folder and
    registers it, so lineage cutting and streaming state still work.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="logweave-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/logweave/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a data folder."""
    return os.path.join(folder, f"{name}.parquet")
