"""Session settings and shared work folders for the jobs.

Jobs compute calendar days in UTC, so they pin the session time zone. Files a
job writes for itself (stream checkpoints, sink tables, lineage checkpoints)
live under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Input that a Python worker gets at a time. Its memory follows this size, not that of its task.
WORKER_BATCH_BYTES = 2 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, keep Python workers small and make this package importable on them.

    All day boundaries are UTC unless a zone is given. A batch size for the
    workers that was set at launch stays.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, str(WORKER_BATCH_BYTES))
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers once per Spark context.

    The Arrow UDFs (HTML extraction, model scoring) run library code on the
    workers; shipping the package means jobs work however the driver was
    started, as ``spark-submit --py-files`` would. The archive is built in
    memory and written to the shared folder, from where Spark distributes it.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    data = buffer.getvalue()
    target = f"{shared_dir(spark)}/opinion_pulse/pyfiles/opinion_pulse-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and registered; on a cluster the setting
    is required, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="opinion-pulse-")
    sc.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/opinion_pulse/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, ending its lineage.

    Used by iterative jobs so a lost executor recomputes from the last
    checkpoint rather than from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_keys(df: DataFrame, column: str = "_row") -> DataFrame:
    """``df`` with a number of its own for each row, whatever the rows hold.

    The rows are written to the shared folder together with their numbers, so
    that every later pass and every retried task sees the same ones.
    """
    path = new_work_dir(df.sparkSession, "keyed_rows")
    df.withColumn(column, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute rows for CPU-heavy work when the scan would leave most cores idle.

    That happens with a few files that cannot be split. A scan that occupies a
    quarter of the cores or more is left alone: a shuffle of the whole input
    would cost more than the idle cores.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 >= cores:
        return df
    return df.repartition(cores)


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def tune_for_input(spark: SparkSession, tables_dir: str, streaming: bool = False) -> dict[str, str]:
    """Size shuffles for the input and keep adaptive execution on; settings given at launch win.

    Shuffle partitions follow the input size (about 256 MiB each, at least
    200), AQE coalesces small ones and splits skewed joins, and streams keep
    their state in RocksDB so large state spills to local disk. A stream's
    partition count is fixed by its checkpoint at the first start.
    """
    launch = spark.sparkContext.getConf()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    wanted = {
        "spark.sql.shuffle.partitions": str(max(200, -(-size // TARGET_PARTITION_BYTES))),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES // 2),
    }
    if streaming:
        wanted["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    applied = {}
    for key, value in wanted.items():
        if not launch.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
