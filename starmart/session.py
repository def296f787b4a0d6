"""Session helpers: where reliable checkpoints go, and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the pipeline is tuned for. Adaptive execution re-plans joins by
# measured size, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Keyed streaming state (such as every catalogue key seen) lives on disk
    # in RocksDB instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` for every key the session has not set.

    Call it before a stream's first run: a stream's checkpoint keeps the
    state store it started with."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without one gets a fresh scratch folder, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="starmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_shuffled_parts(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within this context, Spark merges shuffled partitions up to ``size`` only.

    For jobs that shuffle bare keys: these shrink so much on disk that a
    partition of the usual size holds tens of millions of them, all of which
    one task would keep in memory."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh shared folder and read it back.

    For rows that several later steps need: each step then reads just its
    columns, and joins are planned by the table's measured size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Zips the installed package once per session and adds it with
    ``addPyFile``, which distributes it to every executor. Needed only by
    the few operators that run Python code inside tasks.
    """
    import os
    import zipfile

    import starmart

    sc = spark.sparkContext
    if getattr(sc, "_starmart_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(starmart.__file__))
    folder = tempfile.mkdtemp(prefix="starmart-pkg-")
    archive = os.path.join(folder, "starmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for here, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(here, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    if not sc.master.startswith("local"):
        # Executors fetch the archive from the shared folder, not from a
        # folder that exists only on the driver's machine.
        shared = f"{checkpoint_dir(spark).rstrip('/')}/packages/{uuid.uuid4().hex}/starmart.zip"
        jvm = sc._jvm
        dst = jvm.org.apache.hadoop.fs.Path(shared)
        dst.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dst)
        archive = shared
    sc.addPyFile(archive)
    sc._starmart_shipped = True
