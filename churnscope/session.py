"""Session settings and materialisation.

Results reused by many reports (the profile, the feature table, the training
set) are written once as Parquet under the folder the cluster names in
``spark.checkpoint.dir`` and read back.  That cuts the lineage, survives the
loss of executors, and lets later scans prune columns and push filters into
the files.  Only when the setting is absent on a local master (tests, a
laptop) does the library pick a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnscope") -> SparkSession:
    """A session with the settings the library relies on."""
    spark = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All source times are UTC; dates and calendar parts are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up on the context.

    Raises on a cluster master without ``spark.checkpoint.dir``: a folder
    local to the driver would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's materialised tables."""
    base = shared_dir(spark)
    return os.path.join(base, f"churnscope-{label}-{uuid.uuid4().hex[:12]}")


def published_dir(spark: SparkSession, source_dir: str) -> str:
    """Where the jobs leave what later sessions read: the model, the monitoring
    history and the warehouse tables.

    The setting ``spark.churnscope.store`` names the folder. Set it where every
    day's extracts land in a folder of their own, or each day would start with
    an empty store: without it the folder follows from ``source_dir``.
    """
    store = spark.conf.get("spark.churnscope.store", None)
    if store:
        return store
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, "churnscope-published", source)


def new_version(path: str) -> str:
    """A fresh folder below ``path`` for the next version of what is published there.

    A new version takes the place of the one before without touching its
    files, so readers at work keep theirs; old versions are the owner's to delete.
    """
    return os.path.join(path, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, path: str, done: str = "_SUCCESS") -> str | None:
    """The newest version below ``path`` that was written to its end, if any."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "v*", done))
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    marks = [status.getPath().toString() for status in found or []]
    return max(marks)[:-len(done) - 1] if marks else None


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``; returns a scan of it."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The table last published at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(version)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, in a folder of this run, and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
