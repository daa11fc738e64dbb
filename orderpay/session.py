"""Session settings the jobs are designed for, and the shared work folder.

Library functions never change a running session. `build_session` is offered to
callers that start their own; a cluster's session is expected to carry the same
settings. `work_dir` names scratch folders for outputs that a job writes and
reads back; they live under the folder the cluster names in
`spark.checkpoint.dir`, which must be shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from runtime
# sizes, merges small shuffle partitions and splits skewed join partitions
# (one order may hold a large share of all payment attempts).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (the report stream's join keeps every unmatched order and
    # attempt) lives in RocksDB on local disk, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading tens of terabytes: many shuffle
# partitions that adaptive execution merges down to about 256 MB each, scan
# splits of 256 MB, and skew splitting from 512 MB partitions. Pass as
# `build_session(conf=LARGE_CLUSTER_CONF)` or set in the cluster's defaults.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


def build_session(app_name: str = "orderpay", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session. Only a local session without one gets a fresh folder
    of its own; a cluster session without a shared folder is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderpay-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/orderpay-work/{label}-{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet to a new folder under the shared work folder
    and return it read back.

    This cuts the lineage like `checkpoint()`: later uses read the same rows
    (a plan that samples or numbers rows is not evaluated twice), and a lost
    executor re-reads files instead of recomputing. Parquet is written and read
    columnar, which is much faster than a checkpoint's serialized rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that `work_dir` named and this run wrote, once nothing
    reads it any more. Refuses any path outside the library's work folder."""
    root = checkpoint_root(spark).rstrip("/") + "/orderpay-work/"
    if not path.startswith(root):
        raise ValueError(f"{path!r} is not a work folder of this library")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
