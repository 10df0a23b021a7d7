"""Session settings the jobs rely on, and where they keep intermediate files.

Flow times carry no zone; they are read and shown as UTC, so every job
pins the session time zone.  Intermediate tables (graph iterations,
streaming checkpoints, job outputs without an explicit path) live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster without that setting the jobs refuse to run rather than pick a
machine-local folder that other executors could not see; only a local
master, where every task runs on one machine, gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings the plans are designed around on a large cluster.  Adaptive
# execution re-plans at runtime: it coalesces small shuffle partitions,
# broadcasts a join side only when its measured size is under the limit,
# and splits skewed join partitions (a hot destination or file).
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start wide and let adaptive execution coalesce: about 100 TB of flows
    # at 256 MB per partition.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40000",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def apply_cluster_settings(spark: SparkSession, overwrite: bool = False) -> None:
    """Set ``CLUSTER_SETTINGS`` on the session.

    Keys given when the application was submitted keep their values unless
    ``overwrite`` is true.
    """
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if overwrite or not submitted.contains(key):
            spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Read and show flow times as UTC (they carry no zone in the text)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Raises if the session names none: a job must not pick a machine-local
    folder on its own, because executors on other machines could not see it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a folder of its
        # own is shared by construction; remember it for the session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowsentinel-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/flowsentinel/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh shared folder and return it read back.

    Used where a small intermediate result feeds several branches of a
    plan, so the large input behind it is read once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
