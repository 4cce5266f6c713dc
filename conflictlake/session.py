"""Session helpers: a shared working folder and a session for command-line jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that stage or land data write beneath it, so every executor sees the
    same files and a lost executor's work can be recomputed. Only a local
    session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="conflictlake-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame's rows written to the shared checkpoint folder, setting one up
    first where a local session has none."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of one job under :func:`shared_root`."""
    return f"{shared_root(spark)}/conflictlake/{name}-{uuid.uuid4().hex[:12]}"


# Shuffle partitions before adaptive coalescing, when the cluster sets none:
# enough that a shuffle of tens of terabytes stays near a gigabyte per task;
# adaptive execution then merges them down to the advisory size at run time.
INITIAL_SHUFFLE_PARTITIONS = 8192


def build_session(app_name: str = "conflictlake") -> SparkSession:
    """The session for ``spark-submit`` jobs: adaptive execution and skew handling
    on, and partition values read as text ('22.10' stays '22.10')."""
    spark = (SparkSession.builder.appName(app_name)
             .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if not spark.conf.get(key, None) and not spark.sparkContext.master.startswith("local"):
        spark.conf.set(key, str(INITIAL_SHUFFLE_PARTITIONS))
    return spark
