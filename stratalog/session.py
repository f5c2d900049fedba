"""Session settings and the shared working folder.

Jobs that must cut lineage or stage data write to the folder the cluster
names in ``spark.checkpoint.dir``; it must be on storage every executor and
the driver can reach (HDFS, object storage, a shared mount).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Shuffle partitions are left to the cluster: set spark.sql.shuffle.partitions
# to about (largest shuffle input / 256 MB); adaptive execution then merges
# small partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "stratalog", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises when none is configured: a machine-local fallback would lose data
    when an executor or the driver host goes away.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stratalog-{name}-{uuid.uuid4().hex[:12]}"
