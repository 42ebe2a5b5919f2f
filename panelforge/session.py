"""Session settings and storage locations.

Jobs read everything they need from the active session: the checkpoint folder
(`spark.checkpoint.dir`, shared by the cluster) for lineage cuts, and the
warehouse folder (`spark.sql.warehouse.dir`) as the default home of stored
tables. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for; `builder` applies them to new sessions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "panelforge", **conf: str):
    """A session builder with the recommended settings plus `conf`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's `spark.checkpoint.dir` for `DataFrame.checkpoint`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return configured


def default_partitions(spark: SparkSession) -> int:
    """Partition count for range-partitioned passes: the shuffle partition setting."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
