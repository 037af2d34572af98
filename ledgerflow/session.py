"""Spark session helpers: sane defaults for local runs and shared folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on or benefits from.  Adaptive query
# execution re-plans joins and shuffle partition counts at run time and splits
# skewed join partitions (one clearing account can hold a large share of all
# transactions); UTC keeps dates derived from timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "ledgerflow", cores: str = "*", shuffle_partitions: int = 8,
                  warehouse_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with ledgerflow's recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = os.environ.get("LEDGERFLOW_DRIVER_MEMORY", "8g")
    # One machine lists partition folders faster itself than through a job.
    conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "4096"
    if warehouse_dir:
        conf["spark.sql.warehouse.dir"] = warehouse_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    When the session does not name one, a folder inside the warehouse is set,
    so that lineage is never cut into machine-local storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{warehouse_dir(spark)}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current
