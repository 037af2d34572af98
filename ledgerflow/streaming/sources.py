"""Streaming reads of landed transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.schemas import TRANSACTIONS


def transaction_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None,
                       bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw transactions from Parquet files landing in ``landing_dir``.

    Files are taken oldest first.  ``bytes_per_trigger`` or
    ``files_per_trigger`` bounds each micro-batch.  Prefer bytes where loads
    land as many files: each micro-batch has a fixed cost, and a bound on files
    multiplies it by their number.
    """
    reader = spark.readStream.schema(TRANSACTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(landing_dir)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on hold their state in RocksDB on the executors' disks.

    Only changes go to the checkpoint with each batch.  A session that names a
    state store keeps its choice, and a restarted stream keeps the store it
    began with.
    """
    store = "spark.sql.streaming.stateStore"
    if f"{store}.providerClass" not in spark.conf.getAll:
        spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
