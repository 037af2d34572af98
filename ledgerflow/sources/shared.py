"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.storage import Storage


def write_through(df: DataFrame, name: str = "step") -> DataFrame:
    """Write a DataFrame once and return a scan of what was written.

    Use it where later steps read a result more than once, or where a loop
    would let the plan grow.  The table lies under ``spark.checkpoint.dir``,
    so it outlives the executors that made it; it can be removed once the
    results that read it have been saved.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, name: str = "step") -> Iterator[DataFrame]:
    """Like ``write_through``, for a block that stores all results it draws from the table; the table goes afterwards."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        Storage(spark).delete(path)
