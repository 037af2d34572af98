"""Customer risk history: type-2 versions of risk category and credit score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.history import history_view, new_openings
from ledgerflow.sources.storage import Storage

TRACKED = ["risk_category", "credit_score"]
OPENINGS = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("risk_category", T.StringType()),
    T.StructField("credit_score", T.IntegerType()), T.StructField("valid_from", T.DateType()),
])


def append_snapshots(spark: SparkSession, history_path: str, snapshots: DataFrame) -> int:
    """Append the versions that new extracts open to the stored history.

    Returns the number of rows appended (0 when the extracts were seen).
    """
    stored = None
    if Storage(spark).exists(f"{history_path}/_SUCCESS"):
        stored = spark.read.schema(OPENINGS).parquet(history_path)
    added = new_openings(stored, snapshots, "customer_id", "snapshot_date", TRACKED).select(*OPENINGS.fieldNames())
    # Written to a staging folder first: appending while reading the same
    # folder would let the new rows see themselves.
    staged_path = f"{history_path}__incoming"
    added.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(OPENINGS).parquet(staged_path)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(history_path)
    Storage(spark).delete(staged_path)
    return n


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history with validity ranges."""
    openings = spark.read.schema(OPENINGS).parquet(history_path)
    return history_view(openings, "customer_id").select(
        "customer_id", "risk_category", "credit_score", "valid_from", "valid_to", "is_current")
