"""Streaming monitors: data quality per load day, and high-value alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import count_where, risk_flag, utc_date
from ledgerflow.operators.enrich import account_owners
from ledgerflow.streaming.sources import keep_state_on_disk

KNOWN_TYPES = ("debit", "credit", "transfer")

MONITOR_SCHEMA = T.StructType([
    T.StructField("rows_loaded", T.LongType()), T.StructField("failed_rows", T.LongType()),
    T.StructField("null_status", T.LongType()), T.StructField("bad_amount", T.LongType()),
    T.StructField("unknown_type", T.LongType()), T.StructField("future_dated", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("load_day", T.DateType()),
])


def load_day_quality(transactions: DataFrame) -> DataFrame:
    """Running counts of bad and late rows per UTC load day.

    The state is one row per day, so it is kept for good and a file that lands
    weeks late still counts.
    """
    rows = transactions.withColumn("load_day", utc_date("ingested_at"))
    ttype, amount, day = F.col("transaction_type"), F.col("amount"), F.col("load_day")
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        count_where(F.col("status") == "failed").alias("failed_rows"),
        count_where(F.col("status").isNull()).alias("null_status"),
        count_where(amount.isNull() | (amount <= 0)).alias("bad_amount"),
        count_where(ttype.isNull() | ~ttype.isin(*KNOWN_TYPES)).alias("unknown_type"),
        count_where(F.col("transaction_date") > day).alias("future_dated"),
        count_where(F.col("transaction_date") < F.date_sub(day, 1)).alias("late_rows"),
    )


def start_quality_monitor(transactions: DataFrame, sink_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-day counts current in a table partitioned by load day.

    Each micro-batch replaces exactly the partitions of the days it updated.
    """
    keep_state_on_disk(transactions.sparkSession)
    counts = load_day_quality(transactions)

    def write_days(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*MONITOR_SCHEMA.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(sink_path))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_days)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quality(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(MONITOR_SCHEMA).parquet(sink_path).select(
        "load_day", *[c for c in MONITOR_SCHEMA.fieldNames() if c != "load_day"])


ALERT_COLUMNS = ["transaction_id", "account_id", "customer_id", "customer_name", "amount", "transaction_type",
                 "transaction_date", "ingested_at", "risk_flag"]


def high_value_alerts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ctx: RunContext,
                      threshold: float = 1000) -> DataFrame:
    """Non-failed transactions above ``threshold``, once per re-sent copy, with owner and risk flag.

    Copies share ``transaction_id`` and ``ingested_at``.  No watermark limits
    the state, so a file that lands weeks late still raises its alerts; the
    state holds these two values for each alert, not for each transaction.
    Customers are joined by a shuffle: a broadcast would take them through the
    driver again with every micro-batch.
    """
    big = (transactions.where((F.col("amount") > threshold) & (F.col("status") != "failed"))
           .dropDuplicates(["transaction_id", "ingested_at"]))
    owners = account_owners(accounts.hint("merge"), customers, ctx, "left").select(
        "_acct_key", "customer_id", "customer_name", "risk_category", "credit_score").hint("merge")
    joined = big.join(owners, big["account_id"] == owners["_acct_key"], "left")
    return joined.select("transaction_id", "account_id", "customer_id", "customer_name", "amount",
                         "transaction_type", "transaction_date", "ingested_at",
                         risk_flag("risk_category", "credit_score").alias("risk_flag"))


def start_alerts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ctx: RunContext,
                 sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to a Parquet sink (exactly once through the sink's log)."""
    keep_state_on_disk(transactions.sparkSession)
    writer = (high_value_alerts(transactions, accounts, customers, ctx).writeStream.outputMode("append")
              .format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*ALERT_COLUMNS)
