"""The daily fact maintained continuously from the transaction stream.

Each micro-batch is staged and enriched exactly as in the batch warehouse
(the stream is left-joined to the static account owners), then folded into a
stateful aggregation per fact group.  No watermark limits the state: a late
row, however late, still updates its group, so the final table equals a full
batch build.  The state holds one entry per fact group.

The aggregation runs in update mode: every micro-batch emits the current value
of each group it touched.  Those rows are upserted into the sink, a fact
table partitioned by date, rewriting only the dates the micro-batch touched,
through the same staged and committed protocol as the nightly refresh.  A
micro-batch replayed after a restart is skipped if it committed, finished
from its staged copy if it was interrupted, and otherwise recomputed; since
its rows hold full group values, applying it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import amount_if_type, count_where, mean_as_double, transaction_fee
from ledgerflow.operators import enrich, marts, staging
from ledgerflow.operators.incremental import IncrementalRefresh, PartitionedTable
from ledgerflow.plans.refresh import FACT_SCHEMA
from ledgerflow.streaming.sources import keep_state_on_disk

_STATE_COLUMNS = ["transaction_count", "total_amount", "_amount_count", "min_amount", "max_amount", "total_debits",
                  "total_credits", "total_transfers", "total_fees", "_categories", "high_value_count",
                  "risk_flagged_count"]


def group_state(enriched: DataFrame) -> DataFrame:
    """Running aggregates per fact group.

    Distinct aggregates are not allowed on streams, so the group keeps the set
    of its categories (bounded by the number of categories) instead.
    """
    return (marts.completed(enriched).groupBy(*marts.FACT_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.count("amount").alias("_amount_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum(amount_if_type("debit")).alias("total_debits"),
        F.sum(amount_if_type("credit")).alias("total_credits"),
        F.sum(amount_if_type("transfer")).alias("total_transfers"),
        F.sum(transaction_fee("amount", "transaction_type")).alias("total_fees"),
        F.collect_set("category").alias("_categories"),
        count_where(F.col("is_high_value")).alias("high_value_count"),
        count_where(F.col("risk_flag")).alias("risk_flagged_count")))


def to_fact_rows(state: DataFrame, run_id: F.Column, stamp: F.Column) -> DataFrame:
    """Fact columns from group state."""
    return state.select(
        *marts.FACT_KEYS, "transaction_count",
        F.when(F.col("account_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("unique_accounts"),
        F.size("_categories").cast("bigint").alias("unique_categories"), "total_amount",
        mean_as_double(F.col("total_amount"), F.col("_amount_count")).alias("avg_amount"),
        "min_amount", "max_amount", "total_debits", "total_credits", "total_transfers", "high_value_count",
        "risk_flagged_count", "total_fees",
        stamp.alias("created_at"), stamp.alias("updated_at"), run_id.alias("run_id"))


def start_fact_stream(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ctx: RunContext,
                      sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the fact from a transaction stream."""
    keep_state_on_disk(transactions.sparkSession)
    staged = staging.stage_transactions(transactions, ctx)
    enriched = enrich.enrich_transactions(staged, accounts, customers, ctx)
    state = group_state(enriched)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = to_fact_rows(batch, F.lit(f"stream-{batch_id}"), F.current_timestamp()).persist()
        try:
            sink_table(batch.sparkSession, sink_path).merge(f"stream-{batch_id:012d}", rows)
        finally:
            rows.unpersist()

    writer = (state.writeStream.outputMode("update").foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sink_table(spark: SparkSession, sink_path: str) -> IncrementalRefresh:
    """The sink fact and its commit log; groups are identified by all six keys."""
    table = PartitionedTable(spark, sink_path, FACT_SCHEMA, "transaction_date")
    return IncrementalRefresh(table, marts.FACT_KEYS)


def read_fact(spark: SparkSession, sink_path: str) -> DataFrame:
    """The fact as the stream has built it so far."""
    return PartitionedTable(spark, sink_path, FACT_SCHEMA, "transaction_date").read()
