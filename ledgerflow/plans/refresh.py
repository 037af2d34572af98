"""Daily incremental refreshes of the fact, and replays of the load history.

Each UTC day of ``transactions.ingested_at`` is one daily load (a *batch*).
Batch ``b`` sees every row ingested by the end of day ``b`` except rows dated
after ``b`` (those wait in quarantine until their date is reached).  The
first batch builds the fact in full; each later batch recomputes groups from
the fact's latest date minus one day and upserts them by date, customer and
account.  Late rows older than that cutoff are missed until a full refresh,
exactly as in a nightly incremental job.

``replay_fact`` computes the fact as it stands after any batch in one Spark
job, without running the batches one by one: a row dated ``d`` counts when it
entered the source by the last batch whose cutoff still reached ``d``.  The
batch-by-batch loop (``replay_batches``) gives the same table and is what a
scheduler runs each night; tests check that both agree.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import utc_date
from ledgerflow.operators import enrich, marts, staging
from ledgerflow.operators.incremental import Hook, IncrementalRefresh, PartitionedTable, _no_hook
from ledgerflow.sources.tables import RawTables, Warehouse, source_key

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()), T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()), T.StructField("customer_type", T.StringType()),
    T.StructField("account_id", T.StringType()), T.StructField("account_type", T.StringType()),
    T.StructField("transaction_count", T.LongType()), T.StructField("unique_accounts", T.LongType()),
    T.StructField("unique_categories", T.LongType()), T.StructField("total_amount", T.DecimalType(20, 2)),
    T.StructField("avg_amount", T.DoubleType()), T.StructField("min_amount", T.DecimalType(10, 2)),
    T.StructField("max_amount", T.DecimalType(10, 2)), T.StructField("total_debits", T.DecimalType(20, 2)),
    T.StructField("total_credits", T.DecimalType(20, 2)), T.StructField("total_transfers", T.DecimalType(20, 2)),
    T.StructField("high_value_count", T.LongType()), T.StructField("risk_flagged_count", T.LongType()),
    T.StructField("total_fees", T.DecimalType(25, 5)), T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("run_id", T.StringType()),
])


def batch_context(batch_day: date) -> RunContext:
    """A batch runs at midnight UTC after its day, as run ``run-yyyymmdd``."""
    return RunContext.at(batch_day + timedelta(days=1), f"run-{batch_day:%Y%m%d}")


def activity_with_load_day(raw: RawTables, ctx: RunContext) -> DataFrame:
    """Completed activity per date, account, category and load day, joined to owners.

    ``load_day`` is the UTC day the rows were ingested; a batch selects its
    rows by load day and date.
    """
    staged = (staging.stage_transactions(raw.transactions, ctx, keep=("ingested_at",))
              .withColumn("load_day", utc_date("ingested_at")))
    return marts.owned_activity(staged, enrich.account_owners(raw.accounts, raw.customers, ctx), extra_keys=("load_day",))


def batch_days(transactions: DataFrame) -> list[date]:
    """The UTC days on which rows were loaded, in order (one per calendar day at most)."""
    days = transactions.select(utc_date("ingested_at").alias("d")).distinct().collect()
    return sorted(r[0] for r in days if r[0] is not None)


def batch_source(rows: DataFrame, batch_day: date) -> DataFrame:
    """Rows a batch sees: loaded by the end of its day and not dated after it."""
    day = F.lit(batch_day)
    return rows.where((F.col("load_day") <= day) & (F.col("transaction_date") <= day))


def _entry_day() -> F.Column:
    return F.greatest(F.col("load_day"), F.col("transaction_date"))


def batch_cutoffs(rows: DataFrame, batches: list[date]) -> list[date | None]:
    """Look-back cutoff of each batch (None: a full build).

    The fact's latest date after a batch is the latest completed transaction
    date its source holds; the next batch's cutoff is that minus one day.  The
    per-day maxima behind this are one row per calendar day.
    """
    per_day = (rows.groupBy(_entry_day().alias("entry"))
               .agg(F.max("transaction_date").alias("latest")).collect())
    per_day = sorted((r["entry"], r["latest"]) for r in per_day)
    cutoffs: list[date | None] = []
    latest, i = None, 0
    for b in batches:
        cutoffs.append(None if latest is None else latest - timedelta(days=1))
        while i < len(per_day) and per_day[i][0] <= b:
            latest = per_day[i][1] if latest is None else max(latest, per_day[i][1])
            i += 1
    return cutoffs


def last_batch_per_date(spark: SparkSession, rows: DataFrame, batches: list[date], through: date) -> DataFrame:
    """(transaction_date, last_batch): the last batch up to ``through`` whose
    look-back reaches each date, so that it recomputes the date's groups.

    Dates no batch reaches have no row.  One row per calendar date.
    """
    batches = [b for b in batches if b <= through]
    cutoffs = batch_cutoffs(rows, batches)
    dates = sorted(r[0] for r in rows.select("transaction_date").distinct().collect() if r[0] is not None)
    # Cutoffs never decrease, so the batches reaching date d form a prefix.
    keys = [date.min if c is None else c for c in cutoffs]
    last = {d: batches[bisect_right(keys, d) - 1] for d in dates if bisect_right(keys, d) > 0}
    return spark.createDataFrame(list(last.items()), "transaction_date date, last_batch date")


def _applied() -> F.Column:
    """A row counts in the fact when a batch reaching its date has seen it."""
    return F.col("load_day").isNotNull() & (_entry_day() <= F.col("last_batch"))


def replay_fact(spark: SparkSession, rows: DataFrame, batches: list[date], through: date) -> DataFrame:
    """The fact as it stands after batch ``through``, computed in one job."""
    mapping = last_batch_per_date(spark, rows, batches, through)
    # One row per calendar date: small by construction, so it is broadcast.
    placed = rows.join(F.broadcast(mapping), "transaction_date").where(_applied())
    measures = marts.daily_fact_measures(placed)
    audited = measures.join(F.broadcast(mapping), "transaction_date")
    stamp = F.timestamp_seconds(F.unix_date(F.date_add("last_batch", 1)).cast("bigint") * F.lit(86400))
    return audited.withColumns({
        "created_at": stamp, "updated_at": stamp,
        "run_id": F.concat(F.lit("run-"), F.date_format("last_batch", "yyyyMMdd")),
    }).select(*marts.FACT_COLUMNS)


def fact_refresh(table: PartitionedTable, hook: Hook = _no_hook, partitions_per_chunk: int | None = None,
                 lookback_days: int = 1) -> IncrementalRefresh:
    return IncrementalRefresh(table, marts.FACT_MERGE_KEYS, lookback_days, partitions_per_chunk, hook)


def run_batch(refresh: IncrementalRefresh, rows: DataFrame, batch_day: date) -> str:
    """Apply one daily load to the fact table."""
    ctx = batch_context(batch_day)
    return refresh.run(batch_day.isoformat(), batch_source(rows, batch_day),
                       lambda source: marts.fact_daily_transactions(source, ctx))


def replay_batches(refresh: IncrementalRefresh, rows: DataFrame, batches: list[date]) -> None:
    """Run every daily load in order; committed batches are skipped on a rerun."""
    for b in batches:
        run_batch(refresh, rows, b)


def fact_table(spark: SparkSession, warehouse: Warehouse, name: str, state_location: str | None = None
               ) -> PartitionedTable:
    return PartitionedTable(spark, warehouse.path(name), FACT_SCHEMA, "transaction_date", state_location)


def build_history(refresh: IncrementalRefresh, rows: DataFrame, batches: list[date]) -> None:
    """Build the fact as all ``batches`` left it, in one job, and record the last of them as applied."""
    refresh.table.overwrite(replay_fact(refresh.table.spark, rows, batches, batches[-1]), is_gathered=True)
    refresh.mark_applied(batches[-1].isoformat())


def refresh_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse, name: str) -> DataFrame:
    """Apply the daily loads that the stored fact lacks.

    The fact and its commit log stay from run to run, one pair for each source
    folder.  Only a missing fact is built from the whole history; after that a
    run applies the loads after the last committed one, each of which rewrites
    the dates from its cutoff on, and a run without new loads writes nothing.
    """
    raw = RawTables(spark, source_dir)
    table = fact_table(spark, warehouse, f"{name}_{source_key(source_dir)}")
    refresh = fact_refresh(table)
    applied = [date.fromisoformat(b) for b in table.committed_batches()]
    batches = batch_days(raw.transactions)
    if not batches:
        return table.read() if applied else spark.createDataFrame([], FACT_SCHEMA)
    rows = activity_with_load_day(raw, batch_context(batches[-1]))
    if not applied:
        # An uncommitted first build leaves nothing to rely on, so it is redone.
        applied = batches[:-1] or batches
        build_history(refresh, rows, applied)
    for b in batches:
        if b > max(applied):
            run_batch(refresh, rows, b)
    return table.read()


def refresh_from_history(spark: SparkSession, source_dir: str, warehouse: Warehouse, name: str,
                         hook: Hook = _no_hook, partitions_per_chunk: int | None = None,
                         interruptions: int = 0) -> DataFrame:
    """Build the fact anew and bring it up to the latest daily load.

    The history before the latest load is rebuilt in one job as the replayed
    batches left it; the latest load then runs through the restartable
    incremental refresh.  ``interruptions`` restarts are tolerated: an
    interrupted batch is resumed from its staged partitions.
    """
    raw = RawTables(spark, source_dir)
    batches = batch_days(raw.transactions)
    rows = activity_with_load_day(raw, batch_context(batches[-1]))
    state = f"{warehouse.path(name)}__state/{uuid.uuid4().hex}"
    table = fact_table(spark, warehouse, name, state)
    if len(batches) > 1:
        table.overwrite(replay_fact(spark, rows, batches, batches[-2]), is_gathered=True)
    refresh = fact_refresh(table, hook, partitions_per_chunk)
    attempts = 0
    while True:
        try:
            run_batch(refresh, rows, batches[-1])
            break
        except BatchInterrupted:
            attempts += 1
            if attempts > interruptions:
                raise
            refresh.hook = _no_hook
    return table.read()


def late_row_impact(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Per daily load: completed rows it brought and those the fact never gets.

    A row is missed when it arrives after the last load whose look-back
    reaches its date, so the incremental fact lacks it until a full refresh.
    The counts come from completed transactions aggregated per date, account,
    category and load day, so the work is one partial aggregation of the
    transactions and a broadcast join to one row per calendar date.
    """
    batches = batch_days(raw.transactions)
    ctx = batch_context(batches[-1]) if batches else RunContext.at(date.today(), "run-late-rows")
    staged = (staging.stage_transactions(raw.transactions, ctx, keep=("ingested_at",))
              .withColumn("load_day", utc_date("ingested_at")))
    activity = marts.completed_activity(staged, extra_keys=("load_day",))
    mapping = last_batch_per_date(spark, activity, batches, batches[-1] if batches else date.min)
    placed = activity.join(F.broadcast(mapping), "transaction_date", "left")
    missed = F.coalesce(~_applied(), F.lit(True))
    return (placed.groupBy("load_day")
            .agg(F.sum("_n").cast("bigint").alias("loaded_rows"),
                 F.sum(F.when(missed, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("missed_rows"),
                 F.coalesce(F.sum(F.when(missed, F.col("_amount"))), F.lit(0)).cast("decimal(20,2)")
                 .alias("missed_amount"),
                 F.min(F.when(missed, F.col("transaction_date"))).alias("oldest_missed_date"),
                 F.max(F.when(missed, F.col("transaction_date"))).alias("newest_missed_date"))
            .orderBy(F.col("load_day").asc_nulls_first()))


class BatchInterrupted(RuntimeError):
    """Raised by a hook to stop a batch part-way, as a lost driver would."""


def schema_guard_report(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Attempt three drifted incremental writes on a freshly built fact.

    Each delta is the real recomputed fact with one column added, removed or
    retyped.  Reports whether each was refused and the table's row count and
    newest audit stamp before and after, which must not change.
    """
    raw = RawTables(spark, source_dir)
    batches = batch_days(raw.transactions)
    rows = activity_with_load_day(raw, batch_context(batches[-1]))
    state = f"{warehouse.path('fct_daily_transactions_guarded')}__state/{uuid.uuid4().hex}"
    table = fact_table(spark, warehouse, "fct_daily_transactions_guarded", state)
    table.overwrite(replay_fact(spark, rows, batches, batches[-1]), is_gathered=True)
    ctx = batch_context(batches[-1])
    drifts = {
        "added": lambda df: df.withColumn("fee_rate", F.lit(0.01)),
        "removed": lambda df: df.drop("total_fees"),
        "retyped": lambda df: df.withColumn("transaction_count", F.col("transaction_count").cast("int")),
    }
    out = []
    for change, drift in drifts.items():
        before = table.read().agg(F.count(F.lit(1)), F.max("updated_at")).first()
        refresh = fact_refresh(table)
        refused = False
        try:
            refresh.run(f"{batches[-1].isoformat()}-{change}", batch_source(rows, batches[-1]),
                        lambda source: drift(marts.fact_daily_transactions(source, ctx)))
        except ValueError:
            refused = True
        after = table.read().agg(F.count(F.lit(1)), F.max("updated_at")).first()
        out.append((change, refused, before[0], after[0], before[1] == after[1]))
    return spark.createDataFrame(out, "schema_change string, refused boolean, rows_before bigint, "
                                      "rows_after bigint, target_unchanged boolean")
