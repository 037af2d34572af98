"""Runnable jobs, each a function of a Spark session and a source folder.

Every job reads the raw tables of ``source_dir`` (``<name>.parquet``) and
returns a DataFrame.  Jobs that publish tables write them into the session's
warehouse folder and return a scan of what was written.  All jobs share one
reporting run: as of 2024-07-01, loaded at midnight UTC that day, run
``run-0001``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.operators import current, enrich, fraud, identity, marts, merchants, quality, reports, sketches, splits, staging, statements
from ledgerflow.operators.incremental import PartitionedTable
from ledgerflow.plans import checks, history, refresh, repair
from ledgerflow.plans import warehouse as wh
from ledgerflow.sources import feed
from ledgerflow.sources.shared import written_for_now
from ledgerflow.sources.tables import RawTables, publish_view, source_key

REPORTING_RUN = RunContext.at(date(2024, 7, 1), "run-0001")


def _run(spark: SparkSession, source_dir: str) -> wh.WarehouseRun:
    return wh.WarehouseRun.open(spark, source_dir, REPORTING_RUN)


# staging and enrichment ----------------------------------------------------------

def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions, published as the view ``stg_transactions``."""
    return publish_view(_run(spark, source_dir).stg_transactions, "stg_transactions")


def stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver accounts, published as the view ``stg_accounts``."""
    return publish_view(_run(spark, source_dir).stg_accounts, "stg_accounts")


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers, published as the view ``stg_customers``."""
    return publish_view(_run(spark, source_dir).stg_customers, "stg_customers")


def customer_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each customer signed up."""
    return staging.customer_tenure(RawTables(spark, source_dir).customers, REPORTING_RUN)


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-failed transaction with account, owner and flags; orphans kept."""
    return _run(spark, source_dir).enriched


def matched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose account and owner both exist."""
    run = _run(spark, source_dir)
    return enrich.matched_transactions(run.stg_transactions, run.raw.accounts, run.raw.customers, run.ctx)


# marts ------------------------------------------------------------------------------

def build_fact_daily_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the daily fact, written partitioned by date."""
    return wh.write_fact(wh.default_warehouse(spark), _run(spark, source_dir).fact)


def account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed activity per account."""
    return _run(spark, source_dir).account_balances


def build_dim_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension, written as ``dim_accounts``."""
    return wh.default_warehouse(spark).write(_run(spark, source_dir).dim_accounts, "dim_accounts")


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed activity per customer."""
    return _run(spark, source_dir).customer_metrics


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, written as ``dim_customers``."""
    return wh.default_warehouse(spark).write(_run(spark, source_dir).dim_customers, "dim_customers")


def customer_value_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-band value tier per customer."""
    return marts.value_tiers(_run(spark, source_dir).dim_customers)


def customer_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed activity per date and customer."""
    return marts.customer_daily_summary(_run(spark, source_dir).activity)


def customer_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit spending per customer and category, pending included."""
    return _run(spark, source_dir).category_totals


def top_spending_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's largest debit category."""
    return marts.top_spending_category(_run(spark, source_dir).category_totals)


def running_account_net_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and running net change per account."""
    return marts.running_account_net_change(_run(spark, source_dir).activity)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole run: staging views, fact and dimensions written; row count per table."""
    return wh.build_warehouse(spark, source_dir, REPORTING_RUN)


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement figures of every account for each month of the first half of 2024."""
    raw = RawTables(spark, source_dir)
    return statements.monthly_statements(raw.transactions, raw.accounts, date(2024, 1, 1), date(2024, 6, 1))


FIRST_RELEASE_BEFORE = datetime(2024, 4, 1, tzinfo=timezone.utc)


def release_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts of the first quarter's loads, fail to replace them, then replace them; figures seen after each."""
    first, whole = _run(spark, source_dir), _run(spark, source_dir)
    staged = staging.stage_transactions(whole.raw.transactions, whole.ctx, keep=("ingested_at",))
    early = F.coalesce(F.col("ingested_at") < F.lit(FIRST_RELEASE_BEFORE), F.lit(False))
    # All three publications draw on one activity table, in which early loads are told apart.
    whole.activity = marts.owned_activity(staged.withColumn("_early", early), whole.owners, extra_keys=("_early",))
    first.activity = whole.activity.where("_early")
    first.shares_activity = whole.shares_activity = True
    with wh.persisted(whole.activity):
        return wh.release_history(first, whole, wh.default_warehouse(spark))


# reports ------------------------------------------------------------------------------

def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per value segment."""
    return reports.segment_counts(_run(spark, source_dir).dim_customers)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean lifetime value and mean score per segment."""
    return reports.segment_profile(_run(spark, source_dir).dim_customers)


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed transactions and amount per date."""
    return reports.daily_volume(_run(spark, source_dir).fact)


def daily_fee_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, fees and fee percentage per date."""
    return reports.daily_fee_rate(_run(spark, source_dir).fact)


def fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and the transactions behind them."""
    return reports.fact_totals(_run(spark, source_dir).fact)


def customer_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed credits and debits per customer with activity."""
    run = _run(spark, source_dir)
    return reports.customer_cash_flow(run.stg_customers, run.stg_accounts, run.stg_transactions, run.ctx)


def customer_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and account types of each customer."""
    raw = RawTables(spark, source_dir)
    return reports.customer_portfolio(raw.customers, raw.accounts)


def account_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions of any status per owned account."""
    raw = RawTables(spark, source_dir)
    return reports.account_volume(raw.accounts, raw.customers, raw.transactions, REPORTING_RUN)


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged count and amount per owning customer."""
    run = _run(spark, source_dir)
    return reports.customer_totals(run.stg_transactions, run.stg_accounts)


def category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean amount per category."""
    return reports.category_profile(_run(spark, source_dir).stg_transactions)


def account_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean balance per account type."""
    return reports.account_type_profile(_run(spark, source_dir).stg_accounts)


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean score per customer type and risk category."""
    return reports.customer_risk_profile(_run(spark, source_dir).stg_customers)


def column_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value frequencies of the main coded raw columns."""
    raw = RawTables(spark, source_dir)
    return reports.column_value_counts(raw.transactions, raw.accounts, raw.customers)


def customer_account_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and amount per customer name and account type."""
    return reports.customer_account_type_totals(_run(spark, source_dir).totals())


def size_band_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean amount per size band."""
    return reports.size_band_profile(_run(spark, source_dir).totals("transaction_size_band"))


def risk_flagged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk-flagged transactions per customer name, score and risk."""
    return reports.risk_flagged_customers(_run(spark, source_dir).totals())


def size_band_by_account_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and amount per account type and size band."""
    return reports.size_band_by_account_type(_run(spark, source_dir).totals("transaction_size_band"))


def customer_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, total and count per customer type."""
    return reports.customer_type_profile(_run(spark, source_dir).totals())


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many staged transactions find their account."""
    run = _run(spark, source_dir)
    return reports.join_coverage(run.stg_transactions, run.stg_accounts)


def customer_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many enriched transactions reach a customer."""
    return reports.customer_coverage(_run(spark, source_dir).totals())


def accounts_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owned accounts without any transaction."""
    raw = RawTables(spark, source_dir)
    return reports.accounts_without_transactions(raw.accounts, raw.customers, raw.transactions)


def active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, funded, open accounts never flagged for fraud."""
    run = _run(spark, source_dir)
    return reports.active_accounts(run.stg_accounts, run.raw.fraud_flags, run.ctx)


STATEMENT_CUSTOMER = "CUST0000000042"


def customer_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement of one customer (CUST0000000042), newest first."""
    raw = RawTables(spark, source_dir)
    return reports.customer_statement(raw.customers, raw.accounts, raw.transactions, STATEMENT_CUSTOMER)


def pre_flag_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fraud flag with its account's transactions of the seven days before it."""
    raw = RawTables(spark, source_dir)
    return fraud.pre_flag_activity(raw.transactions, raw.fraud_flags)


def fraud_exposure_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of fraud-flagged accounts per customer segment."""
    run = _run(spark, source_dir)
    return reports.fraud_exposure_by_segment(run.dim_accounts, run.dim_customers, run.raw.fraud_flags)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw, staged and published table."""
    run = _run(spark, source_dir)
    return reports.row_counts({
        "customers": run.raw.customers, "accounts": run.raw.accounts, "transactions": run.raw.transactions,
        "stg_customers": run.stg_customers, "stg_accounts": run.stg_accounts,
        "stg_transactions": run.stg_transactions, "fct_daily_transactions": run.fact,
        "dim_customers": run.dim_customers, "dim_accounts": run.dim_accounts})


def preview_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten raw transactions by ID and load time."""
    return reports.preview(RawTables(spark, source_dir).transactions, ["transaction_id", "ingested_at"], 10)


FRESHNESS_CHECK_TIMES = [datetime(2024, 7, 1, 12, tzinfo=timezone.utc), datetime(2024, 7, 2, tzinfo=timezone.utc),
                         datetime(2024, 7, 2, 12, tzinfo=timezone.utc)]


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staleness grade of the transaction source at three check times."""
    return quality.freshness(RawTables(spark, source_dir).transactions, "ingested_at", FRESHNESS_CHECK_TIMES)


# checks ---------------------------------------------------------------------------------

def _column_checks(spark: SparkSession, source_dir: str, checks) -> DataFrame:
    return quality.run_column_checks(_run(spark, source_dir).tables(), checks, staging.staged_views()).drop("check_name")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.unique_checks())


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.not_null_checks())


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.accepted_value_checks())


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.relationship_checks())


def check_positive_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.positive_checks())


def check_id_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.id_format_checks())


def check_fact_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _column_checks(spark, source_dir, checks.range_checks(REPORTING_RUN))


def check_fact_mean_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.mean_between(_run(spark, source_dir).fact, "avg_amount", *checks.SuiteLimits().fact_mean_amount)


def check_fact_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_count_between(_run(spark, source_dir).fact, *checks.SuiteLimits().fact_rows)


def check_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_count_equals(_run(spark, source_dir).dim_customers, checks.SuiteLimits().customer_rows)


def check_fact_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update keys that several fact rows share; a refresh would mix these rows up."""
    return quality.shared_keys(_run(spark, source_dir).fact, marts.FACT_MERGE_KEYS, "fact_rows")


def check_email_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.malformed_emails(_run(spark, source_dir).dim_customers)


def _row_check(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    run = _run(spark, source_dir)
    return checks.STORED_CHECKS[name](run.tables(), run.ctx)


def check_credit_score_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_credit_score_range")


def check_no_negative_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_no_negative_amounts")


def check_no_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_no_future_dates")


def check_orphaned_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_orphaned_accounts")


def check_orphaned_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_orphaned_transactions")


def check_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_missing_customers")


def check_customer_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_check(spark, source_dir, "check_customer_chain")


def check_amount_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    limits = checks.SuiteLimits()
    return quality.statistics_between(_run(spark, source_dir).stg_transactions, "amount",
                                      {"median": limits.amount_median, "stddev_samp": limits.amount_stddev})


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole suite, run against marts built for the purpose; published marts stay as they are."""
    run = _run(spark, source_dir)
    warehouse = wh.default_warehouse(spark)
    with wh.persisted(run.activity), ThreadPoolExecutor(max_workers=1) as pool:
        # Checks on raw, staged and enriched data run while the checked marts are written.
        inputs = pool.submit(warehouse.write, checks.input_checks(run.tables(marts={}), run.ctx),
                             "quality_report_inputs", "audit")
        with written_for_now(run.fact, "checked-fact") as fact, written_for_now(run.dim_customers, "checked-customers") as customers:
            marts_built = {"fct_daily_transactions": fact, "dim_customers": customers}
            report = inputs.result().unionByName(checks.mart_checks(run.tables(marts_built), run.ctx))
            return warehouse.write(report, "quality_report", namespace="audit")


def publish_marts_if_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the marts only when every source and staging check passes."""
    return wh.publish_if_valid(_run(spark, source_dir), wh.default_warehouse(spark))


def store_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the failing rows of each row-returning check."""
    run = _run(spark, source_dir)
    return checks.store_failures(spark, run.tables(), run.ctx, wh.default_warehouse(spark))


# incremental upkeep ---------------------------------------------------------------------

def refresh_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact after applying the daily loads it lacks, each with a one-day look-back."""
    return refresh.refresh_fact(spark, source_dir, wh.default_warehouse(spark), "fct_daily_transactions_incremental")


def resume_interrupted_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest daily load is stopped after replacing its first partition, then restarted."""
    def stop_after_first_partition(step: str, done: int) -> None:
        if step == "replaced" and done == 1:
            raise refresh.BatchInterrupted("stopped while replacing partitions")

    return refresh.refresh_from_history(spark, source_dir, wh.default_warehouse(spark),
                                        "fct_daily_transactions_resumed", hook=stop_after_first_partition,
                                        partitions_per_chunk=1, interruptions=1)


def repair_fact_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a fact kept by daily loads where it missed late rows; one line per date that was wrong.

    Works on a copy of the fact, so that the one kept by the refresh stays as its loads left it.
    """
    raw = RawTables(spark, source_dir)
    warehouse = wh.default_warehouse(spark)
    batches = refresh.batch_days(raw.transactions)
    rows = refresh.activity_with_load_day(raw, refresh.batch_context(batches[-1]))
    name = f"fct_daily_transactions_repaired_{source_key(source_dir)}"
    table = refresh.fact_table(spark, warehouse, name, f"{warehouse.path(name)}__state/{uuid.uuid4().hex}")
    table.overwrite(refresh.replay_fact(spark, rows, batches, batches[-1]), is_gathered=True)
    right = _run(spark, source_dir).fact.where(F.col("transaction_date") <= F.lit(batches[-1]))
    return warehouse.write(repair.repair(table, right), "fact_repairs", namespace="audit")


def late_row_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily load, the completed rows the look-back refresh never applies."""
    return refresh.late_row_impact(spark, RawTables(spark, source_dir))


def guard_fact_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try incremental writes with an added, a removed and a retyped column; all are refused."""
    return refresh.schema_guard_report(spark, source_dir, wh.default_warehouse(spark))


# history, ingest, sketches and identity ---------------------------------------------------

def snapshot_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of risk category and credit score from the monthly extracts.

    New versions are appended to the history table kept for the source folder;
    extracts it has seen add nothing.
    """
    path = wh.default_warehouse(spark).path(f"customer_risk_history_{source_key(source_dir)}", "history")
    history.append_snapshots(spark, path, RawTables(spark, source_dir).customer_snapshots)
    return history.read_history(spark, path)


def risk_at_transaction_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed transactions flagged by their customer's risk on the day, not today's."""
    raw = RawTables(spark, source_dir)
    return enrich.risk_at_transaction_date(raw.transactions, raw.accounts, snapshot_customer_history(spark, source_dir))


def ingest_transaction_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the CSV drop files: typed rows to bronze, malformed lines to quarantine."""
    warehouse = wh.default_warehouse(spark)
    parsed = feed.parse_feed_lines(RawTables(spark, source_dir).feed_lines)
    warehouse.write(feed.quarantined(parsed), "transaction_feed_rejects", namespace="quarantine")
    return warehouse.write(feed.well_formed(parsed), "transaction_feed", namespace="bronze")


MERGE_BUCKETS = 64


def merge_transaction_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold the drop files into the transaction log: one current row per transaction, re-sent and corrected rows included.

    The merged table is kept for each state of the log; feed rows without an ID go to quarantine.
    """
    warehouse = wh.default_warehouse(spark)
    log = RawTables(spark, source_dir).transactions
    rows = feed.well_formed(feed.parse_feed_lines(RawTables(spark, source_dir).feed_lines))
    warehouse.write(rows.where("transaction_id IS NULL"), "transaction_feed_without_id", namespace="quarantine")
    first = current.current_from_log(current.in_buckets(log, MERGE_BUCKETS), "bucket")
    table = PartitionedTable(spark, warehouse.path(f"transactions_{current.checksum(log)}", "current"), first.schema, "bucket")
    if not table.exists():
        table.overwrite(first, is_gathered=True)
    current.merge_files(table, rows, MERGE_BUCKETS)
    return table.read().select(*current.COLUMNS)


def approx_distinct_merchants_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct merchants per account."""
    return sketches.distinct_merchants_per_account(RawTables(spark, source_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount quantiles per category of staged transactions."""
    return sketches.amount_quantiles(_run(spark, source_dir).stg_transactions)


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated accounts with completed activity per date."""
    return sketches.daily_active_accounts(RawTables(spark, source_dir).transactions)


def merchant_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants with at least 1% of completed debit rows."""
    return sketches.merchant_heavy_hitters(RawTables(spark, source_dir).transactions)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked through shared e-mail addresses."""
    return identity.connected_customers(RawTables(spark, source_dir).customers)


# fraud scoring ------------------------------------------------------------------------------

def fraud_flag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud score of every account from a model trained on past flags.

    The held-out ROC area is written to ``audit/fraud_model_metrics``.
    """
    raw = RawTables(spark, source_dir)
    labelled = fraud.labelled_accounts(raw.accounts, raw.customers, raw.transactions, raw.fraud_flags)
    labelled = labelled.persist()
    model = fraud.train(labelled)
    counts = labelled.agg(F.count_if(~F.col("held_out")).alias("training_accounts"),
                          F.count_if(F.col("held_out")).alias("held_out_accounts"))
    metrics = counts.select(F.lit(model.held_out_auc).cast("double").alias("held_out_roc_auc"), "*")
    warehouse = wh.default_warehouse(spark)
    warehouse.write(metrics, "fraud_model_metrics", namespace="audit")
    scores = warehouse.write(model.score(labelled), "account_fraud_scores")
    labelled.unpersist()
    return scores


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of every day from the first to the last transaction date."""
    t = RawTables(spark, source_dir).transactions
    bounds = t.agg(F.min("transaction_date").alias("start_date"), F.max("transaction_date").alias("end_date"))
    return marts.dim_date(bounds)


def build_dim_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per merchant, the spellings of its name merged."""
    return wh.default_warehouse(spark).write(merchants.dim_merchants(RawTables(spark, source_dir).transactions), "dim_merchants")


def categorize_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill in missing categories with a model trained on the categorised transactions.

    Its accuracy on held-out transactions is written to ``audit/category_model_metrics``.
    """
    warehouse = wh.default_warehouse(spark)
    # Training and prediction read the described transactions from one table, made once.
    with written_for_now(merchants.with_features(RawTables(spark, source_dir).transactions), "described") as described:
        result = warehouse.write(merchants.categorized(described, merchants.train_categories(described)), "categorized_transactions")
    warehouse.write(merchants.held_out_accuracy(result), "category_model_metrics", namespace="audit")
    return result


def find_split_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that split money into transfers below the high-value limit, but above it within a week."""
    return splits.split_transfers(current.current_from_log(RawTables(spark, source_dir).transactions))


def rolling_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts active in the 7, 30 and 90 days up to each day of the first half of 2024, from stored daily summaries."""
    summaries = sketches.daily_account_summaries(RawTables(spark, source_dir).transactions)
    stored = wh.default_warehouse(spark).write(summaries, "daily_account_summaries", namespace="summaries")
    return sketches.rolling_active_accounts(stored, date(2024, 1, 1), date(2024, 6, 30))
