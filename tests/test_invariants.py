"""Invariants that hold whatever the data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.operators import enrich, marts, staging
from ledgerflow.plans import refresh
from ledgerflow.sources.tables import RawTables, Warehouse

CTX = RunContext.at(date(2024, 7, 1), "run-0001")


def _unique_parents(raw: RawTables):
    accounts = raw.accounts.dropDuplicates(["account_id"])
    customers = raw.customers.dropDuplicates(["customer_id"])
    return accounts, customers


def test_enrichment_keeps_row_count_when_parent_keys_are_unique(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    accounts, customers = _unique_parents(raw)
    staged = staging.stage_transactions(raw.transactions, CTX)
    assert enrich.enrich_transactions(staged, accounts, customers, CTX).count() == staged.count()


def test_fact_totals_equal_completed_staging_totals(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    accounts, customers = _unique_parents(raw)
    staged = staging.stage_transactions(raw.transactions, CTX)
    activity = marts.activity_with_owners(marts.completed_activity(staged),
                                          enrich.account_owners(accounts, customers, CTX))
    fact = marts.fact_daily_transactions(activity, CTX)
    got = fact.agg(F.sum("transaction_count"), F.sum("total_amount"), F.sum("total_fees")).first()
    completed = staged.where(F.col("status") == "completed")
    want = completed.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert got[0] == want[0] and got[1] == want[1]
    per_row_fees = completed.agg(F.sum(marts.transaction_fee("amount", "transaction_type"))).first()[0]
    assert got[2] == per_row_fees


def test_repeating_a_batch_changes_only_audit_columns(spark, scratch, small_dir):
    raw = RawTables(spark, small_dir)
    batches = refresh.batch_days(raw.transactions)
    rows = refresh.activity_with_load_day(raw, refresh.batch_context(batches[-1]))
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-repeat"), "fact")
    table.overwrite(refresh.replay_fact(spark, rows, batches, batches[-1]))
    audit = ["created_at", "updated_at", "run_id"]
    before = table.read().drop(*audit).collect()
    loop = refresh.fact_refresh(table)
    ctx = refresh.batch_context(date(2030, 1, 1))
    loop.run("again", refresh.batch_source(rows, batches[-1]), lambda src: marts.fact_daily_transactions(src, ctx))
    after = table.read()
    assert sorted(map(tuple, after.drop(*audit).collect()), key=str) == sorted(map(tuple, before), key=str)
    assert after.where(F.col("run_id") == ctx.run_id).count() > 0
