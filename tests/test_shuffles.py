"""How often the marts shuffle transactions, and that counts stay right where rows are dealt to several tasks."""

from __future__ import annotations

import re

from ledgerflow.operators import enrich, incremental, marts, quality, staging
from ledgerflow.plans import queries
from ledgerflow.streaming import monitors
from tests.bank import ACCOUNT, CUSTOMER, TRANSACTION, write_bank
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_daily_summary_shuffles_transactions_by_account_and_by_date_only(spark, tmp_path):
    plan = _plan(queries.customer_daily_summary(spark, write_bank(spark, tmp_path)))
    assert "Expand" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(.*REPARTITION_BY_COL", plan)) == 2
    # What else is shuffled are accounts and customers.
    assert not re.search(r"Exchange hashpartitioning\((transaction_date|_txn_account_id).*ENSURE_REQUIREMENTS", plan)


def test_a_busy_account_gives_the_same_activity_as_a_plain_join(spark, tmp_path):
    other = {**ACCOUNT, "account_id": "ACC0000000002"}
    rows = [{**TRANSACTION, "transaction_id": f"TXN{i:012d}", "category": f"kind {i % 3}",
             "account_id": ("ACC0000000002" if i % 9 == 0 else None if i % 9 == 1 else "ACC0000000009" if i % 9 == 2 else ACCOUNT["account_id"]),
             "transaction_date": TRANSACTION["transaction_date"].replace(day=1 + i % 20)} for i in range(300)]
    # The busy account stands twice in the table, so its activity counts twice.
    run = queries._run(spark, write_bank(spark, tmp_path, customers=[CUSTOMER], accounts=[ACCOUNT, ACCOUNT, other], transactions=rows))
    owners = enrich.account_owners(run.raw.accounts, run.raw.customers, run.ctx)
    plain = marts.activity_with_owners(marts.completed_activity(staging.stage_transactions(run.raw.transactions, run.ctx)), owners)
    assert_same_rows(run.activity.select(*plain.columns).collect(), plain.collect())
    assert run.activity.select("_share").distinct().count() > 1
    summary = queries.customer_daily_summary(spark, run.raw.source_dir).where("customer_id IS NOT NULL").collect()
    assert {r["unique_accounts"] for r in summary} <= {1, 2} and sum(r["transaction_count"] for r in summary) == 2 * 198 + 34


def test_customer_metrics_sum_up_dates_before_they_count_distinct_values(spark, tmp_path):
    plan = _plan(queries.customer_metrics(spark, write_bank(spark, tmp_path)))
    below = plan[plan.index("Expand"):]
    assert below.index("HashAggregate(keys=[customer_id") < below.index("Join")


def test_a_release_history_aggregates_transactions_once(spark, tmp_path, monkeypatch):
    calls, plain = [], marts.completed_activity
    monkeypatch.setattr(marts, "completed_activity", lambda *args: calls.append(1) or plain(*args))
    queries.release_marts(spark, write_bank(spark, tmp_path)).collect()
    assert len(calls) == 1


def test_a_repair_moves_rows_that_lie_together_by_date_as_they_are(spark, tmp_path, monkeypatch):
    late = {**TRANSACTION, "transaction_id": "TXN000000000002", "ingested_at": TRANSACTION["ingested_at"].replace(month=5)}
    newer = {**late, "transaction_id": "TXN000000000003", "transaction_date": TRANSACTION["transaction_date"].replace(month=4)}
    first = {**newer, "transaction_id": "TXN000000000004", "ingested_at": TRANSACTION["ingested_at"].replace(month=4)}
    calls, plain = [], incremental.gathered
    monkeypatch.setattr(incremental, "gathered", lambda *args: calls.append(1) or plain(*args))
    repaired = queries.repair_fact_dates(spark, write_bank(spark, tmp_path, transactions=[TRANSACTION, first, late, newer])).collect()
    assert [(r["transactions_before"], r["transactions_after"]) for r in repaired] == [(1, 2)]
    assert not calls


def test_alerts_do_not_broadcast_customers_with_each_micro_batch(spark, tmp_path):
    raw = queries._run(spark, write_bank(spark, tmp_path)).raw
    plan = _plan(monitors.high_value_alerts(raw.transactions, raw.accounts, raw.customers, queries.REPORTING_RUN))
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_merging_files_shuffles_stored_rows_once(spark, tmp_path, monkeypatch):
    line = "TXN000000000001,ACC0000000001,2024-03-05,7.00,debit,completed,Shop,food"
    lines = [("a.csv", 1, "header"), ("a.csv", 2, line), ("a.csv", 3, line.replace("001,ACC", "003,ACC"))]
    source = write_bank(spark, tmp_path, transactions=[TRANSACTION, {**TRANSACTION, "transaction_id": "TXN000000000002"}])
    spark.createDataFrame(lines, "file_name string, line_number bigint, line string").write.parquet(f"{source}/feed_lines.parquet")
    calls, plain = [], incremental.gathered
    monkeypatch.setattr(incremental, "gathered", lambda *args: calls.append(1) or plain(*args))
    merged = {r["transaction_id"][-1]: r["line_number"] for r in queries.merge_transaction_feed(spark, source).collect()}
    assert merged == {"1": 2, "2": None, "3": 3}
    assert not calls


def test_an_upsert_that_keeps_rows_together_equals_the_plain_one(spark):
    schema = "day int, k string, v int"
    target = spark.createDataFrame([(1, "a", 1), (1, None, 2), (1, "b", 3), (1, "b", 4), (2, "a", 5), (None, "a", 6)], schema)
    delta = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (1, None, 12), (2, "c", 13), (None, "a", 14)], schema)
    dealt = incremental.upsert_dealt(target, delta, ["day", "k"], "day")
    assert _plan(dealt).count("Exchange") == 1
    assert_same_rows(dealt.collect(), incremental.upsert(target, delta, ["day", "k"]).collect())


def test_relationship_checks_count_keys_before_they_meet_parents(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "parent_id string")
    parent = spark.createDataFrame([("b",), ("b",), (None,)], "id string")
    check = quality.ColumnCheck("children", "parent_id", "relationship", ("parents", "id"))
    found = quality.relationship_failures(check, child, parent)
    plan = _plan(found)
    # Moved under the count, the join would see every child row.
    assert "partial_count" in plan[plan.index("Join"):]
    assert [r["failures"] for r in found.collect()] == [2]
