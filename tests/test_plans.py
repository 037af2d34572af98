"""Plan properties that matter at scale: pushdown, pruning, no Python per row."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from ledgerflow.context import RunContext
from ledgerflow.operators import marts, reports
from ledgerflow.plans.warehouse import WarehouseRun, store_fact
from ledgerflow.sources.tables import Warehouse

CTX = RunContext.at(date(2024, 7, 1), "run-0001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return WarehouseRun.open(spark, small_dir, CTX)


def _frames(run):
    return {
        "fact": run.fact, "dim_customers": run.dim_customers, "dim_accounts": run.dim_accounts,
        "daily_summary": marts.customer_daily_summary(run.activity),
        "category_totals": run.category_totals,
        "daily_volume": reports.daily_volume(run.fact),
        "account_volume": reports.account_volume(run.raw.accounts, run.raw.customers, run.raw.transactions, CTX),
    }


def test_no_python_runs_per_row(run):
    for name, df in _frames(run).items():
        plan = _plan(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert marker not in plan, name


def test_fact_scan_is_pruned_and_filtered(run):
    plan = _plan(run.fact)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "transactions" in line)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in scan
    for unused in ("merchant_name", "ingested_at", "transaction_id"):
        assert unused not in scan.split("ReadSchema")[1]


def test_reports_sum_per_account_before_the_owner_join(run):
    for df in (run.category_totals, reports.customer_type_profile(run.totals()), reports.customer_coverage(run.totals())):
        plan = _plan(df)
        join_at = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("BroadcastHashJoin")
        assert "partial_count(1)" in plan[join_at:]
        scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "transactions" in line)
        assert "transaction_id" not in scan.split("ReadSchema")[1]


def test_owners_are_joined_after_aggregation(run):
    plan = _plan(run.fact)
    join_at = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("BroadcastHashJoin")
    # The partial aggregation of transactions sits below (after, in the text) the owner join.
    assert "partial_count(1)" in plan[join_at:]


def test_fact_is_shuffled_once_between_the_owner_join_and_the_write(spark, run, scratch):
    before, after = (_plan(df).count("Exchange hashpartitioning") for df in (run.activity, run.fact))
    assert after == before + 1
    stored = store_fact(Warehouse(spark, f"{scratch}/once-shuffled"), run.fact)
    files = Counter(p.parent.name for p in Path(stored.path).glob("transaction_date=*/*.parquet"))
    assert files and max(files.values()) <= 8
