"""Incremental refresh: the nightly loop, its one-job replay, restarts and guards."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import enrich, quality
from ledgerflow.operators.incremental import IncrementalRefresh, PartitionedTable, SchemaChangedError, upsert
from ledgerflow.plans import refresh
from ledgerflow.plans.history import append_snapshots
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerflow.sources.tables import RawTables, Warehouse, source_key
from tests.conftest import assert_same_rows


def _ts(day: int, month: int = 3, hour: int = 6) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def _d(day: int, month: int = 3) -> date:
    return date(2024, month, day)


@pytest.fixture(scope="module")
def loads_dir(spark, scratch):
    """A small made-up load history: late rows, a future date, a re-sent
    pending row, an orphan account, a repeated account row and NULL amounts."""
    folder = f"{scratch}/loads"
    customers = [("CUST0000000001", "Ann", "ann@x.test", "individual", "low", _d(1, 1), "A", "AA", "25-34", 700),
                 ("CUST0000000002", "Bob", "bob@x.test", "business", "high", _d(1, 1), "B", "BB", None, 600)]
    accounts = [("ACC0000000001", "CUST0000000001", "checking", "active", _d(1, 1), None, Decimal("10.00")),
                ("ACC0000000002", "CUST0000000002", "savings", "active", _d(1, 1), None, Decimal("20.00")),
                ("ACC0000000002", "CUST0000000002", "savings", "active", _d(1, 1), None, Decimal("20.00")),
                ("ACC0000000003", "CUST0000000009", "checking", "active", _d(1, 1), None, Decimal("0.00"))]
    m = Decimal
    txns = [
        ("TXN000000000001", "ACC0000000001", _d(1), m("50.00"), "debit", "completed", "M1", "food", _ts(1)),
        ("TXN000000000002", "ACC0000000002", _d(1), m("1500.00"), "transfer", "completed", "M2", "x", _ts(1, hour=9)),
        ("TXN000000000003", "ACC0000000001", _d(2), m("20.00"), "credit", "pending", "M1", "food", _ts(2)),
        ("TXN000000000003", "ACC0000000001", _d(2), m("20.00"), "credit", "completed", "M1", "food", _ts(4)),
        ("TXN000000000004", "ACC0000000009", _d(2), m("5.00"), "debit", "completed", None, None, _ts(2)),
        ("TXN000000000005", "ACC0000000001", _d(3), None, "debit", "completed", "M3", "food", _ts(3)),
        # late by one day: inside the look-back
        ("TXN000000000006", "ACC0000000002", _d(3), m("70.00"), "debit", "completed", "M4", "fun", _ts(4)),
        # late by three days: before the cutoff, missed until a full refresh
        ("TXN000000000007", "ACC0000000001", _d(1), m("99.00"), "debit", "completed", "M5", "fun", _ts(5)),
        # dated after its load day: waits for its date
        ("TXN000000000008", "ACC0000000003", _d(6), m("10.00"), "refund", "completed", "M6", "misc", _ts(4)),
        ("TXN000000000009", None, _d(5), m("1.00"), "debit", "completed", "M6", "misc", _ts(5)),
        ("TXN000000000010", "ACC0000000001", _d(5), m("1000.00"), "transfer", "completed", "M7", "x", _ts(6)),
        ("TXN000000000011", "ACC0000000002", _d(4), m("3.00"), "debit", "failed", "M7", "x", _ts(6)),
        ("TXN000000000012", "ACC0000000002", _d(6), m("30.00"), "credit", "completed", "M8", "pay", _ts(7)),
    ]
    spark.createDataFrame(customers, CUSTOMERS).write.parquet(f"{folder}/customers.parquet")
    spark.createDataFrame(accounts, ACCOUNTS).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame(txns, TRANSACTIONS).write.parquet(f"{folder}/transactions.parquet")
    return folder


def _rows(spark, folder):
    raw = RawTables(spark, folder)
    batches = refresh.batch_days(raw.transactions)
    return batches, refresh.activity_with_load_day(raw, refresh.batch_context(batches[-1]))


def test_nightly_loop_equals_one_job_replay(spark, scratch, loads_dir):
    batches, rows = _rows(spark, loads_dir)
    assert len(batches) == 7
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-loop"), "fact")
    loop = refresh.fact_refresh(table)
    for i, b in enumerate(batches):
        refresh.run_batch(loop, rows, b)
        expected = refresh.replay_fact(spark, rows, batches, b).collect()
        assert_same_rows(table.read().collect(), expected, f"after {b}")
    final = {(r.transaction_date, r.account_id): r for r in table.read().collect()}
    # The three-day-late debit on 1 March was missed; the one-day-late row was not.
    assert final[(_d(1), "ACC0000000001")].transaction_count == 1
    assert final[(_d(3), "ACC0000000002")].transaction_count == 2  # repeated account row doubles
    # 2 March is last recomputed by the 5 March load, whose cutoff (latest
    # date 3 March minus one day) still reaches it.
    assert final[(_d(2), "ACC0000000001")].run_id == "run-20240305"
    assert final[(_d(2), "ACC0000000001")].transaction_count == 1
    # Orphans share one NULL-keyed row per date, never duplicated.
    orphans = [r for r in table.read().collect() if r.account_id is None]
    assert sorted(r.transaction_date for r in orphans) == [_d(2), _d(5)]


def test_rerun_skips_committed_batches(spark, scratch, loads_dir):
    batches, rows = _rows(spark, loads_dir)
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-rerun"), "fact")
    loop = refresh.fact_refresh(table)
    refresh.replay_batches(loop, rows, batches)
    before = table.read().collect()
    assert [refresh.run_batch(loop, rows, b) for b in batches] == ["skipped"] * len(batches)
    assert_same_rows(table.read().collect(), before, "rerun")


@pytest.mark.parametrize("stop_at", [("staged", 0), ("replaced", 1)])
def test_interrupted_batch_resumes_to_the_same_table(spark, scratch, loads_dir, stop_at):
    batches, rows = _rows(spark, loads_dir)
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-stop-{stop_at[0]}"), "fact")

    def stop(step, done):
        if (step, done) == stop_at:
            raise refresh.BatchInterrupted(step)

    loop = refresh.fact_refresh(table, partitions_per_chunk=1)
    for b in batches[:-1]:
        refresh.run_batch(loop, rows, b)
    loop.hook = stop
    with pytest.raises(refresh.BatchInterrupted):
        refresh.run_batch(loop, rows, batches[-1])
    loop.hook = lambda step, done: None
    assert refresh.run_batch(loop, rows, batches[-1]) == "resumed"
    assert table.is_committed(batches[-1].isoformat())
    expected = refresh.replay_fact(spark, rows, batches, batches[-1]).collect()
    assert_same_rows(table.read().collect(), expected, "resumed")


def test_older_partitions_are_not_rewritten(spark, scratch, loads_dir):
    batches, rows = _rows(spark, loads_dir)
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-files"), "fact")
    loop = refresh.fact_refresh(table)
    for b in batches[:-1]:
        refresh.run_batch(loop, rows, b)
    old = f"{table.path}/transaction_date=2024-03-01"
    files_before = {f: os.path.getmtime(f"{old}/{f}") for f in os.listdir(old)}
    refresh.run_batch(loop, rows, batches[-1])
    assert {f: os.path.getmtime(f"{old}/{f}") for f in os.listdir(old)} == files_before


def test_schema_drift_is_refused_and_target_kept(spark, scratch, loads_dir):
    batches, rows = _rows(spark, loads_dir)
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-guard"), "fact")
    loop = refresh.fact_refresh(table)
    for b in batches[:-1]:
        refresh.run_batch(loop, rows, b)
    before = table.read().collect()
    ctx = refresh.batch_context(batches[-1])
    from ledgerflow.operators import marts
    with pytest.raises(SchemaChangedError):
        loop.run("drift", refresh.batch_source(rows, batches[-1]),
                 lambda src: marts.fact_daily_transactions(src, ctx).drop("total_fees"))
    assert_same_rows(table.read().collect(), before, "guarded")


def test_upsert_replaces_null_keys_instead_of_duplicating(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    delta = spark.createDataFrame([(None, 9)], "k string, v int")
    assert sorted(upsert(target, delta, ["k"]).collect(), key=str) == sorted([(None, 9), ("a", 2)], key=str)


def test_last_loads_of_real_history_match_replay(spark, scratch, small_dir):
    batches, rows = _rows(spark, small_dir)
    table = refresh.fact_table(spark, Warehouse(spark, f"{scratch}/wh-real"), "fact")
    table.overwrite(refresh.replay_fact(spark, rows, batches, batches[-5]))
    loop = refresh.fact_refresh(table)
    for b in batches[-4:]:
        refresh.run_batch(loop, rows, b)
    expected = refresh.replay_fact(spark, rows, batches, batches[-1]).collect()
    assert_same_rows(table.read().collect(), expected, "real history")


# Late-row report -------------------------------------------------------------------

def _late_rows_by_hand(source_dir: str) -> dict:
    """Per load day: (loaded, missed, missed amount, oldest, newest missed date).

    Walks the daily loads one by one in plain Python, as the nightly job does:
    each load recomputes the dates from the fact's latest date minus one day,
    with every row loaded so far that is not dated after the load day.
    """
    def day(ts: datetime) -> date:
        return (ts.astimezone(timezone.utc) if ts.tzinfo else ts).date()

    raw = pq.read_table(f"{source_dir}/transactions.parquet").to_pylist()
    loads = sorted({day(r["ingested_at"]) for r in raw})
    rows = [(day(r["ingested_at"]), r["transaction_date"], r["amount"]) for r in raw if r["status"] == "completed"]
    latest, last_for = None, {}
    for b in loads:
        cutoff = None if latest is None else latest - timedelta(days=1)
        seen = [d for (loaded, d, _) in rows if loaded <= b and d is not None and d <= b]
        for d in seen:
            if cutoff is None or d >= cutoff:
                last_for[d] = b
        if seen:
            latest = max(seen) if latest is None else max(latest, max(seen))
    out = defaultdict(lambda: [0, 0, Decimal("0.00"), None, None])
    for loaded, d, amount in rows:
        o = out[loaded]
        o[0] += 1
        if d is None or d not in last_for or max(loaded, d) > last_for[d]:
            o[1] += 1
            o[2] += amount or Decimal("0.00")
            if d is not None:
                o[3] = d if o[3] is None else min(o[3], d)
                o[4] = d if o[4] is None else max(o[4], d)
    return {k: tuple(v) for k, v in out.items()}


def _late_rows(spark, source_dir: str) -> dict:
    df = refresh.late_row_impact(spark, RawTables(spark, source_dir))
    assert df.columns == ["load_day", "loaded_rows", "missed_rows", "missed_amount", "oldest_missed_date",
                          "newest_missed_date"]
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_late_row_report_names_the_three_day_late_row(spark, loads_dir):
    got = _late_rows(spark, loads_dir)
    # Loaded on 5 March: the three-day-late debit (missed) and the row without account.
    assert got[_d(5)] == (2, 1, Decimal("99.00"), _d(1), _d(1))
    assert sum(v[1] for v in got.values()) == 1
    assert got == _late_rows_by_hand(loads_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_late_row_report_matches_a_plain_run_of_the_loop(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert _late_rows(spark, source_dir) == _late_rows_by_hand(source_dir)


def _files(path: str) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_stored_fact_takes_only_loads_it_lacks(spark, scratch, loads_dir, tmp_path):
    source = str(tmp_path / "source")
    warehouse = Warehouse(spark, f"{scratch}/kept")
    for name in ("customers", "accounts"):
        spark.read.parquet(f"{loads_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    log = spark.read.parquet(f"{loads_dir}/transactions.parquet")
    log.where(F.col("ingested_at") < F.lit(_ts(7, hour=0))).write.parquet(f"{source}/transactions.parquet")
    refresh.refresh_fact(spark, source, warehouse, "fact")
    path = warehouse.path(f"fact_{source_key(source)}")
    before = _files(path)
    refresh.refresh_fact(spark, source, warehouse, "fact")
    assert _files(path) == before
    log.where(F.col("ingested_at") >= F.lit(_ts(7, hour=0))).write.mode("append").parquet(f"{source}/transactions.parquet")
    after = refresh.refresh_fact(spark, source, warehouse, "fact").collect()
    old = {p: t for p, t in before.items() if "=2024-03-0" in p and p.split("=2024-03-0")[1][0] in "123"}
    assert old and old.items() <= _files(path).items()
    whole = refresh.refresh_from_history(spark, source, Warehouse(spark, f"{scratch}/whole"), "fact").collect()
    assert_same_rows(after, whole)


def test_column_added_to_model_and_declaration_is_refused(spark, scratch, loads_dir):
    table = PartitionedTable(spark, f"{scratch}/guarded", T.StructType.fromDDL("transaction_date date, n bigint"), "transaction_date")
    old = spark.createDataFrame([(_d(1), 1), (_d(2), 2)], table.schema)
    table.overwrite(old)
    before = _files(table.path)
    table.schema = T.StructType.fromDDL("transaction_date date, n bigint, fee double")
    job = IncrementalRefresh(table, ["transaction_date"])
    with pytest.raises(SchemaChangedError):
        job.run("next", old, lambda rows: rows.withColumn("fee", F.lit(0.5)))
    assert _files(table.path) == before
    assert job.run("rebuilt", old, lambda rows: rows.withColumn("fee", F.lit(0.5)), full_refresh=True) == "full"
    assert {r.fee for r in table.read().collect()} == {0.5}


def test_seen_extracts_add_no_history(spark, scratch, small_dir):
    snapshots = RawTables(spark, small_dir).customer_snapshots
    path = f"{scratch}/history-kept"
    assert append_snapshots(spark, path, snapshots) > 0
    before = _files(path)
    assert append_snapshots(spark, path, snapshots) == 0 and _files(path) == before


def test_risk_is_that_of_the_transaction_date(spark):
    accounts = spark.createDataFrame([("A", "C"), ("A", "C"), ("B", None)], "account_id string, customer_id string")
    versions = spark.createDataFrame([("C", "low", 700, _d(2), _d(4)), ("C", "high", 700, _d(4), None)],
                                     "customer_id string, risk_category string, credit_score int, valid_from date, valid_to date")
    rows = [(str(day), _d(day), Decimal("1.00"), "A", "completed") for day in (1, 2, 3, 4)]
    rows += [("5", _d(4), None, "B", "completed"), ("6", _d(4), None, None, "completed"), ("7", _d(4), None, "A", "failed")]
    transactions = spark.createDataFrame(rows, "transaction_id string, transaction_date date, amount decimal(10,2), account_id string, status string")
    found = {r.transaction_id: (r.customer_id, r.risk_category, r.risk_flag)
             for r in enrich.risk_at_transaction_date(transactions, accounts, versions).collect()}
    assert found == {"1": ("C", None, False), "2": ("C", "low", False), "3": ("C", "low", False), "4": ("C", "high", True),
                     "5": (None, None, False), "6": (None, None, False)}


def test_update_keys_of_several_rows_are_listed(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), ("", "a"), ("x", None)], "k string, v string")
    assert [tuple(r) for r in quality.shared_keys(rows, ["k", "v"], "n").collect()] == [(None, "a", 2)]
