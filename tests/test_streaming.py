"""Streaming jobs on made-up landed files: same results as batch, restarts included."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.operators import enrich, marts, staging
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerflow.streaming import fact, monitors
from ledgerflow.streaming.sources import transaction_stream
from tests.conftest import assert_same_rows

CTX = RunContext.at(date(2024, 7, 1), "run-test")


def _ts(day: int, hour: int = 8) -> datetime:
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def world(spark):
    # Made-up accounts and owners, with a repeated account row and an owner
    # missing from customers.
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x.test", "individual", "high", date(2020, 1, 1), "X", "XX", None, 700),
         ("C2", "Bob", "b@x.test", "business", "low", date(2020, 1, 1), "Y", "YY", None, 600)], CUSTOMERS)
    accounts = spark.createDataFrame(
        [("A1", "C1", "checking", "active", date(2020, 1, 1), None, Decimal("1.00")),
         ("A2", "C2", "savings", "active", date(2020, 1, 1), None, Decimal("1.00")),
         ("A2", "C2", "savings", "active", date(2020, 1, 1), None, Decimal("1.00")),
         ("A3", "C9", "checking", "active", date(2020, 1, 1), None, Decimal("1.00"))], ACCOUNTS)
    d = Decimal
    loads = [
        [("T1", "A1", date(2024, 3, 1), d("1500.00"), "debit", "completed", "m", "food", _ts(1)),
         ("T1", "A1", date(2024, 3, 1), d("1500.00"), "debit", "completed", "m", "food", _ts(1)),
         ("T2", "A2", date(2024, 3, 1), d("20.00"), "credit", "pending", "m", "pay", _ts(1)),
         ("T3", "A9", date(2024, 3, 1), d("2000.00"), "transfer", "completed", None, None, _ts(1))],
        [("T2", "A2", date(2024, 3, 1), d("20.00"), "credit", "completed", "m", "pay", _ts(3)),
         ("T4", "A3", date(2024, 3, 2), None, "refund", None, "m", "x", _ts(3)),
         ("T5", "A1", date(2024, 2, 20), d("-5.00"), "debit", "completed", "m", "food", _ts(3)),
         ("T6", "A2", date(2024, 3, 9), d("3000.00"), "debit", "failed", "m", "x", _ts(3))],
        [("T7", "A2", date(2024, 3, 5), d("1200.00"), "transfer", "completed", "m", "x", _ts(5)),
         ("T8", None, date(2024, 3, 5), d("1.00"), "debit", "completed", "m", "x", _ts(5))],
    ]
    frames = [spark.createDataFrame(rows, TRANSACTIONS) for rows in loads]
    return customers, accounts, frames


def _land(frames, folder):
    for f in frames:
        f.coalesce(1).write.mode("append").parquet(folder)


def test_stream_fact_equals_batch_fact_across_a_restart(spark, scratch, world):
    customers, accounts, frames = world
    landing, sink, ck = f"{scratch}/s-fact/landing", f"{scratch}/s-fact/sink", f"{scratch}/s-fact/ck"
    _land(frames[:1], landing)
    for step in range(2):
        if step == 1:
            _land(frames[1:], landing)
        q = fact.start_fact_stream(transaction_stream(spark, landing, 1), accounts, customers, CTX, sink, ck)
        q.awaitTermination()
    # The stream's state lies in RocksDB, of which the checkpoint holds the changes.
    assert list(Path(ck).glob("state/0/*/*.changelog"))
    streamed = fact.read_fact(spark, sink).drop("created_at", "updated_at", "run_id")
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    staged = staging.stage_transactions(everything, CTX)
    activity = marts.activity_with_owners(marts.completed_activity(staged),
                                          enrich.account_owners(accounts, customers, CTX))
    batch = marts.fact_daily_transactions(activity, CTX).drop("created_at", "updated_at", "run_id")
    assert_same_rows(streamed.collect(), batch.collect(), "stream fact")


def test_quality_monitor_counts_per_load_day(spark, scratch, world):
    _, _, frames = world
    landing, sink, ck = f"{scratch}/s-q/landing", f"{scratch}/s-q/sink", f"{scratch}/s-q/ck"
    _land(frames, landing)
    monitors.start_quality_monitor(transaction_stream(spark, landing, 1), sink, ck).awaitTermination()
    got = {r.load_day.day: tuple(r)[1:] for r in monitors.read_quality(spark, sink).collect()}
    # rows, failed, NULL status, bad amount, unknown type, future dated, late
    assert got == {1: (4, 0, 0, 0, 0, 0, 0), 3: (4, 1, 1, 2, 1, 1, 2), 5: (2, 0, 0, 0, 0, 0, 0)}


def test_alerts_once_per_copy_with_owner_and_risk(spark, scratch, world):
    customers, accounts, frames = world
    landing, sink, ck = f"{scratch}/s-a/landing", f"{scratch}/s-a/sink", f"{scratch}/s-a/ck"
    _land(frames, landing)
    monitors.start_alerts(transaction_stream(spark, landing, 1), accounts, customers, CTX, sink,
                          ck).awaitTermination()
    got = sorted((r.transaction_id, r.account_id, r.customer_id, r.risk_flag)
                 for r in monitors.read_alerts(spark, sink).collect())
    assert got == [("T1", "A1", "C1", True), ("T3", "A9", None, False), ("T7", "A2", "C2", True),
                   ("T7", "A2", "C2", True)]
    assert monitors.read_alerts(spark, sink).where(F.col("transaction_id") == "T6").count() == 0


def test_rows_that_land_a_week_late_are_counted_and_alerted(spark, scratch, world):
    customers, accounts, _ = world
    big = [(f"L{day}", "A1", date(2024, 3, day), Decimal("5000.00"), "debit", "completed", "m", "x", _ts(day)) for day in (10, 12, 3)]
    landing, out = f"{scratch}/late-landing", f"{scratch}/late-out"
    for row in big:  # made-up loads; the last one is for a day long past
        _land([spark.createDataFrame([row], TRANSACTIONS)], landing)
    monitors.start_quality_monitor(transaction_stream(spark, landing, 1), f"{out}/q", f"{out}/qc").awaitTermination()
    monitors.start_alerts(transaction_stream(spark, landing, 1), accounts, customers, CTX, f"{out}/a", f"{out}/ac").awaitTermination()
    assert {r.load_day.day: r.rows_loaded for r in monitors.read_quality(spark, f"{out}/q").collect()} == {3: 1, 10: 1, 12: 1}
    assert {r.transaction_id for r in monitors.read_alerts(spark, f"{out}/a").collect()} == {"L3", "L10", "L12"}


def test_a_micro_batch_takes_many_small_files_and_writes_few(spark, scratch, world):
    customers, _, _ = world
    landing, sink, ck = f"{scratch}/many/landing", f"{scratch}/many/sink", f"{scratch}/many/ck"
    # Made-up activity of one day on many accounts, landed as several files.
    rows = [(f"M{i}", f"X{i}", date(2024, 3, 1), Decimal("5.00"), "debit", "completed", "m", "food", _ts(1)) for i in range(40)]
    owned = spark.createDataFrame([(f"X{i}", "C1", "checking", "active", date(2020, 1, 1), None, Decimal("1.00")) for i in range(40)], ACCOUNTS)
    _land([spark.createDataFrame(rows[i::4], TRANSACTIONS) for i in range(4)], landing)
    fact.start_fact_stream(transaction_stream(spark, landing, bytes_per_trigger=1 << 30), owned, customers, CTX, sink, ck).awaitTermination()
    assert [p.name for p in Path(f"{ck}/offsets").iterdir() if not p.name.startswith(".")] == ["0"]
    assert fact.read_fact(spark, sink).count() == 40
    assert len(list(Path(sink).glob("transaction_date=2024-03-01/*.parquet"))) == 1
