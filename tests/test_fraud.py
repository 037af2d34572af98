"""Fraud scoring: one score per account, trained without held-out labels."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import fraud
from ledgerflow.plans import queries
from ledgerflow.sources.schemas import TRANSACTIONS
from ledgerflow.sources.tables import RawTables
from tests.conftest import data_root, duck


def test_scores_every_account_once_between_zero_and_one(spark, odd_dir):
    scores = queries.fraud_flag_classifier(spark, odd_dir)
    rows = scores.collect()
    ids = [r.account_id for r in rows]
    expected = {r[0] for r in duck(odd_dir).execute(
        "SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL").fetchall()}
    assert len(ids) == len(set(ids)) and set(ids) == expected
    assert all(0.0 <= r.fraud_score <= 1.0 for r in rows)


def test_held_out_roc_area(spark):
    raw = RawTables(spark, f"{data_root()}/sf0.1")
    labelled = fraud.labelled_accounts(raw.accounts, raw.customers, raw.transactions, raw.fraud_flags)
    model = fraud.train(labelled)
    assert model.held_out_auc is not None and model.held_out_auc >= 0.75


def test_held_out_labels_do_not_change_the_model(spark, small_dir):
    raw = RawTables(spark, small_dir)
    labelled = fraud.labelled_accounts(raw.accounts, raw.customers, raw.transactions, raw.fraud_flags).cache()
    flipped = labelled.withColumn("label", F.when(F.col("held_out"), 1.0 - F.col("label")).otherwise(F.col("label")))
    a = fraud.train(labelled).score(labelled).orderBy("account_id").collect()
    b = fraud.train(flipped).score(flipped).orderBy("account_id").collect()
    assert [round(r.fraud_score, 9) for r in a] == [round(r.fraud_score, 9) for r in b]


def test_pre_flag_activity_counts_the_seven_days_before_each_flag(spark):
    def t(tid, account, day, amount, kind, status):
        return (tid, account, date(2024, 3, day), Decimal(amount) if amount else None, kind, status, "m", "c",
                datetime(2024, 3, 20, tzinfo=timezone.utc))

    # Made-up rows: window edges, case and space variants, a NULL amount, a
    # repeated flag, a flag late in its UTC day and a flag on an unknown account.
    txns = spark.createDataFrame([
        t("T1", "A1", 2, "5.00", "debit", "completed"),       # 8 days before: outside
        t("T2", "A1", 3, "10.00", "Transfer ", "completed"),  # 7 days before: inside
        t("T3", "A1", 9, "20.00", "TRANSFER", "FAILED"),      # day before: inside
        t("T4", "A1", 9, None, "debit", "failed "),           # inside, no amount
        t("T5", "A1", 10, "40.00", "transfer", "completed"),  # flag day: outside
        t("T6", "A2", 5, "1.00", "debit", "completed"),
        t("T7", None, 9, "1.00", "debit", "completed"),
    ], TRANSACTIONS)
    flagged = datetime(2024, 3, 10, 23, 59, tzinfo=timezone.utc)
    flags = spark.createDataFrame(
        [("A1", flagged, "velocity", "rules_engine", None), ("A1", flagged, "velocity", "rules_engine", None),
         ("A9", flagged, "chargeback", "analyst", "made-up note")],
        "account_id string, flagged_at timestamp, reason string, source string, note string")
    got = {r.account_id: tuple(r)[4:] for r in fraud.pre_flag_activity(txns, flags).collect()}
    assert got == {
        "A1": (date(2024, 3, 3), date(2024, 3, 9), 3, 2, 2, Decimal("30.00"), Decimal("30.00"), 2),
        "A9": (date(2024, 3, 3), date(2024, 3, 9), 0, 0, 0, Decimal("0.00"), Decimal("0.00"), 0),
    }
