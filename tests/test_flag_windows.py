"""Which transactions are shuffled to find the activity before fraud flags."""

from __future__ import annotations

from datetime import datetime, timezone

from ledgerflow.operators import fraud
from ledgerflow.plans import queries
from tests.bank import TRANSACTION, write_bank


def test_transactions_of_other_accounts_go_before_windows_are_compared(spark, tmp_path):
    rows = [TRANSACTION, {**TRANSACTION, "account_id": "ACC0000000002"}, {**TRANSACTION, "account_id": None}]
    transactions = queries._run(spark, write_bank(spark, tmp_path, transactions=rows)).raw.transactions
    # Flags made up for this test.
    flags = spark.createDataFrame([("ACC0000000001", datetime(2024, 3, 4, tzinfo=timezone.utc), "velocity", "rule"),
                                   (None, datetime(2024, 3, 4, tzinfo=timezone.utc), "velocity", "rule")],
                                  "account_id string, flagged_at timestamp, reason string, source string")
    found = fraud.pre_flag_activity(transactions, flags)
    assert found._jdf.queryExecution().executedPlan().toString().count("LeftSemi") == 2
    assert {r["account_id"]: r["transaction_count"] for r in found.collect()} == {"ACC0000000001": 1, None: 0}
