"""How often transactions are described to learn their categories."""

from __future__ import annotations

from ledgerflow.operators import merchants
from ledgerflow.plans import queries
from tests.bank import TRANSACTION, write_bank


def test_training_and_prediction_read_described_transactions_as_stored(spark, tmp_path, monkeypatch):
    rows = [{**TRANSACTION, "transaction_id": f"TXN{i:012d}", "category": ("groceries", "travel", None)[i % 3],
             "merchant_name": ("Corner Shop", "Night Train", "Night Train")[i % 3]} for i in range(1, 30)]
    plans, plain = [], merchants.train_categories
    monkeypatch.setattr(merchants, "train_categories",
                        lambda described: plans.append(described._jdf.queryExecution().executedPlan().toString()) or plain(described))
    filled = queries.categorize_transactions(spark, write_bank(spark, tmp_path, transactions=[*rows, *rows])).collect()
    assert len(filled) == 29 and {r["filled_category"] for r in filled if r["category"] is None} == {"travel"}
    assert "Exchange" not in plans[0]
