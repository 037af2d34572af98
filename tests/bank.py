"""A tiny made-up bank without any fault, for tests that add one."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerflow.sources.schemas import RAW_SCHEMAS

LOADED = datetime(2024, 3, 2, tzinfo=timezone.utc)

CUSTOMER = {"customer_id": "CUST0000000001", "customer_name": "Ada Example", "email": "ada@example.com", "customer_type": "individual",
            "risk_category": "low", "created_at": date(2024, 1, 1), "city": "Springfield", "state": "IL", "age_group": "25-34", "credit_score": 700}
ACCOUNT = {"account_id": "ACC0000000001", "customer_id": "CUST0000000001", "account_type": "checking", "account_status": "active",
           "open_date": date(2024, 1, 2), "credit_limit": None, "current_balance": Decimal("10.00")}
TRANSACTION = {"transaction_id": "TXN000000000001", "account_id": "ACC0000000001", "transaction_date": date(2024, 3, 1),
               "amount": Decimal("20.00"), "transaction_type": "debit", "status": "completed", "merchant_name": "Corner Shop",
               "category": "groceries", "ingested_at": LOADED}


def write_bank(spark, folder, customers=(CUSTOMER,), accounts=(ACCOUNT,), transactions=(TRANSACTION,)) -> str:
    """Write the three tables as Parquet files and return the folder."""
    for name, rows in (("customers", customers), ("accounts", accounts), ("transactions", transactions)):
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
