"""Silver staging of the raw tables.

Staging copies raw rows unchanged (no trimming, case folding or
deduplication), drops failed transactions and adds derived ages and the load
time of the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import days_between

TRANSACTION_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
                       "status", "merchant_name", "category"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "account_status", "open_date", "credit_limit",
                   "current_balance"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "customer_type", "risk_category", "created_at", "city",
                    "state", "age_group", "credit_score"]


def is_staged_transaction() -> Column:
    """Rows kept by transaction staging: status present and not exactly ``failed``."""
    return F.col("status") != "failed"


def staged_views() -> dict[str, tuple[str, Column | None]]:
    """Each staged table as (raw table, row filter): staging keeps the raw
    columns unchanged, so checks on both can share one scan of the raw table."""
    return {"stg_transactions": ("transactions", is_staged_transaction()),
            "stg_accounts": ("accounts", None),
            "stg_customers": ("customers", None)}


def stage_transactions(transactions: DataFrame, ctx: RunContext, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-failed transactions with their age in days and the load time.

    A NULL status is dropped with the failed rows; the comparison is exact, so
    variants such as ``FAILED`` stay.  ``keep`` names raw columns to carry
    along (for example ``ingested_at`` for load replays).
    """
    return (transactions
            .where(is_staged_transaction())
            .select(*TRANSACTION_COLUMNS,
                    days_between(F.lit(ctx.as_of), "transaction_date").alias("transaction_age_days"),
                    F.lit(ctx.now).alias("loaded_at"), *keep))


def stage_accounts(accounts: DataFrame, ctx: RunContext) -> DataFrame:
    """Every account row with its age in days and the load time."""
    return accounts.select(*ACCOUNT_COLUMNS,
                           days_between(F.lit(ctx.as_of), "open_date").alias("account_age_days"),
                           F.lit(ctx.now).alias("loaded_at"))


def stage_customers(customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Every customer row with ``full_name`` copied from the name, and the load time."""
    return customers.select(*CUSTOMER_COLUMNS,
                            F.col("customer_name").alias("full_name"),
                            F.lit(ctx.now).alias("loaded_at"))


def customer_tenure(customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Days since each customer signed up (NULL when the signup date is)."""
    return customers.select("customer_id", "created_at",
                            days_between(F.lit(ctx.as_of), "created_at").alias("customer_age_days"))
