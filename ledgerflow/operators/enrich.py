"""Enrichment: each staged transaction joined to its account and owner.

The account and customer tables are joined first into one ``owners`` relation
keyed by account.  The large transaction table is then shuffled exactly once,
on ``account_id``.  This equals joining transaction -> account -> customer in
turn, because the second join only looks at account and customer columns.
Neither side is forced to broadcast: accounts and customers grow with the
data.  Accounts with more rows than one task's share (a clearing account) are
salted over several tasks (``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import days_between, is_high_value, risk_flag, size_band
from ledgerflow.operators.skew import salted_join

ENRICHED_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "transaction_type", "status", "category", "merchant_name",
    "transaction_age_days", "account_id", "account_type", "account_status", "current_balance", "account_age_days",
    "customer_id", "customer_name", "email", "customer_type", "risk_category", "credit_score", "city", "state",
    "age_group", "days_since_transaction", "is_orphaned_transaction", "is_missing_customer", "is_high_value",
    "risk_flag", "transaction_size_band",
]

_OWNER_COLUMNS = ["customer_name", "email", "customer_type", "risk_category", "credit_score", "city", "state",
                  "age_group"]


def account_owners(accounts: DataFrame, customers: DataFrame, ctx: RunContext, how: str = "left") -> DataFrame:
    """Accounts with their owner's attributes, keyed by ``account_id``.

    ``accounts`` and ``customers`` are raw or staged rows; repeated rows
    multiply, as an SQL join would.  ``_has_account`` and ``_has_customer``
    mark which side matched.
    """
    a = accounts.select(
        F.col("account_id").alias("_acct_key"),
        F.col("account_id"),
        F.col("customer_id").alias("_owner_key"),
        "account_type", "account_status", "current_balance",
        days_between(F.lit(ctx.as_of), "open_date").alias("account_age_days"),
    )
    c = customers.select(F.col("customer_id"), *_OWNER_COLUMNS, F.lit(True).alias("_has_customer"))
    return (a.join(c, a["_owner_key"] == c["customer_id"], how)
            .drop("_owner_key")
            .withColumn("_has_account", F.lit(True)))


def _join_transactions(staged: DataFrame, owners: DataFrame, how: str, ctx: RunContext,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    t = staged.withColumnRenamed("account_id", "_txn_account_id")
    joined = salted_join(t, owners, "_txn_account_id", "_acct_key", how, spread_by=("transaction_id",))
    return joined.select(
        "transaction_id", "transaction_date", "amount", "transaction_type", "status", "category", "merchant_name",
        "transaction_age_days", "account_id", "account_type", "account_status", "current_balance",
        "account_age_days", "customer_id", *_OWNER_COLUMNS,
        days_between(F.lit(ctx.as_of), "transaction_date").alias("days_since_transaction"),
        F.col("_has_account").isNull().alias("is_orphaned_transaction"),
        F.col("_has_customer").isNull().alias("is_missing_customer"),
        is_high_value("amount").alias("is_high_value"),
        risk_flag("risk_category", "credit_score").alias("risk_flag"),
        size_band("amount").alias("transaction_size_band"),
        *keep,
    )


def enrich_transactions(staged_transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                        ctx: RunContext, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join staged transactions to accounts and owners, keeping orphans.

    ``account_id`` and ``customer_id`` come from the matched parents, so an
    orphan shows NULL for both and is flagged.  ``keep`` names extra staged
    columns to carry along.
    """
    owners = account_owners(accounts, customers, ctx, "left")
    return _join_transactions(staged_transactions, owners, "left", ctx, keep)


def totals_with_owners(staged_transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ctx: RunContext,
                       *keys: str) -> DataFrame:
    """Transactions summed per account and ``keys``, then joined to accounts and owners.

    For reports that only count and sum enriched transactions: the join sees a
    few rows per account, however busy it is.  ``_rows`` counts transactions,
    ``_amount`` sums their amounts and ``_amounts`` counts the known ones.
    ``keys`` may include ``transaction_size_band``.
    """
    totals = (staged_transactions.withColumn("transaction_size_band", size_band("amount"))
              .groupBy(F.col("account_id").alias("_txn_account_id"), *keys)
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount"),
                   F.count("amount").alias("_amounts")))
    owners = account_owners(accounts, customers, ctx, "left")
    return (totals.join(owners, totals["_txn_account_id"] == owners["_acct_key"], "left")
            .withColumn("risk_flag", risk_flag("risk_category", "credit_score")))


def risk_at_transaction_date(transactions: DataFrame, accounts: DataFrame, versions: DataFrame) -> DataFrame:
    """Completed transactions with their customer's risk as it stood on the transaction's date.

    ``versions`` holds each customer's risk category and credit score with the
    dates between which they held.  A customer has few of them, so they are
    packed into one row per customer and travel with the account's owner;
    transactions are shuffled once, on their account.  Each distinct owner of
    the account gives a row; without an owner there is one row.  Before a
    customer's first version both values are NULL.
    """
    packed = versions.groupBy(F.col("customer_id").alias("_of")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "risk_category", "credit_score")).alias("_versions"))
    owned = accounts.where("customer_id IS NOT NULL").select(F.col("account_id").alias("_acct_key"), "customer_id").distinct()
    owners = owned.join(packed, F.col("customer_id") == F.col("_of"), "left").drop("_of")
    done = transactions.where(F.col("status") == "completed").select(
        "transaction_id", "transaction_date", "amount", "account_id")
    joined = salted_join(done, owners, "account_id", "_acct_key", "left", spread_by=("transaction_id",))
    valid = F.expr("get(filter(_versions, v -> v.valid_from <= transaction_date"
                   " AND (v.valid_to IS NULL OR v.valid_to > transaction_date)), 0)")
    return (joined.withColumn("_version", valid)
            .select("transaction_id", "transaction_date", "amount", "account_id", "customer_id",
                    "_version.risk_category", "_version.credit_score")
            .withColumn("risk_flag", risk_flag("risk_category", "credit_score")))


def matched_transactions(staged_transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                         ctx: RunContext) -> DataFrame:
    """Inner-join variant: only transactions whose account and owner exist."""
    owners = account_owners(accounts, customers, ctx, "inner")
    return _join_transactions(staged_transactions, owners, "inner", ctx)


def broken_customer_chain(staged_transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                          ctx: RunContext) -> DataFrame:
    """Transactions that reach no customer, with their own account ID."""
    owners = account_owners(accounts, customers, ctx, "left")
    t = staged_transactions.select("transaction_id", "account_id")
    joined = salted_join(t, owners.select("_acct_key", "_has_customer"), "account_id", "_acct_key", "left",
                         spread_by=("transaction_id",))
    return joined.where(F.col("_has_customer").isNull()).select("transaction_id", "account_id")
