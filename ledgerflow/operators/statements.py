"""Monthly statement figures per account, with balances carried over idle months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.rules import amount_if_type, transaction_fee


def last_loaded(transactions: DataFrame) -> DataFrame:
    """The last loaded row of each transaction; a row loaded again as completed replaces the pending one."""
    fields = F.struct("account_id", "transaction_date", "amount", "transaction_type", "status")
    return transactions.groupBy("transaction_id").agg(F.max_by(fields, "ingested_at").alias("_row")).select("_row.*")


def monthly_statements(transactions: DataFrame, accounts: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """One row per account and month, also without activity.

    Activity is summed per account and month first.  Each account then gets a
    row for every month from a short list of months, not from a join, and the net
    change runs on over them.  What lies before the first month is one more row,
    which only serves as the first opening figure.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    month = F.trunc("transaction_date", "month").cast("date")
    before = F.add_months(first, -1)

    def total(amount, kind: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)

    activity = (last_loaded(transactions).where((F.col("status") == "completed") & (month <= last))
                .groupBy(F.col("account_id").alias("_account"), F.greatest(month, before).alias("_month"))
                .agg(F.count("*").alias("_n"), total(amount_if_type("credit"), "decimal(20,2)").alias("_credits"),
                     total(amount_if_type("debit"), "decimal(20,2)").alias("_debits"),
                     total(amount_if_type("transfer"), "decimal(20,2)").alias("_transfers"),
                     total(transaction_fee(), "decimal(25,5)").alias("_fees")))
    months = accounts.select("account_id").distinct().select("account_id", F.explode(F.sequence(before, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    rows = months.join(activity, (F.col("account_id") == F.col("_account")) & (F.col("month_start") == F.col("_month")), "left")
    zero = F.lit(0)
    net = F.coalesce(F.col("_credits") - F.col("_debits"), zero)
    so_far = Window.partitionBy("account_id").orderBy("month_start")
    return (rows.withColumn("closing_net_change", F.sum(net).over(so_far).cast("decimal(30,2)"))
            .withColumn("opening_net_change", (F.col("closing_net_change") - net).cast("decimal(30,2)"))
            .where(F.col("month_start") >= first)
            .select("account_id", "month_start", F.coalesce("_n", zero).cast("bigint").alias("transaction_count"),
                    *(F.coalesce(f"_{c}", zero).cast("decimal(20,2)").alias(f"total_{c}") for c in ("credits", "debits", "transfers")),
                    F.coalesce("_fees", zero).cast("decimal(25,5)").alias("total_fees"), "opening_net_change", "closing_net_change"))
