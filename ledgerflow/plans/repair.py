"""Find the dates on which the stored fact is wrong, and replace only those."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.incremental import IncrementalRefresh, PartitionedTable
from ledgerflow.sources.shared import write_through

AUDIT = ("created_at", "updated_at", "run_id")
_DAY = "transaction_date"


def daily_checksums(fact: DataFrame) -> DataFrame:
    """Per date: rows, transactions, amount, and a checksum of all rows that does not depend on their order.

    Audit columns do not count.  Two facts can be compared by date this way with
    one row for each, instead of a join of all their rows.
    """
    content = sorted(c for c in fact.columns if c not in AUDIT)
    row = F.xxhash64(*content, *[F.col(c).isNull() for c in content]).cast("decimal(38,0)")
    return fact.groupBy(_DAY).agg(F.count("*").alias("rows"), F.sum("transaction_count").alias("transactions"),
                                  F.sum("total_amount").cast("decimal(30,2)").alias("amount"), F.sum(row).alias("checksum"))


def wrong_dates(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Dates whose rows differ between two facts, or that only one of them has."""
    one, other = daily_checksums(stored), daily_checksums(right).withColumnsRenamed({c: f"right_{c}" for c in (_DAY, "rows", "checksum")})
    return (one.join(other, one[_DAY].eqNullSafe(other[f"right_{_DAY}"]), "full")
            .where(~(F.col("rows").eqNullSafe(F.col("right_rows")) & F.col("checksum").eqNullSafe(F.col("right_checksum"))))
            .select(F.coalesce(_DAY, f"right_{_DAY}").alias(_DAY)))


def repair(table: PartitionedTable, right: DataFrame) -> DataFrame:
    """Replace the rows of each wrong date by those of ``right``, and report the dates before and after.

    The right fact is written once, as it is read for the comparison and for the
    repair; its rows lie together by date as they were aggregated.  Files of all other dates stay as they are.
    """
    right = write_through(right, "right-fact")
    days = sorted(r[0] for r in wrong_dates(table.read(), right).collect())  # one per calendar day at most
    wrong = F.col(_DAY).isin(days)
    before = write_through(daily_checksums(table.read().where(wrong)), "before-repair")
    if days:
        kept = IncrementalRefresh(table, []).replace(f"repair-{uuid.uuid4().hex}", right.where(wrong), is_gathered=True)
        table.clear([day for day in days if day not in kept])
    after = daily_checksums(table.read().where(wrong)).withColumnsRenamed(
        {_DAY: "_day", "rows": "_rows", "transactions": "_transactions", "amount": "_amount"})
    zero = F.lit(0).cast("bigint")
    return (before.join(after, F.col(_DAY) == F.col("_day"), "full")
            .select(F.coalesce(_DAY, "_day").alias(_DAY), F.coalesce("rows", zero).alias("rows_before"), F.coalesce("_rows", zero).alias("rows_after"),
                    F.coalesce("transactions", zero).alias("transactions_before"), F.coalesce("_transactions", zero).alias("transactions_after"),
                    F.col("amount").alias("amount_before"), F.col("_amount").alias("amount_after")))
