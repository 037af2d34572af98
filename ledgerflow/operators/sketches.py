"""Approximate aggregates for very large or skewed groups.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantile
sketches (``percentile_approx``) are mergeable: every partition builds a
fixed-size sketch per group and only sketches cross the shuffle, so a clearing
account with a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the per-date distinct-account sketches: few
# groups, so 2^16 registers each (about 0.4% error).
DAILY_ACCOUNTS_RSD = 0.005


def distinct_merchants_per_account(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL merchants of each account (0 when none).

    Counted exactly.  HyperLogLog++ misses by one on a few accounts with a
    handful of merchants, which is beyond 5% there, and most accounts are
    small.  The exact count is still cheap at scale: Spark first removes
    repeated (account, merchant) pairs on each partition, so the shuffle
    carries at most one row per distinct pair and partition, and the busiest
    account costs no more than its number of merchants.
    """
    return (transactions.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count_distinct("merchant_name").alias("distinct_merchants")))


def amount_quantiles(staged_transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category.

    Each result is an amount present in the group, with rank error at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (staged_transactions.where(F.col("amount").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def daily_active_accounts(transactions: DataFrame, rsd: float = DAILY_ACCOUNTS_RSD) -> DataFrame:
    """Estimated distinct accounts with completed activity per date."""
    return (transactions.where((F.col("status") == "completed") & F.col("account_id").isNotNull())
            .groupBy("transaction_date")
            .agg(F.approx_count_distinct("account_id", rsd).alias("active_accounts")))


def heavy_hitters(values: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    Counts are exact: a grouped count is partially aggregated on every
    partition, so its shuffle carries one row per value and partition however
    skewed the values are.  Only the total row count, one number, comes back
    to the driver to fix the threshold.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("est_count"))
    total = values.count()
    return counts.where(F.col("est_count") >= F.lit(share * total))


def merchant_heavy_hitters(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``share`` of completed debit rows."""
    debits = transactions.where((F.col("status") == "completed") & (F.col("transaction_type") == "debit")
                                & F.col("merchant_name").isNotNull()).select("merchant_name")
    return heavy_hitters(debits, "merchant_name", share)


def daily_account_summaries(transactions: DataFrame) -> DataFrame:
    """A mergeable summary of the accounts with completed activity on each date.

    Distinct counts of single days can't be added up, but these summaries can be
    merged for any period.  Each takes at most 32 KB and errs by about 0.6%.
    """
    return (transactions.where("status = 'completed' AND account_id IS NOT NULL").groupBy("transaction_date")
            .agg(F.hll_sketch_agg(F.xxhash64("account_id"), 15).alias("accounts")))


def rolling_active_accounts(summaries: DataFrame, first: date, last: date, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """For every day from ``first`` to ``last``, accounts active in the periods that end on it, from daily summaries alone."""
    days = summaries.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("activity_date"))
    reached = summaries.select("accounts", "transaction_date", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")).select(
        "accounts", "age", F.date_add("transaction_date", F.col("age")).alias("activity_date")).where(F.col("activity_date").between(first, last))
    merged = reached.groupBy("activity_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("accounts")))).alias(f"active_{n}d") for n in periods])
    return days.join(merged, "activity_date", "left").na.fill(0)
