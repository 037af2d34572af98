"""Gold marts: the daily fact, account and customer measures and dimensions.

Every measure is an aggregate over completed transactions joined to their
account owners.  Aggregations run partially on each partition before the
shuffle, so a hot account or customer never lands whole in one task.  Where a distinct count is fixed by the group
key (an account-level group has at most one account), it is derived from the
key instead of counted, which avoids the row expansion of several distinct
aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import (account_health, amount_if_type, count_where, customer_segment,
                                        customer_value_tier, days_between, is_high_value, mean_as_double,
                                        risk_flag, signed_amount, transaction_fee)
from ledgerflow.operators.skew import dealt_by_key

FACT_KEYS = ["transaction_date", "customer_id", "customer_name", "customer_type", "account_id", "account_type"]
# The fact's update key: a recomputed row replaces every row sharing these.
FACT_MERGE_KEYS = ["transaction_date", "customer_id", "account_id"]

FACT_COLUMNS = FACT_KEYS + [
    "transaction_count", "unique_accounts", "unique_categories", "total_amount", "avg_amount", "min_amount",
    "max_amount", "total_debits", "total_credits", "total_transfers", "high_value_count", "risk_flagged_count",
    "total_fees", "created_at", "updated_at", "run_id",
]


def completed(enriched: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``completed``; every mart starts here."""
    return enriched.where(F.col("status") == "completed")


def audit_columns(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Append ``created_at`` and ``updated_at`` (equal) and the run's ID."""
    return df.withColumns({
        "created_at": F.lit(ctx.now),
        "updated_at": F.lit(ctx.now),
        "run_id": F.lit(ctx.run_id),
    })


# Pre-aggregated activity ------------------------------------------------------------
#
# The marts never need single transactions, only sums, counts, extremes and
# distinct dates, categories and accounts.  Completed transactions are
# aggregated per date, raw account ID and category, and only these rows are
# joined to the account owners.  Most accounts have few transactions of one
# category on a day, so aggregating saves few rows before a shuffle but makes
# them much wider.  So the few columns needed are shuffled once, by account, and
# aggregated and joined where they arrive.  A clearing account that holds a large
# share of all rows is dealt to several tasks by date and category.
# Joining pre-aggregated rows to owners reproduces the row-level join
# exactly: each owner row matching an account takes a full copy of the
# account's sums, as each transaction would have been copied.

ACTIVITY_GRAIN = ["transaction_date", "_txn_account_id", "category"]


def completed_activity(staged_transactions: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Completed staged transactions aggregated per date, account ID and category."""
    return (completed(staged_transactions)
            .groupBy("transaction_date", F.col("account_id").alias("_txn_account_id"), "category", *extra_keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum("amount").alias("_amount"),
                 F.count("amount").alias("_amount_n"),
                 F.min("amount").alias("_min"),
                 F.max("amount").alias("_max"),
                 F.sum(amount_if_type("debit")).alias("_debits"),
                 F.sum(amount_if_type("credit")).alias("_credits"),
                 F.sum(amount_if_type("transfer")).alias("_transfers"),
                 F.sum(signed_amount()).alias("_net"),
                 F.sum(transaction_fee("amount", "transaction_type")).alias("_fees"),
                 count_where(is_high_value("amount")).alias("_high_value")))


def owned_activity(staged_transactions: DataFrame, owners: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Completed activity joined to account owners, with one shuffle of the transactions."""
    rows = completed(staged_transactions).select(
        "account_id", "transaction_date", "category", "transaction_type", "amount", "status", *extra_keys)
    dealt, copied = dealt_by_key(rows, owners, "account_id", "_acct_key", spread_by=("transaction_date", "category"))
    return activity_with_owners(completed_activity(dealt, (*extra_keys, "_share")), copied)


def activity_with_owners(activity: DataFrame, owners: DataFrame) -> DataFrame:
    """Activity rows left-joined to account owners, with the owner's risk flag.

    ``owners`` comes from ``enrich.account_owners``; unknown accounts keep one
    row with NULL account and owner columns.  Both sides may come dealt into
    shares (``skew.dealt_by_key``).
    """
    shares = [c for c in owners.columns if c == "_share_of"]
    o = owners.select("_acct_key", "account_id", "account_type", "customer_id", "customer_name", "customer_type",
                      risk_flag("risk_category", "credit_score").alias("_risky"), *shares)
    same = activity["_txn_account_id"] == o["_acct_key"]
    if shares:
        same = same & (activity["_share"] == o["_share_of"])
    return activity.join(o, same, "left").drop("_acct_key", "_share_of")


def _total(c: str, dtype: str = "decimal(20,2)") -> Column:
    """Sum of partial sums, cast back to the type a single sum has."""
    return F.sum(c).cast(dtype)


def _activity_measures() -> list:
    return [
        F.sum("_n").cast("bigint").alias("transaction_count"),
        _total("_amount").alias("total_amount"),
        F.sum("_amount_n").alias("_amount_count"),
        F.min("_min").alias("min_amount"),
        F.max("_max").alias("max_amount"),
        _total("_debits").alias("total_debits"),
        _total("_credits").alias("total_credits"),
        _total("_transfers").alias("total_transfers"),
        _total("_fees", "decimal(25,5)").alias("total_fees"),
    ]


def _risk_count() -> Column:
    return F.sum(F.when(F.col("_risky"), F.col("_n")).otherwise(F.lit(0))).cast("bigint")


# Parts into which the customers of a date are dealt, so that a busy date is not one task's work.
_PARTS_PER_DATE = 8


def _dealt_by_date(activity: DataFrame) -> DataFrame:
    """Activity shuffled by date and a part of the customers, ``_part``."""
    part = F.pmod(F.hash("customer_id"), F.lit(_PARTS_PER_DATE))
    return activity.withColumn("_part", part).repartition("transaction_date", "_part")


def _first_of(column: str, keys: list[str]) -> Column:
    """1 on one row of each known value of ``column`` within a group, else 0; the sum is the number of distinct values.

    Rows that already lie together by group are only sorted, where several
    distinct counts would copy each row once per count.
    """
    before = F.lag(column).over(Window.partitionBy(*keys).orderBy(column))
    return (F.col(column).isNotNull() & ~F.col(column).eqNullSafe(before)).cast("bigint")


def daily_fact_measures(activity: DataFrame) -> DataFrame:
    """Completed activity per date, customer and account, without audit columns.

    Rows are shuffled once, by date and a part of the customers.  That holds
    each group together for all steps of the aggregation, and leaves each date
    in few tasks, so that the result can be written by date as it is.
    """
    agg = (_dealt_by_date(activity).groupBy(*FACT_KEYS, "_part")
           .agg(*_activity_measures(),
                F.count_distinct("category").alias("unique_categories"),
                F.sum("_high_value").cast("bigint").alias("high_value_count"),
                _risk_count().alias("risk_flagged_count")))
    return agg.select(
        *FACT_KEYS, "transaction_count",
        F.when(F.col("account_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("unique_accounts"),
        "unique_categories", "total_amount",
        mean_as_double(F.col("total_amount"), F.col("_amount_count")).alias("avg_amount"),
        "min_amount", "max_amount", "total_debits", "total_credits", "total_transfers", "high_value_count",
        "risk_flagged_count", "total_fees")


def fact_daily_transactions(activity: DataFrame, ctx: RunContext) -> DataFrame:
    """The daily fact: measures per date, customer and account plus audit columns."""
    return audit_columns(daily_fact_measures(activity), ctx).select(*FACT_COLUMNS)


def customer_daily_summary(activity: DataFrame) -> DataFrame:
    """Completed activity per date and customer across all of their accounts.

    Rows are shuffled once, as for the daily fact.
    """
    keys = ["transaction_date", "customer_id", "customer_name", "customer_type"]
    groups = [*keys, "_part"]
    marked = (_dealt_by_date(activity).withColumn("_new_account", _first_of("account_id", groups))
              .withColumn("_new_category", _first_of("category", groups)))
    agg = (marked.groupBy(*groups)
           .agg(*_activity_measures(),
                F.sum("_new_account").alias("unique_accounts"),
                F.sum("_new_category").alias("unique_categories"),
                F.sum("_high_value").cast("bigint").alias("high_value_transaction_count")))
    return agg.select(*keys, "transaction_count", "unique_accounts", "unique_categories", "total_amount",
                      mean_as_double(F.col("total_amount"), F.col("_amount_count")).alias("avg_amount"),
                      "min_amount", "max_amount", "total_debits", "total_credits", "total_transfers",
                      "high_value_transaction_count", "total_fees")


def account_balances(activity: DataFrame) -> DataFrame:
    """Completed activity per account: counts, totals by type and signed net change.

    Transfers count 0 towards the net change.
    """
    keys = ["account_id", "account_type", "customer_id", "customer_name"]
    return (activity.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("transaction_count"),
                 F.count_distinct("transaction_date").alias("active_days"),
                 F.count_distinct("category").alias("unique_categories"),
                 _total("_credits").alias("total_credits"),
                 _total("_debits").alias("total_debits"),
                 _total("_transfers").alias("total_transfers"),
                 _total("_net").alias("net_balance_change"),
                 F.min("transaction_date").alias("first_transaction_date"),
                 F.max("transaction_date").alias("last_transaction_date"),
                 _risk_count().alias("risk_flagged_count"),
                 F.sum("_high_value").cast("bigint").alias("high_value_count")))


def dim_accounts(staged_accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Every account with its completed-activity measures and a health label."""
    b = balances.select(
        F.col("account_id").alias("_b_account_id"), "first_transaction_date", "last_transaction_date",
        F.col("transaction_count").alias("_b_count"), F.col("total_credits").alias("_b_credits"),
        F.col("total_debits").alias("_b_debits"), F.col("net_balance_change").alias("_b_net"),
        F.lit(True).alias("_matched"))
    a = staged_accounts.select("account_id", "account_type", "customer_id", "open_date")
    joined = a.join(b, a["account_id"] == b["_b_account_id"], "left")
    zero = F.lit(Decimal("0")).cast("decimal(20,2)")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        "account_id", "account_type", "customer_id", "open_date", "first_transaction_date", "last_transaction_date",
        F.coalesce("_b_count", F.lit(0).cast("bigint")).alias("transaction_count"),
        F.coalesce("_b_credits", zero).alias("total_credits"),
        F.coalesce("_b_debits", zero).alias("total_debits"),
        F.coalesce("_b_net", zero).alias("net_balance_change"),
        account_health(matched, F.col("_b_net")).alias("account_health"))


def customer_metrics(activity: DataFrame, ctx: RunContext) -> DataFrame:
    """Completed activity per customer; lifetime value is the unsigned sum.

    Dates are summed up first, where each account's activity already lies, so
    that the two distinct counts work on few rows.
    """
    at = [c for c in ("_txn_account_id", "_share") if c in activity.columns]
    totals = activity.groupBy("customer_id", "account_id", "category", *at).agg(
        F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount"), F.sum("_amount_n").alias("_amount_n"),
        F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"))
    agg = (totals.groupBy("customer_id")
           .agg(F.sum("_n").cast("bigint").alias("total_transactions"),
                _total("_amount").alias("total_lifetime_value"),
                F.sum("_amount_n").alias("_amount_count"),
                F.min("_first").alias("first_transaction_date"),
                F.max("_last").alias("last_transaction_date"),
                F.count_distinct("account_id").alias("account_count"),
                F.count_distinct("category").alias("category_count")))
    return agg.select(
        "customer_id", "total_transactions", "total_lifetime_value",
        mean_as_double(F.col("total_lifetime_value"), F.col("_amount_count")).alias("avg_transaction_amount"),
        "first_transaction_date", "last_transaction_date",
        days_between(F.lit(ctx.as_of), "last_transaction_date").alias("days_since_last_transaction"),
        "account_count", "category_count")


def dim_customers(staged_customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every customer with lifetime measures (zero-filled) and a value segment."""
    m = metrics.select(
        F.col("customer_id").alias("_m_customer_id"), "first_transaction_date", "last_transaction_date",
        "days_since_last_transaction",
        F.col("total_transactions").alias("_m_total"), F.col("total_lifetime_value").alias("_m_ltv"),
        F.col("avg_transaction_amount").alias("_m_avg"), F.col("account_count").alias("_m_accounts"),
        F.col("category_count").alias("_m_categories"))
    c = staged_customers
    joined = c.join(m, c["customer_id"] == m["_m_customer_id"], "left")
    ltv = F.coalesce("_m_ltv", F.lit(Decimal("0")).cast("decimal(20,2)"))
    return joined.select(
        "customer_id", F.col("full_name").alias("customer_name"), "email", "customer_type", "risk_category",
        "credit_score", "city", "state", "age_group", F.col("created_at").alias("customer_since"),
        "first_transaction_date", "last_transaction_date", "days_since_last_transaction",
        F.coalesce("_m_total", F.lit(0).cast("bigint")).alias("total_transactions"),
        ltv.alias("total_lifetime_value"),
        F.coalesce("_m_avg", F.lit(0.0)).alias("avg_transaction_amount"),
        F.coalesce("_m_accounts", F.lit(0).cast("bigint")).alias("account_count"),
        F.coalesce("_m_categories", F.lit(0).cast("bigint")).alias("category_count"),
        customer_segment(ltv).alias("customer_segment"))


def value_tiers(dim: DataFrame) -> DataFrame:
    """Three-band value tier of every customer-dimension row."""
    return dim.select("customer_id", "total_lifetime_value",
                      customer_value_tier("total_lifetime_value").alias("value_tier"))


def customer_category_totals(debits: DataFrame) -> DataFrame:
    """Spending per customer and exact category, from debits summed per account and category."""
    return (debits.groupBy("customer_id", "category")
            .agg(F.sum("_amount").cast("decimal(20,2)").alias("category_total"),
                 F.sum("_rows").cast("bigint").alias("category_count")))


def top_spending_category(category_totals: DataFrame) -> DataFrame:
    """Each customer's largest category total.

    One aggregate picks the winner: the smallest of (total unknown, -total,
    category unknown, category) - largest total first, NULL totals last, ties
    to the first category in binary order, NULL category last.  Partial
    aggregation keeps this cheap even for a customer with many categories.
    """
    ranked = category_totals.select(
        "customer_id",
        F.struct(F.col("category_total").isNull().alias("k1"), (-F.col("category_total")).alias("k2"),
                 F.col("category").isNull().alias("k3"), F.col("category").alias("category"),
                 F.col("category_total").alias("category_total"),
                 F.col("category_count").alias("category_count")).alias("pick"))
    best = ranked.groupBy("customer_id").agg(F.min("pick").alias("pick"))
    return best.select("customer_id", "pick.category", "pick.category_total", "pick.category_count")


def running_account_net_change(activity: DataFrame) -> DataFrame:
    """Daily and running net change per account from completed activity.

    The window runs over one row per account and date, after aggregation, so
    its partitions stay small even for the busiest account.
    """
    daily = (activity.where(F.col("account_id").isNotNull())
             .groupBy("account_id", "transaction_date")
             .agg(_total("_net").alias("daily_net_change")))
    running = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("account_id", "transaction_date", "daily_net_change",
                        F.sum("daily_net_change").over(running).alias("running_net_change"))


def dim_date(bounds: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Calendar dimension: one row per day from ``start`` to ``end``, both included.

    ``bounds`` holds one row with the two dates (for example the minimum and
    maximum of a date column); the days are generated from it, so the
    calendar is as long as the span of calendar days, whatever the data size.
    """
    days = bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias("date_day"))
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.dayofweek("date_day").alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.weekofyear("date_day").alias("week_of_year"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
        F.trunc("date_day", "month").alias("month_start"),
    )
