"""Reports over the staging, enriched and mart layers.

Each report is one aggregation.  Where a report joins the large transaction
table to accounts only to count or sum, transactions are first aggregated per
account (partial aggregation on each partition, then one row per account), so
the join sees one row per account instead of every transaction and a hot
account cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions.rules import amount_if_type, mean_as_double
from ledgerflow.operators.enrich import account_owners


def _n() -> Column:
    return F.count(F.lit(1))


def _avg(c: str) -> Column:
    return mean_as_double(F.sum(c), F.count(c))


def sort_report(df: DataFrame, *keys: tuple[str, bool]) -> DataFrame:
    """Order a report by (column, descending) keys; NULLs always sort last."""
    order = [F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_last() for k, desc in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def segment_counts(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.groupBy("customer_segment").agg(_n().alias("customer_count"))


def segment_profile(dim_customers: DataFrame) -> DataFrame:
    out = dim_customers.groupBy("customer_segment").agg(
        _n().alias("customer_count"),
        _avg("total_lifetime_value").alias("avg_lifetime_value"),
        F.avg("credit_score").cast("double").alias("avg_credit_score"))
    return sort_report(out, ("avg_lifetime_value", True))


def daily_volume(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("transaction_date").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_amount").alias("total_amount"))
    return sort_report(out, ("transaction_date", False))


def daily_fee_rate(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("transaction_date").agg(
        F.sum("total_amount").alias("gross_volume"),
        F.sum("total_fees").alias("total_fees"))
    out = out.withColumn(
        "fee_percentage",
        F.try_divide(F.col("total_fees").cast("double"), F.col("gross_volume").cast("double")) * F.lit(100.0))
    return sort_report(out, ("transaction_date", False))


def fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(_n().alias("fact_rows"), F.sum("transaction_count").cast("bigint").alias("total_transactions"))


def customer_cash_flow(staged_customers: DataFrame, staged_accounts: DataFrame,
                       staged_transactions: DataFrame, ctx: RunContext) -> DataFrame:
    """Completed credits and debits per customer that has accounts and activity.

    Completed transactions are summed per account before the join, so each
    owned account contributes one row however busy it is.
    """
    owners = account_owners(staged_accounts, staged_customers, ctx, "inner").select(
        "_acct_key", "account_id", "customer_id", "customer_name")
    per_account = (staged_transactions.where(F.col("status") == "completed")
                   .groupBy(F.col("account_id").alias("_t_account"))
                   .agg(_n().alias("_rows"), F.sum(amount_if_type("credit")).alias("_credits"),
                        F.sum(amount_if_type("debit")).alias("_debits")))
    joined = per_account.join(owners, per_account["_t_account"] == owners["_acct_key"], "inner")
    return joined.groupBy("customer_id", "customer_name").agg(
        F.count_distinct("account_id").alias("account_count"),
        F.sum("_rows").cast("bigint").alias("transaction_count"),
        F.sum("_credits").cast("decimal(20,2)").alias("total_credits"),
        F.sum("_debits").cast("decimal(20,2)").alias("total_debits"))


def customer_portfolio(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts each customer owns and their types, most accounts first."""
    a = accounts.select(F.col("customer_id").alias("_owner"), "account_id", "account_type")
    joined = customers.select("customer_id", "customer_name").join(
        a, F.col("customer_id") == F.col("_owner"), "left")
    out = joined.groupBy("customer_id", "customer_name").agg(
        F.count("account_id").alias("account_count"),
        F.expr("listagg(account_type, ', ') WITHIN GROUP (ORDER BY account_type)").alias("account_types"))
    return sort_report(out, ("account_count", True))


def _per_account(transactions: DataFrame) -> DataFrame:
    """Row count, amount sum and amount count of transactions per account_id."""
    return transactions.groupBy(F.col("account_id").alias("_t_account")).agg(
        _n().alias("_t_rows"), F.sum("amount").alias("_t_sum"))


def account_volume(accounts: DataFrame, customers: DataFrame, transactions: DataFrame,
                   ctx: RunContext) -> DataFrame:
    """Transactions of every status per owned account, busiest first."""
    owners = account_owners(accounts, customers, ctx, "inner").select(
        "_acct_key", "account_id", "account_type", "customer_name")
    per_account = _per_account(transactions)
    joined = owners.join(per_account, owners["_acct_key"] == per_account["_t_account"], "left")
    out = joined.groupBy("account_id", "account_type", "customer_name").agg(
        F.coalesce(F.sum("_t_rows"), F.lit(0)).cast("bigint").alias("transaction_count"),
        F.sum("_t_sum").cast("decimal(20,2)").alias("total_volume"))
    return sort_report(out, ("transaction_count", True))


def customer_totals(staged_transactions: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Staged transaction count and amount per owning customer (orphans: NULL)."""
    per_account = _per_account(staged_transactions)
    a = staged_accounts.select(F.col("account_id").alias("_a_account"), "customer_id")
    joined = per_account.join(a, per_account["_t_account"] == a["_a_account"], "left")
    out = joined.groupBy("customer_id").agg(
        F.sum("_t_rows").cast("bigint").alias("transaction_count"),
        F.sum("_t_sum").cast("decimal(20,2)").alias("total_amount"))
    return sort_report(out, ("total_amount", True))


def category_profile(staged_transactions: DataFrame) -> DataFrame:
    out = staged_transactions.groupBy("category").agg(_n().alias("transaction_count"),
                                                      _avg("amount").alias("avg_amount"))
    return sort_report(out, ("transaction_count", True))


def account_type_profile(staged_accounts: DataFrame) -> DataFrame:
    return staged_accounts.groupBy("account_type").agg(_n().alias("account_count"),
                                                       _avg("current_balance").alias("avg_balance"))


def customer_risk_profile(staged_customers: DataFrame) -> DataFrame:
    return staged_customers.groupBy("customer_type", "risk_category").agg(
        _n().alias("customer_count"), F.avg("credit_score").cast("double").alias("avg_credit_score"))


def value_counts(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Frequency of each exact value of one column (NULL is a value)."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(_n().alias("n")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")


def column_value_counts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Value frequencies of the main coded columns, one scan per table."""
    parts = [
        _stacked_value_counts(transactions, "transactions", ["transaction_type", "status"]),
        value_counts(accounts, "accounts", "account_type"),
        value_counts(customers, "customers", "risk_category"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stacked_value_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Value frequencies of several columns of one table from a single scan."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("p")
    stacked = df.select(pairs).select("p.column_name", "p.value")
    return stacked.groupBy("column_name", "value").agg(_n().alias("n")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "n")


# The next reports read totals per account joined to owners (``enrich.totals_with_owners``).

def _rows() -> Column:
    return F.sum("_rows").cast("bigint")


def _amount() -> Column:
    return F.sum("_amount").cast("decimal(20,2)")


def _mean_amount() -> Column:
    return mean_as_double(F.sum("_amount"), F.sum("_amounts"))


def customer_account_type_totals(totals: DataFrame) -> DataFrame:
    out = totals.groupBy("customer_name", "account_type").agg(_rows().alias("transaction_count"),
                                                              _amount().alias("total_amount"))
    return sort_report(out, ("total_amount", True))


def size_band_profile(totals: DataFrame) -> DataFrame:
    return totals.groupBy("transaction_size_band").agg(_rows().alias("transaction_count"),
                                                       _mean_amount().alias("avg_amount"))


def risk_flagged_customers(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("risk_flag"))
            .groupBy("customer_name", "credit_score", "risk_category")
            .agg(_rows().alias("flagged_transactions")))


def size_band_by_account_type(totals: DataFrame) -> DataFrame:
    out = totals.groupBy("account_type", "transaction_size_band").agg(_rows().alias("transaction_count"),
                                                                      _amount().alias("total_amount"))
    return sort_report(out, ("account_type", False), ("total_amount", True))


def customer_type_profile(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_type").agg(_mean_amount().alias("avg_amount"), _amount().alias("total_amount"),
                                               _rows().alias("transaction_count"))


def join_coverage(staged_transactions: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Total, matched and unmatched rows of transactions left-joined to accounts.

    Both sides are reduced to one row per account first; each transaction
    yields as many joined rows as its account has rows (at least one).
    """
    per_account = staged_transactions.groupBy(F.col("account_id").alias("_t_account")).agg(_n().alias("_t_rows"))
    copies = staged_accounts.groupBy(F.col("account_id").alias("_a_account")).agg(_n().alias("_a_rows"))
    joined = per_account.join(copies, per_account["_t_account"] == copies["_a_account"], "left")
    out = joined.agg(
        F.sum(F.col("_t_rows") * F.coalesce("_a_rows", F.lit(1))).cast("bigint").alias("total_transactions"),
        F.sum(F.col("_t_rows") * F.coalesce("_a_rows", F.lit(0))).cast("bigint").alias("matched_accounts"))
    out = out.select(F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions"),
                     F.coalesce("matched_accounts", F.lit(0).cast("bigint")).alias("matched_accounts"))
    return out.withColumn("unmatched", F.col("total_transactions") - F.col("matched_accounts"))


def customer_coverage(totals: DataFrame) -> DataFrame:
    named = F.sum(F.when(F.col("customer_name").isNotNull(), F.col("_rows")))
    return (totals.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.coalesce(named, F.lit(0)).cast("bigint").alias("with_customer"))
            .withColumn("without_customer", F.col("total_rows") - F.col("with_customer")))


def accounts_without_transactions(accounts: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Owned accounts with no transaction of any status.

    The transaction side is reduced to its distinct account IDs (partially
    aggregated per partition) before the anti join.
    """
    a = accounts.select("account_id", "account_type", F.col("customer_id").alias("_owner"))
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_name")
    owned = a.join(c, a["_owner"] == c["_c_id"], "inner")
    used = transactions.where(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("_t_account")).distinct()
    return (owned.join(used, owned["account_id"] == used["_t_account"], "left_anti")
            .select("account_id", "account_type", "customer_name"))


def active_accounts(staged_accounts: DataFrame, fraud_flags: DataFrame, ctx: RunContext) -> DataFrame:
    """Active, not overdrawn, already open accounts never flagged for fraud."""
    flagged = fraud_flags.select(F.col("account_id").alias("_f_account")).distinct()
    eligible = staged_accounts.where(
        (F.col("account_status") == "active") & (F.col("current_balance") >= 0) & (F.col("open_date") <= F.lit(ctx.as_of)))
    return (eligible.join(flagged, eligible["account_id"] == flagged["_f_account"], "left_anti")
            .select("account_id", "customer_id", "account_type", "open_date", "current_balance"))


def customer_statement(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                       customer_id: str) -> DataFrame:
    """One customer's transactions of any status, newest first."""
    c = customers.where(F.col("customer_id") == customer_id).select(F.col("customer_id").alias("_c_id"),
                                                                    "customer_name")
    a = accounts.where(F.col("customer_id") == customer_id).select(
        F.col("customer_id").alias("_a_owner"), F.col("account_id").alias("_a_account"), "account_type")
    t = transactions.select(F.col("account_id").alias("_t_account"), "transaction_date", "amount", "category")
    owned = c.join(a, c["_c_id"] == a["_a_owner"], "inner")
    return (t.join(owned, t["_t_account"] == owned["_a_account"], "inner")
            .select("customer_name", "account_type", "transaction_date", "amount", "category")
            .orderBy(F.col("transaction_date").desc_nulls_last()))


def fraud_exposure_by_segment(dim_accounts: DataFrame, dim_customers: DataFrame,
                              fraud_flags: DataFrame) -> DataFrame:
    """Share of accounts ever flagged for fraud in each customer value segment."""
    owned = dim_accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("customer_id").alias("_owner")).distinct()
    segments = dim_customers.select(F.col("customer_id").alias("_c_id"), "customer_segment").distinct()
    placed = owned.join(segments, owned["_owner"] == segments["_c_id"], "left").select(
        "account_id", "customer_segment").distinct()
    flagged = fraud_flags.select(F.col("account_id").alias("_f_account"), F.lit(True).alias("_flagged")).distinct()
    marked = placed.join(flagged, placed["account_id"] == flagged["_f_account"], "left")
    out = marked.groupBy("customer_segment").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct(F.when(F.col("_flagged"), F.col("account_id"))).alias("flagged_accounts"))
    return out.withColumn("flagged_share", mean_as_double(F.col("flagged_accounts"), F.col("accounts")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(_n().alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_controls(table: DataFrame, name: str) -> DataFrame:
    """Control figures of each column from one scan: rows, NULLs, smallest and largest value as text, characters."""
    figures, lines = [F.count("*").alias("_rows")], []
    for i, field in enumerate(table.schema):
        c, is_text = F.col(f"`{field.name}`"), field.dataType.typeName() == "string"
        figures += [F.count(c).alias(f"_n{i}"), F.min(c).cast("string").alias(f"_low{i}"), F.max(c).cast("string").alias(f"_high{i}"),
                    (F.coalesce(F.sum(F.length(c)), F.lit(0)) if is_text else F.lit(None)).cast("bigint").alias(f"_chars{i}")]
        lines.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
            F.col(f"_low{i}").alias("min_value"), F.col(f"_high{i}").alias("max_value"), F.col(f"_chars{i}").alias("total_chars")))
    return table.agg(*figures).select(F.inline(F.array(*lines)))
