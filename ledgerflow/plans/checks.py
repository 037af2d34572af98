"""The warehouse's check suite, the quality report and the publication gate.

The suite holds 65 checks: 55 column checks declared on raw, staged and
published tables, and six one-off checks that return violating rows, plus the
aggregate checks on the marts.  ``quality_report`` runs all of them and
reports one line per check; ``publish_if_valid`` writes the marts only when
every source and staging check passes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.operators import quality as q
from ledgerflow.operators.enrich import broken_customer_chain
from ledgerflow.operators.quality import ColumnCheck
from ledgerflow.operators.staging import staged_views
from ledgerflow.sources.tables import Warehouse


ACCOUNT_TYPES = ("checking", "savings", "credit_card")
TRANSACTION_TYPES = ("debit", "credit", "transfer")
STAGED_STATUSES = ("completed", "pending")
ACCOUNT_STATUSES = ("active", "closed", "suspended")
CUSTOMER_TYPES = ("individual", "business")
RISK_CATEGORIES = ("low", "medium", "high")
SEGMENTS = ("platinum", "gold", "silver", "bronze")


@dataclass(frozen=True)
class SuiteLimits:
    """Bounds of the mart checks; the defaults are the declared ones."""

    fact_rows: tuple[int, int] = (1, 100_000)
    fact_mean_amount: tuple[float, float] = (10, 10_000)
    customer_rows: int = 10
    earliest_date: date = date(2020, 1, 1)
    max_total_amount: int = 1_000_000
    transaction_count: tuple[int, int] = (1, 10_000)
    credit_score: tuple[int, int] = (300, 850)
    max_lifetime_value: int = 10_000_000
    amount_median: tuple[float, float] = (10, 1000)
    amount_stddev: tuple[float, float] = (0, 10_000)


def _checks(kind: str, table: str, columns: list[str], *args) -> list[ColumnCheck]:
    return [ColumnCheck(table, c, kind, tuple(args)) for c in columns]


def unique_checks() -> list[ColumnCheck]:
    return (_checks("unique", "transactions", ["transaction_id"]) + _checks("unique", "accounts", ["account_id"])
            + _checks("unique", "customers", ["customer_id", "email"])
            + _checks("unique", "stg_transactions", ["transaction_id"])
            + _checks("unique", "stg_accounts", ["account_id"])
            + _checks("unique", "stg_customers", ["customer_id", "email"])
            + _checks("unique", "dim_customers", ["customer_id"]))


def not_null_checks() -> list[ColumnCheck]:
    return (_checks("not_null", "transactions", ["transaction_id", "account_id", "transaction_date", "amount"])
            + _checks("not_null", "accounts", ["account_id", "customer_id"])
            + _checks("not_null", "customers", ["customer_id", "email"])
            + _checks("not_null", "stg_transactions", ["transaction_id", "account_id", "amount"])
            + _checks("not_null", "stg_accounts",
                      ["account_id", "customer_id", "account_type", "account_status", "current_balance"])
            + _checks("not_null", "stg_customers", ["customer_id", "email", "credit_score"])
            + _checks("not_null", "fct_daily_transactions", ["transaction_date", "total_amount", "transaction_count"])
            + _checks("not_null", "dim_customers", ["customer_id", "email", "credit_score", "total_lifetime_value"]))


def accepted_value_checks() -> list[ColumnCheck]:
    return [
        ColumnCheck("accounts", "account_type", "accepted_values", ACCOUNT_TYPES),
        ColumnCheck("stg_accounts", "account_type", "accepted_values", ACCOUNT_TYPES),
        ColumnCheck("stg_transactions", "transaction_type", "accepted_values", TRANSACTION_TYPES),
        ColumnCheck("stg_transactions", "status", "accepted_values", STAGED_STATUSES),
        ColumnCheck("stg_accounts", "account_status", "accepted_values", ACCOUNT_STATUSES),
        ColumnCheck("stg_customers", "customer_type", "accepted_values", CUSTOMER_TYPES),
        ColumnCheck("stg_customers", "risk_category", "accepted_values", RISK_CATEGORIES),
        ColumnCheck("dim_customers", "customer_segment", "accepted_values", SEGMENTS),
    ]


def relationship_checks() -> list[ColumnCheck]:
    return [ColumnCheck("stg_transactions", "account_id", "relationship", ("stg_accounts", "account_id")),
            ColumnCheck("stg_accounts", "customer_id", "relationship", ("stg_customers", "customer_id"))]


def positive_checks() -> list[ColumnCheck]:
    return _checks("positive", "transactions", ["amount"]) + _checks("positive", "stg_transactions", ["amount"])


def id_format_checks() -> list[ColumnCheck]:
    return [ColumnCheck("stg_transactions", "transaction_id", "id_format", ("TXN", 12)),
            ColumnCheck("stg_accounts", "account_id", "id_format", ("ACC", 10)),
            ColumnCheck("stg_customers", "customer_id", "id_format", ("CUST", 10))]


def range_checks(ctx: RunContext, limits: SuiteLimits = SuiteLimits()) -> list[ColumnCheck]:
    return [
        ColumnCheck("fct_daily_transactions", "transaction_date", "between", (limits.earliest_date, ctx.as_of)),
        ColumnCheck("fct_daily_transactions", "total_amount", "between", (0, limits.max_total_amount)),
        ColumnCheck("fct_daily_transactions", "transaction_count", "between", limits.transaction_count),
        ColumnCheck("dim_customers", "credit_score", "between", limits.credit_score),
        ColumnCheck("dim_customers", "total_lifetime_value", "between", (0, limits.max_lifetime_value)),
    ]


def column_suite(ctx: RunContext, limits: SuiteLimits = SuiteLimits()) -> list[ColumnCheck]:
    """All 55 declared column checks."""
    return (unique_checks() + not_null_checks() + accepted_value_checks() + relationship_checks()
            + positive_checks() + id_format_checks() + range_checks(ctx, limits))


# Row-returning checks, by name.  Each takes the named tables and the run.
RowCheck = Callable[[dict, RunContext], DataFrame]

ROW_CHECKS: dict[str, RowCheck] = {
    "check_credit_score_range": lambda t, ctx: q.credit_score_out_of_range(t["stg_customers"]),
    "check_no_negative_amounts": lambda t, ctx: q.negative_amounts(t["stg_transactions"]),
    "check_no_future_dates": lambda t, ctx: q.future_dates(t["stg_transactions"], ctx.as_of),
    "check_orphaned_accounts": lambda t, ctx: q.orphaned_accounts(t["stg_accounts"], t["stg_customers"]),
    "check_orphaned_transactions": lambda t, ctx: q.orphaned_transactions(t["enriched"]),
    "check_missing_customers": lambda t, ctx: q.missing_customers(t["enriched"]),
}



def counted_row_checks(ctx: RunContext) -> list[ColumnCheck]:
    """The one-off checks that read one table, as predicates.

    The report only needs how many rows each returns, so they are counted in
    the scan their table shares with its column checks instead of scanning it
    again.
    """
    return [
        ColumnCheck("stg_customers", None, "predicate", (q.credit_score_outside(),), "check_credit_score_range"),
        ColumnCheck("stg_transactions", None, "predicate", (q.amount_below_zero(),), "check_no_negative_amounts"),
        ColumnCheck("stg_transactions", None, "predicate", (q.dated_after(ctx.as_of),), "check_no_future_dates"),
        ColumnCheck("enriched", None, "predicate", (F.col("is_orphaned_transaction"),),
                    "check_orphaned_transactions"),
        ColumnCheck("enriched", None, "predicate", (F.col("is_missing_customer"),), "check_missing_customers"),
    ]


# Checks whose failing rows are worth keeping for inspection.
STORED_CHECKS: dict[str, RowCheck] = {
    "check_email_format": lambda t, ctx: q.malformed_emails(t["dim_customers"]),
    **ROW_CHECKS,
    "check_customer_chain": lambda t, ctx: broken_customer_chain(t["stg_transactions"], t["accounts"],
                                                                 t["customers"], ctx),
}


CHECKED_MARTS = ("fct_daily_transactions", "dim_customers")


def input_checks(tables: dict[str, DataFrame], ctx: RunContext, limits: SuiteLimits = SuiteLimits()) -> DataFrame:
    """Report lines of every check that reads no mart: raw, staged and enriched data.

    These can run before, or while, the marts are written.
    """
    suite = [ch for ch in column_suite(ctx, limits) if ch.table not in CHECKED_MARTS]
    counted = counted_row_checks(ctx)
    parts = [q.run_column_checks(tables, suite + counted, staged_views())]
    counted_names = {ch.label for ch in counted}
    for name, check in ROW_CHECKS.items():
        if name not in counted_names:
            parts.append(_count_as_check(check(tables, ctx), name))
    return _with_status(_union(parts))


def mart_checks(tables: dict[str, DataFrame], ctx: RunContext, limits: SuiteLimits = SuiteLimits()) -> DataFrame:
    """Report lines of every check on the published fact and customer dimension."""
    suite = [ch for ch in column_suite(ctx, limits) if ch.table in CHECKED_MARTS]
    parts = [q.run_column_checks(tables, suite)]
    parts.append(_count_as_check(q.malformed_emails(tables["dim_customers"]), "check_email_format"))
    fact, dim = tables["fct_daily_transactions"], tables["dim_customers"]
    for name, verdict in (
            ("check_fact_mean_amount", q.mean_between(fact, "avg_amount", *limits.fact_mean_amount)),
            ("check_fact_row_count", q.row_count_between(fact, *limits.fact_rows)),
            ("check_customer_count", q.row_count_equals(dim, limits.customer_rows))):
        parts.append(verdict.select(F.lit(name).alias("check_name"), F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                                    F.when(F.col("status") == "fail", 1).otherwise(0).cast("bigint").alias("failures")))
    return _with_status(_union(parts))


def quality_report(tables: dict[str, DataFrame], ctx: RunContext, limits: SuiteLimits = SuiteLimits()) -> DataFrame:
    """One line per check: its name, table (or name again), column, failures and status.

    Every check is reported whatever the others find.
    """
    return input_checks(tables, ctx, limits).unionByName(mart_checks(tables, ctx, limits))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _count_as_check(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column_name"), "failures")


def gate_failures(tables: dict[str, DataFrame], ctx: RunContext) -> int:
    """Number of failing checks among all that read no mart.

    Only this one number returns to the driver.
    """
    return int(input_checks(tables, ctx).agg(F.count_if(F.col("status") == "fail")).first()[0])


def store_failures(spark: SparkSession, tables: dict[str, DataFrame], ctx: RunContext,
                   warehouse: Warehouse, namespace: str = "check_failures") -> DataFrame:
    """Write the failing rows of each row-returning check to its own table.

    Each table is replaced on every run.  Returns the number of rows stored
    per check, read from the stored tables.
    """
    def store(name: str, check: RowCheck) -> DataFrame:
        stored = warehouse.write(check(tables, ctx), name, namespace=namespace)
        return stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("check_name"),
                                                                          "stored_rows")

    # Each table is its own Spark job; they are submitted together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(store, name, check) for name, check in STORED_CHECKS.items()]
        return _union([f.result() for f in futures])
