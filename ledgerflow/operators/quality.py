"""Data-quality checks.

A check finds violations.  Row-level checks (not null, accepted values,
positive, identifier format, range) are boolean predicates; all predicates on
one table run as a single aggregation, so one scan answers every check on that
table.  Uniqueness checks on one table share a scan too: the checked columns
are stacked into (column, value) pairs and counted in one grouped aggregation,
which is partially aggregated before the shuffle so a hot value (one email on
a third of all rows) never lands whole in one task.  Relationship checks
reduce the child side to one row per key before the anti join.

In every check a NULL comparison is no violation, except ``not_null`` itself
and the orphaned-account check, where a NULL owner fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.rules import count_where
from ledgerflow.sources.shared import write_through

# Names that reports give to the kinds of column checks.
CHECK_NAMES = {"unique": "check_unique_keys", "not_null": "check_not_null", "accepted_values": "check_accepted_values",
               "relationship": "check_relationships", "positive": "check_positive_amounts", "id_format": "check_id_format",
               "between": "check_fact_ranges"}
# A whole-value e-mail address: local part, '@', domain, '.', top-level domain.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


@dataclass(frozen=True)
class ColumnCheck:
    """One check of one column of one named table.

    ``kind`` is one of ``not_null``, ``accepted_values`` (``args`` = values),
    ``positive``, ``id_format`` (``args`` = (prefix, width)), ``between``
    (``args`` = (low, high), inclusive), ``unique``, ``relationship``
    (``args`` = (parent table, parent column)) and ``predicate`` (``args`` =
    (violation predicate,)).  A check with a ``label`` reports under that name
    with no column, as the one-off checks do.
    """

    table: str
    column: str | None
    kind: str
    args: tuple = field(default=())
    label: str | None = None

    def line(self, failures: Column) -> Column:
        """The check's line in a report."""
        name, table, column = (self.label, self.label, None) if self.label else (CHECK_NAMES[self.kind], self.table, self.column)
        return F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                        F.lit(column).cast("string").alias("column_name"), failures.alias("failures"))

    def failing(self) -> Column:
        """Predicate that is true exactly on a violating row."""
        if self.kind == "predicate":
            return self.args[0]
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.args))
        if self.kind == "positive":
            return c <= 0
        if self.kind == "id_format":
            prefix, width = self.args
            return c.isNotNull() & (~c.startswith(prefix) | (F.length(c) != len(prefix) + width))
        if self.kind == "between":
            low, high = self.args
            return ~c.between(_lit(low), _lit(high))
        raise ValueError(f"{self.kind} is not a row-level check")


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


ROW_LEVEL = {"not_null", "accepted_values", "positive", "id_format", "between", "predicate"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_check_failures(df: DataFrame, checks: list[ColumnCheck], row_filters: dict | None = None) -> DataFrame:
    """Failure counts of row-level checks from one scan of ``df``.

    ``row_filters`` maps a check's table name to a predicate selecting its
    rows within ``df`` (for a table that is a filtered view of ``df``).
    """
    row_filters = row_filters or {}

    def predicate(ch: ColumnCheck) -> Column:
        keep = row_filters.get(ch.table)
        return ch.failing() if keep is None else keep & ch.failing()

    counted = df.agg(*[count_where(predicate(ch)).alias(f"_c{i}") for i, ch in enumerate(checks)])
    return _lines(counted, [ch.line(F.col(f"_c{i}")) for i, ch in enumerate(checks)])


def _lines(counted: DataFrame, lines: list[Column]) -> DataFrame:
    """Turn one row with a count per check into one row per check."""
    return counted.select(F.inline(F.array(*lines)))


def unique_failures(df: DataFrame, checks: list[ColumnCheck], row_filters: dict | None = None) -> DataFrame:
    """Per check: distinct non-NULL values found on more than one row.

    All checked columns of ``df`` are stacked into (column, value) rows and
    counted in one grouped aggregation, with one count for ``df`` and one for
    each view filtered from it, so each value is shuffled once.
    """
    row_filters = row_filters or {}
    tables = sorted({ch.table for ch in checks})
    columns = sorted({ch.column for ch in checks})
    inside = [F.coalesce(row_filters.get(t, F.lit(True)), F.lit(False)).alias(f"_in{i}") for i, t in enumerate(tables)]
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    stacked = df.select(*inside, *columns).select(*[f"_in{i}" for i in range(len(tables))], pairs).where(F.col("value").isNotNull())
    per_value = stacked.groupBy("column_name", "value").agg(
        *[count_where(F.col(f"_in{i}")).alias(f"_n{i}") for i in range(len(tables))])
    # One global aggregate, so a column without repeats or values gets a row too.
    counted = per_value.agg(*[
        count_where((F.col("column_name") == ch.column) & (F.col(f"_n{tables.index(ch.table)}") > 1)).alias(f"_u{i}")
        for i, ch in enumerate(checks)])
    return _lines(counted, [ch.line(F.col(f"_u{i}")) for i, ch in enumerate(checks)])


def relationship_failures(check: ColumnCheck, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key.

    An outer join keeps the count per key below it; Spark would move an anti
    join under the count and shuffle every child row.
    """
    keys = child.where(F.col(check.column).isNotNull()).groupBy(F.col(check.column).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(check.args[1]).alias("_pkey")).distinct()
    missing = keys.join(parents, keys["_key"] == parents["_pkey"], "left").where(F.col("_pkey").isNull())
    return _lines(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_n")), [check.line(F.col("_n"))])


def run_column_checks(tables: dict[str, DataFrame], checks: list[ColumnCheck],
                      views: dict[str, tuple[str, Column | None]] | None = None) -> DataFrame:
    """Failure counts of column checks, with one scan per underlying table.

    ``views`` names tables that are row filters of another table, as
    ``{view: (base table, predicate or None)}``; their row-level and
    uniqueness checks run in the base table's scan.
    """
    views = views or {}
    parts: list[DataFrame] = []
    by_base: dict[str, list[ColumnCheck]] = {}
    for ch in checks:
        base = views.get(ch.table, (ch.table, None))[0]
        by_base.setdefault(base, []).append(ch)
    filters = {view: keep for view, (_, keep) in views.items() if keep is not None}
    for base, base_checks in by_base.items():
        df = tables[base]
        row_level = [ch for ch in base_checks if ch.kind in ROW_LEVEL]
        if row_level:
            parts.append(row_check_failures(df, row_level, filters))
        unique = [ch for ch in base_checks if ch.kind == "unique"]
        if unique:
            parts.append(unique_failures(df, unique, filters))
        for ch in base_checks:
            if ch.kind == "relationship":
                parts.append(relationship_failures(ch, tables[ch.table], tables[ch.args[0]]))
    return _union(parts)


# Row-returning checks --------------------------------------------------------------

# The predicates below are shared by the row-returning checks and by the
# report, which counts them in the shared scan of their table.

def credit_score_outside(low: int = 300, high: int = 850) -> Column:
    return (F.col("credit_score") < low) | (F.col("credit_score") > high)


def amount_below_zero() -> Column:
    return F.col("amount") < 0


def dated_after(as_of: date) -> Column:
    return F.col("transaction_date") > F.lit(as_of)


def credit_score_out_of_range(staged_customers: DataFrame, low: int = 300, high: int = 850) -> DataFrame:
    """Customers whose credit score is outside the valid range."""
    return staged_customers.where(credit_score_outside(low, high)).select("customer_id", "credit_score")


def negative_amounts(staged_transactions: DataFrame) -> DataFrame:
    """Transactions with an amount below zero (zero passes)."""
    return staged_transactions.where(amount_below_zero()).select("transaction_id", "amount")


def future_dates(staged_transactions: DataFrame, as_of: date) -> DataFrame:
    """Transactions dated after today."""
    return staged_transactions.where(dated_after(as_of)).select(
        "transaction_id", "transaction_date", F.lit(as_of).alias("today"))


def orphaned_accounts(staged_accounts: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Accounts whose owner is not a known customer; a NULL owner fails too."""
    known = staged_customers.select(F.col("customer_id").alias("_c_id")).distinct()
    return (staged_accounts.join(known, staged_accounts["customer_id"] == known["_c_id"], "left_anti")
            .select("account_id", "customer_id"))


def orphaned_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_orphaned_transaction")).select("transaction_id")


def missing_customers(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_missing_customer")).select("transaction_id")


def malformed_emails(dim_customers: DataFrame, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Rows whose non-NULL email is not a well-formed address."""
    return dim_customers.where(F.col("email").isNotNull() & ~F.col("email").rlike(pattern)).select(
        "customer_id", "email")


def shared_keys(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Combinations of ``keys`` that more than one row holds (NULL equals NULL), with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


# Aggregate checks --------------------------------------------------------------------

def _status(ok: Column) -> Column:
    return F.when(ok, "pass").otherwise("fail")


def mean_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Mean of a column as a double, passing when inside the inclusive bounds."""
    mean = F.avg(F.col(column).cast("double"))
    return df.agg(mean.alias("mean_value")).select(
        "mean_value", _status(F.coalesce(F.col("mean_value").between(low, high), F.lit(False))).alias("status"))


def row_count_between(df: DataFrame, low: int, high: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", _status(F.col("row_count").between(low, high)).alias("status"))


def row_count_equals(df: DataFrame, expected: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(expected).cast("bigint").alias("expected"),
        _status(F.col("row_count") == expected).alias("status"))


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """The median of a column's values as one row with the double ``median``; NULL when there is no value.

    Rows are counted per value and the counts are put in order in ranges, one
    to a task.  The totals of the ranges tell which of them holds the middle
    row, or the middle two, and only that one is searched.  So no task sees
    all distinct values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = write_through(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-counts")
    # One row per range from here to the join.
    ranges = Window.orderBy("range")
    total, before = F.sum("rows").over(Window.partitionBy()), F.sum("rows").over(ranges) - F.col("rows")
    middle = (ranged.groupBy("range").agg(F.sum("n").alias("rows"))
              .select(F.col("range").alias("_range"), "rows", before.alias("before"),
                      F.floor((total + 1) / 2).alias("low"),
                      (F.floor(total / 2) + 1).alias("high"))
              .where((F.col("before") < F.col("high")) & (F.col("before") + F.col("rows") >= F.col("low"))))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    return (ranged.join(F.broadcast(middle), F.col("range") == F.col("_range")).withColumn("upto", upto)
            .where((F.col("upto") - F.col("n") < F.col("high")) & (F.col("upto") >= F.col("low")))
            .agg(F.avg(F.col("value").cast("double")).alias("median")))


def statistics_between(df: DataFrame, column: str, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Named statistics of a column (``median``, ``stddev_samp``, ``mean``) checked against inclusive bounds."""
    number = F.col(column).cast("double")
    values = df.agg(F.stddev_samp(number).alias("stddev_samp"), F.avg(number).alias("mean"))
    if "median" in bounds:
        values = values.withColumn("median", exact_median(df, column).scalar())
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("statistic"), F.col(name).alias("value"),
                 F.lit(float(lo)).alias("lower_bound"), F.lit(float(hi)).alias("upper_bound"))
        for name, (lo, hi) in bounds.items()])).alias("s")
    out = values.select(rows).select("s.*")
    return out.withColumn("status", _status(F.coalesce(F.col("value").between(F.col("lower_bound"),
                                                                              F.col("upper_bound")), F.lit(False))))


def freshness(df: DataFrame, loaded_at: str, check_times: list[datetime], warn_after_hours: float = 12,
              error_after_hours: float = 24) -> DataFrame:
    """Grade the age of the newest row at each check time.

    Only rows loaded at or before a check time exist at that time.  ``pass``
    up to ``warn_after_hours``, ``warn`` up to ``error_after_hours``, else
    (or when no row exists) ``error``.  One scan answers every check time.
    """
    ts = F.col(loaded_at)
    newest = df.agg(*[F.max(F.when(ts <= F.lit(t), ts)).alias(f"_t{i}") for i, t in enumerate(check_times)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("checked_at"), F.col(f"_t{i}").alias("newest_ingested_at"))
        for i, t in enumerate(check_times)])).alias("f")
    out = newest.select(rows).select("f.*")
    age = (F.unix_micros("checked_at") - F.unix_micros("newest_ingested_at")).cast("double") / F.lit(3.6e9)
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") <= warn_after_hours, "pass")
              .when(F.col("age_hours") <= error_after_hours, "warn")
              .otherwise("error"))
    return out.withColumn("status", status)
