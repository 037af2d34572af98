"""One warehouse run: raw tables -> staging -> enrichment -> marts.

``WarehouseRun`` holds the lazily built DataFrames of one run, all with the
same ``as_of``, ``now`` and ``run_id``.  Nothing executes until a mart is
written or a result is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.operators import enrich, marts, reports, staging
from ledgerflow.plans import checks
from ledgerflow.session import warehouse_dir
from ledgerflow.sources.tables import RawTables, StoredTable, Warehouse, publish_view

MART_TABLES = ("fct_daily_transactions", "dim_customers", "dim_accounts")


@dataclass
class WarehouseRun:
    raw: RawTables
    ctx: RunContext
    # Whether the caller keeps ``activity`` cached, for several publications.
    shares_activity: bool = False

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, ctx: RunContext) -> "WarehouseRun":
        return cls(RawTables(spark, source_dir), ctx)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw.transactions, self.ctx)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw.accounts, self.ctx)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw.customers, self.ctx)

    def publish_staging(self) -> None:
        """Publish the three staging results as SQL views."""
        publish_view(self.stg_transactions, "stg_transactions")
        publish_view(self.stg_accounts, "stg_accounts")
        publish_view(self.stg_customers, "stg_customers")

    # enrichment ------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_transactions(self.stg_transactions, self.raw.accounts, self.raw.customers, self.ctx)

    def totals(self, *keys: str, transactions: DataFrame | None = None) -> DataFrame:
        """Staged transactions (or some of them) summed per account and ``keys``, with owners."""
        staged = self.stg_transactions if transactions is None else transactions
        return enrich.totals_with_owners(staged, self.raw.accounts, self.raw.customers, self.ctx, *keys)

    @cached_property
    def category_totals(self) -> DataFrame:
        """Debit spending per customer and category."""
        debits = self.stg_transactions.where("transaction_type = 'debit'")
        return marts.customer_category_totals(self.totals("category", transactions=debits))

    @cached_property
    def owners(self) -> DataFrame:
        return enrich.account_owners(self.raw.accounts, self.raw.customers, self.ctx)

    @cached_property
    def activity(self) -> DataFrame:
        """Completed activity per date, account and category, joined to owners."""
        return marts.owned_activity(self.stg_transactions, self.owners)

    # marts -----------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_daily_transactions(self.activity, self.ctx)

    @cached_property
    def account_balances(self) -> DataFrame:
        return marts.account_balances(self.activity)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return marts.dim_accounts(self.stg_accounts, self.account_balances)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return marts.customer_metrics(self.activity, self.ctx)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.customer_metrics)

    def tables(self, marts: dict[str, DataFrame] | None = None) -> Mapping[str, DataFrame]:
        """Raw, staged, enriched and mart tables by name, as checks see them; each is built when first asked for."""
        return RunTables(self, marts)


class RunTables(Mapping[str, DataFrame]):
    """The tables of a run by name.  ``marts`` replaces the marts the run would build."""

    _RAW = ("transactions", "accounts", "customers")
    _BUILT = ("stg_transactions", "stg_accounts", "stg_customers", "enriched")
    _MARTS = {"fct_daily_transactions": "fact", "dim_customers": "dim_customers", "dim_accounts": "dim_accounts"}

    def __init__(self, run: WarehouseRun, marts: dict[str, DataFrame] | None = None):
        self._run, self._given = run, marts

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._RAW:
            return self._run.raw.table(name)
        if name in self._BUILT:
            return getattr(self._run, name)
        return getattr(self._run, self._MARTS[name]) if self._given is None else self._given[name]

    def __iter__(self) -> Iterator[str]:
        return iter((*self._RAW, *self._BUILT, *(self._MARTS if self._given is None else self._given)))

    def __len__(self) -> int:
        return sum(1 for _ in self)


def default_warehouse(spark: SparkSession) -> Warehouse:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return Warehouse(spark, warehouse_dir(spark))


def store_fact(warehouse: Warehouse, fact: DataFrame, name: str = "fct_daily_transactions") -> StoredTable:
    """Write the fact, partitioned by transaction date, without publishing it.

    The fact's rows already lie together by date and part of the customers
    (``marts.daily_fact_measures``), so each date gets few files without
    another shuffle.
    """
    return warehouse.store(fact, name, partition_by=["transaction_date"])


def write_fact(warehouse: Warehouse, fact: DataFrame, name: str = "fct_daily_transactions") -> DataFrame:
    """Write and publish the fact."""
    stored = store_fact(warehouse, fact, name)
    warehouse.publish({name: stored})
    return stored.read(warehouse.spark)


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached while the block runs (spilling to disk; blocks lost
    with an executor are recomputed from lineage)."""
    already = df.storageLevel != StorageLevel.NONE
    if not already:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        if not already:
            df.unpersist()


def write_marts(run: WarehouseRun, warehouse: Warehouse,
                after_each: Callable[[str], None] | None = None) -> dict[str, DataFrame]:
    """Build the fact and both dimensions of one run, and publish them together.

    Readers see either all three marts of this run or all of the one before,
    also when the run fails on the way.  The pre-aggregated activity feeds all
    three, so it is persisted for the length of the run and computed once.  The
    writes are submitted together as concurrent Spark jobs, which share the
    executors; with ``after_each``, which is told the name of each mart once it
    is written, they follow each other.
    """
    writes = {
        "fct_daily_transactions": lambda: store_fact(warehouse, run.fact),
        "dim_customers": lambda: warehouse.store(run.dim_customers, "dim_customers"),
        "dim_accounts": lambda: warehouse.store(run.dim_accounts, "dim_accounts"),
    }
    with nullcontext() if run.shares_activity else persisted(run.activity):
        if not run.shares_activity:
            run.activity.count()
        if after_each:
            stored = {}
            for name, write in writes.items():
                stored[name] = write()
                after_each(name)
        else:
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                futures = {name: pool.submit(write) for name, write in writes.items()}
                stored = {name: future.result() for name, future in futures.items()}
    warehouse.publish(stored)
    return {name: table.read(run.spark) for name, table in stored.items()}


class PublicationStopped(RuntimeError):
    """Raised between two marts to stop a publication, as a lost driver would."""


def release_history(first: WarehouseRun, whole: WarehouseRun, warehouse: Warehouse) -> DataFrame:
    """Publish the marts of the ``first`` run, fail to replace them by those of the ``whole`` one, then replace them.

    After each of the three publications the marts are read by their SQL names:
    ``publication``, ``table_name``, ``row_count`` and ``transaction_total``.
    """
    def stop(name: str) -> None:
        raise PublicationStopped(f"stopped after {name}")

    seen = []
    for publication, run, after_each in ((1, first, None), (2, whole, stop), (3, whole, None)):
        try:
            write_marts(run, warehouse, after_each)
        except PublicationStopped:
            pass
        for name in MART_TABLES:
            count = "total_transactions" if name == "dim_customers" else "transaction_count"
            seen.append(warehouse.spark.table(f"marts.{name}").agg(
                F.count("*").alias("row_count"), F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("transaction_total"))
                .select(F.lit(publication).alias("publication"), F.lit(name).alias("table_name"), "row_count", "transaction_total"))
    return reduce(DataFrame.union, seen)


def build_warehouse(spark: SparkSession, source_dir: str, ctx: RunContext,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Load raw tables, publish staging views, write the fact and dimensions.

    Returns one row per written table with its row count, read from the
    stored tables.
    """
    warehouse = warehouse or default_warehouse(spark)
    run = WarehouseRun.open(spark, source_dir, ctx)
    run.publish_staging()
    written = write_marts(run, warehouse)
    return reports.row_counts(written)


def publish_if_valid(run: WarehouseRun, warehouse: Warehouse) -> DataFrame:
    """Write the marts only if every source and staging check passes.

    Source and staging checks run before any write; when one fails, no mart is
    written and previously published tables stay as they were.  After a
    publication the mart checks run too.  Returns one row per mart with
    whether it was written and the number of blocking checks.
    """
    blocking = checks.gate_failures(run.tables(marts={}), run.ctx)
    published = blocking == 0
    if published:
        written = write_marts(run, warehouse)
        warehouse.write(checks.quality_report(run.tables(written), run.ctx), "quality_report", namespace="audit")
    rows = [(name, published, blocking) for name in MART_TABLES]
    return run.spark.createDataFrame(rows, "table_name string, published boolean, blocking_checks bigint")
