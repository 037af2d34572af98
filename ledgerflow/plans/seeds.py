"""Load the bank's CSV files into typed bronze tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.reports import column_controls
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, TRANSACTION_FIELDS
from ledgerflow.sources.tables import Warehouse, load_csv

SEED_SCHEMAS = {"accounts": ACCOUNTS, "customers": CUSTOMERS, "transactions": TRANSACTION_FIELDS}


def load_seeds(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Load ``<folder>/<table>``, a CSV file or a folder of them, as ``bronze.<table>``; control figures per column."""
    stored = {name: warehouse.store(load_csv(spark, f"{folder}/{name}", schema), name, "bronze") for name, schema in SEED_SCHEMAS.items()}
    warehouse.publish(stored, "bronze")
    return reduce(DataFrame.union, [column_controls(table.read(spark), name) for name, table in stored.items()])
