"""Declared schemas of the raw banking tables.

Inputs are never type-inferred: every reader applies one of these schemas, so a
file whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("current_balance", MONEY),
])

# The eight business columns of a transaction, in feed order.
TRANSACTION_FIELDS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

TRANSACTIONS = T.StructType(TRANSACTION_FIELDS.fields + [T.StructField("ingested_at", T.TimestampType())])

FRAUD_FLAGS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("flagged_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

CUSTOMER_SNAPSHOTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("email", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

RAW_SCHEMAS = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "fraud_flags": FRAUD_FLAGS,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "feed_lines": FEED_LINES,
}
