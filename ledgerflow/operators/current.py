"""One current row per transaction, kept from a log and from drop files that re-send or correct it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.incremental import IncrementalRefresh, PartitionedTable, dealt_by
from ledgerflow.sources.schemas import TRANSACTION_FIELDS

FIELDS = TRANSACTION_FIELDS.fieldNames()
KEY = "transaction_id"
COLUMNS = [*FIELDS, "file_name", "line_number"]


def _newest(rows: DataFrame, *order: str, bucket: str | None = None) -> DataFrame:
    """The whole row that comes last for each transaction, in one aggregation.

    It is combined before the shuffle.  With ``bucket`` rows are shuffled by
    that column first, aggregated where they arrive and stay together by it.
    """
    last = F.max_by(F.struct(*COLUMNS), F.struct(*order)).alias("row")
    known = rows.where(F.col(KEY).isNotNull())
    if bucket is None:
        return known.groupBy(F.col(KEY).alias("_key")).agg(last).select("row.*")
    return dealt_by(known, bucket, KEY).groupBy(bucket, "_part", F.col(KEY).alias("_key")).agg(last).select("row.*", bucket)


def current_from_log(transactions: DataFrame, bucket: str | None = None) -> DataFrame:
    """The last loaded row of each transaction in the log, together by ``bucket`` if the log has such a column (``in_buckets``)."""
    rows = transactions.withColumns({"file_name": F.lit(None).cast("string"), "line_number": F.lit(None).cast("bigint")})
    return _newest(rows, "ingested_at", bucket=bucket)


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the ``bucket`` of each transaction, by which the stored table is partitioned."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))


def checksum(rows: DataFrame) -> str:
    """A name for the content of some rows, whatever their order."""
    nulls = [F.col(f"`{c}`").isNull() for c in rows.columns]
    n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns, *nulls).cast("decimal(38,0)"))).first()
    return f"{n}_{int(total or 0) % (1 << 64):016x}"


def merge_files(table: PartitionedTable, feed: DataFrame, buckets: int) -> str:
    """Fold parsed drop files into the stored table, rewriting only the buckets they change.

    A row from a file replaces one from the log, and one from an earlier file or
    line.  It is taken whole: its NULLs are not filled from the row it replaces.
    Files that were merged before, alone or with others, change nothing.
    Returns ``merged``, ``resumed`` or ``skipped``.
    """
    newest = in_buckets(_newest(feed, "file_name", "line_number"), buckets)
    touched = [r[0] for r in newest.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    # Any row of a file is newer than one from the log, so only rows from files are compared.
    known = (table.read().where(F.col("bucket").isin(touched) & F.col("line_number").isNotNull())
             .select(F.col(KEY).alias("_key"), F.struct("file_name", "line_number").alias("_from")))
    # A NULL file name comes before all others.
    changed = (newest.join(known, F.col(KEY) == F.col("_key"), "left")
               .where(F.col("_from").isNull() | (F.struct("file_name", "line_number") > F.col("_from"))).drop("_key", "_from"))
    if changed.isEmpty():
        return "skipped"
    return IncrementalRefresh(table, ["bucket", KEY]).merge(checksum(feed), changed)
