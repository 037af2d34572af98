"""Money moved in transfers that are each too small to be noticed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAYS = 7


def split_transfers(current: DataFrame, limit: int = 1000) -> DataFrame:
    """Episodes in which an account's small transfers exceed ``limit`` within ``DAYS`` days.

    ``current`` has one row per transaction.  Transfers are summed per account
    and day first, so the windows see at most one row a day, however busy the
    account.  It is enough to look at windows that start on a day with a
    transfer: any other holds no more than the next of these.
    """
    small = current.where("status = 'completed' AND transaction_type = 'transfer' AND account_id IS NOT NULL").where(
        (F.col("amount") > 0) & (F.col("amount") <= limit))
    days = small.groupBy("account_id", "transaction_date").agg(
        F.sum("amount").alias("total"), F.count("*").alias("n"), F.max("amount").alias("largest")).withColumn("day", F.unix_date("transaction_date"))
    ordered = Window.partitionBy("account_id").orderBy("day")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    over = F.sum("total").over(ordered.rangeBetween(0, DAYS - 1)) > limit
    return (days.withColumn("start", F.when(over, F.col("day")))
            .withColumn("previous", F.last("start", ignorenulls=True).over(before))
            .withColumn("latest", F.coalesce("start", "previous"))
            .withColumn("opens", F.col("start").isNotNull() & F.coalesce(F.col("start") - F.col("previous") >= DAYS, F.lit(True)))
            .withColumn("episode", F.count_if("opens").over(so_far))
            .where(F.col("day") - F.col("latest") < DAYS)
            .groupBy("account_id", "episode").agg(
                F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
                F.sum("n").alias("transfer_count"), F.sum("total").cast("decimal(20,2)").alias("total_amount"),
                F.max("largest").cast("decimal(10,2)").alias("largest_amount"))
            .drop("episode"))
