"""Joins that stay balanced when one key holds a large share of the rows.

A clearing account can carry a third of all transactions.  In a plain
shuffle join every row of that account lands in one task.  ``salted_join``
finds the hot keys first - keys with more rows than one task's share
(total rows / shuffle partitions) - and spreads each over as many salt
buckets as the tasks it would fill:

* a big-side row of a hot key gets salt ``hash(row) mod buckets`` (a hash of
  the row, so a retried task recomputes the same salt); other rows get 0;
* a small-side row of a hot key is repeated once per bucket; others once;
* the join matches on (key, salt).

Every big-side row still meets every matching small-side row exactly once,
so results equal the plain join.  The hot-key list has at most one row per
shuffle partition, a proven bound, so it is broadcast; the counting pass
reads only the key column.  ``dealt_by_key`` prepares a join in the same way
whose big side is also aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys with more than ``total / partitions`` rows, with their bucket count.

    One pass over the key column keeps a small sketch of the most frequent
    values, so nothing is shuffled but the sketches.  It misses no key of that
    share; counts may be slightly too high, which only changes how far a key is
    spread.
    """
    spark = big.sparkSession
    tracked = min(1_000_000, max(10_000, 50 * partitions))
    total, top = big.select(F.col(key).cast("string").alias("_hot_key")).where(F.col("_hot_key").isNotNull()).agg(
        F.count(F.lit(1)), F.expr(f"approx_top_k(_hot_key, {2 * partitions}, {tracked})")).first()
    per_task = max(1, math.ceil(total / max(1, partitions)))
    rows = [(r["item"], int(math.ceil(r["count"] / per_task))) for r in top or [] if r["count"] > per_task]
    return spark.createDataFrame(rows, "_hot_key string, _buckets int")


def dealt_by_key(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                 spread_by: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a left join with a ``_share``, so that they can be shuffled by key and share.

    Rows of ``big`` that agree in the key and in ``spread_by`` get the same
    share, so they can be aggregated where they are joined, without another
    shuffle.  Only hot keys have several shares; their rows of ``small`` are
    repeated for each, with ``_share_of`` as its number.
    """
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(big, big_key, partitions))
    spread = F.xxhash64(*spread_by)
    share = (F.when(F.col(big_key).isNull(), F.pmod(spread, F.lit(partitions)))
             .otherwise(F.pmod(spread, F.coalesce("_buckets", F.lit(1)))).cast("int"))
    dealt = big.join(hot, big[big_key] == hot["_hot_key"], "left").withColumn("_share", share).drop("_hot_key", "_buckets")
    shares = F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1)
    copied = (small.join(hot, small[small_key] == hot["_hot_key"], "left")
              .withColumn("_share_of", F.explode(shares)).drop("_hot_key", "_buckets"))
    return dealt.repartition(big_key, "_share"), copied


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                partitions: int | None = None, hot: DataFrame | None = None,
                spread_by: tuple[str, ...] | None = None) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key], how)`` with hot keys spread.

    ``how`` is ``left`` or ``inner``.  Column names of the two sides must not
    clash.  ``hot`` may be given to reuse a hot-key list.  ``spread_by`` names
    columns that vary within a key (default: all), so that the scan reads no
    others for the salt.  Rows without a key match nothing and are spread over
    all partitions.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    if big.isStreaming:
        # A stream is joined one micro-batch at a time, which bounds each task.
        return big.join(small, big[big_key] == small[small_key], how)
    spark = big.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot if hot is not None else hot_keys(big, big_key, partitions)
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or big.columns])
    b = (big.join(hot, big[big_key] == hot["_hot_key"], "left")
         .withColumn("_salt", F.when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
                     .when(F.col(big_key).isNull(), F.pmod(row_hash, F.lit(partitions)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot_key", "_buckets"))
    copies: Column = F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)) \
        .otherwise(F.array(F.lit(0)))
    s = (small.join(hot, small[small_key] == hot["_hot_key"], "left")
         .withColumn("_salt_s", F.explode(copies))
         .drop("_hot_key", "_buckets"))
    joined = b.join(s, (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt_s"]), how)
    return joined.drop("_salt", "_salt_s")
