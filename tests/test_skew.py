"""Salted joins equal plain joins and spread a hot key over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.skew import hot_keys, salted_join
from tests.conftest import assert_same_rows


def _sides(spark):
    # Made-up rows: key "hot" holds half of the big side; NULL keys and
    # unmatched keys are present; the small side repeats one key.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k3", 4), ("zz", 5)], "skey string, w int")
    return big, small


def test_salted_join_equals_plain_join(spark):
    big, small = _sides(spark)
    for how in ("left", "inner"):
        plain = big.join(small, big["key"] == small["skey"], how).collect()
        salted = salted_join(big, small, "key", "skey", how, partitions=8).collect()
        assert_same_rows(salted, plain, how)


def test_hot_key_is_spread_over_several_partitions(spark):
    big, small = _sides(spark)
    hot = {r["_hot_key"]: r["_buckets"] for r in hot_keys(big, "key", 8).collect()}
    assert list(hot) == ["hot"] and hot["hot"] >= 4
    # Tiny test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(big, small, "key", "skey", "left", partitions=8)
        per_task = (joined.where(F.col("key") == "hot").groupBy(F.spark_partition_id().alias("p")).count()
                    .collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) >= 3
    assert max(r["count"] for r in per_task) < 2 * 2000 / 3
