"""Shards are even, gapless and stable when one is added."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.llm import sharding


def shards_of(df, n: int) -> dict:
    return {r.doc_id: r.shard for r in sharding.assign_shards(df, F.col("doc_id"), n).collect()}


def test_every_row_gets_its_own_slot_and_sizes_differ_by_one_at_most(spark, odd_docs, no_docs):
    hot = spark.range(5000).select(F.expr("IF(id < 2000, 7, id)").alias("doc_id"))
    for df in (odd_docs, hot, spark.range(1).toDF("doc_id")):
        slots = defaultdict(list)
        placed = sharding.assign_shards(df, F.col("doc_id"), 24).collect()
        for r in placed:
            slots[r.shard].append(r.slot)
        sizes = [len(slots[s]) for s in range(24)]
        assert sum(sizes) == df.count() and max(sizes) - min(sizes) <= 1
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sharding.assign_shards(no_docs, F.col("doc_id"), 24).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    df = spark.range(40_000).toDF("doc_id")
    before, after = shards_of(df, 24), shards_of(df, 25)
    moved = sum(before[i] != after[i] for i in before)
    # The new shard must take 4%; dealing by remainder would move 96%.
    assert moved < 0.25 * len(before)
