"""Incremental upkeep of the daily fact.

A refresh recomputes fact groups from a look-back cutoff (the target's latest
date minus one day) and upserts them: a recomputed row replaces every target
row with the same date, customer and account (NULL equals NULL) and new keys
are inserted; older partitions are never rewritten.

On plain Parquet a refresh is made restartable by a small commit protocol:

1. compute the upserted rows of the affected date partitions and write them to
   a staging folder of the batch;
2. record a *pending* marker naming the batch, its cutoff and staging folder;
3. replace the affected partitions of the target from the staged copy
   (dynamic partition overwrite), in one or several chunks;
4. record a *committed* marker; only then may the staged copy go.

A restart finds the pending marker and redoes step 3 from the staged copy, so
an interrupted batch is finished with the cutoff it started with, and a
committed batch is never applied twice.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.storage import Storage


class SchemaChangedError(ValueError):
    """An incremental write whose columns were added, removed or retyped."""


def guard_schema(target: T.StructType, delta: T.StructType) -> None:
    """Refuse a delta whose columns differ from the target's.

    Names and types must match; column order and nullability are ignored.
    """
    want = {f.name: f.dataType for f in target.fields}
    got = {f.name: f.dataType for f in delta.fields}
    added, removed = sorted(set(got) - set(want)), sorted(set(want) - set(got))
    retyped = sorted(n for n in set(want) & set(got) if want[n] != got[n])
    if added or removed or retyped:
        raise SchemaChangedError(f"schema changed: added={added} removed={removed} retyped={retyped}")


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def upsert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key appears in ``delta``; insert new keys; keep the rest.

    Keys match NULL-safely, so rows with NULL key parts are replaced rather
    than duplicated.
    """
    delta_keys = delta.select(*keys).distinct()
    kept = target.join(delta_keys, null_safe_match(target, delta_keys, keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def gathered(df: DataFrame, column: str) -> DataFrame:
    """Bring rows with the same ``column`` together before a partitioned write, so that each partition gets few files.

    Adaptive execution sizes the tasks.  It is off in the micro-batches of a
    stateful stream, where a rebalance hint does nothing, so rows are hashed there.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", column)
    return df.repartition(column)


# Parts into which the rows of one table partition are dealt, so that a large partition is not one task's work.
_PARTS = 8


def dealt_by(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Rows shuffled by ``column`` and a part of the other ``keys``, ``_part``.

    All rows of a key meet in one task, and each value of ``column`` in few
    tasks.  So rows can be compared by key and then written by ``column``
    without another shuffle.  Micro-batches of a stateful stream are small and
    not in parts, as their tasks are not sized adaptively.
    """
    parts = _PARTS if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true" else 1
    return df.withColumn("_part", F.pmod(F.hash(*keys), F.lit(parts))).repartition(column, "_part")


def upsert_dealt(target: DataFrame, delta: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``upsert`` with one shuffle, for keys that include ``column``; rows come out together by ``column``."""
    rows = target.withColumn("_new", F.lit(False)).unionByName(delta.select(*target.columns).withColumn("_new", F.lit(True)))
    others = [k for k in keys if k != column]
    is_replaced = F.max("_new").over(Window.partitionBy(column, "_part", *others))
    return (dealt_by(rows, column, *others).withColumn("_replaced", is_replaced)
            .where(F.col("_new") | ~F.col("_replaced")).select(*target.columns))


def lookback_cutoff(target: DataFrame, date_column: str, days: int = 1) -> date | None:
    """The target's latest date minus ``days``; None for an empty target.

    Only one value comes back to the driver.  On a date-partitioned table the
    maximum is answered from partition values.
    """
    latest = target.agg(F.max(date_column)).first()[0]
    return None if latest is None else latest - timedelta(days=days)


@dataclass
class PartitionedTable:
    """A Parquet table partitioned by one date column, with a commit log.

    ``path`` holds the data; ``state_path`` holds markers and staged copies.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    partition_column: str
    state_location: str | None = None

    @property
    def state_path(self) -> str:
        return self.state_location or f"{self.path.rstrip('/')}__state"

    @property
    def storage(self) -> Storage:
        return Storage(self.spark)

    def exists(self) -> bool:
        # A full build leaves _SUCCESS at the root; a table grown only by
        # partition replacement has none there, but has committed batches.
        return self.storage.exists(f"{self.path}/_SUCCESS") or bool(self.committed_batches())

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def stored_schema(self) -> T.StructType:
        """Columns of the table's files, the partition column included."""
        return self.spark.read.parquet(self.path).schema

    def guard(self, delta: T.StructType) -> None:
        """Refuse rows whose columns differ from the stored files' or from the declared ones."""
        guard_schema(self.stored_schema(), delta)
        guard_schema(self.schema, delta)

    def is_empty(self) -> bool:
        return (not self.exists()) or self.read().limit(1).count() == 0

    def overwrite(self, df: DataFrame, is_gathered: bool = False) -> None:
        """Replace the whole table (a full build); ``is_gathered`` rows of a partition already lie together."""
        rows = df.select(*self.schema.fieldNames())
        ((rows if is_gathered else gathered(rows, self.partition_column))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(self.partition_column).parquet(self.path))

    def replace_partitions(self, df: DataFrame, is_gathered: bool = False) -> None:
        """Replace exactly the date partitions present in ``df``; ``is_gathered`` rows of a partition already lie together."""
        rows = df.select(*self.schema.fieldNames())
        ((rows if is_gathered else gathered(rows, self.partition_column))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_column).parquet(self.path))

    def clear(self, values: list) -> None:
        """Leave the partitions of these values without rows."""
        empty = self.spark.createDataFrame([], self.schema).drop(self.partition_column)
        for value in values:
            empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}/{self.partition_column}={value}")

    # commit log ------------------------------------------------------------
    def _marker(self, kind: str, batch_id: str) -> str:
        return f"{self.state_path}/{kind}/{batch_id}.json"

    def committed_batches(self) -> list[str]:
        return [n[:-5] for n in self.storage.list_names(f"{self.state_path}/committed") if n.endswith(".json")]

    def is_committed(self, batch_id: str) -> bool:
        return self.storage.exists(self._marker("committed", batch_id))

    def pending(self, batch_id: str) -> dict | None:
        marker = self._marker("pending", batch_id)
        return json.loads(self.storage.read_text(marker)) if self.storage.exists(marker) else None


Hook = Callable[[str, int], None]


def _no_hook(step: str, done: int) -> None:
    return None


@dataclass
class IncrementalRefresh:
    """Refresh a partitioned fact from a source with a look-back, restartably.

    ``build(source_rows)`` turns source rows into fact rows; ``merge_keys``
    identify a fact row for replacement.
    """

    table: PartitionedTable
    merge_keys: list[str]
    lookback_days: int = 1
    partitions_per_chunk: int | None = None
    hook: Hook = _no_hook

    def run(self, batch_id: str, source: DataFrame, build: Callable[[DataFrame], DataFrame],
            full_refresh: bool = False) -> str:
        """Apply one batch; returns ``skipped``, ``resumed``, ``full`` or ``incremental``."""
        t = self.table
        if t.is_committed(batch_id):
            return "skipped"
        marker = t.pending(batch_id)
        if marker is not None:
            self._replace_from_stage(batch_id, marker)
            return "resumed"
        date_col = t.partition_column
        cutoff = None if (full_refresh or t.is_empty()) else lookback_cutoff(t.read(), date_col, self.lookback_days)
        if cutoff is None:
            # A full build may change the columns: no old rows stay beside the new ones.
            delta = build(source)
            guard_schema(t.schema, delta.schema)
            t.overwrite(delta)
            self._commit(batch_id, {"mode": "full"})
            return "full"
        delta = build(source.where(F.col(date_col) >= F.lit(cutoff)))
        t.guard(delta.schema)
        affected = t.read().where(F.col(date_col) >= F.lit(cutoff))
        self._upsert(batch_id, affected, delta, self.merge_keys, {"cutoff": cutoff.isoformat()})
        return "incremental"

    def merge(self, batch_id: str, delta: DataFrame, keys: list[str] | None = None) -> str:
        """Upsert ready-built rows into exactly the date partitions they touch.

        Used for micro-batches whose rows carry the current value of each group
        they changed: a row replaces the target row with the same ``keys``
        (NULL-safe) or is inserted.  The same staged, restartable protocol as
        ``run`` applies, so replaying a batch after a failure is harmless.
        Returns ``skipped``, ``resumed`` or ``merged``.
        """
        t = self.table
        if t.is_committed(batch_id):
            return "skipped"
        marker = t.pending(batch_id)
        if marker is not None:
            self._replace_from_stage(batch_id, marker)
            return "resumed"
        date_col = t.partition_column
        if not t.is_empty():
            t.guard(delta.schema)
            # One row per touched calendar day comes back to the driver.
            days = [r[0] for r in delta.select(date_col).distinct().collect()]
            affected = t.read().where(F.col(date_col).isin(days))
            self._upsert(batch_id, affected, delta, keys or self.merge_keys, {})
        else:
            guard_schema(t.schema, delta.schema)
            self._stage_and_replace(batch_id, delta.select(*t.schema.fieldNames()), {})
        return "merged"

    def _upsert(self, batch_id: str, affected: DataFrame, delta: DataFrame, keys: list[str], info: dict) -> None:
        column = self.table.partition_column
        if column in keys:
            self._stage_and_replace(batch_id, upsert_dealt(affected, delta, keys, column), info, is_gathered=True)
        else:
            self._stage_and_replace(batch_id, upsert(affected, delta, keys), info)

    def replace(self, batch_id: str, rows: DataFrame, is_gathered: bool = False) -> list:
        """Replace all rows of the partitions that ``rows`` has, restartably; returns these partitions' values.

        ``is_gathered`` rows of a partition already lie together.
        """
        self.table.guard(rows.schema)
        days = [r[0] for r in rows.select(self.table.partition_column).distinct().collect()]
        if days:
            self._stage_and_replace(batch_id, rows, {}, is_gathered)
        return days

    def _stage_and_replace(self, batch_id: str, merged: DataFrame, info: dict, is_gathered: bool = False) -> None:
        t = self.table
        date_col = t.partition_column
        stage = f"{t.state_path}/staged/{batch_id}"
        (merged if is_gathered else gathered(merged, date_col)).write.mode("overwrite").partitionBy(date_col).parquet(stage)
        marker = {"batch_id": batch_id, "stage": stage, **info}
        t.storage.write_text(t._marker("pending", batch_id), json.dumps(marker))
        self.hook("staged", 0)
        self._replace_from_stage(batch_id, marker, created_stage=True)

    def _replace_from_stage(self, batch_id: str, marker: dict, created_stage: bool = False) -> None:
        t = self.table
        date_col = t.partition_column
        staged = t.spark.read.schema(t.schema).parquet(marker["stage"])
        if self.partitions_per_chunk:
            days = sorted(r[0] for r in staged.select(date_col).distinct().collect())
            chunks = [days[i:i + self.partitions_per_chunk] for i in range(0, len(days), self.partitions_per_chunk)]
        else:
            chunks = [None]
        for i, chunk in enumerate(chunks):
            part = staged if chunk is None else staged.where(F.col(date_col).isin(chunk))
            t.replace_partitions(part, is_gathered=True)  # staged files hold one partition each
            self.hook("replaced", i + 1)
        self._commit(batch_id, marker)
        t.storage.delete(t._marker("pending", batch_id))
        if created_stage:
            t.storage.delete(marker["stage"])

    def mark_applied(self, batch_id: str) -> None:
        """Record a batch whose rows a full build already holds."""
        self._commit(batch_id, {"mode": "full"})

    def _commit(self, batch_id: str, info: dict) -> None:
        self.table.storage.write_text(self.table._marker("committed", batch_id), json.dumps(info))
