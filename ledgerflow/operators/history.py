"""Type-2 history of slowly changing attributes from periodic extracts.

A version opens at an entity's first extract and whenever a later extract's
tracked values differ (NULL-safely) from the open version; it closes when the
next version opens.  Validity is ``[valid_from, valid_to)``.

The stored history is append-only: it holds one row per version opening.
``valid_to`` and ``is_current`` are derived when reading, from the next
opening of the same entity, so closing a version never rewrites a file and
rerunning the same extracts appends nothing.  Windows run per entity over its
few extracts, so partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(tracked: list[str], prev: Column) -> Column:
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(prev[c])
        same = eq if same is None else same & eq
    return prev.isNull() | ~same


def version_openings(snapshots: DataFrame, key: str, date_column: str, tracked: list[str]) -> DataFrame:
    """Rows of the extracts that open a new version (first or changed)."""
    extracts = snapshots.select(key, date_column, *tracked).dropDuplicates([key, date_column])
    order = Window.partitionBy(key).orderBy(date_column)
    prev = F.lag(F.struct(*tracked)).over(order)
    return (extracts.withColumn("_opens", _changed(tracked, prev))
            .where("_opens").select(key, *tracked, F.col(date_column).alias("valid_from")))


def history_view(openings: DataFrame, key: str) -> DataFrame:
    """Versions with ``valid_to`` (next opening, or NULL) and ``is_current``."""
    order = Window.partitionBy(key).orderBy("valid_from")
    return (openings.withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("is_current", F.col("valid_to").isNull()))


def new_openings(stored: DataFrame | None, snapshots: DataFrame, key: str, date_column: str,
                 tracked: list[str]) -> DataFrame:
    """Openings that the stored history lacks, given newly arrived extracts.

    Extracts dated on or before an entity's latest stored opening are already
    reflected; later ones are compared against the open version.
    """
    if stored is None:
        return version_openings(snapshots, key, date_column, tracked)
    latest = stored.groupBy(F.col(key).alias("_k")).agg(F.max("valid_from").alias("_latest"))
    fresh = (snapshots.join(latest, snapshots[key] == latest["_k"], "left")
             .where(F.col("_latest").isNull() | (F.col(date_column) > F.col("_latest")))
             .select(key, date_column, *tracked))
    as_extracts = stored.select(key, F.col("valid_from").alias(date_column), *tracked)
    candidates = version_openings(as_extracts.unionByName(fresh), key, date_column, tracked)
    return candidates.join(stored.select(key, "valid_from"), [key, "valid_from"], "left_anti")
