"""Mix sources to target weights by temperature.

A source holding the share *p* of all tokens gets a weight in proportion to
``p ** exponent``: exponent 1 keeps the natural mix, 0 makes all sources
equal.  ``find_exponent`` bisects for the exponent that meets the target.

``mix`` realises the weights.  Unless a budget is given, the token budget is
the smallest that uses every document: the source with the most tokens for its
weight is read once, the others are repeated.  Each reading of a source (an
epoch) is dealt into blocks by hash, each block is shuffled on its own, and a
partial last epoch takes the same fraction of every block.  No step orders a
whole source, so one that holds most rows is spread over many tasks.

Only totals per source are kept, as a table; the driver sees a few sums over
it.  Rows with a null source form a source of their own.  A document without
words counts as one token, so that it is placed too.  Repeated rows are placed
each on its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm import text as tx
from ledgerflow.sources.shared import write_through

# Exponents tried in one pass over the totals: as good as four halvings.
_TRIED = 15


@dataclass(frozen=True)
class Target:
    """What a mix must meet.

    With ``min_entropy`` (a fraction of the entropy of an equal mix) the mix
    stays as natural as that allows; without it, it is as even as
    ``max_epochs`` allows.  The repetition limit holds in either case.
    ``block_tokens`` is the size of a shuffled block.
    """

    max_epochs: float = 2.0
    min_entropy: float | None = None
    block_tokens: int = 200_000
    seed: int = 17


def _source_totals(docs: DataFrame) -> DataFrame:
    totals = docs.groupBy("_source").agg(F.sum("_tokens").alias("_source_tokens"))
    corpus = totals.agg(F.sum("_source_tokens").alias("total"))
    return write_through(totals.withColumn("_share", F.col("_source_tokens") / corpus.scalar()), "source-totals")


def _figures(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent, the mix's relative entropy and the epochs of its most repeated source."""
    sums: list[Column] = [F.count("*").alias("n")]
    for i, a in enumerate(exponents):
        scaled = F.pow("_share", F.lit(a))
        repeats = F.pow("_share", F.lit(a - 1))
        sums += [F.sum(scaled).alias(f"norm{i}"), F.sum(scaled * F.log("_share")).alias(f"logs{i}"),
                 (F.max(repeats) / F.min(repeats)).alias(f"epochs{i}")]
    row = totals.agg(*sums).first()
    if row["n"] < 2:
        return [(1.0, 1.0)] * len(exponents)
    return [((math.log(row[f"norm{i}"]) - a * row[f"logs{i}"] / row[f"norm{i}"]) / math.log(row["n"]),
             row[f"epochs{i}"]) for i, a in enumerate(exponents)]


def find_exponent(totals: DataFrame, target: Target, passes: int = 5) -> float:
    """Bisect for the exponent; both figures fall as it grows from 0 to 1."""
    def smallest(holds) -> float:
        low, high = 0.0, 1.0
        if holds(*_figures(totals, [low])[0]):
            return low
        for _ in range(passes):
            tried = [low + (high - low) * (i + 1) / (_TRIED + 1) for i in range(_TRIED)]
            met = [holds(*figures) for figures in _figures(totals, tried)]
            first = met.index(True) if True in met else _TRIED
            low, high = ([low, *tried][first], [*tried, high][first])
        return high

    within_limit = smallest(lambda entropy, epochs: epochs <= target.max_epochs)
    if target.min_entropy is None:
        return within_limit
    return max(within_limit, smallest(lambda entropy, epochs: entropy <= target.min_entropy))


def mix(docs: DataFrame, target: Target = Target(), budget: int | None = None) -> DataFrame:
    """Return the documents as often as their source's weight asks for, in shuffled blocks.

    Result: ``doc`` (struct of all columns given), ``tokens``, ``weight`` of
    the source, ``epoch``, ``block``, ``position`` in the block from 1, and
    ``turn`` in [0, 1).  Blocks read by ``turn`` give the mix at every point.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.greatest(F.size(tx.words(F.col("text"))), F.lit(1)).cast("long").alias("_tokens"))
    totals = _source_totals(rows)
    weighed = totals.withColumn("_scaled", F.pow("_share", F.lit(find_exponent(totals, target))))
    sums = weighed.agg(F.sum("_scaled").alias("norm"),
                       F.max(F.col("_source_tokens") / F.col("_scaled")).alias("per_scaled")).first()
    norm = sums["norm"] or 1.0
    tokens = budget if budget is not None else (sums["per_scaled"] or 0.0) * norm
    plan = weighed.select(
        F.col("_source").alias("_of"), (F.col("_scaled") / norm).alias("weight"),
        # Rounding keeps the source that is read once at exactly one epoch.
        F.round(F.col("_scaled") / norm * tokens / F.col("_source_tokens"), 9).alias("_epochs"),
        F.ceil(F.col("_source_tokens") / target.block_tokens).alias("_blocks"))

    dealt = (rows.join(plan, F.col("_source").eqNullSafe(F.col("_of")))
             .withColumn("epoch", F.explode(F.expr("sequence(0, greatest(ceil(_epochs), 1) - 1)")))
             .withColumn("_dice", F.xxhash64("_id", "epoch", F.lit(target.seed)))
             .withColumn("block", F.expr("pmod(_dice, _blocks)"))
             .withColumn("_part", F.least(F.lit(1.0), F.col("_epochs") - F.col("epoch"))))
    block = Window.partitionBy("_source", "epoch", "block")
    order = block.orderBy(F.xxhash64("_dice"), "_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spin = F.pmod(F.xxhash64("_source", "epoch", "block", F.lit(target.seed)), F.lit(1 << 30)) / float(1 << 30)
    return (dealt
            .withColumn("_so_far", F.sum("_tokens").over(order) - F.col("_tokens"))
            .withColumn("_in_block", F.sum("_tokens").over(block))
            .withColumn("position", F.row_number().over(block.orderBy(F.xxhash64("_dice"), "_id")))
            .where(F.col("_so_far") < F.col("_part") * F.col("_in_block"))
            .select("doc", F.col("_tokens").alias("tokens"), "weight", "epoch", "block", "position",
                    ((F.col("epoch") + spin * F.col("_part")) / F.greatest("_epochs", F.lit(1e-9))).alias("turn")))
