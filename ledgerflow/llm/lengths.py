"""Exact token counts for every context limit from one length histogram.

Documents are encoded once and counted by their length in tokens.  The
histogram then answers, for any context limit and without reading a text
again, how many documents exceed it, how many tokens there are in all, and how
many are left when each document is cut at the limit.

A null text counts as an empty one, of length 0.  Repeated rows count each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.arrow import in_slices

# How a text is cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Lengths are summed in two steps: within ranges of this width, then across ranges.
_RANGE = 4096


# Runs of white space this long exceed what the library's search with look-ahead can take.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class BytePairEncoder:
    """Ids of a text under a byte-pair vocabulary, given as the id of each token's bytes; special tokens are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._encoding, self._spaces = (
            tiktoken.Encoding(name, pat_str=pattern, special_tokens={}, mergeable_ranks=ranks)
            for name, pattern in (("text", SPLIT_PATTERN), ("spaces", r"\s+")))

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The last of several spaces goes with the word after them.
            end = run.end() - (run.end() < len(text))
            parts += [self._encoding.encode_to_numpy(text[at:run.start()]), self._spaces.encode_to_numpy(text[run.start():end])]
            at = end
        last = self._encoding.encode_to_numpy(text[at:])
        return np.concatenate([*parts, last]) if parts else last


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> BytePairEncoder:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def with_lengths(docs: DataFrame, ranks: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``n_tokens``, the length under a byte-pair vocabulary given as ranks."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in in_slices(batches, "_text"):
            lengths = [len(encoder.encode(t)) if t else 0 for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in keep], pa.array(lengths, pa.int32())], [*keep, "n_tokens"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = rows.drop("_text").withColumn("n_tokens", F.lit(0)).schema
    return rows.mapInArrow(encode, schema)


def histogram(lengths: DataFrame) -> DataFrame:
    """Documents per length: the only part of the result that depends on the corpus."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def by_limit(counts: DataFrame) -> DataFrame:
    """Answers for each context limit that some document's length equals.

    Between two such limits the cut total grows by ``n_longer`` for each token,
    so these rows answer every limit (see ``at_limit``).  Columns: ``n_tokens``
    (the limit), ``n_docs`` of exactly this length, ``n_longer``,
    ``tokens_longer`` (tokens of the longer documents), ``total_tokens`` of the
    corpus, ``tokens_cut`` (what is left with this limit) and ``quantile``, the
    share of documents that fit.
    """
    tokens = F.col("n_tokens").cast("long") * F.col("n_docs")
    ranged = counts.withColumn("_range", F.floor(F.col("n_tokens") / _RANGE))
    sums = ranged.groupBy("_range").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    after = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    above = sums.select(
        F.col("_range").alias("_of"), F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("_docs"),
        F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("_tokens"))
    total = sums.agg(F.sum("docs").alias("_all_docs"), F.sum("tokens").alias("total_tokens"))
    within = Window.partitionBy("_range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(above, F.col("_range") == F.col("_of"))
            .withColumn("total_tokens", total.select("total_tokens").scalar())
            .withColumn("_all_docs", total.select("_all_docs").scalar())
            .withColumn("n_longer", F.col("_docs") + F.coalesce(F.sum("n_docs").over(within), F.lit(0)))
            .withColumn("tokens_longer", F.col("_tokens") + F.coalesce(F.sum(tokens).over(within), F.lit(0)))
            .select("n_tokens", "n_docs", "n_longer", "tokens_longer", "total_tokens",
                    (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_longer") * F.col("n_tokens"))
                    .alias("tokens_cut"),
                    (1 - F.col("n_longer") / F.col("_all_docs")).alias("quantile")))


def at_limit(answers: DataFrame, limit: int) -> DataFrame:
    """One row for any limit: total tokens, tokens left after cutting, and documents cut."""
    longer = F.col("n_tokens") > limit
    docs = F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0))
    tokens = F.coalesce(F.sum(F.when(~longer, F.col("n_docs") * F.col("n_tokens"))), F.lit(0))
    return answers.agg(F.coalesce(F.max("total_tokens"), F.lit(0)).alias("total_tokens"),
                       (tokens + docs * limit).alias("tokens_cut"), docs.alias("n_cut"))
