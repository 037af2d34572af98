"""I-Match fingerprints: hashes of the telling words of a text.

A term is a lower-case run of letters and digits.  Terms that too many
documents hold say little about a text, and terms that almost none holds are
often slips; only terms within a band of document frequencies (so of inverse
document frequencies) enter the lexicon.  A text's terms are cut to the
lexicon, sorted, and hashed once for each of several random subsets of the
lexicon.  Equal texts have equal fingerprints; an edit changes only the
subsets that its terms belong to, so the share of equal hashes tells how like
two texts are.

The subsets come in levels that keep all, a sixteenth, and 1/256 of the lexicon, so that
both short and very long texts have subsets with few terms.

The lexicon is small whatever the corpus: at most 1 / ``min_share`` times the mean
number of distinct terms in a document.  It is looked up inside the
expression, so texts are fingerprinted where they are, without a shuffle.

Document frequencies count equal texts once, so that a text with many copies
keeps its terms.  A text whose terms are all outside the lexicon, such as one in
a rare language, is fingerprinted from all of them.

A null text counts as an empty one.  Only texts without terms have the empty
fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.lines import _maybe_listed

SUBSETS, LEVELS = 16, 3

# The lexicon is held as an array of this many short lists, by hash.
_BUCKETS = 1 << 14
_WIDTH = 4
_NONE = "." * _WIDTH


@dataclass(frozen=True)
class Band:
    """Shares of all distinct texts between which a term's document frequency must lie."""

    min_share: float = 0.001
    max_share: float = 0.1


def _terms(text: Column) -> Column:
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(pieces, ""), lambda term: F.xxhash64(term)))


def _distinct_texts(docs: DataFrame, text: str) -> tuple[DataFrame, Column]:
    """Each text once, as ``text``, and how many there are.  Only texts that may have copies are shuffled."""
    hashed = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    copies = hashed.groupBy("hash").count()
    repeated, single = _maybe_listed(hashed, F.col("hash"), copies.where("count > 1"), "hash")
    return single.select("text").union(repeated.select("text").distinct()), copies.agg(F.count("*")).scalar()


def lexicon(docs: DataFrame, band: Band = Band(), text: str = "text") -> Column:
    """The hashes of the terms within the band, as a value to give to ``fingerprint``."""
    texts, n_texts = _distinct_texts(docs, text)
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    inside = counts.where((F.col("count") >= n_texts * band.min_share) & (F.col("count") <= n_texts * band.max_share))
    lists = inside.groupBy(F.expr(f"pmod(term, {_BUCKETS})").cast("int").alias("bucket")).agg(F.collect_list("term").alias("terms"))
    every = docs.sparkSession.range(0, _BUCKETS, 1, 1).select(F.col("id").cast("int").alias("at"))
    whole = every.join(lists, F.col("at") == F.col("bucket"), "left").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms")))).alias("all"))
    return whole.select(F.col("all.terms")).scalar()


def _has_digit(place: int, digit: int) -> Callable[[Column], Column]:
    """Whether a hash has a given hexadecimal digit at a bit position."""
    return lambda term: F.shiftright(term, place).bitwiseAND(F.lit(15)) == digit


def with_fingerprint(rows: DataFrame, known: Column, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column: 48 hashes of four digits, dots where a subset has no term."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c != to]
    # Read in one place only, the lexicon is looked up where it lies and not copied to each row.
    found = rows.withColumns({"_terms": _terms(F.col(text)), "_known": known})
    found = found.withColumn("_inside", F.filter(
        "_terms", lambda t: F.array_contains(F.get("_known", F.pmod(t, F.lit(_BUCKETS)).cast("int")), t))).drop("_known")
    found = found.withColumn("_level0", F.sort_array(F.when(F.size("_inside") > 0, F.col("_inside")).otherwise(F.col("_terms"))))
    found = found.drop("_inside", "_terms")
    for level in range(1, LEVELS):
        # Terms stay in the next level by digits of their hash that no subset uses.
        found = found.withColumn(f"_level{level}", F.filter(
            f"_level{level - 1}", _has_digit(20 + 4 * level, 0)))
    hashes = [F.filter(f"_level{level}", _has_digit(40 + 4 * level, subset))
              for level in range(LEVELS) for subset in range(SUBSETS)]
    digits = F.transform(F.array(*hashes), lambda own: F.when(F.size(own) == 0, _NONE).otherwise(
        F.right(F.lpad(F.hex(F.xxhash64(own)), F.lit(16), F.lit("0")), F.lit(_WIDTH))))
    # The generator keeps later uses of the fingerprint from evaluating it again.
    return found.withColumn("_digits", F.array_join(digits, "")).select(*columns, F.explode(F.array("_digits")).alias(to))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes with a term that two fingerprints have in common; 1 for equal ones."""
    places = F.sequence(F.lit(0), F.lit(SUBSETS * LEVELS - 1))

    def part(whole: Column, i: Column) -> Column:
        return F.substring(whole, i * _WIDTH + 1, F.lit(_WIDTH))

    used = F.size(F.filter(places, lambda i: (part(one, i) != _NONE) | (part(other, i) != _NONE)))
    same = F.size(F.filter(places, lambda i: (part(one, i) != _NONE) & (part(one, i) == part(other, i))))
    return F.when(one == other, 1.0).otherwise(same / used)
