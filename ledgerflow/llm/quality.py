"""Quality rules kept as a ledger of failure bits.

``evaluate`` measures each document once and stores, beside the measurements,
one integer whose bit *i* is set when rule *i* fails.  A policy is a named,
versioned set of rules; applying one, changing it, or asking what each of its
rules costs (``ablation``) needs only that integer, never the texts again.

Everything is a Spark expression over one row, so a document never leaves its
task and no data is shuffled, however the sources are distributed.

A null text counts as an empty one: it has no words and fails ``few_words``.
Columns named like a measurement are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx

SYMBOLS = "#*$%&|<>"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document; ``fails`` is SQL over the measurements."""

    name: str
    fails: str


# A rule keeps its place for good, as stored ledgers refer to rules by bit.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("long_words", "word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules whose failure rejects a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(rule.name for rule in RULES))


def rule_mask(names: tuple[str, ...]) -> int:
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def _repeated_words(windows: str, keyed: str) -> Column:
    """Words covered by three-word windows that the text holds more than once.

    ``keyed`` has the windows sorted by hash, so equal ones are neighbours.
    Taken in text order, each repeated window covers up to three words that
    the one before it did not.
    """
    return F.expr(f"""
        CASE WHEN size({windows}) = size(array_distinct({windows})) THEN 0L ELSE
          aggregate(
            array_sort(transform(
              filter({keyed}, (w, i) -> coalesce(w.hash = get({keyed}, i - 1).hash, false)
                                     OR coalesce(w.hash = get({keyed}, i + 1).hash, false)),
              w -> w.at)),
            named_struct('covered', 0L, 'last', -3),
            (sum, at) -> named_struct('covered', sum.covered + least(3, at - sum.last), 'last', at),
            sum -> sum.covered)
        END""")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read: word, symbol, line and repeat counts."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: tx.without(line, tx.SEPARATORS) != "")
    hashed = docs.withColumns({
        "_hashes": F.transform(tx.words(F.col(text)), lambda word: F.xxhash64(word)),
        "_lines": lines,
        "word_chars": F.length(tx.without(body, tx.SEPARATORS)).cast("long"),
        "n_symbols": (F.length(body) - F.length(tx.without(body, SYMBOLS))).cast("long"),
    })
    windows = hashed.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""
            CASE WHEN size(_hashes) < 3 THEN array() ELSE
              transform(slice(_hashes, 1, size(_hashes) - 2),
                        (word, i) -> xxhash64(word, get(_hashes, i + 1), get(_hashes, i + 2)))
            END"""),
    })
    keyed = windows.withColumn("_keyed", F.expr("""
        CASE WHEN size(_windows) > size(array_distinct(_windows))
        THEN sort_array(transform(_windows, (w, i) -> named_struct('hash', w, 'at', i))) END"""))
    measured = keyed.withColumn("n_repeat_words", _repeated_words("_windows", "_keyed"))
    # Passing the measurements through a generator keeps the optimizer from copying their
    # expressions into every later filter, where they would be evaluated again for each use.
    return measured.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASUREMENTS],
                           F.inline(F.array(F.struct(*MEASUREMENTS))))


def evaluate(docs: DataFrame, text: str = "text") -> DataFrame:
    """The ledger: each document's measurements and ``failed``, the bits of the rules it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    return measure(docs, text).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a document of the ledger passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those it alone rejects.

    The ledger is first reduced to one row per distinct set of failed rules,
    at most ``2 ** len(RULES)`` of them.
    """
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit"))
        for name in policy.rules]))
    each = counts.withColumn("_rule", rules).select("failed", "count", "_rule.*")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this")))


def keep_passing(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    columns = docs.columns
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_doc"), F.col("text").alias("text"))
    return evaluate(held).where(passes(policy)).select("_doc.*")
