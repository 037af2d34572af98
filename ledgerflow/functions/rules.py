"""Business rules as Spark Column expressions.

Each rule is a plain function returning a ``Column`` so Catalyst sees all of
its logic: no Python runs per row.  Thresholds and rates are arguments whose
defaults are the bank's published values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
FEE = "decimal(15,5)"

# Fee schedule: debits pay 1%; transfers pay a flat 2.50 below 1000, else 0.5%.
DEBIT_FEE_RATE = Decimal("0.01")
TRANSFER_FLAT_FEE = Decimal("2.50")
TRANSFER_FLAT_LIMIT = Decimal("1000")
TRANSFER_FEE_RATE = Decimal("0.005")

# Value thresholds used by the enrichment flags.
HIGH_VALUE_ABOVE = Decimal("1000")
LARGE_FROM = Decimal("1000")
MEDIUM_FROM = Decimal("100")
RISKY_SCORE_BELOW = 650

# Lifetime-value bands: four customer segments and the three-band value tier.
SEGMENT_BANDS = ((Decimal("10000"), "platinum"), (Decimal("5000"), "gold"), (Decimal("1000"), "silver"))
SEGMENT_DEFAULT = "bronze"
VALUE_TIER_BANDS = ((Decimal("10000"), "high_value"), (Decimal("5000"), "medium_value"))
VALUE_TIER_DEFAULT = "low_value"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as a bigint (negative if reversed)."""
    return F.datediff(col(end), col(start)).cast("bigint")


def money(value) -> Column:
    """A decimal(10,2) literal."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def transaction_fee(amount: Column | str = "amount", transaction_type: Column | str = "transaction_type",
                    debit_rate: Decimal = DEBIT_FEE_RATE, transfer_flat: Decimal = TRANSFER_FLAT_FEE,
                    transfer_limit: Decimal = TRANSFER_FLAT_LIMIT,
                    transfer_rate: Decimal = TRANSFER_FEE_RATE) -> Column:
    """Fee earned on one transaction, unrounded, as decimal(15,5).

    Credits and unknown or NULL types earn nothing; a NULL amount gives a NULL
    fee for debits and transfers.
    """
    amount, ttype = col(amount), col(transaction_type)
    transfer = F.when(amount < F.lit(transfer_limit), F.lit(transfer_flat)).otherwise(amount * F.lit(transfer_rate))
    return (F.when(ttype == "debit", (amount * F.lit(debit_rate)).cast(FEE))
            .when(ttype == "transfer", transfer.cast(FEE))
            .otherwise(F.lit(Decimal("0")).cast(FEE)))


def is_high_value(amount: Column | str = "amount", above: Decimal = HIGH_VALUE_ABOVE) -> Column:
    """Amount strictly above the threshold; unknown amounts are not high value."""
    return F.coalesce(col(amount) > F.lit(above), F.lit(False))


def risk_flag(risk_category: Column | str = "risk_category", credit_score: Column | str = "credit_score",
              score_below: int = RISKY_SCORE_BELOW) -> Column:
    """High-risk category or a credit score below the limit; unknown is false."""
    return F.coalesce((col(risk_category) == "high") | (col(credit_score) < score_below), F.lit(False))


def size_band(amount: Column | str = "amount", large_from: Decimal = LARGE_FROM,
              medium_from: Decimal = MEDIUM_FROM) -> Column:
    """``large`` from 1000, ``medium`` from 100, otherwise (NULL too) ``small``."""
    amount = col(amount)
    return (F.when(amount >= F.lit(large_from), "large")
            .when(amount >= F.lit(medium_from), "medium")
            .otherwise("small"))


def banded(value: Column | str, bands, default: str) -> Column:
    """Label of the first band whose lower bound ``value`` reaches."""
    value = col(value)
    expr = None
    for lower, label in bands:
        expr = F.when(value >= F.lit(lower), label) if expr is None else expr.when(value >= F.lit(lower), label)
    return expr.otherwise(default)


def customer_segment(lifetime_value: Column | str = "total_lifetime_value") -> Column:
    """Four value segments: platinum, gold, silver, bronze (NULL is bronze)."""
    return banded(lifetime_value, SEGMENT_BANDS, SEGMENT_DEFAULT)


def customer_value_tier(lifetime_value: Column | str = "total_lifetime_value") -> Column:
    """Three value tiers: high_value, medium_value, low_value."""
    return banded(lifetime_value, VALUE_TIER_BANDS, VALUE_TIER_DEFAULT)


def account_health(matched: Column, net_change: Column | str = "net_balance_change") -> Column:
    """``inactive`` without completed activity, ``healthy`` if the net is 0 or
    more, otherwise (NULL net too) ``declining``."""
    net = col(net_change)
    return F.when(~matched, "inactive").when(net >= 0, "healthy").otherwise("declining")


def signed_amount(amount: Column | str = "amount", transaction_type: Column | str = "transaction_type") -> Column:
    """Credit adds, debit subtracts, anything else (transfers too) counts 0."""
    amount, ttype = col(amount), col(transaction_type)
    return (F.when(ttype == "credit", amount)
            .when(ttype == "debit", -amount)
            .otherwise(F.lit(Decimal("0")).cast(MONEY)))


def amount_if_type(kind: str, amount: Column | str = "amount",
                   transaction_type: Column | str = "transaction_type") -> Column:
    """The amount on rows of one transaction type, 0 on the others."""
    return F.when(col(transaction_type) == kind, col(amount)).otherwise(F.lit(Decimal("0")).cast(MONEY))


def mean_as_double(total: Column, count: Column) -> Column:
    """Exact total divided by a count as a double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as a bigint aggregate."""
    return F.count_if(condition).cast("bigint")


def surrogate_key(*columns: Column | str) -> Column:
    """One hash key from several columns; NULL parts get a sentinel so that
    rows with NULL keys still match each other."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("_null_")) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def composite_key(*columns: Column | str, sep: str = "-") -> Column:
    """Plain concatenated key; NULL if any part is NULL."""
    pieces = []
    for i, c in enumerate(columns):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(c).cast("string"))
    return F.concat(*pieces)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
