"""Words and lines of a text as Spark expressions.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+")
    return F.array_remove(pieces, "")


def without(text: Column, characters: str) -> Column:
    """The text less all occurrences of the given characters."""
    return F.translate(text, characters, "")
