"""Made-up documents that every operator must take: nulls, odd and very long texts, repeated rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(dice.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    base = words(1, 120)
    texts = [None, "", " \t\n ", "one", "one two", base, base, base.replace("ab", "AB", 1), base + " end",
             "é𝄞 ß\x0bx\r\ny", "a b c " * 5000, words(2, 20000), "#*$ " * 60, "same line\n" * 30, words(3, 60), "x" * 50000]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "src", None) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, one of them twice, with further columns named like an operator's own."""
    df = spark.createDataFrame([*odd_rows, odd_rows[5]], SCHEMA)
    for name in ("n_words", "shard", "kept", "key", "epoch", "fingerprint", "component_id", "n_tokens", "failed", "line"):
        df = df.selectExpr("*", f"'mine' AS {name}")
    return df


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
