"""Mixes meet their targets and use every document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from ledgerflow.llm import mixing
from ledgerflow.llm.mixing import Target
from tests.llm.conftest import SCHEMA


def corpus(spark):
    """Made-up sources of very different size; one holds most of the tokens."""
    sizes = {"big": 3000, "mid": 600, "small": 150, None: 60}
    rows = [(i, "w " * (1 + i % 7), "en", s, None) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], SCHEMA)


def test_repetition_limit_is_met_and_no_document_is_lost(spark):
    df = corpus(spark)
    rows = mixing.mix(df, Target(max_epochs=3.0, block_tokens=500)).collect()
    times = Counter(r.doc.doc_id for r in rows)
    assert set(times) == {r.doc_id for r in df.collect()} and max(times.values()) <= 3
    weights = {r.doc.source: r.weight for r in rows}
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.doc.source] += r.tokens
    total = sum(tokens.values())
    assert math.isclose(sum(weights.values()), 1, abs_tol=1e-9)
    assert all(abs(tokens[s] / total - w) < 0.02 for s, w in weights.items())
    own = Counter(r.source for r in df.collect())
    assert math.isclose(tokens[None] / own[None] / (tokens["big"] / own["big"]), 3, rel_tol=0.1)


def test_entropy_target_is_met(spark):
    rows = mixing.mix(corpus(spark), Target(max_epochs=1000, min_entropy=0.8, block_tokens=500)).collect()
    weights = {r.doc.source: r.weight for r in rows}
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()) / math.log(4), 0.8, abs_tol=1e-3)


def test_budget_bounds_the_tokens(spark):
    rows = mixing.mix(corpus(spark), Target(block_tokens=500), budget=2000).collect()
    assert 2000 <= sum(r.tokens for r in rows) < 2600


def test_odd_rows_are_placed_and_blocks_are_gapless(odd_docs, no_docs):
    rows = mixing.mix(odd_docs).collect()
    assert {r.doc.doc_id for r in rows} == {r.doc_id for r in odd_docs.collect()}
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.doc.source, r.epoch, r.block].append(r.position)
        assert 0 <= r.turn < 1
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in blocks.values())
    assert mixing.mix(no_docs).count() == 0
