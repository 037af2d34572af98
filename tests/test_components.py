"""Components of chains, stars and scattered links against a plain search."""

from __future__ import annotations

import random

import pytest

from ledgerflow.operators import components
from ledgerflow.operators.components import connected_components


def searched(links: list[tuple]) -> dict:
    near: dict = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    label: dict = {}
    for start in sorted(near):
        queue = [start] if start not in label else []
        while queue:
            node = queue.pop()
            if node not in label:
                label[node] = start
                queue += near[node]
    return label


@pytest.mark.parametrize("links_per_task", [500_000, 300])
def test_components(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    dice = random.Random(4)
    chain = list(range(1000, 1700))
    dice.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(5000, 5001 + i) for i in range(300)], (1, 1), (None, 2), (3, None), (7, 8), (8, 7)]
    links += [(dice.randrange(10_000, 10_400), dice.randrange(10_000, 10_400)) for _ in range(180)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == searched(links)
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
