"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerflow.llm import neardup
from ledgerflow.llm.neardup import Likeness
from tests.llm.conftest import words


def shingles(text: str | None, size: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


def by_all_pairs(rows: list[tuple], like: Likeness) -> dict:
    sets = {i: shingles(t, like.shingle_words) for i, t in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= like.percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                label[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def result(df, like):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(df, like).collect()}


def edited(text: str, changes: int, dice: random.Random) -> str:
    parts = text.split()
    for _ in range(changes):
        parts[dice.randrange(len(parts))] = f"new{dice.randrange(10 ** 6)}"
    return " ".join(parts)


@pytest.mark.parametrize("like", [Likeness(3, 85), Likeness()])
def test_groups_match_all_pairs(spark, like, small_dir):
    dice = random.Random(3)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    for group in range(12):  # made-up copies, from barely to heavily edited
        text = words(100 + group, dice.choice([20, 100, 400]))
        rows += [(1000 + 50 * group + i, edited(text, dice.randrange(1 + len(text) // 100), dice)) for i in range(25)]
    dice.shuffle(rows)
    assert result(spark.createDataFrame(rows, "doc_id long, text string"), like) == by_all_pairs(rows, like)


def test_split_families_give_the_same_groups(spark, monkeypatch):
    dice = random.Random(5)
    text = words(7, 100)
    rows = [(i, edited(text, dice.randrange(5), dice)) for i in range(80)]
    monkeypatch.setattr(neardup, "_BLOCK_SHINGLES", 1000)
    like = Likeness(3, 85)
    assert result(spark.createDataFrame(rows, "doc_id long, text string"), like) == by_all_pairs(rows, like)


def test_odd_rows_and_empty_table(odd_docs, odd_rows, no_docs):
    like = Likeness(3, 85)
    assert result(odd_docs, like) == by_all_pairs([(r[0], r[1]) for r in odd_rows], like)
    assert neardup.near_duplicates(odd_docs, like).count() == odd_docs.count()
    assert result(no_docs, like) == {}


def test_rows_without_an_id_are_not_kept(spark):
    df = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in neardup.near_duplicates(df).collect()) == [
        (0, 0, False), (0, 4, False), (4, 4, True)]
