"""Line deduplication on made-up lines with known copies."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerflow.llm import lines
from ledgerflow.llm.groups import spanning_links_together
from tests.llm.conftest import words

LONG = words(21, 60)


def test_first_occurrence_of_equal_and_nearly_equal_lines_stays(spark):
    near = LONG[:-1] + "X"
    other = words(22, 60)
    rows = [(1, f"short line\n{LONG}\nshort line"), (2, f"{LONG.upper()}\nown words here are five"),
            (3, f"a\n  {near}\n{other}"), (4, other + "\r"), (5, None), (6, f"{other}\n{other}")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: f"short line\n{LONG}", 2: "own words here are five", 3: f"a\n{other}", 4: "", 5: None, 6: ""}


def _groups(n, links):
    label = list(range(n))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("bucket", [500_000, 20])
def test_links_connect_all_near_sketches_that_share_a_bucket(spark, small_dir, bucket):
    signed = lines.line_signatures(spark.read.parquet(f"{small_dir}/documents.parquet")).dropDuplicates(["hash"])
    flips = spark.range(400).selectExpr("id AS hash", "xxhash64(id div 8) ^ shiftleft(1L, int(id % 8) * 7) ^ shiftleft(1L, int(id % 3)) AS sketch",
                                        "array(int(id div 40), int(id % 7)) AS bands")
    one = spark.range(60).selectExpr("id AS hash", "shiftleft(1L, int(id % 56)) AS sketch", "array(1) AS bands")
    for df in (signed.select("hash", "sketch", "bands"), flips, one):
        known = [(r.hash, r.sketch & (2 ** 64 - 1), set(enumerate(r.bands))) for r in df.collect()]
        place = {h: i for i, (h, _, _) in enumerate(known)}
        near = {(i, j) for i, (_, x, own) in enumerate(known) for j, (_, y, others) in enumerate(known[:i])
                if own & others and ((x ^ y) % 2 ** 56).bit_count() <= 15 + min(max((92 - max(x >> 56, y >> 56)) // 4, 0), 6)
                and abs((x >> 56) - (y >> 56)) <= 5}
        links = {tuple(sorted((place[r.a], place[r.b]), reverse=True)) for r in lines._families(df, bucket).collect()}
        assert links <= near
        assert _groups(len(known), links) == _groups(len(known), near)


def _edits(a: str, b: str) -> int:
    return next(n for n in range(max(len(a), len(b)) + 1) if lines.within_edits(a, b, n))


def test_lines_with_a_changed_word_are_found_like_by_comparing_all_pairs(spark, small_dir):
    """Each line of the documents again with one word replaced by another line's word."""
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("text IS NOT NULL").collect()]
    known = sorted({" ".join(line.lower().split()) for text in texts for line in text.split("\n")})
    known = [line for line in known if 20 <= len(line) <= 400]
    dice, pairs = random.Random(4), []
    vocabulary = [word for line in known for word in line.split()]
    for line in known:
        own = line.split()
        own[dice.randrange(len(own))] = dice.choice(vocabulary)
        edited = " ".join(own)
        if edited != line and _edits(line, edited) <= max(len(line), len(edited)) // 5:
            pairs.append((line, edited))
    rows = [(2 * i + k, line) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    gone = {r.doc_id for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for low, high, least in ((20, 40, 0.8), (40, 100, 0.93), (100, 401, 0.97)):
        of = [2 * i + 1 in gone for i, (line, _) in enumerate(pairs) if low <= len(line) < high]
        assert len(of) > 30 and sum(of) >= least * len(of), (low, sum(of), len(of))


def test_exact_copies_of_short_lines_and_of_lines_without_spaces_go(spark):
    script = "天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏"
    rows = [(1, f"Contents\n\n{script}\n- 1 -"), (2, f"contents\n\n{script}\nContent\n- 1 -"), (3, script[:-1] + "金")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\nContent", 3: ""}


@given(st.text("ab c", max_size=90), st.text("ab c", max_size=90), st.integers(0, 40))
def test_edits_are_counted_like_the_full_table(a, b, allowed):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    assert lines.within_edits(a, b, allowed) == (row[-1] <= allowed)


@given(st.text("ab c", min_size=30, max_size=90), st.lists(st.tuples(st.integers(0, 90), st.integers(0, 9), st.text("abx", max_size=6)), max_size=4),
       st.integers(0, 40))
def test_quick_acceptance_never_takes_lines_that_need_more_edits(a, changes, allowed):
    b = a
    for place, gone, new in changes:
        b = b[:place] + new + b[place + gone:]
    if lines.surely_within_edits(a, b, allowed):
        assert lines.within_edits(a, b, allowed)


def test_quick_acceptance_takes_lines_with_few_changed_words():
    line = words(23, 80)
    edited = line.split()
    edited[10], edited[40] = "changed", "words"
    del edited[60]
    assert lines.surely_within_edits(line, " ".join(edited), len(line) // 5)
    assert not lines.surely_within_edits(line, words(24, 80), len(line) // 5)


@given(st.lists(st.text("abc é" + "".join(map(chr, range(0x4E00, 0x4E50))), min_size=1, max_size=150), min_size=60, max_size=90), st.integers(50, 95))
def test_comparing_with_many_lines_at_once_is_like_one_by_one(texts, percent):
    texts = [*texts, *(t[:5] + "c" + t[6:] for t in texts), texts[0] + "a"]
    others = np.arange(1, len(texts))
    near = lines.EditSearch(texts).near(np.zeros_like(others), others, percent)
    limit = [max(len(texts[0]), len(t)) * (100 - percent) // 100 for t in texts[1:]]
    assert near.tolist() == [lines.within_edits(texts[0], t, n) for t, n in zip(texts[1:], limit)]


def test_long_lines_of_the_same_words_are_told_apart_without_a_full_comparison():
    dice = random.Random(6)
    texts = [" ".join(dice.choice(["tion", "the", "ing,", "and", "erth", "haes", "on.", "ble"]) + dice.choice("abcdef") for _ in range(200)) for _ in range(60)]
    near = [t[:300] + "x" * dice.randrange(150) + t[300 + dice.randrange(150):] for t in texts]
    search = lines.EditSearch(texts + near)
    one, other = np.triu_indices(len(texts) * 2, 1)
    allowed = np.maximum(search._length[one], search._length[other]) // 5
    apart, copies = search._surely_apart(one, other, allowed), other - one == len(texts)
    assert apart[~copies].mean() > 0.95
    few = np.concatenate([np.flatnonzero(copies), np.flatnonzero(apart)[::40]])
    assert not any(apart[i] and lines.within_edits(search._lines[one[i]], search._lines[other[i]], int(allowed[i])) for i in few)


@given(st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=5), st.integers(1, 200))
def test_searching_groups_side_by_side_connects_all_that_chains_connect(groups, pairs):
    values = np.array([v for g in groups for v in g], dtype=np.int64)
    sizes = np.array([len(g) for g in groups if g], dtype=np.int64)
    if not len(values):
        return
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgerflow.llm.groups._PAIRS", pairs)
        links = spanning_links_together(np.cumsum(sizes) - sizes, len(values), lambda a, b: abs(values[a] - values[b]) == 3)
    group = np.repeat(np.arange(len(sizes)), sizes)
    near = [(i, j) for i in range(len(values)) for j in range(i) if group[i] == group[j] and abs(values[i] - values[j]) == 3]
    assert {tuple(sorted(link, reverse=True)) for link in links.tolist()} <= set(near)
    assert _groups(len(values), links.tolist()) == _groups(len(values), near)


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    cleaned = lines.drop_repeated_lines(odd_docs)
    assert cleaned.columns == [*odd_docs.columns, "n_lines_removed"]
    assert cleaned.count() == odd_docs.count()
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_documents_that_are_not_listed_stay_out_of_the_join(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    listed = spark.range(0, 5000, 50).selectExpr("id AS listed_id")
    maybe, others = lines._maybe_listed(docs, docs["doc_id"], listed, "listed_id")
    found, rest = {r.doc_id for r in maybe.collect()}, {r.doc_id for r in others.collect()}
    assert found | rest == set(range(5000)) and not found & rest
    assert set(range(0, 5000, 50)) <= found and len(found) < 150
