"""Fingerprints of equal, edited and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import lexicon, likeness, with_fingerprint
from tests.llm.conftest import words


def test_equal_texts_match_and_edits_stay_near(spark, odd_docs, no_docs):
    rows = [(i, words(300 + i, 80), words(300 + i, 80)[:-60], words(700 + i, 80)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    known = lexicon(df)
    for column in ("text", "edited", "other"):
        df = with_fingerprint(df, known, column, f"f_{column}")
    same, near, far = df.agg(*[F.avg(likeness(F.col("f_text"), F.col(c))) for c in ("f_text", "f_edited", "f_other")]).first()
    assert same == 1 and near > 0.2 and far < 0.1 * near
    odd = with_fingerprint(odd_docs, lexicon(odd_docs))
    found = odd.select("doc_id", "fingerprint").collect()
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == odd_docs.count() and by_id[0] == by_id[1] == by_id[2] and by_id[5] == by_id[6] == by_id[7]
    assert with_fingerprint(no_docs, lexicon(no_docs)).count() == 0


def test_only_texts_without_terms_share_the_empty_fingerprint(spark):
    """One text fills a fifth of the rows, and one has only words that no other has."""
    hot, rare = words(900, 80), " ".join(f"rare{i}" for i in range(50))
    texts = [hot] * 500 + [words(1000 + i, 80) for i in range(2000)] + [rare, rare.replace("rare7 ", "seven "), None, "", "- ."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in with_fingerprint(df, lexicon(df)).where("doc_id = 0 OR doc_id >= 2500").collect()}
    empty = found[2502]
    assert found[2503] == found[2504] == empty == "." * len(empty)
    assert len({found[0], found[2500], found[2501], empty}) == 4


def test_copies_of_a_text_do_not_change_the_lexicon(spark):
    texts = [words(1000 + i, 8) for i in range(200)]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    often = once.union(once.where("doc_id = 0").crossJoin(spark.range(100)).select("doc_id", "text"))

    def known(df):
        return {term for terms in df.limit(1).select(lexicon(df).alias("all")).first()["all"] for term in terms}

    assert known(once) and known(often) == known(once)
