"""Merchants, learned categories, split transfers and rolling activity against plain Python over all rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import merchants
from ledgerflow.plans import queries as q
from ledgerflow.sources.tables import RawTables


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return RawTables(spark, folder).transactions.collect()


def _key(name):
    words = [w for w in re.split("[ \t\n\r]+", (name or "").lower()) if w and not re.fullmatch("ref[0-9a-f]{6}", w)]
    return " ".join(words) or None


def test_merchants_merge_the_spellings_of_a_name(spark, folder, rows):
    of = defaultdict(list)
    for r in rows:
        if _key(r.merchant_name):
            of[_key(r.merchant_name)].append(r)
    expected = {}
    for key, own in of.items():
        done = [r for r in own if r.status == "completed"]
        labels = Counter(r.category.strip().lower() for r in done if (r.category or "").strip())
        dates = [r.transaction_date for r in done]
        sums = [sum(r.amount for r in done if r.transaction_type == kind and r.amount is not None) for kind in ("debit", "credit")]
        expected[key] = (len({r.merchant_name for r in own}), len(done), len({r.account_id for r in done} - {None}), *sums,
                         min(dates, default=None), max(dates, default=None), min(labels, key=lambda c: (-labels[c], c), default=None))
    assert {r[0]: tuple(r[1:]) for r in q.build_dim_merchants(spark, folder).select(
        "merchant_key", "name_variants", "transaction_count", "account_count", "total_debits", "total_credits",
        "first_transaction_date", "last_transaction_date", "main_category").collect()} == expected


def test_split_transfers_are_found_like_by_trying_every_window(spark, folder, rows):
    last = {}
    for r in rows:
        if r.transaction_id not in last or r.ingested_at > last[r.transaction_id].ingested_at:
            last[r.transaction_id] = r
    small = defaultdict(list)
    for r in last.values():
        if r.status == "completed" and r.transaction_type == "transfer" and r.account_id is not None and r.amount is not None and 0 < r.amount <= 1000:
            small[r.account_id].append(r)
    expected = set()
    for account, own in small.items():
        episodes = []
        for start in sorted({r.transaction_date - timedelta(n) for r in own for n in range(7)}):
            window = {r.transaction_id for r in own if start <= r.transaction_date < start + timedelta(7)}
            if sum(last[i].amount for i in window) > 1000:
                apart = [e for e in episodes if not e & window]
                episodes = [*apart, window.union(*(e for e in episodes if e & window))]
        for episode in episodes:
            amounts, dates = [last[i].amount for i in episode], [last[i].transaction_date for i in episode]
            expected.add((account, min(dates), max(dates), len(episode), sum(amounts), max(amounts)))
    found = q.find_split_transfers(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_rolling_activity_is_near_the_exact_counts(spark, folder, rows):
    active = defaultdict(set)
    for r in rows:
        if r.status == "completed" and r.account_id is not None:
            active[r.transaction_date].add(r.account_id)
    found = q.rolling_active_accounts(spark, folder).collect()
    assert sorted(r.activity_date for r in found) == [date(2024, 1, 1) + timedelta(n) for n in range(182)]
    for r in found:
        for days, estimate in zip((7, 30, 90), r[1:]):
            exact = len(set().union(*(active.get(r.activity_date - timedelta(n), set()) for n in range(days))))
            assert abs(estimate - exact) <= 0.03 * exact


def test_categories_are_learned_without_the_held_out_ones(spark, small_dir):
    result = q.categorize_transactions(spark, small_dir)
    transactions = RawTables(spark, small_dir).transactions
    assert result.count() == transactions.select(*merchants.LOAD).distinct().count()
    assert merchants.held_out_accuracy(result).first().accuracy >= 0.8
    hidden = transactions.withColumn("category", F.expr("IF(endswith(transaction_id, '0'), 'unseen', category)"))
    described = merchants.with_features(hidden)
    again = merchants.categorized(described, merchants.train_categories(described))
    columns = [*merchants.LOAD, "predicted_category"]
    assert result.select(columns).exceptAll(again.select(columns)).isEmpty()
    assert result.where("predicted_category IS NULL OR filled_category IS NULL").isEmpty()
