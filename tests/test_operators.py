"""Operators without exact reference SQL, tested against brute force or by hand."""

from __future__ import annotations

import math
import statistics
from datetime import date
from decimal import Decimal

import pytest

from ledgerflow.operators import identity, quality, sketches
from ledgerflow.plans import history, queries
from ledgerflow.sources import feed
from ledgerflow.sources.schemas import CUSTOMER_SNAPSHOTS, CUSTOMERS, FEED_LINES
from tests.conftest import duck


def test_distinct_merchants_estimate_is_close(spark, odd_dir):
    est = {r[0]: r[1] for r in queries.approx_distinct_merchants_per_account(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        "SELECT account_id, COUNT(DISTINCT merchant_name) FROM transactions WHERE account_id IS NOT NULL "
        "GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    within5 = sum(1 for k, n in exact.items() if abs(est[k] - n) <= 0.05 * n)
    assert within5 >= 0.99 * len(exact)
    assert all(abs(est[k] - n) <= 0.15 * n for k, n in exact.items())
    assert all(est[k] == 0 for k, n in exact.items() if n == 0)


def test_daily_active_accounts_within_three_percent(spark, odd_dir):
    est = dict((r[0], r[1]) for r in queries.approx_daily_active_accounts(spark, odd_dir).collect())
    exact = dict(duck(odd_dir).execute(
        "SELECT transaction_date, COUNT(DISTINCT account_id) FROM transactions "
        "WHERE status = 'completed' AND account_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.03 * n for d, n in exact.items())


def test_amount_quantiles_are_present_amounts_of_the_right_rank(spark, odd_dir):
    got = {r[0]: r[1:] for r in queries.approx_amount_quantiles(spark, odd_dir).collect()}
    groups: dict = {}
    for cat, amount in duck(odd_dir).execute(
            "SELECT category, amount FROM transactions WHERE status <> 'failed' AND amount IS NOT NULL").fetchall():
        groups.setdefault(cat, []).append(amount)
    assert set(got) == set(groups)
    for cat, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        for q, value in zip((0.5, 0.9, 0.99), got[cat]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (cat, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, q)


def test_heavy_hitter_threshold(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [(f"m{i}",) for i in range(20)]
    df = spark.createDataFrame(rows, "merchant_name string")
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "merchant_name", 0.2).collect()}
    assert got == {"a": 50, "b": 30}


def test_identity_clusters_follow_chains_of_shared_addresses(spark):
    # Made-up customers: 1-2 share an address, 2-3 share another (with case
    # and space variants), 4 is alone, 5 has an empty address, 6 repeats.
    rows = [("C1", "x", "a@x.test"), ("C2", "x", " A@x.test"), ("C2", "x", "b@x.test"),
            ("C3", "x", "B@X.TEST "), ("C4", "x", "c@x.test"), ("C5", "x", "  "), ("C6", "x", None),
            ("C6", "x", None), ("C7", "x", "")]
    df = spark.createDataFrame([(c, n, e, None, None, None, None, None, None, None) for c, n, e in rows], CUSTOMERS)
    got = {r[0]: (r[1], r[2]) for r in identity.connected_customers(df).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1),
                   "C6": ("C6", 1), "C7": ("C7", 1)}


def test_identity_clusters_follow_long_chains(spark):
    # Made-up customers, each sharing one address with the one before.
    rows = [(f"C{i:04}", "x", f"m{i + k}@x.test", *[None] * 7) for i in range(400) for k in (0, 1)]
    got = identity.connected_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()
    assert len(got) == 400 and {(r[1], r[2]) for r in got} == {("C0000", 400)}


def test_history_appends_are_idempotent_and_match_one_pass(spark, scratch, odd_dir):
    snaps = spark.read.schema(CUSTOMER_SNAPSHOTS).parquet(f"{odd_dir}/customer_snapshots.parquet")
    months = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    monthly, at_once = f"{scratch}/hist-monthly", f"{scratch}/hist-once"
    for m in months:
        history.append_snapshots(spark, monthly, snaps.where(snaps.snapshot_date == m))
    assert history.append_snapshots(spark, monthly, snaps) == 0
    history.append_snapshots(spark, at_once, snaps)
    a = sorted(history.read_history(spark, monthly).collect(), key=str)
    b = sorted(history.read_history(spark, at_once).collect(), key=str)
    assert a == b


def test_history_versions_by_hand(spark, scratch):
    def s(c, m, risk, score):
        return (c, date(2024, m, 1), risk, score, "individual", "e@x.test")
    rows = [s("C1", 1, "low", 700), s("C1", 2, "low", 700), s("C1", 3, "high", 700), s("C1", 3, "high", 700),
            s("C1", 5, "high", None), s("C1", 6, "high", None), s("C2", 2, None, 650)]
    path = f"{scratch}/hist-hand"
    history.append_snapshots(spark, path, spark.createDataFrame(rows, CUSTOMER_SNAPSHOTS))
    got = sorted((r.customer_id, r.valid_from.month, r.valid_to.month if r.valid_to else None, r.is_current)
                 for r in history.read_history(spark, path).collect())
    assert got == [("C1", 1, 3, False), ("C1", 3, 5, False), ("C1", 5, None, True), ("C2", 2, None, True)]


def test_feed_parsing_edge_cases(spark):
    header = "transaction_id,account_id,transaction_date,amount,transaction_type,status,merchant_name,category"
    # Made-up feed lines covering quoting, NULLs, CR endings and malformed input.
    lines = [
        header + "\r",
        'T1,A1,2024-03-08,12.50,debit,completed,"Shop, Inc",food\r',
        'T2,A1,,,debit,NULL,"The ""Big"" One", x',
        "T3,A1,2024-02-30,1.00,debit,completed,M,c",
        "T4,A1,03/08/2024,1.00,debit,completed,M,c",
        "T5,A1,2024-03-08,USD 1.00,debit,completed,M,c",
        "T6,A1,2024-03-08,1.005,debit,completed,M,c",
        "T7,A1,2024-03-08,123456789.00,debit,completed,M,c",
        "T8,A1,2024-03-08,-7,debit,completed,M",
        "T9,A1,2024-03-08,-7,debit,completed,M,c,extra",
        "",
        header,
        'T10,A1,2024-03-08,-7,debit,completed,"",c\r\r',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], FEED_LINES)
    parsed = feed.parse_feed_lines(df)
    good = {r.transaction_id: r for r in feed.well_formed(parsed).collect()}
    assert sorted(good) == ["T1", "T10", "T2"]
    # Only one carriage return is removed; a quoted empty field is NULL.
    assert good["T10"].category == "c\r" and good["T10"].merchant_name is None
    assert good["T1"].merchant_name == "Shop, Inc" and good["T1"].amount == Decimal("12.50")
    assert good["T2"].transaction_date is None and good["T2"].amount is None
    assert good["T2"].status == "NULL" and good["T2"].merchant_name == 'The "Big" One' and good["T2"].category == " x"
    reasons = {r.line_number: r.reason for r in feed.quarantined(parsed).collect()}
    assert reasons == {4: "bad date", 5: "bad date", 6: "bad amount", 7: "bad amount", 8: "bad amount",
                       9: "field count or quoting", 10: "field count or quoting", 11: "empty line",
                       12: "repeated header"}


@pytest.mark.parametrize("values", [[], [None], [5], [1, 2], [3, 1, 2], [1, 1, 1, 9], [1, 1, 9, 9], [None, -4, 7, 7, 0, 7],
                                    [n * n % 1009 for n in range(2001)], [n * 7919 % 5003 for n in range(4000)]])
def test_exact_median_is_the_middle_value(spark, values):
    df = spark.createDataFrame([(v if v is None else Decimal(v) / 100,) for v in values], "amount decimal(12,2)").repartition(3)
    known = [v / 100 for v in values if v is not None]
    found = quality.exact_median(df, "amount").collect()
    assert [r["median"] for r in found] == [pytest.approx(statistics.median(known)) if known else None]


def test_exact_median_between_two_ranges(spark):
    """Without merged partitions, four values lie in ranges of their own."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        for count in (4, 5, 20_000):
            assert quality.exact_median(spark.range(count), "id").first()["median"] == (count - 1) / 2
    finally:
        spark.conf.set(merging, before)
