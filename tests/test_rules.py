"""Business rules and building blocks on small rows built by the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.context import RunContext
from ledgerflow.functions import rules
from ledgerflow.operators import enrich, marts, quality, staging
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerflow.sources.tables import Warehouse, load_csv, schema_namespace

CTX = RunContext.at(date(2024, 7, 1), "run-test")
D = Decimal


def _eval(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_size_band_and_high_value_boundaries(spark):
    rows = [(D("99.99"),), (D("100.00"),), (D("1000.00"),), (D("1000.01"),), (None,)]
    assert _eval(spark, rules.size_band("amount"), rows, "amount decimal(10,2)") == [
        "small", "medium", "large", "large", "small"]
    assert _eval(spark, rules.is_high_value("amount"), rows, "amount decimal(10,2)") == [
        False, False, False, True, False]


def test_risk_flag_with_unknowns(spark):
    rows = [("low", 649), ("low", 650), ("high", None), ("low", None), (None, None)]
    assert _eval(spark, rules.risk_flag(), rows, "risk_category string, credit_score int") == [
        True, False, True, False, False]


def test_transaction_fee_schedule(spark):
    rows = [(D("999.99"), "transfer"), (D("1000.00"), "transfer"), (D("1000.01"), "transfer"),
            (D("12.34"), "debit"), (None, "debit"), (D("50.00"), "credit"), (D("50.00"), "refund"),
            (D("50.00"), None), (None, "transfer")]
    fees = _eval(spark, rules.transaction_fee(), rows, "amount decimal(10,2), transaction_type string")
    assert fees == [D("2.50000"), D("5.00000"), D("5.00005"), D("0.12340"), None, D("0.00000"), D("0.00000"),
                    D("0.00000"), None]


def test_segments_and_tiers(spark):
    rows = [(D("999.99"),), (D("1000.00"),), (D("5000.00"),), (D("10000.00"),), (None,)]
    schema = "v decimal(20,2)"
    assert _eval(spark, rules.customer_segment("v"), rows, schema) == ["bronze", "silver", "gold", "platinum",
                                                                       "bronze"]
    assert _eval(spark, rules.customer_value_tier("v"), rows, schema) == ["low_value", "low_value",
                                                                          "medium_value", "high_value",
                                                                          "low_value"]


def test_staging_drops_failed_and_null_status_only(spark):
    ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(f"T{i}", "A", date(2024, 3, 1), D("1.00"), "debit", s, "m", "c", ts)
            for i, s in enumerate(["failed", None, "pending", "FAILED", "completed "])]
    staged = staging.stage_transactions(spark.createDataFrame(rows, TRANSACTIONS), CTX).collect()
    assert sorted(r.status for r in staged) == ["FAILED", "completed ", "pending"]
    assert {r.transaction_age_days for r in staged} == {122}


def _small_world(spark):
    ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    customers = [("C1", "Ann", "a@x.test", "individual", "low", date(2020, 1, 1), "X", "XX", None, 700)]
    accounts = [("A1", "C1", "checking", "active", date(2020, 1, 1), None, D("1.00")),
                ("A2", "C1", "savings", "active", date(2020, 1, 1), None, D("1.00")),
                ("A3", "C9", "checking", "active", date(2020, 1, 1), None, D("1.00")),
                ("A4", "C1", "savings", "active", date(2020, 1, 1), None, D("1.00")),
                ("A5", "C1", "savings", "active", date(2020, 1, 1), None, D("1.00"))]
    txns = [("T1", "A1", date(2024, 3, 1), D("600.00"), "credit", "completed", "m", "c", ts),
            ("T2", "A1", date(2024, 3, 2), D("400.00"), "debit", "completed", "m", "c", ts),
            ("T3", "A3", date(2024, 3, 2), D("5.00"), "debit", "completed", "m", "c", ts),
            ("T4", "A9", date(2024, 3, 2), D("5.00"), "debit", "completed", "m", "c", ts),
            ("T5", "A4", date(2024, 3, 2), D("5.00"), "transfer", "completed", "m", "c", ts),
            ("T6", "A5", date(2024, 3, 2), D("5.00"), "debit", "pending", "m", "c", ts)]
    return (spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(accounts, ACCOUNTS),
            spark.createDataFrame(txns, TRANSACTIONS))


def test_enrichment_orphans_and_missing_owners(spark):
    customers, accounts, txns = _small_world(spark)
    e = {r.transaction_id: r for r in enrich.enrich_transactions(
        staging.stage_transactions(txns, CTX), accounts, customers, CTX).collect()}
    assert (e["T4"].account_id, e["T4"].customer_id, e["T4"].is_orphaned_transaction,
            e["T4"].is_missing_customer) == (None, None, True, True)
    assert (e["T3"].account_id, e["T3"].customer_id, e["T3"].is_orphaned_transaction,
            e["T3"].is_missing_customer) == ("A3", None, False, True)


def test_dimensions_by_hand(spark):
    customers, accounts, txns = _small_world(spark)
    activity = marts.activity_with_owners(marts.completed_activity(staging.stage_transactions(txns, CTX)),
                                         enrich.account_owners(accounts, customers, CTX))
    dim_c = marts.dim_customers(staging.stage_customers(customers, CTX),
                                marts.customer_metrics(activity, CTX)).first()
    assert (dim_c.total_lifetime_value, dim_c.customer_segment, dim_c.account_count) == (D("1005.00"), "silver", 2)
    health = {r.account_id: r.account_health for r in marts.dim_accounts(
        staging.stage_accounts(accounts, CTX), marts.account_balances(activity)).collect()}
    assert health == {"A1": "healthy", "A2": "inactive", "A3": "declining", "A4": "healthy", "A5": "inactive"}


def test_id_format_and_score_range_checks(spark):
    ids = spark.createDataFrame([("ACCxyz",), ("ACC1000",), ("acc123",), (None,)], "account_id string")
    check = quality.ColumnCheck("t", "account_id", "id_format", ("ACC", 3))
    assert _eval(spark, check.failing(), ids.collect(), "account_id string") == [False, True, True, False]
    scores = spark.createDataFrame([(f"C{s}", s) for s in (299, 300, 850, 851)] + [("CN", None)],
                                   "customer_id string, credit_score int")
    assert sorted(r.credit_score for r in quality.credit_score_out_of_range(scores).collect()) == [299, 851]


def test_surrogate_key_matches_nulls_and_composite_key_does_not(spark):
    rows = [("a", None), ("a", None), ("a", "b")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(rules.surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1] != keys[2]
    assert [r[0] for r in df.select(rules.composite_key("x", "y")).collect()] == [None, None, "a-b"]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(rules.utc_date("ts")).first()[0] == date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_load_round_trip(spark, scratch):
    path = f"{scratch}/seed.csv"
    with open(path, "w") as f:
        f.write("account_id,customer_id,account_type,account_status,open_date,credit_limit,current_balance\n")
        f.write("A1,C1,checking,active,2020-01-05,,12.50\n")
        f.write("A2,C2,NULL,active,2021-02-03,5000.00,-3.25\n")
    rows = load_csv(spark, path, ACCOUNTS).orderBy("account_id").collect()
    assert rows[0].credit_limit is None and rows[0].current_balance == D("12.50")
    assert rows[1].account_type == "NULL" and rows[1].open_date == date(2021, 2, 3)
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as f:
        f.write("account_id,customer_id,account_type,account_status,open_date,credit_limit,current_balance\n")
        f.write("A1,C1,checking,active,not-a-date,,12.50\n")
    with pytest.raises(Exception):
        load_csv(spark, bad, ACCOUNTS).collect()


def test_warehouse_write_replaces_and_namespaces(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-ns")
    assert schema_namespace("  finance ") == "finance" and schema_namespace(None) == "main"
    first = wh.write(spark.range(3).withColumn("v", F.lit(1)), "t", namespace="finance")
    assert first.count() == 3
    assert wh.write(spark.range(1).withColumn("v", F.lit(2)), "t", namespace="finance").count() == 1


def test_calendar_includes_both_ends(spark):
    bounds = spark.createDataFrame([(date(2024, 2, 27), date(2024, 3, 2))], "start_date date, end_date date")
    days = [r.date_day for r in marts.dim_date(bounds).orderBy("date_day").collect()]
    assert days[0] == date(2024, 2, 27) and days[-1] == date(2024, 3, 2) and len(days) == 5


def test_warehouse_knows_complete_tables(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-exists")
    assert not wh.exists("t")
    wh.write(spark.range(2), "t")
    assert wh.exists("t")
