"""Published tables: whole releases, names in SQL, results that outlive a rewrite, and the gate before publication."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerflow.plans import queries
from ledgerflow.plans import warehouse as wh
from ledgerflow.sources.storage import Storage
from ledgerflow.sources.tables import Warehouse
from tests.bank import ACCOUNT, CUSTOMER, TRANSACTION, write_bank


def test_results_outlive_a_rewrite_of_their_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = warehouse.write(spark.range(3), "numbers", "shelf")
    by_name = spark.table("shelf.numbers")
    second = warehouse.write(spark.range(5), "numbers", "shelf")
    assert (first.count(), by_name.count(), second.count(), spark.table("shelf.numbers").count()) == (3, 3, 5, 5)
    assert warehouse.read("numbers", "shelf").count() == 5


def test_a_manifest_cut_short_by_a_crash_counts_as_none(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(spark.range(3), "numbers", "shelf")
    Storage(spark).write_text(f"{tmp_path}/shelf/_manifests/{2:012d}.json", '{"numbers": {"pa')
    assert warehouse.read("numbers", "shelf").count() == 3
    warehouse.write(spark.range(1), "letters", "shelf")
    assert set(warehouse.published("shelf")) == {"numbers", "letters"}
    assert not Storage(spark).create_text(f"{tmp_path}/shelf/_manifests/{3:012d}.json", "{}")


def test_an_empty_partitioned_table_keeps_its_columns(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).write(spark.range(3).selectExpr("id", "id AS day").where("id > 5"), "none", "shelf", ["day"])
    assert spark.table("shelf.none").columns == ["id", "day"] and spark.table("shelf.none").count() == 0


def test_a_stopped_publication_shows_the_release_before(spark, tmp_path):
    late = {**TRANSACTION, "transaction_id": "TXN000000000002", "ingested_at": TRANSACTION["ingested_at"].replace(month=5)}
    source = write_bank(spark, tmp_path, transactions=[TRANSACTION, late])
    rows = {(r["publication"], r["table_name"]): (r["row_count"], r["transaction_total"]) for r in queries.release_marts(spark, source).collect()}
    assert {rows[p, name] for p in (1, 2) for name in wh.MART_TABLES} == {(1, 1)}
    assert {rows[3, name] for name in wh.MART_TABLES} == {(1, 2)}


FAULTS = {
    "score": {"customers": [{**CUSTOMER, "credit_score": 900}]},
    "future": {"transactions": [{**TRANSACTION, "transaction_date": date(2024, 7, 2)}]},
}


@pytest.mark.parametrize("fault", FAULTS)
def test_each_one_off_check_blocks_publication_by_itself(spark, tmp_path, fault):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def publish(**tables):
        run = wh.WarehouseRun.open(spark, write_bank(spark, tmp_path, **tables), queries.REPORTING_RUN)
        return {(r["published"], r["blocking_checks"]) for r in wh.publish_if_valid(run, warehouse).collect()}

    assert publish() == {(True, 0)}
    before = warehouse.published()
    assert publish(**FAULTS[fault]) == {(False, 1)}
    assert warehouse.published() == before


def test_the_report_tells_checks_on_one_column_apart(spark, tmp_path):
    source = write_bank(spark, tmp_path, transactions=[{**TRANSACTION, "amount": Decimal("-1.00")}], accounts=[{**ACCOUNT, "customer_id": None}])
    report = {(r["check_name"], r["table_name"], r["column_name"]): r["failures"] for r in queries.quality_report(spark, source).collect()}
    assert len(report) == 65
    assert report["check_positive_amounts", "stg_transactions", "amount"] == 1 and report["check_not_null", "stg_transactions", "amount"] == 0
    assert report["check_orphaned_accounts", "check_orphaned_accounts", None] == 1
