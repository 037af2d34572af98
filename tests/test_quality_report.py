"""The quality report only reads what is published, and checks build only what they read."""

from __future__ import annotations

from ledgerflow.plans import queries
from ledgerflow.plans import warehouse as wh
from ledgerflow.plans.checks import ROW_CHECKS


def test_report_leaves_published_marts_alone(spark, small_dir):
    warehouse = wh.default_warehouse(spark)
    published = {name: warehouse.write(spark.range(3), name) for name in wh.MART_TABLES}
    report = queries.quality_report(spark, small_dir)
    assert report.where("status = 'fail'").count() > 0
    assert {name: df.count() for name, df in published.items()} == dict.fromkeys(wh.MART_TABLES, 3)


def test_customer_check_builds_no_transaction_tables(spark, small_dir):
    run = queries._run(spark, small_dir)
    ROW_CHECKS["check_credit_score_range"](run.tables(), run.ctx)
    assert not {"enriched", "stg_transactions", "activity"} & set(vars(run))
