"""Merged drop files, repaired dates, loaded CSV files and monthly statements."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerflow.operators import current, statements
from ledgerflow.operators.incremental import PartitionedTable
from ledgerflow.plans import queries, refresh, repair, seeds
from ledgerflow.sources.schemas import ACCOUNTS
from ledgerflow.sources.storage import Storage
from ledgerflow.sources.tables import CSV_FORMAT, RawTables, Warehouse, load_csv
from tests.bank import ACCOUNT, TRANSACTION, write_bank


def _files(spark, path: str) -> dict[str, list[str]]:
    storage = Storage(spark)
    return {p: [f for f in storage.list_names(f"{path}/{p}") if f.endswith(".parquet")] for p in storage.list_names(path) if "=" in p}


def test_merging_touches_only_changed_buckets_and_never_goes_back(spark, tmp_path):
    source = write_bank(spark, tmp_path, transactions=[{**TRANSACTION, "transaction_id": f"TXN{i:012d}"} for i in range(40)])
    first = current.in_buckets(current.current_from_log(RawTables(spark, source).transactions), 8)
    table = PartitionedTable(spark, f"{tmp_path}/current", first.schema, "bucket")
    table.overwrite(first)

    def feed(*rows):
        names = [*current.FIELDS, "file_name", "line_number"]
        schema = first.schema.fields
        full = [(i, None, None, amount, None, None, None, None, file, line) for i, amount, file, line in rows]
        return spark.createDataFrame(full, type(first.schema)([next(f for f in schema if f.name == n) for n in names]))

    later = feed(("TXN000000000003", Decimal("7.00"), "b.csv", 2), ("TXN000000000003", Decimal("6.00"), "a.csv", 9), (None, Decimal("1.00"), "b.csv", 3))
    before = _files(spark, table.path)
    assert current.merge_files(table, later, 8) == "merged"
    row = table.read().where("transaction_id = 'TXN000000000003'").collect()
    assert [(r["amount"], r["account_id"], r["file_name"]) for r in row] == [(Decimal("7.00"), None, "b.csv")]
    after = _files(spark, table.path)
    assert sum(before[p] != after[p] for p in before) == 1 and table.read().count() == 40
    assert current.merge_files(table, later, 8) == "skipped"
    assert current.merge_files(table, feed(("TXN000000000003", Decimal("5.00"), "a.csv", 10)), 8) == "skipped"
    assert _files(spark, table.path) == after


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_a_repair_leaves_the_right_fact_and_other_files(spark, request, tmp_path, folder):
    raw = RawTables(spark, request.getfixturevalue(folder))
    batches = refresh.batch_days(raw.transactions)
    rows = refresh.activity_with_load_day(raw, refresh.batch_context(batches[-1]))
    table = refresh.fact_table(spark, Warehouse(spark, str(tmp_path)), "fact")
    table.overwrite(refresh.replay_fact(spark, rows, batches, batches[-1]))
    right = queries._run(spark, raw.source_dir).fact.where(f"transaction_date <= '{batches[-1]}'")
    extra = table.read().limit(1).selectExpr("* EXCEPT (transaction_date)", "DATE'2019-01-01' AS transaction_date")
    table.replace_partitions(extra)
    before = _files(spark, table.path)
    report = {r["transaction_date"]: r for r in repair.repair(table, right).collect()}
    assert (report[date(2019, 1, 1)]["rows_before"], report[date(2019, 1, 1)]["rows_after"]) == (1, 0)
    after = _files(spark, table.path)
    assert {p for p in after if before.get(p) != after[p]} == {f"transaction_date={d}" for d in report}
    plain = [c for c in right.columns if c not in repair.AUDIT]
    stored = table.read().select(plain)
    assert stored.exceptAll(right.select(plain)).isEmpty() and right.select(plain).exceptAll(stored).isEmpty()
    assert repair.repair(table, right).count() == 0


def test_csv_files_keep_all_text(spark, tmp_path):
    odd = ['say "hi"', "back\\slash\\", 'end\\"', "two\nlines", "win\r\nline", " padded ", "NULL", "a,b", "漢字", "", None, '"', "#x", "\t"]
    rows = [{**ACCOUNT, "account_id": f"ACC{i:010d}", "account_type": text} for i, text in enumerate(odd)]
    bank = RawTables(spark, write_bank(spark, tmp_path, accounts=rows))
    for quote_all in (True, False):
        for name, schema in seeds.SEED_SCHEMAS.items():
            bank.table(name).select(*schema.names).write.mode("overwrite").options(**CSV_FORMAT, quoteAll=quote_all).csv(f"{tmp_path}/csv/{name}")
        loaded = load_csv(spark, f"{tmp_path}/csv/accounts", ACCOUNTS).orderBy("account_id").collect()
        assert [r["account_type"] for r in loaded] == [text or None for text in odd]
    figures = {(r["table_name"], r["column_name"]): r for r in seeds.load_seeds(spark, f"{tmp_path}/csv", Warehouse(spark, f"{tmp_path}/wh")).collect()}
    kinds = figures["accounts", "account_type"]
    assert (kinds["row_count"], kinds["null_count"], kinds["min_value"], kinds["total_chars"]) == (14, 2, "\t", sum(len(t or "") for t in odd))
    assert figures["transactions", "amount"]["max_value"] == "20.00" and figures["transactions", "amount"]["total_chars"] is None
    assert spark.table("bronze.accounts").count() == 14


def test_idle_months_carry_the_balance(spark, tmp_path):
    def row(n, day, amount, kind, status="completed", loaded=2):
        return {**TRANSACTION, "transaction_id": f"TXN{n:012d}", "transaction_date": day, "amount": Decimal(amount), "transaction_type": kind,
                "status": status, "ingested_at": TRANSACTION["ingested_at"].replace(day=loaded)}

    rows = [row(1, date(2023, 11, 5), "100.00", "credit"), row(2, date(2024, 1, 31), "30.00", "debit", "pending"),
            row(2, date(2024, 1, 31), "30.00", "debit", loaded=3), row(3, date(2024, 3, 1), "1000.00", "transfer"),
            row(4, date(2024, 3, 9), "9.00", "credit", "failed"), row(5, date(2024, 5, 1), "5.00", "credit")]
    raw = RawTables(spark, write_bank(spark, tmp_path, transactions=rows, accounts=[ACCOUNT, {**ACCOUNT, "account_id": "ACC0000000002"}]))
    result = statements.monthly_statements(raw.transactions, raw.accounts, date(2024, 1, 1), date(2024, 3, 1)).orderBy("account_id", "month_start").collect()
    assert [(int(r["opening_net_change"]), int(r["closing_net_change"]), r["transaction_count"], float(r["total_fees"])) for r in result] == [
        (100, 70, 1, 0.3), (70, 70, 0, 0.0), (70, 70, 1, 5.0), (0, 0, 0, 0.0), (0, 0, 0, 0.0), (0, 0, 0, 0.0)]
