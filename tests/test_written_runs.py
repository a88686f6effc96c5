"""Runs that write many tables: snapshot, quality audit, nightly reports and the
replenishment cycle. Rows made for the tests are made up."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tests.fixtures import codes, write_tables
from woodshop import jobs
from woodshop.operators import quality, reactions
from woodshop.plans import cycles, nightly, runs, snapshot
from woodshop.sources import storage
from woodshop.sources.schemas import TABLE_NAMES
from woodshop.sources.tables import Tables

AS_OF = "2025-06-30 12:00:00"


def test_snapshot_drops_repeats_and_fills_defaults(spark):
    line = {"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1}
    folder = write_tables(
        spark, order_lines=[line, line, {**line, "quantity": 2}], staff_members=[{"employee_id": 1, "leaves": []}],
        supplier_offers=[{"offer_id": 1}], part_master=[{"part_id": 1, "part_name": " Ż "}], product_master=[{"product_id": 1}],
        furniture_orders=[{"order_id": 1, "payments": [(1, Decimal(2), None)]}] * 2,
    )
    root = tempfile.mkdtemp(prefix="run-")
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in snapshot.load_raw_snapshot(spark, folder, root).collect()}
    assert set(counts) == set(TABLE_NAMES)
    assert counts["order_lines"] == (3, 2) and counts["furniture_orders"] == (2, 1) and counts["code_lists"] == (0, 0)

    def first(name):
        return spark.read.parquet(f"{storage.latest(spark, root)}/{name}").first()

    assert (first("staff_members").is_active, first("supplier_offers").pack_size, first("product_master").is_active) == (True, 1, True)
    assert (first("part_master").unit_space_needed, first("part_master").part_name) == (1, " Ż ")
    assert first("furniture_orders").order_discount == 0 and first("supplier_offers").price is None


def test_snapshot_refuses_other_schemas(spark):
    folder = write_tables(spark)
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/code_lists.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.load_raw_snapshot(spark, folder, root)
    assert storage.latest(spark, root) is None


def test_nulls_and_long_texts_are_found(spark):
    offer = {"offer_id": 1, "supplier_id": 1, "part_id": 1, "delivery_days": 1}
    folder = write_tables(
        spark, supplier_offers=[offer], code_lists=codes("order_status", (1, "x" * 31), (2, "x" * 30)),
        part_master=[{"part_id": 1, "part_name": "p" * 256, "category_id": 1}] * 2,
        production_runs=[{"production_id": 1, "product_id": 1, "quantity": 1, "supervisor_id": 1, "crew": [(None, 1)]}],
    )
    got = {tuple(r) for r in quality.null_length_violations(Tables(spark, folder)).collect()}
    assert got == {
        ("supplier_offers", "1", "price", "null", None), ("code_lists", "order_status|1", "code_name", "too_long", 31),
        ("part_master", "1", "part_name", "too_long", 256), ("production_runs.crew", "1", "employee_id", "null", None),
    }


def test_audit_counts_the_rows_of_each_rule(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    got = {(r.table_name, r.rule): r.violations for r in runs.run_quality_audit(spark, sf0001, root).collect()}
    want = Counter()
    for rule, report in (("pk", jobs.pk_violations), ("fk", jobs.fk_violations), ("unique", jobs.unique_violations)):
        for r in report(spark, sf0001).collect():
            want[r.table_name, rule] += r.rows
    for r in jobs.check_violations(spark, sf0001).collect():
        want[r.table_name, "check"] += 1
    for r in jobs.interval_overlaps(spark, sf0001).collect():
        want[quality.OVERLAP_TABLE[r.kind], "overlap"] += 1
    assert got == want and len(got) > 5
    assert spark.read.parquet(f"{storage.latest(spark, root)}/null_length").count() > 0


def test_nightly_reports_are_written_in_full(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    got = {r.report: r.rows for r in nightly.nightly_report_run(spark, sf0001, AS_OF, root).collect()}
    assert len(got) == 12 and got["delivery_delays"] == jobs.delivery_delays(spark, sf0001, AS_OF).count()
    written = spark.read.parquet(f"{storage.latest(spark, root)}/order_financial_summary")
    assert written.count() == got["order_financial_summary"] == jobs.order_financial_summary(spark, sf0001).count()


def test_replenishment_orders_from_the_stock_after_deliveries(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    got = cycles.replenishment_cycle(spark, sf0001, AS_OF, root).collect()
    t, version = Tables(spark, sf0001), storage.latest(spark, root)
    parts, purchases = reactions.apply_deliveries(t)
    want = reactions.auto_part_orders(t.with_frames(part_master=parts, part_purchases=purchases), AS_OF).collect()
    assert sorted(got) == sorted(want) and got
    assert sorted(spark.read.parquet(f"{version}/part_master").collect(), key=str) == sorted(parts.collect(), key=str)
    bought = spark.read.parquet(f"{version}/part_purchases")
    assert bought.count() == t.raw("part_purchases").count() + len(got)
    assert bought.dropDuplicates().groupBy("order_part_id").count().filter("count > 1").isEmpty()


def test_new_suppliers_get_small_ids_whatever_the_request_ids(spark):
    args = '{"company_name": "%s", "email": "%s@wood.example"}'  # made up for the test
    folder = write_tables(
        spark, code_lists=codes("supplier", (7, "Mill"), detail="mill@wood.example"),
        change_requests=[
            {"request_id": 3_000_000_000 + i, "requested_at": dt.datetime(2025, 1, 1 + i // 2), "action": "upsert_supplier",
             "args": args % (name, name)} for i, name in enumerate(("oak", "ash", "elm", "oak"))],
    )
    root = tempfile.mkdtemp(prefix="run-")
    assert runs.run_request_job(spark, folder, "upsert_suppliers", root).count() == 4
    written = spark.read.parquet(f"{storage.latest(spark, root)}/code_lists").select("code_id", "code_name")
    assert {tuple(r) for r in written.collect()} == {(7, "Mill"), (8, "oak"), (9, "ash"), (10, "elm")}


def test_key_report_reads_only_suspects_in_full(spark):
    line = {"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1}
    folder = write_tables(
        spark, order_lines=[line, line, {**line, "quantity": 2}, {**line, "item_id": 2}],
        production_runs=[{"production_id": 1, "product_id": 1, "crew": [(None, 1), (None, 2), (3, 1)]}],
    )
    got = jobs.pk_violations(spark, folder)
    assert {tuple(r) for r in got.collect()} == {("order_lines", "1", 2), ("production_runs.crew", "1", 2)}
    assert "LeftSemi" in got._jdf.queryExecution().toString()


def test_reference_report_knows_what_is_missing_before_it_reads_rows_in_full(spark):
    line = {"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1}
    folder = write_tables(
        spark, order_lines=[line, line, {**line, "quantity": 2}, {**line, "item_id": 2}], product_master=[{"product_id": 1}],
        production_runs=[{"production_id": 1, "product_id": 1, "crew": [(None, 1), (None, 2), (3, 1)]}],
    )
    got = jobs.fk_violations(spark, folder)
    assert {tuple(r) for r in got.collect()} == {("order_lines", "order_id", 1, 3), ("production_runs", "crew.employee_id", 3, 1)}
    assert "LeftAnti" not in got._jdf.queryExecution().toString()
