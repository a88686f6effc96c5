"""The consistent copy: what is set aside and why, and that nothing more is on
a second run. All rows are made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests.fixtures import codes, write_tables
from woodshop.plans.consistent import _broken, publish_consistent_tables
from woodshop.sources import storage
from woodshop.sources.tables import Tables

DAY = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 1, 9)


def staff(i, boss=None, **more):
    return {"employee_id": i, "supervisor_id": boss, "base_salary": Decimal(1), "role_id": 1, "leaves": [], "email": "none", **more}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(
        spark,
        code_lists=codes("role", (1, "Joiner")) + codes("shipper", (1, "Van")) + codes("order_status", (1, "Waiting"))
        + codes("product_category", (1, "Tables")) + codes("part_category", (1, "Wood")) + codes("supplier", (1, "Mill"))
        + codes("production_status", (1, "Planned")) + codes("vat", (1, "Full"), (1, "Half")),
        staff_members=[
            # 1 and 2 lead each other; 3 has no known boss, so 4 and 5 fall with 3; 6 has a bad salary and leads 7
            staff(1, 2), staff(2, 1), staff(3, 99), staff(4, 3), staff(5, 4), staff(6, None, base_salary=Decimal(-1)), staff(7, 6),
            staff(8, 8, leaves=[(DAY.date(), LATER.date(), "rest"), (LATER.date(), DAY.date(), "bad"), (DAY.date(), LATER.date(), "rest")]),
            staff(5, 1),
        ],
        customer_accounts=[{"client_id": 1}, {"client_id": 2}],
        furniture_orders=[
            {"order_id": 1, "client_id": 1, "shipper_id": 1, "supervisor_id": 1, "order_date": DAY, "payments": [(1, Decimal(5), DAY), (2, Decimal(-5), DAY)]},
            {"order_id": 1, "client_id": 1, "shipper_id": 1, "supervisor_id": 1, "order_date": DAY, "payments": [(1, Decimal(5), DAY), (2, Decimal(-5), DAY)]},
            {"order_id": 2, "client_id": 1, "shipper_id": 1, "supervisor_id": 7, "order_date": DAY, "payments": [(3, Decimal(5), DAY)]},
        ],
        part_master=[{"part_id": 1, "category_id": 1}, {"part_id": 2, "category_id": 7}],
        product_master=[{"product_id": 1, "category_id": 1, "needed_hours": 1, "recipe": [(1, 2), (2, 2), (1, 2)],
                         "vat_periods": [(1, DAY.date(), None)]}],
        supplier_offers=[{"offer_id": 1, "supplier_id": 1, "part_id": 1}, {"offer_id": 2, "supplier_id": 1, "part_id": 2}],
        part_purchases=[{"order_part_id": 1, "offer_id": 2, "pack_quantity": 1}, {"order_part_id": 2, "offer_id": 1, "pack_quantity": 0}],
        production_runs=[{"production_id": 1, "product_id": 1, "quantity": 1, "supervisor_id": 8, "crew": [(4, 1), (8, 1)]}],
        order_lines=[{"item_id": 1, "order_id": 2, "product_id": 1, "quantity": 1}, {"item_id": 2, "order_id": 1, "product_id": 1, "quantity": 1}],
        status_history=[
            {"row_id": 1, "track": "order", "subject_id": 2, "status_id": 1, "start_date": DAY, "planned_end_date": LATER},
            {"row_id": 2, "track": "production", "subject_id": 1, "status_id": 1, "start_date": DAY, "planned_end_date": LATER},
        ],
    )


def test_rejections_spread_along_references(spark, folder):
    root = tempfile.mkdtemp(prefix="run-")
    got = {(r.table_name, r.key_text): r.reason for r in publish_consistent_tables(spark, folder, root).collect()}
    assert got == {
        ("code_lists", "vat|1"): "key",
        ("staff_members", "3"): "reference", ("staff_members", "4"): "reference", ("staff_members", "5"): "key",
        ("staff_members", "6"): "check", ("staff_members", "7"): "reference",
        ("staff_members.leaves", "8|2025-01-09"): "check",
        ("furniture_orders", "2"): "reference", ("furniture_orders.payments", "2"): "check",
        ("furniture_orders.payments", "3"): "parent",
        ("part_master", "2"): "reference", ("product_master.recipe", "1|2"): "reference",
        ("product_master.vat_periods", "1|1|2025-01-01"): "reference",
        ("supplier_offers", "2"): "reference", ("part_purchases", "1"): "reference", ("part_purchases", "2"): "check",
        ("production_runs.crew", "1|4"): "reference", ("order_lines", "1"): "reference", ("status_history", "1"): "reference",
    }
    kept = Tables(spark, storage.latest(spark, root))
    order = kept.raw("furniture_orders").collect()
    assert [(r.order_id, [p.payment_id for p in r.payments]) for r in order] == [(1, [1])]
    assert [tuple(x) for x in kept.products.first().recipe] == [(1, 2)]
    assert sorted(r.employee_id for r in kept.staff.collect()) == [1, 2, 8]
    aside = spark.read.parquet(f"{storage.latest(spark, root)}/quarantine/part_purchases")
    assert {(r.order_part_id, r.rejected_for) for r in aside.collect()} == {(1, "reference"), (2, "check")}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_second_run_rejects_nothing(spark, request, tables):
    root = tempfile.mkdtemp(prefix="run-")
    assert publish_consistent_tables(spark, request.getfixturevalue(tables), root).count() > 0
    assert publish_consistent_tables(spark, storage.latest(spark, root), tempfile.mkdtemp(prefix="run-")).count() == 0


def test_faults_are_known_before_rows_are_compared_in_full(spark, folder):
    t = Tables(spark, folder)
    found = _broken(t, t, "staff_members")
    assert {(r.employee_id, r.fault) for r in found.collect()} == {(3, 2), (5, 0), (6, 1)}
    plan = found._jdf.queryExecution().toString()
    assert "LeftSemi" in plan and "LeftAnti" not in plan
