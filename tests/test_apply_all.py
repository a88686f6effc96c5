"""The whole-log apply on a few made-up requests: one true outcome each, and
tables that show what was accepted."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from tests.fixtures import codes, write_tables
from woodshop.plans.apply_all import apply_change_requests
from woodshop.sources import storage

START = dt.datetime(2025, 6, 1)


def requests(*rows):
    return [{"request_id": i, "requested_at": START + dt.timedelta(hours=i), "action": action, "args": json.dumps(args)}
            for i, (action, args) in enumerate(rows, 1)]


def test_every_request_is_decided_once(spark):
    log = requests(
        ("upsert_supplier", {"company_name": "Mill & Sons", "email": "MILL@wood.example"}),
        ("upsert_supplier", {"company_name": "", "email": "x@wood.example"}),
        ("upsert_shipper", {"company_name": "Fast", "email": "fast@van.example"}),
        ("upsert_shipper", {"company_name": "Faster", "email": "fast@van.example"}),
        ("set_crew", {"production_id": 1, "employee_id": 1, "hours": 2}),
        ("replace_crew", {"production_id": 1, "old_employee_id": 1, "new_employee_id": 2}),
        ("deliver_part_order", {"order_part_id": 1, "delivered": "2025-06-01"}),
        ("deliver_part_order", {"order_part_id": 1, "delivered": "2025-06-01"}),
        ("adjust_part_stock", {"part_id": 1, "change": -14}),
        ("adjust_part_stock", {"part_id": 1, "change": -14}),
        ("update_client", {"client_id": 9, "city": "Oslo"}),
        ("upsert_recipe", {"product_id": 1, "part_id": 1, "quantity": 3}),
        ("fly", {}),
    )
    folder = write_tables(
        spark, change_requests=log,
        code_lists=codes("supplier", (1, "Mill"), detail="mill@wood.example") + codes("shipper", (1, "Van"), detail="van@van.example"),
        staff_members=[{"employee_id": i, "leaves": []} for i in (1, 2)],
        part_master=[{"part_id": 1, "category_id": 1, "stock": (5, 10, 100)}],
        supplier_offers=[{"offer_id": 1, "supplier_id": 1, "part_id": 1, "price": Decimal(1), "delivery_days": 1, "pack_size": 10}],
        part_purchases=[{"order_part_id": 1, "offer_id": 1, "order_date": START.date(), "pack_quantity": 1}],
        product_master=[{"product_id": 1, "needed_hours": 1, "stock": (0, 5, 50), "recipe": [], "vat_periods": []}],
        production_runs=[{"production_id": 1, "product_id": 2, "quantity": 1, "supervisor_id": 1, "crew": []}],
    )
    root = tempfile.mkdtemp(prefix="run-")
    got = {r.request_id: r.outcome for r in apply_change_requests(spark, folder, root).collect()}
    assert [got[i] for i in range(1, len(log) + 1)] == [
        "accepted", "bad_value", "inserted", "updated", "accepted", "accepted", "accepted", "no_open_purchase",
        "accepted", "negative_stock", "unknown_reference", "accepted", "unknown_action",
    ]

    def table(name):
        return spark.read.parquet(f"{storage.latest(spark, root)}/{name}").collect()

    names = {(r.list_name, r.code_name) for r in table("code_lists")}
    assert names == {("supplier", "Mill & Sons"), ("shipper", "Van"), ("shipper", "Faster")}
    assert [(c.employee_id, c.hours_logged) for r in table("production_runs") if r.production_id == 1 for c in r.crew] == [(2, 2)]
    assert table("part_master")[0].stock.available_units == 1
    assert [tuple(e) for e in table("product_master")[0].recipe] == [(1, 3)]
    # one part is left below its minimum and ordered; the product without stock is planned
    assert sorted((r.pack_quantity, r.order_delivered is None) for r in table("part_purchases")) == [(1, False), (8, True)]
    assert [(r.product_id, r.quantity) for r in table("production_runs") if r.production_id != 1] == [(1, 40)]


def test_request_ids_may_be_larger_than_code_ids(spark):
    log = requests(("upsert_supplier", {"company_name": "Oak", "email": "oak@wood.example"}))
    folder = write_tables(spark, change_requests=[{**log[0], "request_id": 3_000_000_000}])
    root = tempfile.mkdtemp(prefix="run-")
    assert [(r.request_id, r.outcome) for r in apply_change_requests(spark, folder, root).collect()] == [(3_000_000_000, "accepted")]
    codes_now = spark.read.parquet(f"{storage.latest(spark, root)}/code_lists").collect()
    assert [(r.list_name, r.code_id, r.code_name) for r in codes_now] == [("supplier", 1, "Oak")]
