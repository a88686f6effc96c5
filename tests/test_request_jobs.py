"""The distributed request jobs give the same outcomes as the serial
one-request-at-a-time model, on the regular tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from tests.rowcompare import norm_rows
from tests.serial_model import Model
from woodshop import jobs

CASES = [
    ("adjust_part_stock", ["request_id", "part_id", "change", "stock_after", "outcome"]),
    ("place_part_orders", ["request_id", "offer_id", "part_id", "units", "outcome"]),
    ("time_off_requests", ["request_id", "employee_id", "start_date", "end_date", "reason", "outcome"]),
    ("order_status_changes", ["request_id", "order_id", "status_id", "planned_end_date", "outcome"]),
    ("confirm_orders", ["request_id", "order_id", "outcome"]),
    ("start_productions", ["request_id", "production_id", "planned_end_date", "outcome"]),
    ("finish_productions", ["request_id", "production_id", "final_status", "outcome", "stock_added"]),
    ("crew_changes", ["request_id", "action", "outcome", "crew_size"]),
    ("delete_order_lines", ["request_id", "order_id", "product_id", "lines_deleted"]),
    ("order_line_overflow", ["request_id", "outcome", "space", "in_order", "new_orders", "unit_price"]),
    ("upsert_supplier_offers", ["request_id", "supplier_id", "part_id", "offers_touched", "outcome"]),
    ("upsert_recipes", ["product_id", "part_id", "quantity_needed"]),
    ("dictionary_additions", ["request_id", "list_name", "code_name", "outcome"]),
    ("add_part_types", ["request_id", "part_name", "category_name", "category_created", "outcome"]),
    ("add_clients", ["request_id", "is_company", "display_name", "outcome"]),
    ("update_clients", ["client_id", "email", "phone", "city", "address", "city_code", "company_name", "nip",
                        "first_name", "last_name"]),
    ("vat_changes", ["product_id", "vat_id", "rate", "start_date", "end_date"]),
    ("upsert_shippers", ["request_id", "shipper_id", "outcome"]),
    ("upsert_orders", ["request_id", "order_id", "outcome"]),
    ("upsert_payments", ["request_id", "payment_id", "order_id", "outcome"]),
    ("upsert_productions", ["request_id", "production_id", "outcome"]),
    ("add_employees", ["request_id", "email", "hired_date", "outcome"]),
    ("update_employees", ["employee_id", "is_active", "start_date", "end_date"]),
    ("upsert_products", ["request_id", "product_id", "outcome"]),
    ("upsert_suppliers", ["email_key", "company_name", "suppliers"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,cols", CASES)
def test_same_as_serial_model(spark, name, cols, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = norm_rows(getattr(jobs, name)(spark, folder).select(*cols).collect())
    want = norm_rows(getattr(Model(folder), name)())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:4]} extra {list(extra)[:4]}"
    assert sum(want.values()) > 0
