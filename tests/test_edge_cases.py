"""Edge cases on rows built by the tests (all names, ids and e-mails are
made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal


from tests.fixtures import codes, write_tables
from woodshop import jobs
from woodshop.functions import allocation
from woodshop.functions import expr as E
from woodshop.operators import production_requests
from woodshop.plans import appliers
from woodshop.sources.storage import materialize
from woodshop.sources.tables import Tables

AS_OF = "2025-06-30 12:00:00"
D = dt.date
TS = dt.datetime


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _req(i, at, action, **args):
    return {"request_id": i, "requested_at": at, "action": action, "args": json.dumps(args)}


SUPPLIERS = codes("supplier", (1, "Alpha Sp.j."), detail="a@x.example")
PARTS = [{"part_id": 10, "part_name": "board", "category_id": 1,
          "stock": {"available_units": 5, "min_units": 5, "max_units": 100}}]


def test_due_today_is_late_in_delays_but_not_in_supplier_summary(spark):
    folder = write_tables(
        spark, code_lists=SUPPLIERS, part_master=PARTS,
        supplier_offers=[{"offer_id": 1, "supplier_id": 1, "part_id": 10, "price": Decimal("2.5"), "delivery_days": 10}],
        part_purchases=[{"order_part_id": 7, "offer_id": 1, "order_date": D(2025, 6, 20), "pack_quantity": 2}],
    )
    late = jobs.delivery_delays(spark, folder, as_of=AS_OF)
    assert _rows(late, "order_part_id", "delay_days", "delay_type") == [(7, 0, "Zaległe (nie dostarczone)")]
    summary = jobs.supplier_summary(spark, folder, as_of=AS_OF)
    assert _rows(summary, "total_orders", "delayed_orders_count", "total_value") == [(1, 0, Decimal("5.00"))]


def test_offer_arriving_on_deadline_day_after_midnight_is_rejected(spark):
    folder = write_tables(
        spark, code_lists=SUPPLIERS, part_master=PARTS,
        supplier_offers=[{"offer_id": 1, "supplier_id": 1, "part_id": 10, "delivery_days": 5},
                         {"offer_id": 2, "supplier_id": 1, "part_id": 10, "delivery_days": 4}],
    )
    got = jobs.part_offers_by_deadline(spark, folder, as_of=AS_OF, deadline="2025-07-05")
    assert _rows(got, "offer_id") == [(2,)]


def test_contact_book_names_and_types(spark):
    folder = write_tables(spark, customer_accounts=[
        {"client_id": 1, "email": "c1@x.example", "company_name": "Firm A"},
        {"client_id": 2, "email": "c2@x.example", "first_name": "Ola", "last_name": None},
        {"client_id": 3, "email": "c3@x.example"},
    ])
    got = jobs.client_contact_book(spark, folder)
    assert _rows(got, "client_id", "client_display_name", "client_type") == [
        (1, "Firm A", "Firma"), (2, None, "Indywidualny"), (3, None, "Indywidualny")]


def test_stock_alert_order(spark):
    folder = write_tables(spark, product_master=[
        {"product_id": 1, "product_name": "a", "stock": {"available_units": 0, "min_units": 0, "max_units": 9}},
        {"product_id": 2, "product_name": "b", "stock": {"available_units": 0, "min_units": 5, "max_units": 9}},
        {"product_id": 3, "product_name": "c", "stock": {"available_units": 7, "min_units": None, "max_units": 9}},
    ])
    got = jobs.product_stock_status(spark, folder)
    assert _rows(got, "product_id", "stock_alert") == [
        (1, "BRAK NA STANIE"), (2, "UWAGA: Poniżej minimum!"), (3, "Stan OK")]


def test_leave_starting_today_is_not_the_next_leave_after_midnight(spark):
    folder = write_tables(
        spark, code_lists=codes("role", (1, "Lead")),
        staff_members=[{"employee_id": 1, "first_name": "A", "last_name": "B", "role_id": 1, "email": "e@x.example",
                        "leaves": [{"start_date": D(2025, 6, 30), "end_date": D(2025, 7, 2)},
                                   {"start_date": D(2025, 7, 10), "end_date": D(2025, 7, 11)}]}],
    )
    got = jobs.employee_availability(spark, folder, as_of=AS_OF)
    assert _rows(got, "employee_id", "next_time_off", "current_state") == [(1, D(2025, 7, 10), "Dostępny teraz")]


def test_vat_on_last_day_after_midnight_and_overlapping_periods(spark):
    folder = write_tables(
        spark,
        code_lists=codes("order_status", (1, "In production")) + [
            {"list_name": "vat", "code_id": 1, "code_name": "23%", "rate": Decimal("0.23")}],
        product_master=[
            {"product_id": 1, "product_name": "p", "vat_periods": [{"vat_id": 1, "start_date": D(2024, 1, 1), "end_date": D(2024, 3, 1)}]},
            {"product_id": 2, "product_name": "q", "vat_periods": [{"vat_id": 1, "start_date": D(2024, 1, 1), "end_date": None},
                                                                   {"vat_id": 1, "start_date": D(2024, 2, 1), "end_date": None}]},
        ],
        furniture_orders=[{"order_id": 1, "client_id": 1, "order_date": TS(2024, 3, 1, 10, 0), "payments": []},
                          {"order_id": 2, "client_id": 1, "order_date": TS(2024, 3, 1, 0, 0), "payments": []}],
        order_lines=[{"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "unit_price": Decimal("100")},
                     {"item_id": 2, "order_id": 2, "product_id": 2, "quantity": 1, "unit_price": Decimal("100")}],
        status_history=[{"row_id": 1, "track": "order", "subject_id": 1, "status_id": 1, "start_date": TS(2024, 3, 1),
                         "planned_end_date": TS(2024, 3, 9), "recorded_at": TS(2024, 3, 1)},
                        {"row_id": 2, "track": "order", "subject_id": 2, "status_id": 1, "start_date": TS(2024, 3, 1),
                         "planned_end_date": TS(2024, 3, 9), "recorded_at": TS(2024, 3, 1)}],
    )
    got = jobs.order_financial_summary(spark, folder)
    assert _rows(got, "order_id", "total_net_value", "total_gross_value") == [
        (1, Decimal("100.00"), Decimal("100.00")), (2, Decimal("200.00"), Decimal("246.00"))]


def test_day_without_completions(spark):
    folder = write_tables(
        spark,
        furniture_orders=[{"order_id": 1, "client_id": 1, "order_date": TS(2024, 5, 1), "payments": []}],
        order_lines=[{"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal("10")}],
    )
    got = jobs.daily_order_stats(spark, folder)
    assert _rows(got, "report_date", "total_orders_placed", "value_placed_today", "orders_completed_today",
                 "value_completed_today") == [(D(2024, 5, 1), 1, Decimal("20.00"), 0, None)]


def test_us_weeks(spark):
    df = spark.createDataFrame([(D(2023, 1, 1),), (D(2023, 1, 7),), (D(2023, 1, 8),), (D(2024, 12, 29),),
                                (D(2024, 12, 31),)], "d date")
    assert [r[0] for r in df.select(E.us_week("d")).collect()] == [1, 1, 2, 53, 53]


def test_part_order_proposals_ties_and_blocks(spark):
    parts = [{"part_id": p, "part_name": f"p{p}", "category_id": 1,
              "stock": {"available_units": 5, "min_units": 5, "max_units": 100}} for p in (1, 2, 3)]
    folder = write_tables(
        spark, part_master=parts,
        supplier_offers=[
            {"offer_id": 11, "supplier_id": 1, "part_id": 1, "price": Decimal("2"), "delivery_days": 9, "pack_size": 10},
            {"offer_id": 12, "supplier_id": 2, "part_id": 1, "price": Decimal("2"), "delivery_days": 3, "pack_size": 10},
            {"offer_id": 13, "supplier_id": 3, "part_id": 1, "price": Decimal("2"), "delivery_days": 3, "pack_size": 10},
            {"offer_id": 21, "supplier_id": 1, "part_id": 2, "price": Decimal("1"), "delivery_days": 1},
        ],
        part_purchases=[{"order_part_id": 1, "offer_id": 21, "order_date": D(2025, 6, 1), "pack_quantity": 1}],
    )
    got = jobs.auto_part_orders(spark, folder, as_of=AS_OF)
    # part 1: tie on price, lower days, then lower offer id; 75 units in packs of 10;
    # part 2 has an open purchase; part 3 has no offer.
    assert _rows(got, "part_id", "offer_id", "packs", "units_ordered") == [(1, 12, 8, 80)]


def test_purchase_capacity_in_request_order(spark):
    folder = write_tables(
        spark, part_master=[{"part_id": 1, "part_name": "p", "category_id": 1,
                             "stock": {"available_units": 40, "min_units": 0, "max_units": 100}}],
        supplier_offers=[{"offer_id": 5, "supplier_id": 1, "part_id": 1, "pack_size": 10}],
        part_purchases=[{"order_part_id": 1, "offer_id": 5, "order_date": D(2025, 1, 1), "pack_quantity": 2}],
        change_requests=[_req(1, TS(2025, 2, 1), "place_part_order", offer_id=5, packs=3),
                         _req(2, TS(2025, 2, 2), "place_part_order", offer_id=5, packs=5),
                         _req(3, TS(2025, 2, 3), "place_part_order", offer_id="5", packs="1")],
    )
    got = jobs.place_part_orders(spark, folder)
    assert _rows(got, "request_id", "outcome") == [(1, "accepted"), (2, "no_space"), (3, "accepted")]


def test_leave_touching_another_on_one_day_overlaps(spark):
    folder = write_tables(
        spark, staff_members=[{"employee_id": 1, "first_name": "A", "last_name": "B",
                               "leaves": [{"start_date": D(2025, 3, 1), "end_date": D(2025, 3, 5)}]}],
        change_requests=[_req(1, TS(2025, 2, 1), "add_time_off", employee_id=1, start="2025-03-05", end="2025-03-07"),
                         _req(2, TS(2025, 2, 2), "add_time_off", employee_id=1, start="2025-03-06", end="2025-03-08"),
                         _req(3, TS(2025, 2, 3), "add_time_off", employee_id=1, start="2025-03-08", end="2025-03-09"),
                         _req(4, TS(2025, 2, 4), "add_time_off", employee_id=1, start="2025-03-12", end="2025-03-10")],
    )
    got = jobs.time_off_requests(spark, folder)
    assert _rows(got, "request_id", "outcome") == [
        (1, "overlap"), (2, "accepted"), (3, "overlap"), (4, "end_before_start")]


def test_overflow_split_and_no_space(spark):
    folder = write_tables(
        spark,
        product_master=[{"product_id": 1, "product_name": "p", "base_price": Decimal("9.5"),
                         "stock": {"available_units": 2, "min_units": 0, "max_units": 10}},
                        {"product_id": 2, "product_name": "q", "base_price": Decimal("1"),
                         "stock": {"available_units": 9, "min_units": 0, "max_units": 10}}],
        furniture_orders=[{"order_id": 1, "client_id": 1, "order_date": TS(2025, 1, 1), "payments": []}],
        change_requests=[_req(1, TS(2025, 2, 1), "add_order_line", order_id=1, product_id=1, quantity=16),
                         _req(2, TS(2025, 2, 2), "add_order_line", order_id=1, product_id=2, quantity=3)],
    )
    got = jobs.order_line_overflow(spark, folder)
    assert _rows(got, "request_id", "outcome", "space", "in_order", "new_orders", "unit_price") == [
        (1, "accepted", 7, 7, 2, Decimal("9.5000")), (2, "no_space", 0, None, None, None)]


def test_status_change_refusals(spark):
    folder = write_tables(
        spark, code_lists=codes("order_status", (1, "In production"), (5, "Completed"), (6, "On hold")),
        furniture_orders=[{"order_id": 1, "client_id": 1, "order_date": TS(2025, 1, 1), "payments": []}],
        status_history=[{"row_id": 1, "track": "order", "subject_id": 1, "status_id": 1, "start_date": TS(2025, 1, 1),
                         "planned_end_date": TS(2025, 3, 1), "recorded_at": TS(2025, 1, 1)}],
        change_requests=[_req(1, TS(2025, 2, 1), "set_order_status", order_id=1, status=2),
                         _req(2, TS(2025, 2, 2), "set_order_status", order_id=1, status=1),
                         _req(3, TS(2025, 2, 3), "set_order_status", order_id=1, status=" on HOLD "),
                         _req(4, TS(2025, 2, 4), "set_order_status", order_id=1, status="6"),
                         _req(5, TS(2025, 2, 5), "set_order_status", order_id=9, status=5)],
    )
    got = jobs.order_status_changes(spark, folder)
    assert _rows(got, "request_id", "status_id", "outcome") == [
        (1, None, "bad_status"), (2, 1, "collision"), (3, 6, "accepted"), (4, 6, "collision"), (5, 5, "unknown_order")]


def test_two_orders_competing_for_the_last_unit(spark):
    folder = write_tables(
        spark, product_master=[{"product_id": 1, "product_name": "p", "stock": {"available_units": 1, "min_units": 0, "max_units": 9}}],
        order_lines=[{"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1},
                     {"item_id": 2, "order_id": 2, "product_id": 1, "quantity": 1}],
        change_requests=[_req(1, TS(2025, 2, 2), "confirm_order", order_id=2),
                         _req(2, TS(2025, 2, 3), "confirm_order", order_id=1),
                         _req(3, TS(2025, 2, 4), "confirm_order", order_id=3)],
    )
    got = jobs.confirm_orders(spark, folder)
    assert _rows(got, "request_id", "outcome") == [(1, "accepted"), (2, "stock_short"), (3, "empty_order")]


def test_suspended_production_counts_as_started(spark):
    folder = write_tables(
        spark, product_master=[{"product_id": 1, "product_name": "p", "needed_hours": 30, "recipe": []}],
        production_runs=[{"production_id": 1, "product_id": 1, "quantity": 2, "supervisor_id": 1, "crew": []},
                         {"production_id": 2, "product_id": 1, "quantity": 2, "supervisor_id": 1, "crew": []}],
        status_history=[{"row_id": 1, "track": "production", "subject_id": 1, "status_id": 4, "start_date": TS(2025, 1, 1),
                         "planned_end_date": TS(2025, 3, 1), "recorded_at": TS(2025, 1, 1)}],
        change_requests=[_req(1, TS(2025, 2, 1, 8), "start_production", production_id=1),
                         _req(2, TS(2025, 2, 1, 9), "start_production", production_id=2),
                         _req(3, TS(2025, 2, 1, 10), "start_production", production_id=2)],
    )
    got = jobs.start_productions(spark, folder)
    assert _rows(got, "request_id", "outcome", "planned_end_date") == [
        (1, "already_started", None), (2, "accepted", TS(2025, 2, 4, 9)), (3, "already_started", None)]


def test_production_starts_stay_off_the_driver(spark, monkeypatch):
    """Parts, products and requests are joined where they are, however small their files."""
    plans = []

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(allocation, "materialize", kept)
    monkeypatch.setattr(production_requests, "materialize", kept)
    t = Tables(spark, write_tables(
        spark, product_master=[{"product_id": 1, "needed_hours": 30, "recipe": [(1, 2)]}],
        part_master=[{"part_id": 1, "stock": (5, 0, 9)}],
        production_runs=[{"production_id": i, "product_id": 1, "quantity": 2, "supervisor_id": 1, "crew": []} for i in (1, 2)],
        change_requests=[_req(i, TS(2025, 2, i, 8), "start_production", production_id=i) for i in (1, 2)],
    ))
    outcomes = kept(production_requests.start_productions(t), "outcomes")
    tables = {name: kept(df, name) for name, df in appliers.productions_started(t, outcomes).items()}
    assert _rows(outcomes, "request_id", "outcome") == [(1, "accepted"), (2, "parts_short")]
    assert tables["part_master"].first().stock.available_units == 1
    assert len(plans) == 5 and not [p for p in plans if "Broadcast" in p]


def test_value_checks_and_overlaps(spark):
    folder = write_tables(
        spark,
        customer_accounts=[
            {"client_id": 1, "email": "a@b", "phone": "+48x"},
            {"client_id": 2, "email": "ok@mail.example", "phone": "+48123456789"},
            {"client_id": 3, "email": "x@y.z", "phone": "0048 12"},
        ],
        part_purchases=[{"order_part_id": 1, "offer_id": 1, "order_date": D(2025, 1, 5), "pack_quantity": 1},
                        {"order_part_id": 2, "offer_id": 1, "order_date": D(2025, 1, 5), "pack_quantity": 0,
                         "order_delivered": D(2025, 1, 4)}],
        staff_members=[{"employee_id": 1, "email": "e@x.example", "phone": "123", "base_salary": Decimal("1"),
                        "leaves": [{"start_date": D(2025, 3, 1), "end_date": D(2025, 3, 5)},
                                   {"start_date": D(2025, 3, 5), "end_date": D(2025, 3, 6)},
                                   {"start_date": D(2025, 3, 9), "end_date": D(2025, 3, 8)}]}],
        status_history=[
            {"row_id": r, "track": "order", "subject_id": 4, "status_id": 1, "start_date": TS(2025, 1, r),
             "planned_end_date": TS(2025, 2, 1), "recorded_at": TS(2025, 1, r)} for r in (1, 2, 3)
        ],
    )
    checks = _rows(jobs.check_violations(spark, folder), "table_name", "key_text", "column_name")
    assert checks == [
        ("customer_accounts", "1", "email"), ("customer_accounts", "1", "phone"), ("customer_accounts", "3", "phone"),
        ("part_purchases", "2", "order_delivered"), ("part_purchases", "2", "pack_quantity"),
        ("staff_members.leaves", "1|2025-03-09", "end_date"),
    ]
    overlaps = _rows(jobs.interval_overlaps(spark, folder), "kind", "owner_id", "track", "first_start", "second_start")
    assert overlaps == [
        ("leave", 1, None, TS(2025, 3, 1), TS(2025, 3, 5)),
        ("open_status", 4, "order", TS(2025, 1, 1), TS(2025, 1, 2)),
        ("open_status", 4, "order", TS(2025, 1, 1), TS(2025, 1, 3)),
        ("open_status", 4, "order", TS(2025, 1, 2), TS(2025, 1, 3)),
    ]


def test_purchase_history_between_two_days(spark):
    folder = write_tables(
        spark,
        customer_accounts=[{"client_id": 1, "email": "Buyer@X.example"}],
        product_master=[{"product_id": 1, "product_name": "p"}],
        furniture_orders=[{"order_id": o, "client_id": 1, "order_date": TS(2025, 1, d, 15), "payments": []}
                          for o, d in ((1, 5), (2, 10), (3, 20))],
        order_lines=[{"item_id": o, "order_id": o, "product_id": 1, "quantity": 1, "unit_price": Decimal("2.345")}
                     for o in (1, 2, 3)],
    )
    got = jobs.client_purchase_history(spark, folder, as_of=AS_OF, client_info=" buyer@x.EXAMPLE ",
                                       date_from="2025-01-05", date_to="2025-01-10")
    assert _rows(got, "order_id", "unit_price", "final_line_value") == [
        (1, Decimal("2.35"), Decimal("2.35")), (2, Decimal("2.35"), Decimal("2.35"))]


def test_order_and_payment_upserts_write_the_new_rows(spark):
    import tempfile

    from woodshop.plans import runs
    from woodshop.sources import storage

    folder = write_tables(
        spark,
        code_lists=codes("shipper", (1, "Trans A"), (2, "Trans B")),
        customer_accounts=[{"client_id": 5, "email": "c@x.example"}],
        staff_members=[{"employee_id": 9, "first_name": "S", "last_name": "V"}],
        furniture_orders=[{"order_id": 1, "client_id": 5, "shipper_id": 1, "order_date": TS(2025, 1, 1),
                           "delivery_city": "Old", "supervisor_id": 9,
                           "payments": [{"payment_id": 10, "amount": Decimal("5"), "payment_date": TS(2025, 1, 2)}]}],
        change_requests=[
            _req(1, TS(2025, 2, 1), "upsert_order", order_id=1, shipper_id=2),
            _req(2, TS(2025, 2, 2), "upsert_order", order_id=1, delivery_city="New"),
            _req(3, TS(2025, 2, 3), "upsert_order", client_id=5, shipper_id=1, supervisor_id=9, delivery_city="Far"),
            _req(4, TS(2025, 2, 4), "upsert_payment", payment_id=10, amount="7.50"),
            _req(5, TS(2025, 2, 5), "upsert_payment", order_id=1, amount="3"),
        ],
    )
    root = tempfile.mkdtemp(prefix="run-")
    runs.run_request_job(spark, folder, "upsert_orders", root=root)
    orders = spark.read.parquet(f"{storage.latest(spark, root)}/furniture_orders")
    assert _rows(orders, "order_id", "shipper_id", "delivery_city", "order_discount", "order_date") == [
        (1, 2, "New", None, TS(2025, 1, 1)), (4, 1, "Far", Decimal("0.00"), TS(2025, 2, 3))]
    root = tempfile.mkdtemp(prefix="run-")
    runs.run_request_job(spark, folder, "upsert_payments", root=root)
    pays = spark.read.parquet(f"{storage.latest(spark, root)}/furniture_orders").selectExpr("order_id", "inline(payments)")
    assert _rows(pays, "order_id", "payment_id", "amount", "payment_date") == [
        (1, 10, Decimal("7.5000"), TS(2025, 2, 4)), (1, 15, Decimal("3.0000"), TS(2025, 2, 5))]
