"""Runnable jobs: each takes (spark, folder, **parameters) and returns the
result DataFrame over the raw tables in `folder`.

Parameters default to one reporting point so that every report of a run
describes the same moment: noon of the last business day of the extract
(not midnight, so the date-versus-time rules are exercised).
Jobs that decide requests also publish the tables they change (see `plans.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from woodshop.operators import (
    accounts, catalog, clients, costs, demand, orders, planning, production, purchasing, quality, staff, workload,
)
from woodshop.plans import apply_all, consistent, cycles, dated, nightly, runs, snapshot
from woodshop.sources import storage
from woodshop.sources.tables import Tables
from woodshop.streaming import daily_orders as streaming_daily_orders
from woodshop.streaming import order_status as streaming_order_status
from woodshop.streaming import part_stock as streaming_part_stock
from woodshop.streaming import reactions as streaming_reactions

AS_OF = "2025-06-30 12:00:00"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---- purchasing and part stock -------------------------------------------

def part_stock_status(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.part_stock_status(_t(spark, folder))


def supplier_offers_detail(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.supplier_offers_detail(_t(spark, folder))


def part_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.part_order_status(_t(spark, folder))


def delivery_delays(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return purchasing.delivery_delays(_t(spark, folder), as_of)


def supplier_summary(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return purchasing.supplier_summary(_t(spark, folder), as_of)


def part_offers_by_deadline(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            deadline: str | None = "2025-07-15") -> DataFrame:
    return purchasing.part_offers_by_deadline(_t(spark, folder), as_of, deadline)


def supplier_offer_search(spark: SparkSession, folder: str, info: str = "vArNiSh") -> DataFrame:
    return purchasing.supplier_offer_search(_t(spark, folder), info)


def late_part_orders(spark: SparkSession, folder: str, as_of: str = AS_OF,
                     deadline: str | None = "2025-06-20") -> DataFrame:
    return purchasing.late_part_orders(_t(spark, folder), as_of, deadline)


def pending_part_stock(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.pending_part_stock(_t(spark, folder))


def supplier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.supplier_delay_quantiles(_t(spark, folder))


# ---- catalog ---------------------------------------------------------------

def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_performance(_t(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_sales_summary(_t(spark, folder))


def product_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_last_order(_t(spark, folder))


def product_stock_status(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_stock_status(_t(spark, folder))


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_profitability(_t(spark, folder))


def revenue_report(spark: SparkSession, folder: str, year: int = 2024, month: int | None = None,
                   by_categories: bool = True, by_weeks: bool = True) -> DataFrame:
    return catalog.revenue_report(_t(spark, folder), year, month, by_categories, by_weeks)


def recipe_details(spark: SparkSession, folder: str, search: str = "Maple Nightstand FJORA") -> DataFrame:
    return catalog.recipe_details(_t(spark, folder), search)


def product_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_buyer_counts(_t(spark, folder))


# ---- cost reports ------------------------------------------------------------

def cost_profit_report(spark: SparkSession, folder: str, by_category: bool = True, period: int = 2) -> DataFrame:
    return costs.cost_profit_report(_t(spark, folder), by_category, period)


def production_costs(spark: SparkSession, folder: str, by_category: bool = True, period: int = 2) -> DataFrame:
    return costs.production_costs(_t(spark, folder), by_category, period)


def sales_cost_profit_report(spark: SparkSession, folder: str, by_category: bool = True, period: int = 2,
                             hour_price: str = "0") -> DataFrame:
    return costs.sales_cost_profit_report(_t(spark, folder), by_category, period, hour_price)


def parts_cost_report(spark: SparkSession, folder: str, by_category: bool = True, period: int = 2) -> DataFrame:
    return costs.parts_cost_report(_t(spark, folder), by_category, period)


# ---- clients -------------------------------------------------------------------

def client_company_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_company_stats(_t(spark, folder))


def client_individual_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_individual_stats(_t(spark, folder))


def client_contact_book(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_contact_book(_t(spark, folder))


def client_purchase_history(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            client_info: str = "  Kontakt@KALO.example ",
                            date_from: str | None = "2025-01-01", date_to: str | None = None) -> DataFrame:
    return clients.client_purchase_history(_t(spark, folder), as_of, client_info, date_from, date_to)


# ---- staff ---------------------------------------------------------------------

def employee_time_off_days(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_time_off_days(_t(spark, folder))


def current_future_time_offs(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return staff.current_future_time_offs(_t(spark, folder), as_of)


def employee_future_time_offs(spark: SparkSession, folder: str, as_of: str = AS_OF,
                              search: str = " Cwirek.Brzezorek21@STAFF.example") -> DataFrame:
    return staff.employee_future_time_offs(_t(spark, folder), as_of, search)


def employee_availability(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return staff.employee_availability(_t(spark, folder), as_of)


def code_list_lookup(spark: SparkSession, folder: str, list_name: str = "role") -> DataFrame:
    return staff.code_list_lookup(_t(spark, folder), list_name)


# ---- orders ----------------------------------------------------------------------

def daily_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return orders.daily_order_stats(_t(spark, folder))


def order_financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_financial_summary(_t(spark, folder))


def order_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_payment_balance(_t(spark, folder))


def active_delayed_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return orders.active_delayed_orders(_t(spark, folder), as_of)


def orders_started_today(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return orders.orders_started_today(_t(spark, folder), as_of)


def orders_due_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orders_due_per_day(_t(spark, folder))


def critical_orders_today(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return orders.critical_orders_today(_t(spark, folder), as_of)


# ---- production ------------------------------------------------------------------

def work_place_status(spark: SparkSession, folder: str) -> DataFrame:
    return production.work_place_status(_t(spark, folder))


def production_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return production.production_frequency(_t(spark, folder))


def production_delays(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return production.production_delays(_t(spark, folder), as_of)


def supervisor_delays(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return production.supervisor_delays(_t(spark, folder), as_of)


def work_place_usage(spark: SparkSession, folder: str) -> DataFrame:
    return production.work_place_usage(_t(spark, folder))


def productions_planned(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return production.productions_planned(_t(spark, folder), as_of)


def productions_in_progress(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            start_from: str | None = "2025-05-01 00:00:00",
                            end_by: str | None = "2025-07-31 00:00:00") -> DataFrame:
    return production.productions_in_progress(_t(spark, folder), as_of, start_from, end_by)


def production_team(spark: SparkSession, folder: str, production_id: int | None = None) -> DataFrame:
    return production.production_team(_t(spark, folder), production_id)


def part_reorder_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return production.part_reorder_forecast(_t(spark, folder))


def employee_assignments(spark: SparkSession, folder: str,
                         info: str = "CWIREK.kaminczyk17@staff.example ") -> DataFrame:
    return production.employee_assignments(_t(spark, folder), info)


# ---- planning ---------------------------------------------------------------------

def material_requirements_plan(spark: SparkSession, folder: str) -> DataFrame:
    return planning.material_requirements_plan(_t(spark, folder))


def order_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return planning.order_allocation(_t(spark, folder))


def production_schedule(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return runs.run_production_schedule(spark, folder, as_of)


def demand_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return demand.demand_forecast(_t(spark, folder), as_of)


def products_bought_together(spark: SparkSession, folder: str, min_orders: int = 2) -> DataFrame:
    return demand.products_bought_together(_t(spark, folder), min_orders)


# ---- workload and accounts -----------------------------------------------------------

def staff_workload(spark: SparkSession, folder: str) -> DataFrame:
    return workload.staff_workload(_t(spark, folder))


def status_flow_times(spark: SparkSession, folder: str) -> DataFrame:
    return workload.status_flow_times(_t(spark, folder))


def production_hours_variance(spark: SparkSession, folder: str) -> DataFrame:
    return workload.production_hours_variance(_t(spark, folder))


def team_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return workload.team_rollup(_t(spark, folder))


def monthly_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.monthly_accounts(_t(spark, folder))


def supplier_dependency(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return accounts.supplier_dependency(_t(spark, folder), as_of)


# ---- data quality -------------------------------------------------------------------

def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pk_violations(_t(spark, folder))


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fk_violations(_t(spark, folder))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_violations(_t(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(_t(spark, folder))


def null_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_length_violations(_t(spark, folder))


def interval_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.interval_overlaps(_t(spark, folder))


def publish_consistent_tables(spark: SparkSession, folder: str) -> DataFrame:
    return consistent.publish_consistent_tables(spark, folder)


def publish_dated_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dated.publish_dated_tables(spark, folder)


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_quality_audit(spark, folder)


# ---- request log and stock reactions --------------------------------------------------

def change_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the requests that no earlier call on the same log has taken, and
    return the outcomes of all."""
    root = storage.lasting_root(spark, "intake", folder)
    runs.run_intake(spark, folder, root)
    return runs.intake_so_far(spark, root)


def stock_after_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "stock_after_deliveries")


def auto_part_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return runs.run_part_orders(spark, folder, as_of)


def auto_planned_productions(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return runs.run_planned_productions(spark, folder, as_of)


# ---- requests against stock ------------------------------------------------------------

def adjust_part_stock(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "adjust_part_stock")


def place_part_orders(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "place_part_orders")


def time_off_requests(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "time_off_requests")


def update_employees(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "update_employees")


def add_employees(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "add_employees")


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "order_status_changes")


def delete_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "delete_order_lines")


def order_line_overflow(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "order_line_overflow")


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_orders")


def upsert_payments(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_payments")


def confirm_orders(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "confirm_orders")


def finish_productions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "finish_productions")


def crew_changes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "crew_changes")


def upsert_productions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_productions")


def start_productions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "start_productions")


def vat_changes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "vat_changes")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_products")


def upsert_recipes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_recipes")


def upsert_supplier_offers(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_supplier_offers")


def upsert_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_suppliers")


def add_part_types(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "add_part_types")


def dictionary_additions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "dictionary_additions")


def upsert_shippers(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "upsert_shippers")


def add_clients(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "add_clients")


def update_clients(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_request_job(spark, folder, "update_clients")


def order_delivery_estimate(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return orders.order_delivery_estimate(_t(spark, folder), as_of)


# ---- streams -------------------------------------------------------------------------------

def part_stock_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_part_stock.part_stock_stream(spark, folder)


def order_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_order_status.order_status_stream(spark, folder)


def daily_order_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_daily_orders.daily_order_stats_stream(spark, folder)


def stock_reaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_reactions.stock_reaction_stream(spark, folder)


# ---- chained and scheduled runs --------------------------------------------------------------

def load_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.load_raw_snapshot(spark, folder)


def nightly_report_run(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return nightly.nightly_report_run(spark, folder, as_of)


def replenishment_cycle(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return cycles.replenishment_cycle(spark, folder, as_of)


def production_cycle(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return cycles.production_cycle(spark, folder, as_of)


def apply_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    return apply_all.apply_change_requests(spark, folder)
