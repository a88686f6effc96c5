"""Runs that write their results: request intake with quarantine, the
quality audit with one folder per rule, and request jobs with their
outcomes and the table versions they produce. Every run writes a fresh
version folder and publishes it last (see `sources.storage`)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.operators import (
    catalog_requests,
    client_requests,
    order_requests,
    planning,
    quality,
    reactions,
    requests,
    staff_requests,
    stock_requests,
    production_requests,
)
from woodshop.plans import appliers
from woodshop.sources import storage
from woodshop.sources.tables import Tables


def _target(root: str) -> tuple[str, str]:
    version = storage.new_version(root)
    return version, f"{root.rstrip('/')}/versions/{version}"


def run_intake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Route the request log: accepted requests by action, refused ones to
    quarantine with their reason. Request ids taken by earlier published
    runs under `root` are skipped, so rerunning (also after a stop, which
    leaves no published version) neither loses nor repeats a request."""
    root = root or storage.work_root(spark, "intake")
    store = storage.Storage(spark)
    taken_paths = [f"{root.rstrip('/')}/versions/{v}/taken" for v in store.names(f"{root.rstrip('/')}/_published")]
    t = Tables(spark, folder)
    parsed = requests.parse(t.requests)
    if taken_paths:
        parsed = parsed.join(spark.read.parquet(*taken_paths).select("request_id"), "request_id", "left_anti")
    version, target = _target(root)
    parsed = storage.materialize(parsed.drop("m"), "intake")
    parsed.filter(F.col("accepted")).drop("reason").write.partitionBy("action").parquet(f"{target}/accepted")
    parsed.filter(~F.col("accepted")).write.parquet(f"{target}/quarantine")
    taken = parsed.select("request_id", "requested_at", "action", "accepted", "reason")
    taken.write.parquet(f"{target}/taken")
    storage.publish(spark, root, version)
    return taken


def intake_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes of all published intake runs under `root`."""
    versions = storage.Storage(spark).names(f"{root.rstrip('/')}/_published")
    return spark.read.parquet(*[f"{root.rstrip('/')}/versions/{v}/taken" for v in versions])


def run_quality_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every rule's violation rows to its own folder (keys, references,
    checks, unique combinations, required values and lengths, overlaps) and
    return the per-table counts. Inputs are only read."""
    root = root or storage.work_root(spark, "quality")
    version, target = _target(root)
    t = Tables(spark, folder)
    rules = {
        "pk": quality.pk_violations, "fk": quality.fk_violations, "check": quality.check_violations,
        "unique": quality.unique_violations, "null_length": quality.null_length_violations,
        "overlap": quality.interval_overlaps,
    }
    for name, fn in rules.items():
        fn(t).write.parquet(f"{target}/{name}")
    counts = quality.violation_counts({name: spark.read.parquet(f"{target}/{name}") for name in rules})
    counts.write.parquet(f"{target}/audit")
    storage.publish(spark, root, version)
    return spark.read.parquet(f"{target}/audit")


ACCEPTED = ("accepted", "inserted", "updated")

# Request jobs with the appliers that turn their outcomes into new tables.
APPLIERS: dict[str, tuple[Callable[[Tables], DataFrame], Callable[[Tables, DataFrame], dict] | None]] = {
    "adjust_part_stock": (stock_requests.adjust_part_stock, appliers.adjusted_parts),
    "place_part_orders": (stock_requests.place_part_orders,
                          lambda t, o: {"part_purchases": stock_requests.append_accepted_purchases(t, o)}),
    "time_off_requests": (staff_requests.time_off_requests, appliers.leaves_added),
    "update_employees": (staff_requests.update_employees, lambda t, o: {"staff_members": staff_requests.new_staff_members(t)}),
    "finish_productions": (production_requests.finish_productions, appliers.productions_finished),
    "confirm_orders": (order_requests.confirm_orders, appliers.orders_confirmed),
    "order_status_changes": (order_requests.order_status_changes, appliers.statuses_changed),
    "vat_changes": (catalog_requests.vat_changes, appliers.vat_applied),
    "upsert_recipes": (catalog_requests.upsert_recipes, appliers.recipes_applied),
    "delete_order_lines": (order_requests.delete_order_lines, appliers.lines_deleted),
    "upsert_orders": (order_requests.upsert_orders, appliers.orders_upserted),
    "upsert_payments": (order_requests.upsert_payments, appliers.payments_upserted),
    "upsert_productions": (production_requests.upsert_productions, appliers.productions_upserted),
    "upsert_supplier_offers": (catalog_requests.upsert_supplier_offers, appliers.offers_upserted),
    "add_clients": (client_requests.add_clients, appliers.clients_added),
    "update_clients": (client_requests.update_clients, appliers.clients_updated),
    "add_employees": (staff_requests.add_employees, appliers.employees_added),
    "start_productions": (production_requests.start_productions, appliers.productions_started),
    "crew_changes": (production_requests.crew_changes,
                     lambda t, o: appliers.crews_changed(t, production_requests.crews_after_changes(t))),
    "dictionary_additions": (catalog_requests.dictionary_additions, appliers.dictionary_extended),
    "add_part_types": (catalog_requests.add_part_types, appliers.part_types_added),
    "upsert_products": (catalog_requests.upsert_products, appliers.products_upserted),
    "order_line_overflow": (order_requests.order_line_overflow, appliers.lines_added),
    "upsert_shippers": (catalog_requests.upsert_shippers,
                        lambda t, o: appliers.carriers_changed(t, catalog_requests.shippers_after_changes(t))),
    "upsert_suppliers": (catalog_requests.upsert_suppliers,
                         lambda t, o: appliers.suppliers_changed(t, catalog_requests.suppliers_after_changes(t))),
    "stock_after_deliveries": (reactions.stock_after_deliveries,
                               lambda t, o: dict(zip(("part_master", "part_purchases"), reactions.apply_deliveries(t)))),
}


def run_request_job(spark: SparkSession, folder: str, name: str, root: str | None = None) -> DataFrame:
    """Run one request job: write its outcomes (accepted and refused apart
    when the job reports outcomes) and the tables it changes, as one
    published version."""
    job, apply = APPLIERS[name]
    return _run(spark, folder, name, job, apply, root)


def run_part_orders(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Propose part purchases and write part_purchases with them appended."""
    return _run(spark, folder, "auto_part_orders", lambda t: reactions.auto_part_orders(t, as_of),
                lambda t, o: {"part_purchases": reactions.append_part_orders(t, o)}, root)


def run_planned_productions(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Plan productions and write production_runs and status_history with them."""
    return _run(spark, folder, "auto_planned_productions", lambda t: reactions.auto_planned_productions(t, as_of),
                lambda t, o: dict(zip(("production_runs", "status_history"),
                                      reactions.append_planned_productions(t, o, as_of))), root)


def run_production_schedule(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Schedule planned productions and write production_runs with their places."""
    return _run(spark, folder, "production_schedule", lambda t: planning.production_schedule(t, as_of),
                lambda t, o: {"production_runs": planning.with_scheduled_places(t, o)}, root)


def _run(spark: SparkSession, folder: str, name: str, job, apply, root: str | None) -> DataFrame:
    root = root or storage.work_root(spark, f"requests/{name}")
    version, target = _target(root)
    t = Tables(spark, folder)
    result = storage.materialize(job(t), name)
    if "outcome" in result.columns:
        result.filter(F.col("outcome").isin(*ACCEPTED)).write.parquet(f"{target}/accepted")
        result.filter(~F.col("outcome").isin(*ACCEPTED)).write.parquet(f"{target}/refused")
    else:
        result.write.parquet(f"{target}/result")
    if apply is not None:
        for table, df in apply(t, result).items():
            df.write.parquet(f"{target}/{table}")
    storage.publish(spark, root, version)
    return result
