"""Apply the whole request log in cascade order and publish one new version
of all tables with an outcome for every request.

The request kinds are applied one after another; each step's job runs on the
tables left by the steps before it (written to the version folder and read
back, which also cuts the lineage), and its applier turns the accepted
requests into new table versions. Every request is decided once, by the step
that applies it; refused ones keep the reason of the intake or of their step.
At the end, parts and products that the log has left at or below their minimum
are ordered and planned. The version is published only after every table is
written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions.fold import ordered_fold
from woodshop.operators import catalog_requests, reactions
from woodshop.operators import requests as R
from woodshop.plans import appliers
from woodshop.plans.runs import APPLIERS
from woodshop.sources import storage
from woodshop.sources.schemas import TABLE_NAMES
from woodshop.sources.tables import Tables

# Catalog and purchasing first, then clients, staff, orders and production.
CASCADE = (
    "upsert_suppliers", "upsert_supplier_offers", "place_part_orders", "add_clients", "update_clients", "update_employees",
    "add_employees", "time_off_requests", "upsert_orders", "upsert_payments", "upsert_products", "order_line_overflow",
    "order_status_changes", "confirm_orders", "add_part_types", "upsert_productions", "start_productions",
    "finish_productions", "vat_changes", "upsert_recipes", "delete_order_lines", "crew_changes", "dictionary_additions",
    "upsert_shippers",
)

MOVED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("part_id", T.LongType()), T.StructField("units", T.LongType()), T.StructField("outcome", T.StringType()),
])


def _decided(t: Tables, action: str, valid: Column, **known: DataFrame) -> DataFrame:
    """Outcomes of a kind whose job reports the changed rows, not the requests:
    accepted if the values are valid and every id named is known."""
    rows = R.accepted(t, action).withColumn("valid", F.coalesce(valid, F.lit(False)))
    for key, ids in known.items():
        found = ids.select(F.col(ids.columns[0]).alias("known_id")).distinct()
        rows = rows.join(found, R.arg_int(key) == F.col("known_id"), "left").withColumn(key, F.col("known_id").isNotNull()).drop("known_id")
    named = reduce(Column.__and__, [F.col(key) for key in known], F.lit(True))
    outcome = F.when(~F.col("valid"), "bad_value").when(~named, "unknown_reference").otherwise("accepted")
    return rows.select("request_id", outcome.alias("outcome"))


def _given(key: str) -> Column:
    return F.length(F.trim(R.arg(key))) > 0


# By the tables before the step and its job's result.
DECISIONS: dict[str, Callable[[Tables, DataFrame], DataFrame]] = {
    "upsert_suppliers": lambda t, _: _decided(t, "upsert_supplier", _given("company_name") & _given("email")),
    "update_clients": lambda t, _: _decided(t, "update_client", R.is_int("client_id"), client_id=t.clients.select("client_id")),
    "update_employees": lambda t, _: _decided(t, "update_employee", R.is_int("employee_id"), employee_id=t.staff.select("employee_id")),
    "vat_changes": lambda t, _: catalog_requests.vat_requests(t)[0].select("request_id", "outcome"),
    "upsert_recipes": lambda t, _: _decided(
        t, "upsert_recipe", R.is_int("product_id") & R.is_int("part_id") & (R.arg_int("quantity") > 0),
        product_id=t.products.select("product_id"), part_id=t.parts.select("part_id")),
    "delete_order_lines": lambda _, deleted: deleted.select(
        "request_id", F.when(F.col("lines_deleted") > 0, "accepted").otherwise("no_such_line").alias("outcome")),
}


def _move(stock: int, row: dict) -> tuple[int, list[dict]]:
    refused = row["correction"] and stock + row["units"] < 0
    stock += 0 if refused else row["units"]
    return stock, [{**row, "units": stock, "outcome": "negative_stock" if refused else "accepted"}]


def _part_movements(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deliveries and corrections of part stock, applied in one order."""
    delivered = storage.materialize(reactions.counted_deliveries(t), "deliveries")
    change = R.arg_int("change")
    corrections = R.accepted(t, "adjust_part_stock").select(
        "request_id", "requested_at", R.arg_int("part_id").alias("part_id"),
        F.when(change.between(-(2**31), 2**31 - 1), change).alias("units"), F.lit(True).alias("correction")).filter("units is not null")
    moves = delivered.select("request_id", "requested_at", "part_id", "units", F.lit(False).alias("correction")).unionByName(corrections)
    stock = t.part_stock().select("part_id", F.col("available_units").cast("bigint").alias("stock"))
    moved = storage.materialize(
        ordered_fold(moves.join(stock, "part_id"), ["part_id"], appliers.ORDER, _move, MOVED, init=lambda row: row["stock"]), "moved")
    left = moved.groupBy("part_id").agg(F.max_by("units", F.struct(*appliers.ORDER)).alias("units"))

    asked = R.accepted(t, "deliver_part_order", "adjust_part_stock").select("request_id", "action")
    counted = moved.select("request_id", "outcome").unionByName(  # parts without stock are delivered, too
        delivered.join(stock, "part_id", "left_anti").select("request_id", F.lit("accepted").alias("outcome")))
    otherwise = F.when(F.col("action") == "adjust_part_stock", "unknown_part").otherwise("no_open_purchase")
    outcomes = asked.join(counted, "request_id", "left").select("request_id", F.coalesce("outcome", otherwise).alias("outcome"))
    return outcomes, {
        "part_master": appliers.with_units(t.raw("part_master"), "part_id", left),
        "part_purchases": reactions.apply_deliveries(t)[1],
    }


def _stock_reactions(t: Tables, as_of) -> dict[str, DataFrame]:
    """Purchases and planned productions for what is at or below its minimum."""
    orders = storage.materialize(reactions.auto_part_orders(t, as_of), "part-orders")
    plans = storage.materialize(reactions.auto_planned_productions(t, as_of), "plans")
    runs, history = reactions.append_planned_productions(t, plans, as_of)
    return {"part_purchases": reactions.append_part_orders(t, orders), "production_runs": runs, "status_history": history}


def apply_change_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or storage.work_root(spark, "applied")
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    t = Tables(spark, folder)
    decided: list[DataFrame] = []

    def step(name: str, outcomes: DataFrame | None, tables: dict[str, DataFrame]) -> Tables:
        path = f"{target}/steps/{len(decided):02d}-{name}"
        for table, df in tables.items():
            df.write.parquet(f"{path}/{table}")
        if outcomes is not None:
            outcomes.select("request_id", "outcome").write.parquet(f"{path}/_outcomes")
            decided.append(spark.read.parquet(f"{path}/_outcomes"))
        return t.with_frames(**{table: spark.read.parquet(f"{path}/{table}") for table in tables})

    t = step("part_movements", *_part_movements(t))
    for name in CASCADE:
        job, apply = APPLIERS[name]
        result = storage.materialize(job(t), name)
        t = step(name, DECISIONS[name](t, result) if name in DECISIONS else result, apply(t, result))
    last = t.requests.agg(F.max("requested_at")).first()[0]
    if last is not None:
        t = step("stock_reactions", None, _stock_reactions(t, last))

    intake = R.change_request_intake(Tables(spark, folder))
    outcome = F.when(~F.col("accepted"), F.col("reason")).otherwise(F.coalesce("outcome", F.lit("ignored")))
    outcomes = intake.join(reduce(DataFrame.unionByName, decided), "request_id", "left")
    outcomes.select("request_id", "action", outcome.alias("outcome")).write.parquet(f"{target}/outcomes")
    for name in TABLE_NAMES:
        t.raw(name).write.parquet(f"{target}/{name}")
    storage.publish(spark, root, version)
    return spark.read.parquet(f"{target}/outcomes")
