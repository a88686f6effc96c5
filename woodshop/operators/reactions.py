"""Stock reactions: deliveries raise part stock, low part stock orders parts,
low product stock plans production.

All three are set-based: each affected key is decided independently, so
they run as joins and grouped aggregates. New ids are derived from the key
they are made for (max existing id + key), which keeps them unique,
deterministic on recomputation and free of any global sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators import requests as R
from woodshop.sources.tables import Tables


def refill_target(max_units: str = "max_units", available: str = "available_units") -> Column:
    """Integer part, toward zero, of 0.8 x max - available (exact decimals)."""
    return (F.lit(Decimal("0.8")) * F.col(max_units) - F.col(available)).cast("bigint")


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in use (0 for an empty table): one scalar, computed by a
    distributed aggregate."""
    return int(df.agg(F.max(col)).first()[0] or 0)


# ---- deliveries --------------------------------------------------------------------

def counted_deliveries(t: Tables) -> DataFrame:
    """order_part_id, delivered, requested_at, request_id: the first valid
    delivery request of each undelivered purchase whose offer exists, with the
    offer's part_id and the units it brings."""
    reqs = (
        R.accepted(t, "deliver_part_order")
        .select("request_id", "requested_at", R.arg_int("order_part_id").alias("order_part_id"),
                R.arg_date("delivered").alias("delivered"))
        .filter(F.col("order_part_id").isNotNull() & F.col("delivered").isNotNull())
        .groupBy("order_part_id")
        .agg(F.min(F.struct("requested_at", "request_id", "delivered")).alias("first"))
        .select("order_part_id", "first.*")
    )
    open_purchases = t.purchases.filter(F.col("order_delivered").isNull()).select(
        "order_part_id", "offer_id", "pack_quantity"
    ).dropDuplicates(["order_part_id"])
    return (
        reqs.join(open_purchases, "order_part_id")
        .join(t.offers.select("offer_id", "part_id", "pack_size"), "offer_id")
        .select(
            "order_part_id", "delivered", "requested_at", "request_id", "part_id",
            (F.col("pack_quantity").cast("bigint") * F.coalesce("pack_size", F.lit(1))).alias("units"),
        )
    )


def stock_after_deliveries(t: Tables) -> DataFrame:
    """Per stocked part receiving deliveries: counted purchases, units and
    the new available units."""
    per_part = counted_deliveries(t).groupBy("part_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("units").alias("units_delivered")
    )
    return per_part.join(t.part_stock(), "part_id").select(
        "part_id", "deliveries", "units_delivered",
        (F.col("available_units") + F.col("units_delivered")).alias("available_units"),
    )


def apply_deliveries(t: Tables) -> tuple[DataFrame, DataFrame]:
    """New part_master (stock raised) and part_purchases (delivered dates
    set) after the counted deliveries. Running it again on its own output
    changes nothing more: the purchases are no longer open."""
    d = counted_deliveries(t)
    added = d.groupBy("part_id").agg(F.sum("units").alias("added"))
    parts = t.parts.join(added, "part_id", "left").withColumn(
        "stock",
        F.when(
            F.col("stock").isNotNull() & F.col("added").isNotNull(),
            F.col("stock").withField(
                "available_units", (F.col("stock.available_units") + F.col("added")).cast("int")
            ),
        ).otherwise(F.col("stock")),
    ).drop("added")
    purchases = t.raw("part_purchases").join(
        d.select("order_part_id", F.col("delivered").alias("new_delivered")), "order_part_id", "left"
    ).withColumn(
        "order_delivered",
        F.when(F.col("order_delivered").isNull(), F.col("new_delivered")).otherwise(F.col("order_delivered")),
    ).drop("new_delivered")
    return parts.select(*t.parts.columns), purchases.select(*t.raw("part_purchases").columns)


# ---- part orders -------------------------------------------------------------------

def auto_part_orders(t: Tables, as_of) -> DataFrame:
    """One purchase proposal per stocked part at or below its minimum with
    nothing on the way, from the cheapest offer (then fastest, then lowest
    offer id)."""
    stock = t.part_stock().filter(F.col("available_units") <= F.col("min_units")).withColumn(
        "target", refill_target()
    ).filter(F.col("target") > 0)
    on_the_way = (
        t.purchases.filter(F.col("order_delivered").isNull())
        .join(t.offers.select("offer_id", "part_id"), "offer_id")
        .select("part_id")
        .distinct()
    )
    best = (
        t.offers.filter(F.col("price").isNotNull() & F.col("delivery_days").isNotNull())
        .groupBy("part_id")
        .agg(F.min(F.struct("price", "delivery_days", "offer_id", "supplier_id", "pack_size")).alias("o"))
    )
    pack = F.coalesce(F.col("o.pack_size"), F.lit(1))
    packs = F.ceil(F.col("target") / pack).cast("int")
    return (
        stock.join(on_the_way, "part_id", "left_anti")
        .join(best, "part_id")
        .select(
            "part_id",
            F.col("o.offer_id").alias("offer_id"),
            F.col("o.supplier_id").alias("supplier_id"),
            packs.alias("packs"),
            (packs.cast("bigint") * pack).alias("units_ordered"),
            F.to_date(E.ts(as_of)).alias("order_date"),
        )
    )


def append_part_orders(t: Tables, proposals: DataFrame) -> DataFrame:
    """part_purchases with one undelivered purchase appended per proposal;
    new ids are max(order_part_id) + part_id, unique since part ids are."""
    base = t.raw("part_purchases")
    top = max_id(base, "order_part_id")
    new = proposals.select(
        (F.lit(top) + F.col("part_id")).alias("order_part_id"),
        "offer_id", "order_date", F.col("packs").alias("pack_quantity"),
        F.lit(None).cast("date").alias("order_delivered"),
    )
    return base.unionByName(new)


# ---- production planning -------------------------------------------------------------

def open_planned_or_running(t: Tables) -> DataFrame:
    """product_id of every product with an open production status row in
    status 1 (planned) or 2 (running)."""
    rows = t.track("production").filter(F.col("end_date").isNull() & F.col("status_id").isin(1, 2))
    return (
        rows.select(F.col("subject_id").alias("production_id")).distinct()
        .join(t.productions.select("production_id", "product_id"), "production_id")
        .select("product_id").distinct()
    )


def auto_planned_productions(t: Tables, as_of, busy: DataFrame | None = None) -> DataFrame:
    """One planned production per stocked product at or below its minimum
    without a planned or running production. `busy` may replace the set of
    products counted as already in production."""
    now = E.ts(as_of)
    busy = open_planned_or_running(t) if busy is None else busy
    stock = (
        t.products.filter(F.col("stock").isNotNull())
        .select("product_id", "needed_hours", "stock.available_units", "stock.max_units", "stock.min_units")
        .filter(F.col("available_units") <= F.col("min_units"))
        .withColumn("quantity", refill_target())
        .filter(F.col("quantity") > 0)
    )
    days = F.ceil(F.col("quantity") * F.coalesce("needed_hours", F.lit(1)) / 24)
    return stock.join(busy, "product_id", "left_anti").select(
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.lit(1).cast("bigint").alias("supervisor_id"),
        E.add_days(now, days).alias("planned_end_date"),
    )


def append_planned_productions(t: Tables, plans: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """production_runs and status_history with the planned productions and
    their open status-1 rows appended (ids = max existing + product_id)."""
    runs = t.raw("production_runs")
    hist = t.raw("status_history")
    top_p, top_r = max_id(runs, "production_id"), max_id(hist, "row_id")
    p = plans.withColumn("production_id", F.lit(top_p) + F.col("product_id"))
    empty_crew = F.array().cast(runs.schema["crew"].dataType)
    new_runs = p.select(
        "production_id", "product_id", "quantity", F.lit(None).cast("int").alias("work_place_id"),
        "supervisor_id", empty_crew.alias("crew"),
    )
    now = E.ts(as_of)
    new_rows = p.select(
        (F.lit(top_r) + F.col("product_id")).alias("row_id"), F.lit("production").alias("track"),
        F.col("production_id").alias("subject_id"), F.lit(1).alias("status_id"), now.alias("start_date"),
        "planned_end_date", F.lit(None).cast("timestamp_ntz").alias("end_date"), now.alias("recorded_at"),
    )
    return runs.unionByName(new_runs), hist.unionByName(new_rows)
