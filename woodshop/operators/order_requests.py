"""Requests about orders: status changes, lines, headers and payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions import expr as E
from woodshop.functions.allocation import allocate
from woodshop.functions.fold import ordered_fold
from woodshop.operators import requests as R
from woodshop.sources.storage import materialize
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """request_id of the first request (by requested_at, request_id) of
    each key, found by a grouped min (partial aggregation, no sort)."""
    return df.groupBy(*keys).agg(F.min(F.struct(*ORDER)).alias("f")).select(
        *keys, F.col("f.request_id").alias("first_request_id")
    )


# ---- status changes ---------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("planned_end_date", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
])


def _status_step(last, row):
    """last = (status, start, planned) of the last accepted request of the
    order, or None while the order still has its original open rows."""
    now = row["requested_at"]
    if last is None:
        collide = row["collides_initially"]
    else:
        collide = last[0] == row["status_id"] and last[1] <= now <= last[2]
    if collide:
        return last, [{**row, "planned_end_date": None, "outcome": "collision"}]
    if not row["order_exists"]:
        return last, [{**row, "planned_end_date": None, "outcome": "unknown_order"}]
    return (row["status_id"], now, row["planned"]), [{**row, "planned_end_date": row["planned"], "outcome": "accepted"}]


def order_status_changes(t: Tables) -> DataFrame:
    """Move orders to requested statuses in request order, closing their open
    status rows; refuse unknown statuses, status 2 (set only by confirming),
    bad planned ends and a status colliding with an open row of itself."""
    names = t.codes("order_status").select(E.ci("code_name").alias("status_key"), F.col("code_id").alias("named_id"))
    reqs = R.accepted(t, "set_order_status").select(
        "request_id", "requested_at", R.arg_int("order_id").alias("order_id"),
        F.when(R.is_int("status"), R.arg_int("status")).alias("numeric_status"),
        E.ci(R.arg("status")).alias("status_key"),
        R.has("planned_end").alias("has_end"), R.arg_timestamp("planned_end").alias("given_end"),
    ).join(names, "status_key", "left")
    status = F.coalesce(F.col("numeric_status"), F.col("named_id").cast("bigint"))
    r = reqs.withColumn("status_id", F.when(status.between(1, 6), status.cast("int")))
    early = (
        F.when(F.col("status_id").isNull() | (F.col("status_id") == 2), "bad_status")
        .when(F.col("order_id").isNull() | (F.col("has_end") & F.col("given_end").isNull()), "bad_value")
    )
    r = r.withColumn("early", early).withColumn(
        "planned", F.coalesce(F.col("given_end"), E.add_days(F.col("requested_at"), F.lit(3)))
    )
    decided = r.filter(F.col("early").isNotNull()).select(
        "request_id", "order_id", F.when(F.col("early") != "bad_status", F.col("status_id")).alias("status_id"),
        F.lit(None).cast("timestamp_ntz").alias("planned_end_date"), F.col("early").alias("outcome"),
    )
    live = r.filter(F.col("early").isNull()).select("request_id", "requested_at", "order_id", "status_id", "planned")
    open_rows = t.track("order").filter(F.col("end_date").isNull()).select(
        F.col("subject_id").alias("order_id"), F.col("status_id").alias("open_status"),
        F.col("start_date").alias("open_start"), F.col("planned_end_date").alias("open_planned"),
    )
    hit = live.join(
        open_rows,
        (live["order_id"] == open_rows["order_id"]) & (live["status_id"] == open_rows["open_status"])
        & (open_rows["open_start"] <= live["requested_at"]) & (live["requested_at"] <= open_rows["open_planned"]),
        "left_semi",
    ).select("request_id", F.lit(True).alias("collides_initially"))
    exists = t.orders.select("order_id", F.lit(True).alias("order_exists")).dropDuplicates(["order_id"])
    live = (
        live.join(hit, "request_id", "left").join(exists, "order_id", "left")
        .withColumn("collides_initially", F.coalesce("collides_initially", F.lit(False)))
        .withColumn("order_exists", F.coalesce("order_exists", F.lit(False)))
    )
    folded = ordered_fold(live, ["order_id"], ORDER, _status_step, STATUS_SCHEMA)
    return decided.unionByName(folded)


# ---- order lines ------------------------------------------------------------------------

def delete_order_lines(t: Tables) -> DataFrame:
    """Each request removes every line of its (order, product); the first
    request of a pair reports the distinct lines removed, later ones 0."""
    reqs = R.accepted(t, "delete_order_line").select(
        "request_id", "requested_at", R.arg_int("order_id").alias("order_id"), R.arg_int("product_id").alias("product_id")
    )
    valid = reqs.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    firsts = first_per_key(valid, ["order_id", "product_id"])
    counts = t.lines.groupBy("order_id", "product_id").agg(F.countDistinct("item_id").alias("n"))
    winners = firsts.join(counts, ["order_id", "product_id"]).select(
        F.col("first_request_id").alias("request_id"), "n"
    )
    return reqs.join(winners, "request_id", "left").select(
        "request_id", "order_id", "product_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_deleted")
    )


def order_line_overflow(t: Tables) -> DataFrame:
    """Put requested quantities into orders up to the product's free storage
    space (90% of the maximum less stock); the rest is split into new copies
    of the order, each holding at most `space` units."""
    reqs = R.accepted(t, "add_order_line").select(
        "request_id", "requested_at", "m",
        R.arg_int("order_id").alias("order_id"), R.arg_int("product_id").alias("product_id"),
        R.arg_int("quantity").alias("quantity"),
    )
    prods = t.products.select(
        "product_id", "base_price", F.col("stock.available_units").alias("a"), F.col("stock.max_units").alias("mx"),
        F.col("stock").isNotNull().alias("stocked"),
    )
    exists = t.orders.select("order_id", F.lit(True).alias("order_exists")).dropDuplicates(["order_id"])
    r = reqs.join(exists, "order_id", "left").join(prods, "product_id", "left")
    space = F.greatest((F.lit(Decimal("0.9")) * F.col("mx") - F.col("a")).cast("bigint"), F.lit(0))
    bad = (
        F.col("order_id").isNull() | F.col("product_id").isNull() | F.col("quantity").isNull()
        | (F.col("quantity") <= 0) | (R.has("unit_price") & ~R.is_decimal("unit_price"))
    )
    outcome = (
        F.when(bad, "bad_value")
        .when(F.col("order_exists").isNull(), "unknown_order")
        .when(~F.coalesce(F.col("stocked"), F.lit(False)), "no_stock")
        .when(space == 0, "no_space")
        .otherwise("accepted")
    )
    ok = outcome == "accepted"
    in_order = F.least(F.col("quantity"), space)
    return r.select(
        "request_id",
        outcome.alias("outcome"),
        F.when(F.coalesce(F.col("stocked"), F.lit(False)), space.cast("int")).alias("space"),
        F.when(ok, in_order.cast("int")).alias("in_order"),
        F.when(ok, F.ceil((F.col("quantity") - in_order) / space).cast("int")).alias("new_orders"),
        F.when(ok, F.coalesce(R.arg_decimal("unit_price"), F.col("base_price"))).alias("unit_price"),
    )


# ---- order headers and payments ---------------------------------------------------------

def upsert_orders(t: Tables) -> DataFrame:
    """Patch existing orders or create new ones dated at the request."""
    reqs = R.accepted(t, "upsert_order")
    ints = ["order_id", "client_id", "shipper_id", "supervisor_id"]
    bad = R.reduce_or([R.has(k) & ~R.is_int(k) for k in ints]) | (
        R.has("order_discount") & (~R.is_decimal("order_discount") | ~R.arg_decimal("order_discount").between(0, 1))
    )
    r = reqs.select("request_id", "requested_at", "m", *[R.arg_int(k).alias(k) for k in ints])
    clients = t.clients.select(F.col("client_id").alias("c_ok"))
    staff = t.staff.select(F.col("employee_id").alias("s_ok"))
    ships = t.codes("shipper").select(F.col("code_id").cast("bigint").alias("sh_ok"))
    orders = t.orders.select(F.col("order_id").alias("o_ok")).distinct()
    r = (
        r.join(clients, r["client_id"] == clients["c_ok"], "left")
        .join(staff, r["supervisor_id"] == staff["s_ok"], "left")
        .join(ships, r["shipper_id"] == ships["sh_ok"], "left")
        .join(orders, r["order_id"] == orders["o_ok"], "left")
    )
    unknown = (
        (F.col("client_id").isNotNull() & F.col("c_ok").isNull())
        | (F.col("shipper_id").isNotNull() & F.col("sh_ok").isNull())
        | (F.col("supervisor_id").isNotNull() & F.col("s_ok").isNull())
    )
    missing = ~R.has("shipper_id") | ~R.has("client_id") | ~R.has("supervisor_id")
    outcome = (
        F.when(bad, "bad_value").when(unknown, "unknown_reference")
        .when(F.col("o_ok").isNotNull(), "updated").when(missing, "missing_fields").otherwise("inserted")
    )
    return r.select("request_id", F.when(outcome == "updated", F.col("order_id")).alias("order_id"), outcome.alias("outcome"))


def upsert_payments(t: Tables) -> DataFrame:
    """Correct existing payments (amount, date restamped) or record new ones."""
    reqs = R.accepted(t, "upsert_payment")
    r = reqs.select(
        "request_id", "m", R.arg_int("payment_id").alias("payment_id"), R.arg_int("order_id").alias("order_id"),
        R.arg_decimal("amount").alias("amount"),
    )
    pays = t.payments().select(F.col("payment_id").alias("p_ok")).distinct()
    orders = t.orders.select(F.col("order_id").alias("o_ok")).distinct()
    r = r.join(pays, r["payment_id"] == pays["p_ok"], "left").join(orders, r["order_id"] == orders["o_ok"], "left")
    bad = (
        (R.has("payment_id") & ~R.is_int("payment_id")) | (R.has("order_id") & ~R.is_int("order_id"))
        | (R.has("amount") & (~R.is_decimal("amount") | (F.col("amount") < 0)))
    )
    outcome = (
        F.when(bad, "bad_value").when(F.col("p_ok").isNotNull(), "updated")
        .when(~R.has("order_id") | ~R.has("amount"), "missing_fields")
        .when(F.col("o_ok").isNull(), "unknown_order").otherwise("inserted")
    )
    return r.select(
        "request_id", F.when(outcome == "updated", F.col("payment_id")).alias("payment_id"),
        F.col("order_id"), outcome.alias("outcome"),
    )


# ---- confirmations ----------------------------------------------------------------------

def confirm_orders(t: Tables) -> DataFrame:
    """Confirm orders in request order by taking their products from stock;
    an order is refused when it is empty or would leave a stocked product
    below zero (its lines of one product summed). Refused requests change
    nothing; confirming twice takes the products twice."""
    reqs = R.accepted(t, "confirm_order").select(
        "request_id", "requested_at", R.arg_int("order_id").alias("order_id")
    )
    # Only the lines of requested orders matter; summed and written once, they
    # tell which orders have any and what each takes.
    requested = t.lines.select("order_id", "product_id", "quantity").join(reqs.select("order_id"), "order_id", "left_semi")
    per_product = materialize(
        requested.groupBy("order_id", "product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("q")), "requested-lines")
    has_lines = per_product.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    r = reqs.join(has_lines, "order_id", "left")
    early = F.when(F.col("order_id").isNull(), "bad_value").when(F.col("has_lines").isNull(), "empty_order")
    # The parsed requests feed the allocation rounds and the final outcome;
    # written once, they are not parsed again for each use.
    r = materialize(r.withColumn("early", early), "confirm_requests")
    live = r.filter(F.col("early").isNull())
    stock = t.product_stock().select(
        F.col("product_id").cast("string").alias("resource"), F.col("available_units").cast("bigint").alias("available")
    )
    demands = (
        live.select("request_id", "order_id")
        .join(per_product, "order_id")
        .select("request_id", F.col("product_id").cast("string").alias("resource"), F.lit("stock").alias("cls"),
                F.col("q").alias("need"), F.col("q").alias("qty"))
        .join(stock.select("resource"), "resource", "left_semi")
    )
    alloc = allocate(live.select("request_id", "requested_at", F.lit(True).alias("candidate")), demands, stock)
    if "fits_stock" not in alloc.columns:
        alloc = alloc.withColumn("fits_stock", F.lit(True))
    out = r.join(alloc, "request_id", "left")
    outcome = F.coalesce(F.col("early"), F.when(F.col("fits_stock"), "accepted").otherwise("stock_short"))
    return out.select("request_id", "order_id", outcome.alias("outcome"))
