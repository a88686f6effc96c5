"""Planning: what waiting orders need, level by level down to the parts, and
when and where planned productions run."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.functions.running import sums_before
from woodshop.operators.purchasing import pending_part_stock
from woodshop.sources import storage
from woodshop.sources.tables import Tables

WAITING, PLANNED, RUNNING = 1, 1, 2  # order status; production statuses
HOURS_A_DAY = 24
DAY = 86_400_000_000  # microseconds
SPREAD = 4096  # groups that a running total over all productions is split into


# ---- material requirements ------------------------------------------------------------

def waiting_orders(t: Tables) -> DataFrame:
    """order_id of every order whose latest status row says it waits for goods."""
    latest = t.track("order").groupBy("subject_id").agg(F.max_by("status_id", "row_id").alias("status_id"))
    return latest.filter(F.col("status_id") == WAITING).select(F.col("subject_id").alias("order_id"))


def open_productions(t: Tables) -> DataFrame:
    """production_id, `planned` and `ready_at` of productions planned or
    running: planned while no open status row says more."""
    active = F.col("status_id").isin(PLANNED, RUNNING)
    return (
        t.track("production").filter(F.col("end_date").isNull())
        .groupBy(F.col("subject_id").alias("production_id"))
        .agg(
            F.max(active).alias("open"),
            ((F.max("status_id") <= PLANNED) & F.max(F.col("status_id") == PLANNED)).alias("planned"),
            F.max(F.when(active, F.col("planned_end_date"))).alias("ready_at"),
        )
        .filter("open").drop("open")
    )


def _level(level: str, needs: DataFrame, stock: DataFrame, coming: DataFrame) -> DataFrame:
    """Needs netted against stock and what is on the way, by item_id."""
    known = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gross_need", "available", "on_the_way")]
    net = F.greatest(F.col("gross_need") - F.col("available") - F.col("on_the_way"), F.lit(0))
    return (
        needs.join(stock, "item_id", "left").join(coming, "item_id", "left")
        .filter(F.col("gross_need") > 0)
        .select(F.lit(level).alias("level"), "item_id", *known)
        .withColumn("net_need", net)
    )


def material_requirements_plan(t: Tables) -> DataFrame:
    """Products to produce for the orders that wait, then parts to buy for
    these and for the productions already planned.

    Each level is netted before the next one is worked out. The order lines are
    reduced to one row a product before they meet anything else, so recipes
    multiply products, not lines. These rows are written down, as both levels
    need them."""
    lines = t.lines.select("order_id", "product_id", "quantity")
    wanted = (
        lines.join(waiting_orders(t), "order_id", "left_semi")
        .groupBy(F.col("product_id").alias("item_id")).agg(F.sum("quantity").alias("gross_need"))
    )
    running = t.productions.select("production_id", "product_id", "quantity").join(open_productions(t), "production_id")
    coming = storage.materialize(running.groupBy(F.col("product_id").alias("item_id")).agg(
        F.sum("quantity").alias("on_the_way"), F.sum(F.when(F.col("planned"), F.col("quantity"))).alias("planned")
    ), "coming-products")
    stock = t.products.select(F.col("product_id").alias("item_id"), F.col("stock.available_units").alias("available"))
    products = storage.materialize(_level("product", wanted, stock, coming.drop("planned")), "needed-products")

    to_make = (
        products.select("item_id", F.col("net_need").alias("units"))
        .unionByName(coming.select("item_id", F.col("planned").alias("units")))
        .groupBy(F.col("item_id").alias("product_id")).agg(F.sum("units").alias("units"))
    )
    needed = (
        t.recipe().join(to_make, "product_id")
        .groupBy(F.col("part_id").alias("item_id")).agg(F.sum(F.col("quantity_needed") * F.col("units")).alias("gross_need"))
    )
    part_stock = t.parts.select(F.col("part_id").alias("item_id"), F.col("stock.available_units").alias("available"))
    ordered = pending_part_stock(t).select(F.col("part_id").alias("item_id"), F.col("pending_units").alias("on_the_way"))
    return products.unionByName(_level("part", needed, part_stock, ordered))


# ---- allocation -----------------------------------------------------------------------------

def order_allocation(t: Tables) -> DataFrame:
    """What each waiting order gets of its products' stock and open productions,
    oldest orders first, and when the last of it is ready.

    Orders and supplies of a product each lie end to end on a line of units; an
    order gets what lies across from it. The production across from an order's
    last unit is found by cells as long as the product's mean production, so a
    product with many orders and many productions never pairs them all."""
    orders = t.orders.select("order_id", "order_date").join(waiting_orders(t), "order_id", "left_semi")
    asked = (
        t.lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
        .groupBy("order_id", "product_id", "order_date").agg(F.sum("quantity").alias("units")).filter("units > 0")
    )
    making = storage.materialize(
        t.productions.filter("quantity > 0").select("production_id", "product_id", F.col("quantity").cast("bigint").alias("made"))
        .join(open_productions(t), "production_id"), "making")
    stock = t.products.select("product_id", F.greatest("stock.available_units", F.lit(0)).cast("bigint").alias("stock"))
    supply = making.groupBy("product_id").agg(
        F.sum("made").alias("coming"), F.ceil(F.avg("made")).cast("bigint").alias("cell"))
    placed = (
        sums_before(asked, "product_id", "order_date", "order_id", {"first": F.col("units")})
        .join(stock, "product_id", "left").join(supply, "product_id", "left")
        .fillna(0, ["stock", "coming"]).withColumn("last", F.col("first") + F.col("units"))
    )

    def taken(low: Column, high: Column) -> Column:
        return F.greatest(F.least("last", high) - F.greatest("first", low), F.lit(0))

    given = placed.select(
        "order_id", "product_id", "units", taken(F.lit(0), F.col("stock")).alias("from_stock"),
        taken(F.col("stock"), F.col("stock") + F.col("coming")).alias("from_production"),
        (F.least("last", F.col("stock") + F.col("coming")) - F.col("stock") - 1).alias("at"), "cell",
    ).withColumn("cell", F.when(F.col("from_production") > 0, F.call_function("div", "at", "cell")))
    lengths = sums_before(making, "product_id", "ready_at", "production_id", {"begin": F.col("made")}).join(
        supply.select("product_id", F.col("cell").alias("length")), "product_id")
    end = F.col("begin") + F.col("made")
    cells = F.sequence(F.call_function("div", "begin", "length"), F.call_function("div", end - 1, F.col("length")))
    made = lengths.select("product_id", F.explode(cells).alias("cell"), "begin", end.alias("end"), "ready_at")
    last = given.join(made, ["product_id", "cell"]).filter("begin <= at and at < end").select("order_id", "product_id", "ready_at")
    return given.join(last, ["order_id", "product_id"], "left").select(
        "order_id", "product_id", "units", "from_stock", "from_production",
        (F.col("units") - F.col("from_stock") - F.col("from_production")).alias("short_units"), "ready_at")


# ---- production schedule -----------------------------------------------------------------

def _laid_end_to_end(jobs: DataFrame, size: str, key: str) -> DataFrame:
    """`jobs` with `before`, the running total of `size` over all jobs in some
    fixed order. Each group sums its own jobs; the groups' totals, at most
    SPREAD rows, give the offsets."""
    grouped = jobs.withColumn("group", F.pmod(F.xxhash64(key), F.lit(SPREAD)))
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("group").agg(F.sum(size).alias("total")).select(
        "group", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("group").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        grouped.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, "group")
        .withColumn("before", F.col("offset") + F.col("inside"))
        .drop("group", "offset", "inside")
    )


def production_schedule(t: Tables, as_of) -> DataFrame:
    """A work place and a time slot for every planned production without one.

    If all work were spread evenly, every place would be done at one level time.
    The places' free times up to that level are laid end to end on a line, and
    so are the productions; each goes to the place in whose stretch it begins.
    It thus ends later than the level by less than its own length, whatever the
    number of places, and no place has to wait for another's schedule. Lengths
    on the line are in microseconds times the number of places, which keeps the
    level whole."""
    now = E.ts(as_of)
    of_runs = t.productions.select("production_id", "product_id", "quantity", "work_place_id")
    rows = t.track("production").filter(F.col("end_date").isNull())
    state = rows.groupBy(F.col("subject_id").alias("production_id")).agg(
        F.max("status_id").alias("most"),
        F.max(F.when(F.col("status_id") == RUNNING, F.col("planned_end_date"))).alias("busy_until"),
    )
    active = of_runs.join(state, "production_id")
    hours = t.products.select("product_id", "needed_hours")
    jobs = storage.materialize(
        active.filter(F.col("work_place_id").isNull() & (F.col("most") == PLANNED))
        .join(hours, "product_id", "left")
        .select("production_id", F.greatest(
            F.ceil(F.col("quantity").cast("bigint") * F.coalesce("needed_hours", F.lit(1)) / HOURS_A_DAY), F.lit(1)
        ).cast("bigint").alias("days")),
        "planned",
    )
    busy = active.filter(F.col("work_place_id").isNotNull()).groupBy("work_place_id").agg(F.max("busy_until").alias("until"))
    places = (
        t.codes("work_place").select(F.col("code_id").alias("work_place_id"))
        .join(busy, "work_place_id", "left")
        .select("work_place_id", F.greatest(F.coalesce(F.timestamp_diff("MICROSECOND", now, F.col("until")), F.lit(0)), F.lit(0)).alias("busy"))
    )
    n, busy_in_all = places.agg(F.count(F.lit(1)), F.coalesce(F.sum("busy"), F.lit(0))).first()
    work = jobs.agg(F.coalesce(F.sum("days"), F.lit(0))).first()[0] * DAY

    def exact(x: int | str) -> Column:
        return (F.col(x) if isinstance(x, str) else F.lit(Decimal(x))).cast("decimal(38,0)")

    level = busy_in_all + work  # times n, like all lengths on the line
    free = places.withColumn("free", exact(level) - exact("busy") * n).filter("free > 0")
    in_order = Window.orderBy("work_place_id").rowsBetween(Window.unboundedPreceding, 0)  # one row a place
    stretch = free.withColumn("end", F.sum("free").over(in_order)).withColumn("begin", F.col("end") - F.col("free"))

    def cell(x: str) -> Column:
        """Part of the line, as long as the level; no stretch is longer."""
        return F.call_function("div", exact(x), exact(max(level, 1)))

    stretches = stretch.withColumn("cell", F.explode(F.sequence(cell("begin"), cell("end"))))
    placed = (
        _laid_end_to_end(jobs, "days", "production_id").withColumn("at", exact("before") * DAY * n)
        .withColumn("cell", cell("at"))
        .join(stretches, "cell")
        .filter((F.col("begin") <= F.col("at")) & (F.col("at") < F.col("end")))
    )
    first = placed.groupBy("work_place_id").agg(F.min("before").alias("first"))
    start = F.timestamp_add("MICROSECOND", F.col("busy") + (F.col("before") - F.col("first")) * DAY, now)
    return placed.join(first, "work_place_id").withColumn("start_at", start).select(
        "production_id", "work_place_id", "days", "start_at", E.add_days("start_at", "days").alias("end_at")
    )


def with_scheduled_places(t: Tables, schedule: DataFrame) -> DataFrame:
    """production_runs with the scheduled work places filled in."""
    runs = t.raw("production_runs")
    places = schedule.select("production_id", F.col("work_place_id").alias("scheduled"))
    return runs.join(places, "production_id", "left").withColumn(
        "work_place_id", F.coalesce("work_place_id", "scheduled")).select(*runs.columns)
