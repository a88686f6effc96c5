"""Order lifecycle reports: current status, deadlines, daily figures, values.

The current status of an order is its status row with the highest row_id.
It is found with one grouped max over a struct led by row_id: a hash
aggregate with a map-side partial step, so an order (or a client) with very
many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators.catalog import sales_lines
from woodshop.sources.tables import Tables

_ROW_COLS = ("status_id", "start_date", "planned_end_date", "end_date")


def latest_rows(t: Tables, track: str) -> DataFrame:
    """subject_id plus the columns of its status row with the highest row_id."""
    s = F.max(F.struct("row_id", *_ROW_COLS)).alias("s")
    return (
        t.track(track)
        .groupBy("subject_id")
        .agg(s)
        .select("subject_id", "s.row_id", *[f"s.{c}" for c in _ROW_COLS])
    )


def order_statuses(t: Tables) -> DataFrame:
    return t.codes("order_status").select(
        F.col("code_id").alias("status_id"), F.col("code_name").alias("status_name")
    )


def current_order_status(t: Tables) -> DataFrame:
    """order_id with its latest row and status name, for existing orders
    whose latest status is a known code."""
    return (
        latest_rows(t, "order")
        .withColumnRenamed("subject_id", "order_id")
        .join(order_statuses(t), "status_id")
        .join(t.orders.select("order_id", "order_date", "client_id"), "order_id")
    )


def active_delayed_orders(t: Tables, as_of) -> DataFrame:
    """Open orders past their planned end, not completed, on hold,
    cancelled or returned."""
    now = E.ts(as_of)
    return (
        current_order_status(t)
        .filter(
            ~F.col("status_id").isin(3, 4, 5, 6)
            & F.col("end_date").isNull()
            & (F.col("planned_end_date") < now)
        )
        .select(
            "order_id",
            "order_date",
            F.col("planned_end_date").alias("current_deadline"),
            F.col("status_name").alias("current_status"),
            E.calendar_days(now, "planned_end_date").alias("days_overdue"),
        )
    )


def orders_started_today(t: Tables, as_of) -> DataFrame:
    """Orders whose current status started on as_of's date."""
    today = F.to_date(E.ts(as_of))
    return (
        current_order_status(t)
        .filter(F.to_date("start_date") == today)
        .select("order_id", "client_id", "status_name", F.col("start_date").alias("status_started_at"))
    )


def orders_due_per_day(t: Tables) -> DataFrame:
    """Open current statuses per planned end day (orders need not exist)."""
    return (
        latest_rows(t, "order")
        .filter(F.col("end_date").isNull())
        .groupBy(F.to_date("planned_end_date").alias("planned_date"))
        .agg(F.countDistinct("subject_id").alias("total_orders_to_finish"))
    )


def critical_orders_today(t: Tables, as_of) -> DataFrame:
    """Orders whose current status is planned to end on as_of's date and is
    neither completed nor cancelled, with the client's name."""
    today = F.to_date(E.ts(as_of))
    clients = t.clients.select("client_id", "company_name", "first_name", "last_name")
    return (
        current_order_status(t)
        .filter(~F.col("status_id").isin(4, 5) & (F.to_date("planned_end_date") == today))
        .join(clients, "client_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("company_name"), E.full_name()).alias("client_name"),
            "planned_end_date",
            "status_name",
        )
    )


def daily_order_stats(t: Tables) -> DataFrame:
    """Per order day: orders placed and their value, orders completed that
    day and the value of the completed orders (an order with two completion
    rows on one day counts twice)."""
    lines = sales_lines(t).withColumn("v", E.line_value())
    placed = lines.groupBy(F.to_date("order_date").alias("report_date")).agg(
        F.countDistinct("order_id").alias("total_orders_placed"),
        F.sum("v").alias("placed_value"),
    )
    order_value = lines.groupBy("order_id").agg(F.sum("v").alias("ov"))
    done = t.track("order").filter((F.col("status_id") == 5) & F.col("end_date").isNotNull()).select(
        F.col("subject_id").alias("order_id"), F.to_date("end_date").alias("report_date")
    )
    completed = (
        done.join(order_value, "order_id", "left")
        .groupBy("report_date")
        .agg(
            F.countDistinct("order_id").alias("orders_completed_today"),
            F.sum("ov").alias("completed_value"),
        )
    )
    return placed.join(completed, "report_date", "left").select(
        "report_date",
        "total_orders_placed",
        E.money("placed_value").alias("value_placed_today"),
        F.coalesce("orders_completed_today", F.lit(0)).alias("orders_completed_today"),
        E.money("completed_value").alias("value_completed_today"),
    )


def order_values(t: Tables) -> DataFrame:
    """order_id, n (net) and g (gross at the VAT rate valid on the order
    date) for every existing order with lines, exact decimals. Each matching
    VAT period counts (overlaps count more than once); a line without one
    counts once at rate 0."""
    rates = t.codes("vat").select(F.col("code_id").alias("vat_id"), "rate")
    periods = t.vat_periods().join(rates, "vat_id", "left").select(
        "product_id", "start_date", "end_date", F.coalesce("rate", F.lit(0)).alias("rate")
    )
    lines = sales_lines(t).select("order_id", "product_id", "order_date", E.line_value().alias("net"))
    valid = (
        (lines["product_id"] == periods["product_id"])
        & (E.midnight(periods["start_date"]) <= lines["order_date"])
        & (periods["end_date"].isNull() | (lines["order_date"] <= E.midnight(periods["end_date"])))
    )
    rate = F.coalesce(periods["rate"], F.lit(0).cast("decimal(3,2)"))
    valued = lines.join(periods, valid, "left").select(
        lines["order_id"], lines["net"], (lines["net"] * (F.lit(1) + rate)).alias("gross")
    )
    return valued.groupBy("order_id").agg(F.sum("net").alias("n"), F.sum("gross").alias("g"))


def order_financial_summary(t: Tables) -> DataFrame:
    """Per order: current status, net value and gross value at the VAT rate
    valid on the order date."""
    per_order = order_values(t)
    status = current_order_status(t).select("order_id", "status_name")
    return per_order.join(status, "order_id").select(
        "order_id",
        F.col("status_name").alias("current_status"),
        E.money("n").alias("total_net_value"),
        E.money("g").alias("total_gross_value"),
    )


def order_delivery_estimate(t: Tables, as_of) -> DataFrame:
    """Estimated delivery per order: each line is ready now when in stock;
    else when its product's open production ends (running: planned end;
    planned: now + hours x quantity); else after the whole production
    backlog spread over all work places, the longest lead time of its short
    parts and its own hours. The order ships 2 days after its last line.

    The backlog and the number of work places are single numbers for the
    whole plant, computed once by a distributed aggregate."""
    now = E.ts(as_of)
    hours = F.coalesce(F.col("needed_hours"), F.lit(1))
    products = t.products.select("product_id", "needed_hours", F.col("stock.available_units").alias("stock_units"))
    open_rows = (
        t.track("production").filter(F.col("end_date").isNull() & F.col("status_id").isin(1, 2))
        .select(F.col("subject_id").alias("production_id"), "status_id", "planned_end_date")
        .join(t.productions.select("production_id", "product_id", "quantity"), "production_id")
        .join(products.select("product_id", "needed_hours"), "product_id")
    )
    backlog = open_rows.agg(F.sum(F.col("quantity").cast("bigint") * hours)).first()[0] or 0
    places = t.codes("work_place").count()
    ready = F.when(F.col("status_id") == 2, F.col("planned_end_date")).otherwise(
        F.timestamp_add("HOUR", F.col("quantity") * hours, now)
    )
    per_product = open_rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_open"), F.max(ready).alias("production_ready")
    )
    lines = (
        t.lines.select("item_id", "order_id", "product_id", "quantity")
        .join(products, "product_id", "left")
        .join(per_product, "product_id", "left")
    )
    # Only lines neither in stock nor covered by an open production wait for
    # parts; only those are expanded by their product's recipe.
    in_stock = F.col("stock_units") >= F.col("quantity")
    waiting = lines.filter(~F.coalesce(in_stock, F.lit(False)) & F.col("n_open").isNull())
    lead = (
        t.offers.filter(F.col("delivery_days").isNotNull())
        .groupBy("part_id").agg(F.min("delivery_days").alias("lead"))
    )
    short = (
        waiting.select("item_id", "order_id", "product_id", "quantity")
        .join(t.recipe(), "product_id")
        .join(t.part_stock().select("part_id", "available_units"), "part_id")
        .filter(F.col("available_units") < F.col("quantity_needed") * F.col("quantity"))
        .join(lead, "part_id")
        .groupBy("item_id", "order_id", "product_id", "quantity")
        .agg(F.max("lead").alias("longest_lead"))
    )
    base_days = F.ceil(F.lit(backlog) / F.lit(places) / 24) if places else F.lit(None)
    wait_days = base_days + F.coalesce("longest_lead", F.lit(0)) + F.ceil(F.col("quantity") * hours / 24)
    line_date = (
        F.when(in_stock, now)
        .when(F.col("n_open").isNotNull(), F.col("production_ready"))
        .otherwise(E.add_days(now, wait_days.cast("int")))
    )
    dated = lines.join(short, ["item_id", "order_id", "product_id", "quantity"], "left").select(
        "order_id", line_date.alias("line_date"), (F.coalesce("n_open", F.lit(0)) > 1).alias("multi")
    )
    return dated.groupBy("order_id").agg(
        E.add_days(F.max("line_date"), F.lit(2)).alias("estimated_date"),
        F.max("multi").alias("multi_production"),
    )


def order_payment_balance(t: Tables) -> DataFrame:
    """Per order with lines: gross value at the valid VAT rate against the
    payments recorded with the order (each payment once, negative
    corrections included), the open balance and a payment state."""
    paid = (
        t.payments()
        .dropDuplicates(["order_id", "payment_id", "amount", "payment_date"])
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    )
    gross = E.money(F.coalesce("g", F.lit(0)))  # an order whose prices are all unknown owes nothing yet
    paid_amount = E.money(F.coalesce("paid", F.lit(0)))
    state = (
        F.when(paid_amount <= 0, "unpaid")
        .when(paid_amount < gross, "partly_paid")
        .when(paid_amount == gross, "paid")
        .otherwise("overpaid")
    )
    return (
        order_values(t)
        .join(t.orders.select("order_id", "client_id"), "order_id")
        .join(paid, "order_id", "left")
        .select(
            "order_id", "client_id", gross.alias("gross_value"), paid_amount.alias("paid_amount"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            (gross - paid_amount).cast(E.MONEY_OUT).alias("balance"), state.alias("payment_state"),
        )
    )
