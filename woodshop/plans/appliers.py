"""New table versions from the outcomes of request jobs.

Each applier takes the tables and a job's outcome rows and returns the
tables that change, as DataFrames with the raw tables' schemas. They are
set operations on the accepted requests: the sequential decisions were
already taken by the jobs, so applying them needs no ordering beyond the
last accepted request per key (a grouped max, or a window over one order's
accepted status changes). Changes of stock and status are as many as the log
has requests, so they are joined without a broadcast, which would send them
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woodshop.operators import requests as R
from woodshop.operators.catalog_requests import vat_requests
from woodshop.operators.reactions import max_id
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


def _with_time(t: Tables, outcomes: DataFrame, *actions: str) -> DataFrame:
    times = R.accepted(t, *actions).select("request_id", "requested_at")
    return outcomes.filter(F.col("outcome") == "accepted").join(times, "request_id")


def with_units(df: DataFrame, key: str, new_units: DataFrame) -> DataFrame:
    """Replace stock.available_units by `units` where given."""
    cols = df.columns
    joined = df.join(new_units.hint("merge"), key, "left")
    stock = F.when(
        F.col("stock").isNotNull() & F.col("units").isNotNull(),
        F.col("stock").withField("available_units", F.col("units").cast("int")),
    ).otherwise(F.col("stock"))
    return joined.withColumn("stock", stock).select(*cols)


def adjusted_parts(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """part_master with the stock left by the last accepted correction."""
    last = _with_time(t, outcomes, "adjust_part_stock").groupBy("part_id").agg(
        F.max_by("stock_after", F.struct(*ORDER)).alias("units")
    )
    return {"part_master": with_units(t.raw("part_master"), "part_id", last)}


def leaves_added(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """staff_members with accepted leaves appended to the lists."""
    new = (
        outcomes.filter(F.col("outcome") == "accepted")
        .groupBy("employee_id")
        .agg(F.collect_list(F.struct("start_date", "end_date", "reason")).alias("added"))
    )
    staff = t.raw("staff_members")
    leaves = F.when(F.col("added").isNull(), F.col("leaves")).otherwise(
        F.concat(F.coalesce(F.col("leaves"), F.array().cast(staff.schema["leaves"].dataType)), F.col("added"))
    )
    return {"staff_members": staff.join(new, "employee_id", "left").withColumn("leaves", leaves).select(*staff.columns)}


def _status_rows(rows: DataFrame, top: int) -> DataFrame:
    return rows.select(
        (F.lit(top) + F.col("request_id")).alias("row_id"), "track", "subject_id", F.col("status_id").cast("int"),
        "start_date", "planned_end_date", "end_date", F.col("requested_at").alias("recorded_at"),
    )


def _close_open(hist: DataFrame, track: str, closing: DataFrame) -> DataFrame:
    """End the open rows of the subjects in `closing` (subject_id, close_at)."""
    cols = hist.columns
    joined = hist.join(closing.hint("merge"), "subject_id", "left")
    end = F.when(
        (F.col("track") == track) & F.col("end_date").isNull() & F.col("close_at").isNotNull(), F.col("close_at")
    ).otherwise(F.col("end_date"))
    return joined.withColumn("end_date", end).select(*cols)


def productions_finished(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Product stock raised, production rows closed and final rows added,
    crews of finished productions emptied."""
    acc = _with_time(t, outcomes, "finish_production")
    runs = t.raw("production_runs")
    added = acc.join(runs.select("production_id", "product_id"), "production_id").groupBy("product_id").agg(
        F.sum("stock_added").alias("added")
    )
    products = t.raw("product_master")
    units = products.filter(F.col("stock").isNotNull()).join(added, "product_id").select(
        "product_id", (F.col("stock.available_units") + F.col("added")).alias("units")
    )
    hist = t.raw("status_history")
    closing = acc.select(F.col("production_id").alias("subject_id"), F.col("requested_at").alias("close_at"))
    new_rows = acc.select(
        "request_id", "requested_at", F.lit("production").alias("track"), F.col("production_id").alias("subject_id"),
        F.col("final_status").alias("status_id"), F.col("requested_at").alias("start_date"),
        F.col("requested_at").alias("planned_end_date"), F.col("requested_at").alias("end_date"),
    )
    emptied = runs.join(acc.select("production_id", F.lit(True).alias("done")), "production_id", "left").withColumn(
        "crew", F.when(F.col("done"), F.array().cast(runs.schema["crew"].dataType)).otherwise(F.col("crew"))
    ).select(*runs.columns)
    return {
        "product_master": with_units(products, "product_id", units),
        "status_history": _close_open(hist, "production", closing).unionByName(_status_rows(new_rows, max_id(hist, "row_id"))),
        "production_runs": emptied,
    }


def orders_confirmed(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Product stock lowered by confirmed orders; a closed status-2 row per
    accepted confirmation."""
    acc = _with_time(t, outcomes, "confirm_order")
    taken = acc.join(t.lines.select("order_id", "product_id", "quantity"), "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("taken")
    )
    products = t.raw("product_master")
    units = products.filter(F.col("stock").isNotNull()).join(taken, "product_id").select(
        "product_id", (F.col("stock.available_units") - F.col("taken")).alias("units")
    )
    hist = t.raw("status_history")
    rows = acc.select(
        "request_id", "requested_at", F.lit("order").alias("track"), F.col("order_id").alias("subject_id"),
        F.lit(2).alias("status_id"), F.col("requested_at").alias("start_date"),
        F.col("requested_at").alias("planned_end_date"), F.col("requested_at").alias("end_date"),
    )
    return {
        "product_master": with_units(products, "product_id", units),
        "status_history": hist.unionByName(_status_rows(rows, max_id(hist, "row_id"))),
    }


def statuses_changed(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Each accepted change closes the order's open rows and opens its own
    row, which the next accepted change of the order closes."""
    acc = _with_time(t, outcomes, "set_order_status")
    nxt = Window.partitionBy("order_id").orderBy(*ORDER)
    acc = acc.withColumn("next_at", F.lead("requested_at").over(nxt))
    hist = t.raw("status_history")
    first_close = acc.groupBy(F.col("order_id").alias("subject_id")).agg(F.min("requested_at").alias("close_at"))
    rows = acc.select(
        "request_id", "requested_at", F.lit("order").alias("track"), F.col("order_id").alias("subject_id"),
        "status_id", F.col("requested_at").alias("start_date"), "planned_end_date",
        F.col("next_at").alias("end_date"),
    )
    return {"status_history": _close_open(hist, "order", first_close).unionByName(_status_rows(rows, max_id(hist, "row_id")))}


def vat_applied(t: Tables, periods: DataFrame) -> dict[str, DataFrame]:
    """Products with their final VAT periods; new rates added to the codes."""
    products = t.raw("product_master")
    new_lists = periods.groupBy("product_id").agg(
        F.collect_list(F.struct("vat_id", "start_date", "end_date")).alias("new_periods")
    )
    p = products.join(new_lists, "product_id", "left").withColumn(
        "vat_periods", F.coalesce("new_periods", "vat_periods")
    ).select(*products.columns)
    _, new_rates = vat_requests(t)
    codes = t.raw("code_lists")
    added = new_rates.select(
        F.lit("vat").alias("list_name"), F.col("vat_id").alias("code_id"),
        F.concat((F.col("rate") * 100).cast("int").cast("string"), F.lit("%")).alias("code_name"),
        F.lit(None).cast("string").alias("detail"), "rate",
    )
    return {"product_master": p, "code_lists": codes.unionByName(added)}


def recipes_applied(t: Tables, entries: DataFrame) -> dict[str, DataFrame]:
    """Products with the recipes left by the recipe requests."""
    products = t.raw("product_master")
    new = entries.groupBy("product_id").agg(F.collect_list(F.struct("part_id", "quantity_needed")).alias("new_recipe"))
    return {"product_master": products.join(new, "product_id", "left").withColumn(
        "recipe", F.coalesce("new_recipe", "recipe")).select(*products.columns)}


def lines_deleted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """order_lines without the (order, product) pairs named by a request."""
    pairs = outcomes.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()
    lines = t.raw("order_lines")
    return {"order_lines": lines.join(pairs, ["order_id", "product_id"], "left_anti").select(*lines.columns)}


def _last_given(col: str):
    """Value of `col` from the latest accepted request that gives it."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*ORDER)))


def _patch(base: DataFrame, key: str, updates: DataFrame, fields: list[str]) -> DataFrame:
    """Replace fields of `base` rows by the last value given in `updates`."""
    last = updates.groupBy(key).agg(*[_last_given(f).alias(f"_new_{f}") for f in fields])
    out = base.join(last, key, "left")
    for f in fields:
        out = out.withColumn(f, F.coalesce(F.col(f"_new_{f}").cast(base.schema[f].dataType), F.col(f)))
    return out.select(*base.columns)


def orders_upserted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """furniture_orders: updated orders patched with the last given values;
    inserted orders added, dated at their request, with new ids (max
    existing + request_id) and no payments."""
    reqs = R.accepted(t, "upsert_order").select(
        "request_id", "requested_at", R.arg_int("order_id").alias("order_id"), R.arg_int("client_id").alias("client_id"),
        R.arg_int("shipper_id").alias("shipper_id"), R.arg("delivery_city").alias("delivery_city"),
        R.arg("delivery_address").alias("delivery_address"), R.arg("delivery_city_code").alias("delivery_city_code"),
        R.arg_int("supervisor_id").alias("supervisor_id"), R.arg_decimal("order_discount", 3, 2).alias("order_discount"),
    )
    base = t.raw("furniture_orders")
    fields = ["client_id", "shipper_id", "delivery_city", "delivery_address", "delivery_city_code", "supervisor_id",
              "order_discount"]
    acc = outcomes.select("request_id", "outcome").join(reqs, "request_id")
    patched = _patch(base, "order_id", acc.filter(F.col("outcome") == "updated"), fields)
    top = max_id(base, "order_id")
    new = acc.filter(F.col("outcome") == "inserted").select(
        (F.lit(top) + F.col("request_id")).alias("order_id"), "client_id", F.col("shipper_id").cast("int"),
        F.col("requested_at").alias("order_date"), "delivery_city", "delivery_address", "delivery_city_code",
        "supervisor_id", F.coalesce("order_discount", F.lit(0).cast("decimal(3,2)")).alias("order_discount"),
        F.array().cast(base.schema["payments"].dataType).alias("payments"),
    )
    return {"furniture_orders": patched.unionByName(new.select(*base.columns))}


def payments_upserted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Payment lists: corrected payments take the last given amount and the
    date of their last correction; new payments (ids max + request_id) are
    appended to their order's list."""
    reqs = R.accepted(t, "upsert_payment").select(
        "request_id", "requested_at", R.arg_int("payment_id").alias("payment_id"), R.arg_int("order_id").alias("oid"),
        R.arg_decimal("amount").alias("amount"),
    )
    acc = outcomes.select("request_id", "outcome").join(reqs, "request_id")
    base = t.raw("furniture_orders")
    top = max_id(t.payments(), "payment_id")
    fixes = acc.filter(F.col("outcome") == "updated").groupBy("payment_id").agg(
        _last_given("amount").alias("new_amount"), F.max("requested_at").alias("new_date")
    )
    # repeated order rows hold the same payments
    once = base.select("order_id", "payments").dropDuplicates(["order_id"])
    items = once.select("order_id", F.posexplode("payments").alias("pos", "p")).select(
        "order_id", "pos", "p.payment_id", "p.amount", "p.payment_date"
    ).join(fixes, "payment_id", "left").select(
        "order_id", "pos", "payment_id", F.coalesce("new_amount", "amount").alias("amount"),
        F.coalesce("new_date", "payment_date").alias("payment_date"),
    )
    added = acc.filter(F.col("outcome") == "inserted").select(
        F.col("oid").alias("order_id"), (F.lit(1 << 40) + F.col("request_id")).alias("pos"),
        (F.lit(top) + F.col("request_id")).alias("payment_id"), "amount", F.col("requested_at").alias("payment_date"),
    )
    lists = items.unionByName(added).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "payment_id", "amount", "payment_date"))).alias("l")
    ).select("order_id", F.transform("l", lambda x: F.struct(
        x["payment_id"].alias("payment_id"), x["amount"].alias("amount"), x["payment_date"].alias("payment_date"))).alias("new"))
    out = base.join(lists, "order_id", "left").withColumn(
        "payments", F.coalesce(F.col("new").cast(base.schema["payments"].dataType), F.col("payments"))
    ).select(*base.columns)
    return {"furniture_orders": out}


def productions_upserted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """production_runs patched or extended (ids max + request_id, empty
    crew); each new production gets an open status-1 row planned two days
    after its request."""
    ints = ["production_id", "product_id", "quantity", "work_place_id", "supervisor_id"]
    reqs = R.accepted(t, "upsert_production").select("request_id", "requested_at", *[R.arg_int(k).alias(k) for k in ints])
    acc = outcomes.select("request_id", "outcome").join(reqs.drop("production_id"), "request_id").join(
        reqs.select("request_id", "production_id"), "request_id")
    runs = t.raw("production_runs")
    patched = _patch(runs, "production_id", acc.filter(F.col("outcome") == "updated"),
                     ["product_id", "quantity", "work_place_id", "supervisor_id"])
    top = max_id(runs, "production_id")
    ins = acc.filter(F.col("outcome") == "inserted").withColumn("new_id", F.lit(top) + F.col("request_id"))
    new_runs = ins.select(
        F.col("new_id").alias("production_id"), "product_id", F.col("quantity").cast("int"),
        F.col("work_place_id").cast("int"), "supervisor_id", F.array().cast(runs.schema["crew"].dataType).alias("crew"),
    )
    hist = t.raw("status_history")
    rows = ins.select(
        "request_id", "requested_at", F.lit("production").alias("track"), F.col("new_id").alias("subject_id"),
        F.lit(1).alias("status_id"), F.col("requested_at").alias("start_date"),
        F.timestamp_add("DAY", F.lit(2), F.col("requested_at")).alias("planned_end_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
    )
    return {
        "production_runs": patched.unionByName(new_runs),
        "status_history": hist.unionByName(_status_rows(rows, max_id(hist, "row_id"))),
    }


def offers_upserted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """supplier_offers: every offer of an updated (supplier, part) takes the
    last given price, days and pack size; a created offer (id max +
    request_id) starts with its request's values and takes later ones."""
    reqs = R.accepted(t, "upsert_supplier_offer").select(
        "request_id", "requested_at", R.arg_decimal("price").alias("price"),
        R.arg_int("delivery_days").cast("int").alias("delivery_days"), R.arg_int("pack_size").cast("int").alias("pack_size"),
    )
    acc = outcomes.join(reqs, "request_id")
    base = t.raw("supplier_offers")
    top = max_id(base, "offer_id")
    new = acc.filter(F.col("outcome") == "inserted").select(
        (F.lit(top) + F.col("request_id")).alias("offer_id"), "supplier_id", "part_id", "price", "delivery_days",
        F.coalesce("pack_size", F.lit(1)).alias("pack_size"),
    )
    offers = base.unionByName(new.select(*base.columns))
    updates = acc.filter(F.col("outcome") == "updated").groupBy("supplier_id", "part_id").agg(
        *[_last_given(c).alias(f"_new_{c}") for c in ("price", "delivery_days", "pack_size")]
    )
    out = offers.join(updates, ["supplier_id", "part_id"], "left")
    for c in ("price", "delivery_days", "pack_size"):
        out = out.withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    return {"supplier_offers": out.select(*base.columns)}


def clients_added(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """customer_accounts with accepted new clients (ids max + request_id):
    contact fields as given, only the fields of their type."""
    keys = ["email", "phone", "city", "address", "city_code", "company_name", "nip", "first_name", "last_name"]
    reqs = R.accepted(t, "add_client").select("request_id", *[R.arg(k).alias(k) for k in keys])
    acc = outcomes.filter(F.col("outcome") == "accepted").select("request_id", "is_company").join(reqs, "request_id")
    base = t.raw("customer_accounts")
    top = max_id(base, "client_id")
    company = F.col("is_company")
    new = acc.select(
        (F.lit(top) + F.col("request_id")).alias("client_id"), *keys[:5],
        F.when(company, F.col("company_name")).alias("company_name"), F.when(company, F.col("nip")).alias("nip"),
        F.when(~company, F.col("first_name")).alias("first_name"), F.when(~company, F.col("last_name")).alias("last_name"),
    )
    return {"customer_accounts": base.unionByName(new)}


def clients_updated(t: Tables, result: DataFrame) -> dict[str, DataFrame]:
    """customer_accounts with the updated clients' final values."""
    base = t.raw("customer_accounts")
    return {"customer_accounts": base.join(result.select("client_id"), "client_id", "left_anti").unionByName(
        result.select(*base.columns))}


def employees_added(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """staff_members with hired employees (ids max + request_id), active,
    without leaves."""
    reqs = R.accepted(t, "add_employee").select(
        "request_id", R.arg("first_name").alias("first_name"), R.arg("last_name").alias("last_name"),
        R.arg_decimal("base_salary").alias("base_salary"), R.arg_int("role_id").cast("int").alias("role_id"),
        R.arg_int("supervisor_id").alias("supervisor_id"), R.arg("phone").alias("phone"),
    )
    acc = outcomes.filter(F.col("outcome") == "accepted").select("request_id", "email", "hired_date").join(reqs, "request_id")
    base = t.raw("staff_members")
    top = max_id(base, "employee_id")
    new = acc.select(
        (F.lit(top) + F.col("request_id")).alias("employee_id"), "first_name", "last_name", "base_salary",
        F.lit(True).alias("is_active"), "role_id", "supervisor_id", "hired_date", "email", "phone",
        F.array().cast(base.schema["leaves"].dataType).alias("leaves"),
    )
    return {"staff_members": base.unionByName(new)}


def productions_started(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Parts taken by accepted starts (every recipe entry of a stocked part,
    quantity_needed x production quantity); the production's open rows end
    at the start and a running row opens with its planned end."""
    acc = outcomes.filter(F.col("outcome") == "accepted").join(
        R.accepted(t, "start_production").select("request_id", "requested_at").hint("merge"), "request_id")
    runs = t.raw("production_runs").select("production_id", "product_id", "quantity")
    taken = (
        acc.join(runs.hint("merge"), "production_id").join(t.recipe().hint("merge"), "product_id")
        .groupBy("part_id").agg(F.sum(F.col("quantity_needed").cast("bigint") * F.col("quantity")).alias("taken"))
    )
    parts = t.raw("part_master")
    units = parts.filter(F.col("stock").isNotNull()).join(taken.hint("merge"), "part_id").select(
        "part_id", (F.col("stock.available_units") - F.col("taken")).alias("units"))
    hist = t.raw("status_history")
    closing = acc.select(F.col("production_id").alias("subject_id"), F.col("requested_at").alias("close_at"))
    rows = acc.select(
        "request_id", "requested_at", F.lit("production").alias("track"), F.col("production_id").alias("subject_id"),
        F.lit(2).alias("status_id"), F.col("requested_at").alias("start_date"), "planned_end_date",
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
    )
    return {
        "part_master": with_units(parts, "part_id", units),
        "status_history": _close_open(hist, "production", closing).unionByName(_status_rows(rows, max_id(hist, "row_id"))),
    }


def crews_changed(t: Tables, crews: DataFrame) -> dict[str, DataFrame]:
    """production_runs with the crews left by the crew requests."""
    runs = t.raw("production_runs")
    out = runs.join(crews.withColumnRenamed("crew", "new_crew"), "production_id", "left").withColumn(
        "crew", F.coalesce(F.col("new_crew").cast(runs.schema["crew"].dataType), F.col("crew")))
    return {"production_runs": out.select(*runs.columns)}


def dictionary_extended(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """code_lists with accepted roles, product categories and work places;
    new ids follow the largest id of their list in request order (the
    additions to a dictionary are few, so this ordering is small)."""
    acc = outcomes.filter(F.col("outcome") == "accepted").join(
        R.accepted(t, "add_role", "add_product_category", "add_work_place").select(
            "request_id", "requested_at", R.arg("description").alias("description")), "request_id")
    codes = t.raw("code_lists")
    tops = codes.groupBy("list_name").agg(F.max("code_id").alias("top"))
    w = Window.partitionBy("list_name").orderBy(*ORDER)
    new = acc.join(tops, "list_name", "left").select(
        "list_name", (F.coalesce("top", F.lit(0)) + F.row_number().over(w)).cast("int").alias("code_id"), "code_name",
        F.when(F.col("list_name") == "role", F.col("description")).alias("detail"),
        F.lit(None).cast("decimal(3,2)").alias("rate"),
    )
    return {"code_lists": codes.unionByName(new)}


def part_types_added(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """New parts (ids max + request_id) with stock (0, min, max), and the
    part categories their requests created."""
    reqs = R.accepted(t, "add_part_type").select(
        "request_id", "requested_at", R.arg_int("unit_space").cast("int").alias("unit_space"),
        R.arg_int("min_units").cast("int").alias("min_units"), R.arg_int("max_units").cast("int").alias("max_units"),
    )
    acc = outcomes.filter(F.col("outcome") == "accepted").join(reqs, "request_id")
    codes = t.raw("code_lists")
    top_cat = int(codes.filter(F.col("list_name") == "part_category").agg(F.max("code_id")).first()[0] or 0)
    created = acc.filter(F.col("category_created")).select(
        F.lit("part_category").alias("list_name"),
        (F.lit(top_cat) + F.row_number().over(Window.orderBy(*ORDER))).cast("int").alias("code_id"),
        F.col("category_name").alias("code_name"), F.lit(None).cast("string").alias("detail"),
        F.lit(None).cast("decimal(3,2)").alias("rate"),
    )
    all_codes = codes.unionByName(created)
    cat_ids = all_codes.filter(F.col("list_name") == "part_category").groupBy("code_name").agg(
        F.min("code_id").alias("category_id"))
    parts = t.raw("part_master")
    top = max_id(parts, "part_id")
    new = acc.join(cat_ids, acc["category_name"] == cat_ids["code_name"], "left").select(
        (F.lit(top) + F.col("request_id")).alias("part_id"), "part_name", "category_id",
        F.coalesce("unit_space", F.lit(1)).alias("unit_space_needed"),
        F.struct(F.lit(0).alias("available_units"), F.col("min_units").alias("min_units"),
                 F.col("max_units").alias("max_units")).alias("stock"),
    )
    return {"part_master": parts.unionByName(new.select(*parts.columns)), "code_lists": all_codes}


def products_upserted(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """product_master: updated products take the last given name, price,
    space, category and hours, and the active flag and stock limits of their
    last update (defaults: active, 10, 100); inserted products (ids max +
    request_id) start with stock (0, min, max), an empty recipe and one open
    VAT period from their request day; a new rate becomes a new VAT code."""
    reqs = R.accepted(t, "upsert_product").select(
        "request_id", "requested_at", R.arg("product_name").alias("product_name"),
        R.arg_decimal("base_price").alias("base_price"), R.arg_int("unit_space").cast("int").alias("unit_space_needed"),
        R.arg_int("category_id").cast("int").alias("category_id"), R.arg_int("needed_hours").cast("int").alias("needed_hours"),
        F.coalesce(F.when(R.arg("is_active").isin("true", "false"), R.arg("is_active") == "true"), F.lit(True)).alias("active"),
        F.coalesce(R.arg_int("min_units"), F.lit(10)).cast("int").alias("mn"),
        F.coalesce(R.arg_int("max_units"), F.lit(100)).cast("int").alias("mx"),
        F.coalesce(R.arg_decimal("vat_rate", 3, 2), F.lit(0.23).cast("decimal(3,2)")).alias("rate"),
    )
    acc = outcomes.select("request_id", "outcome", F.col("product_id").alias("pid")).join(reqs, "request_id")
    base = t.raw("product_master")
    upd = acc.filter(F.col("outcome") == "updated").withColumnRenamed("pid", "product_id")
    patched = _patch(base, "product_id", upd, ["product_name", "base_price", "unit_space_needed", "category_id", "needed_hours"])
    last = upd.groupBy("product_id").agg(F.max_by(F.struct("active", "mn", "mx"), F.struct(*ORDER)).alias("l"))
    patched = patched.join(last, "product_id", "left").withColumn(
        "is_active", F.coalesce(F.col("l.active"), F.col("is_active"))
    ).withColumn(
        "stock", F.when(F.col("stock").isNotNull() & F.col("l").isNotNull(),
                        F.col("stock").withField("min_units", F.col("l.mn")).withField("max_units", F.col("l.mx")))
        .otherwise(F.col("stock"))
    ).select(*base.columns)
    ins = acc.filter(F.col("outcome") == "inserted")
    codes = t.raw("code_lists")
    vat = codes.filter(F.col("list_name") == "vat").groupBy("rate").agg(F.min("code_id").alias("vat_id"))
    top_vat = int(codes.filter(F.col("list_name") == "vat").agg(F.max("code_id")).first()[0] or 0)
    new_rates = (
        ins.join(vat, "rate", "left_anti").groupBy("rate").agg(F.min(F.struct(*ORDER)).alias("first"))
        .select("rate", (F.lit(top_vat) + F.row_number().over(Window.orderBy("first"))).cast("int").alias("vat_id"))
    )
    rates = vat.unionByName(new_rates)
    top = max_id(base, "product_id")
    new = ins.join(rates, "rate").select(
        (F.lit(top) + F.col("request_id")).alias("product_id"), "product_name", "category_id", "base_price",
        F.coalesce("unit_space_needed", F.lit(1)).alias("unit_space_needed"), F.col("active").alias("is_active"),
        "needed_hours",
        F.struct(F.lit(0).alias("available_units"), F.col("mn").alias("min_units"), F.col("mx").alias("max_units")).alias("stock"),
        F.array().cast(base.schema["recipe"].dataType).alias("recipe"),
        F.array(F.struct("vat_id", F.to_date("requested_at").alias("start_date"),
                         F.lit(None).cast("date").alias("end_date"))).cast(base.schema["vat_periods"].dataType).alias("vat_periods"),
    )
    added_codes = new_rates.select(
        F.lit("vat").alias("list_name"), "vat_id", F.concat((F.col("rate") * 100).cast("int").cast("string"), F.lit("%")),
        F.lit(None).cast("string"), "rate",
    ).toDF(*codes.columns)
    return {"product_master": patched.unionByName(new.select(*base.columns)), "code_lists": codes.unionByName(added_codes)}


def lines_added(t: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """order_lines and furniture_orders after accepted line additions: the
    units that fit go to the order's line of the product (its lowest item id,
    keeping its price) or to one new line priced by the first request; the
    rest goes to new copies of the order dated at the request, each with one
    line of `space` units and the last with the remainder. Ids come from
    running totals of what each request creates (split by day), so they are
    unique without a global sort."""
    from woodshop.functions.running import sums_before

    reqs = R.accepted(t, "add_order_line").select(
        "request_id", "requested_at", R.arg_int("order_id").alias("order_id"), R.arg_int("product_id").alias("product_id"),
        R.arg_int("quantity").alias("quantity"),
    )
    acc = outcomes.filter(F.col("outcome") == "accepted").join(reqs, "request_id").withColumn("_one", F.lit(1))
    acc = sums_before(acc, "_one", "requested_at", "request_id", {
        "orders_before": F.col("new_orders").cast("bigint"),
        "items_before": (F.col("new_orders") + 1).cast("bigint"),
    })
    lines = t.raw("order_lines")
    orders = t.raw("furniture_orders")
    top_item, top_order = max_id(lines, "item_id"), max_id(orders, "order_id")
    acc = acc.withColumn("item_base", F.lit(top_item) + F.col("items_before")).withColumn(
        "order_base", F.lit(top_order) + F.col("orders_before"))
    per_pair = acc.groupBy("order_id", "product_id").agg(
        F.sum("in_order").alias("added"), F.min(F.struct(*ORDER, "item_base", "unit_price")).alias("first"))
    target = lines.groupBy("order_id", "product_id").agg(F.min("item_id").alias("target_item"))
    grown = lines.join(per_pair.select("order_id", "product_id", "added").join(target, ["order_id", "product_id"]),
                       (lines["item_id"] == F.col("target_item")), "left").select(
        lines["item_id"], lines["order_id"], lines["product_id"],
        (lines["quantity"] + F.coalesce(F.col("added"), F.lit(0))).cast("int").alias("quantity"), lines["unit_price"])
    fresh = per_pair.join(target, ["order_id", "product_id"], "left_anti").select(
        (F.col("first.item_base") + 1).alias("item_id"), "order_id", "product_id", F.col("added").cast("int").alias("quantity"),
        F.col("first.unit_price").alias("unit_price"))
    copies = acc.filter(F.col("new_orders") > 0).select(
        "request_id", "requested_at", "order_id", "product_id", "quantity", "in_order", "space", "unit_price",
        "order_base", "item_base", F.explode(F.sequence(F.lit(0), F.col("new_orders") - 1)).alias("k"),
    ).withColumn("new_order_id", F.col("order_base") + 1 + F.col("k")).withColumn(
        "units", F.least(F.col("space"), F.col("quantity") - F.col("in_order") - F.col("k") * F.col("space")))
    copy_lines = copies.select(
        (F.col("item_base") + 2 + F.col("k")).alias("item_id"), F.col("new_order_id").alias("order_id"), "product_id",
        F.col("units").cast("int").alias("quantity"), "unit_price")
    headers = orders.dropDuplicates(["order_id"]).alias("o").join(
        copies.select("order_id", "new_order_id", "requested_at"), "order_id").select(
        F.col("new_order_id").alias("order_id"), "client_id", "shipper_id", F.col("requested_at").alias("order_date"),
        "delivery_city", "delivery_address", "delivery_city_code", "supervisor_id", "order_discount",
        F.array().cast(orders.schema["payments"].dataType).alias("payments"))
    return {
        "order_lines": grown.unionByName(fresh).unionByName(copy_lines),
        "furniture_orders": orders.unionByName(headers.select(*orders.columns)),
    }


def carriers_changed(t: Tables, carriers: DataFrame) -> dict[str, DataFrame]:
    """code_lists with the carrier dictionary left by the carrier requests."""
    return _dictionary_replaced(t, "shipper", carriers)


def suppliers_changed(t: Tables, suppliers: DataFrame) -> dict[str, DataFrame]:
    """code_lists with the supplier dictionary left by the supplier requests."""
    return _dictionary_replaced(t, "supplier", suppliers)


def _dictionary_replaced(t: Tables, list_name: str, entries: DataFrame) -> dict[str, DataFrame]:
    """code_lists with new entries of one list; no entries leave it as it is."""
    codes = t.raw("code_lists")
    if entries.isEmpty():
        return {"code_lists": codes}
    rest = codes.filter(F.col("list_name") != list_name)
    new = entries.select(F.lit(list_name).alias("list_name"), "code_id", "code_name", "detail",
                          F.lit(None).cast("decimal(3,2)").alias("rate"))
    return {"code_lists": rest.unionByName(new)}
