"""Requests that maintain the catalog and dictionaries: VAT rates, products,
recipes, supplier offers, suppliers, part types, roles, categories, work
places and carriers.

Most of them reduce to "the first request of a key creates, later ones
update" or "the last given value wins", which are grouped aggregates; VAT
history, where each change closes and opens periods, is an ordered fold per
product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions import expr as E
from woodshop.functions.fold import ordered_fold
from woodshop.functions.running import sums_before
from woodshop.operators import requests as R
from woodshop.operators.order_requests import first_per_key
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


def _last_given(col: str):
    """The value of `col` from the latest request that gives it."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*[F.col(c) for c in ORDER])))


# ---- VAT history --------------------------------------------------------------------

VAT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("vat_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def _vat_step(periods, row):
    day, vid = row["day"], row["vat_id"]
    periods = [
        {**p, "end_date": day} if p["end_date"] is None and p["vat_id"] != vid else p for p in periods
    ]
    if not any(p["end_date"] is None and p["vat_id"] == vid for p in periods):
        periods = periods + [{"vat_id": vid, "start_date": day, "end_date": None}]
    return periods, []


def _vat_init(row):
    return [dict(p) for p in (row["periods"] or [])]


def _vat_finish(key, periods):
    return [{"product_id": key[0], **p} for p in periods]


def vat_requests(t: Tables) -> DataFrame:
    """Every VAT change request with rate, resolved vat_id and outcome."""
    reqs = R.accepted(t, "update_product_vat").select(
        "request_id", "requested_at", R.arg_int("product_id").alias("product_id"),
        F.trim(R.arg("rate")).alias("rate_text"),
    )
    rate = F.expr("try_cast(rate_text AS DECIMAL(3,2))")
    ok_rate = F.col("rate_text").rlike(r"^[0-9]+(\.[0-9]{1,2})?$") & rate.between(0, 1)
    r = reqs.withColumn("rate", F.when(ok_rate, rate)).join(
        t.products.select("product_id", F.lit(True).alias("known")), "product_id", "left"
    )
    outcome = (
        F.when(F.col("product_id").isNull() | F.col("rate").isNull(), "bad_value")
        .when(F.col("known").isNull(), "unknown_product").otherwise("accepted")
    )
    r = r.withColumn("outcome", outcome)
    codes = t.codes("vat").groupBy("rate").agg(F.min("code_id").alias("vat_id"))
    top = int(t.codes("vat").agg(F.max("code_id")).first()[0] or 0)
    acc = r.filter(F.col("outcome") == "accepted")
    # Rates between 0 and 1 with two decimals: at most 101 distinct values,
    # so numbering the new ones in order of first use is a tiny global sort.
    new_rates = (
        acc.join(codes, "rate", "left_anti")
        .groupBy("rate").agg(F.min(F.struct(*ORDER)).alias("first"))
        .select("rate", (F.lit(top) + F.row_number().over(Window.orderBy("first"))).cast("int").alias("vat_id"))
    )
    all_codes = codes.unionByName(new_rates)
    return r.join(all_codes, "rate", "left"), new_rates


def vat_changes(t: Tables) -> DataFrame:
    """Final VAT periods of every product named by an accepted change: the
    open period of another rate ends on the change day and a period of the
    new rate opens that day unless one is already open."""
    r, new_rates = vat_requests(t)
    acc = r.filter(F.col("outcome") == "accepted").select(
        "request_id", "requested_at", "product_id", "vat_id", F.to_date("requested_at").alias("day")
    ).join(t.products.select("product_id", F.col("vat_periods").alias("periods")), "product_id")
    folded = ordered_fold(acc, ["product_id"], ORDER, _vat_step, VAT_SCHEMA, init=_vat_init, finish=_vat_finish)
    rates = t.codes("vat").select(F.col("code_id").alias("vat_id"), "rate").unionByName(
        new_rates.select("vat_id", "rate")
    )
    return folded.join(rates, "vat_id", "left").select("product_id", "vat_id", "rate", "start_date", "end_date")


# ---- products -------------------------------------------------------------------------

def upsert_products(t: Tables) -> DataFrame:
    """Update existing products (stock limits and active flag take their
    defaults when omitted) or create new ones with stock and an opening VAT
    period."""
    reqs = R.accepted(t, "upsert_product")
    ints = ["product_id", "category_id", "needed_hours", "unit_space", "min_units", "max_units"]
    decs = ["base_price", "vat_rate"]
    bad = (
        R.reduce_or([R.has(k) & ~R.is_int(k) for k in ints])
        | R.reduce_or([R.has(k) & ~R.is_decimal(k) for k in decs])
        | (R.has("is_active") & ~R.arg("is_active").isin("true", "false"))
    )
    mn = F.coalesce(R.arg_int("min_units"), F.lit(10))
    mx = F.coalesce(R.arg_int("max_units"), F.lit(100))
    r = reqs.select("request_id", "m", R.arg_int("product_id").alias("product_id"), bad.alias("bad"),
                    mn.alias("mn"), mx.alias("mx"), R.arg_decimal("base_price").alias("price"))
    r = r.join(t.products.select("product_id", F.lit(True).alias("known")), "product_id", "left")
    incomplete = (
        ~R.has("product_name") | F.col("price").isNull() | (F.col("price") < 0) | ~R.has("category_id")
        | ~R.has("needed_hours")
    )
    outcome = (
        F.when(F.col("bad"), "bad_value").when(F.col("mx") < F.col("mn"), "bad_limits")
        .when(F.col("known"), "updated").when(incomplete, "bad_new_product").otherwise("inserted")
    )
    return r.select(
        "request_id", F.when(outcome == "updated", F.col("product_id")).alias("product_id"), outcome.alias("outcome")
    )


def upsert_recipes(t: Tables) -> DataFrame:
    """Recipe entries, after all requests, of every product named by an
    accepted request: listed parts take the last requested quantity, new
    parts are added once."""
    reqs = R.accepted(t, "upsert_recipe").select(
        "request_id", "requested_at", R.arg_int("product_id").alias("product_id"),
        R.arg_int("part_id").alias("part_id"), R.arg_int("quantity").alias("quantity"),
    )
    prods = t.products.select("product_id", "recipe")
    parts = t.parts.select("part_id")
    acc = (
        reqs.filter(F.col("product_id").isNotNull() & F.col("part_id").isNotNull() & (F.col("quantity") > 0))
        .join(prods.select("product_id"), "product_id", "left_semi")
        .join(parts, "part_id", "left_semi")
    )
    last = acc.groupBy("product_id", "part_id").agg(_last_given("quantity").cast("int").alias("q"))
    touched = last.select("product_id").distinct()
    listed = (
        prods.join(touched, "product_id", "left_semi")
        .select("product_id", F.explode("recipe").alias("r"))
        .select("product_id", "r.part_id", "r.quantity_needed")
    )
    updated = listed.join(last, ["product_id", "part_id"], "left").select(
        "product_id", "part_id", F.coalesce("q", "quantity_needed").alias("quantity_needed")
    )
    added = last.join(listed.select("product_id", "part_id").distinct(), ["product_id", "part_id"], "left_anti").select(
        "product_id", "part_id", F.col("q").alias("quantity_needed")
    )
    return updated.unionByName(added)


# ---- supplier offers and suppliers ------------------------------------------------------

def upsert_supplier_offers(t: Tables) -> DataFrame:
    """Update every offer of a (supplier, part) with the given values, or
    create the offer when none exists (price and delivery days needed)."""
    reqs = R.accepted(t, "upsert_supplier_offer").select(
        "request_id", "requested_at", "m", R.arg_int("supplier_id").alias("supplier_id"),
        R.arg_int("part_id").alias("part_id"),
    )
    bad = (
        ~R.is_int("supplier_id") | ~R.is_int("part_id")
        | (R.has("delivery_days") & ~R.is_int("delivery_days"))
        | (R.has("pack_size") & ~R.is_int("pack_size"))
        | (R.has("price") & ~R.is_decimal("price"))
    )
    complete = R.has("price") & R.has("delivery_days")
    r = reqs.withColumn("bad", bad).withColumn("complete", complete)
    counts = t.offers.groupBy("supplier_id", "part_id").agg(F.count(F.lit(1)).alias("c0"))
    creators = first_per_key(r.filter(~F.col("bad") & F.col("complete")), ["supplier_id", "part_id"])
    r = (
        r.join(counts, ["supplier_id", "part_id"], "left")
        .join(creators, ["supplier_id", "part_id"], "left")
        .join(r.select(F.col("request_id").alias("first_request_id"), F.struct(*ORDER).alias("first_seq")),
              "first_request_id", "left")
    )
    seq = F.struct(*ORDER)
    outcome = (
        F.when(F.col("bad"), "bad_value")
        .when(F.col("c0").isNotNull(), "updated")
        .when(F.col("first_request_id") == F.col("request_id"), "inserted")
        .when(F.col("first_seq").isNotNull() & (seq > F.col("first_seq")), "updated")
        .otherwise("missing_price_or_days")
    )
    touched = (
        F.when(outcome == "updated", F.coalesce(F.col("c0"), F.lit(1)))
        .when(outcome == "inserted", F.lit(1)).otherwise(F.lit(0))
    )
    return r.select(
        "request_id", F.col("supplier_id").cast("int").alias("supplier_id"), "part_id",
        touched.cast("bigint").alias("offers_touched"), outcome.alias("outcome"),
    )


def suppliers_after_changes(t: Tables) -> DataFrame:
    """The supplier dictionary (code_id, code_name, detail) after renaming by
    e-mail match or adding new ones. New suppliers are numbered from the largest
    id in use on, in the order of the requests that add them: request ids may be
    larger than any code id."""
    reqs = R.accepted(t, "upsert_supplier").select(
        "request_id", "requested_at", R.arg("company_name").alias("company_name"), R.arg("email").alias("email"),
        E.ci(R.arg("email")).alias("email_key"),
    ).filter(
        F.coalesce(F.length(F.trim("company_name")), F.lit(0)) > 0
    ).filter(F.coalesce(F.length("email_key"), F.lit(0)) > 0)
    last = reqs.groupBy("email_key").agg(
        _last_given("company_name").alias("new_name"),
        F.min_by(F.struct(*ORDER, "email"), F.struct(*ORDER)).alias("first"),
    )
    sup = t.codes("supplier").withColumn("email_key", E.ci("detail"))
    top = int(sup.agg(F.max("code_id")).first()[0] or 0)
    renamed = sup.join(last, "email_key", "left").select(
        "code_id", F.coalesce("new_name", "code_name").alias("code_name"), "detail"
    )
    added = last.join(sup.select("email_key").distinct(), "email_key", "left_anti").select(
        F.lit("supplier").alias("list_name"), "new_name", "first.request_id", "first.email",
        F.coalesce("first.requested_at", F.lit("1970-01-01").cast("timestamp_ntz")).alias("requested_at"),
    )
    created = sums_before(added, "list_name", *ORDER, {"added_before": F.lit(1)}).select(
        (F.lit(top + 1) + F.col("added_before")).cast("int").alias("code_id"), F.col("new_name").alias("code_name"),
        F.col("email").alias("detail"),
    )
    return renamed.unionByName(created)


def upsert_suppliers(t: Tables) -> DataFrame:
    """Suppliers after all supplier requests: one row per (e-mail key, name)
    with the number of supplier codes holding it."""
    return suppliers_after_changes(t).groupBy(
        E.ci("detail").alias("email_key"), F.col("code_name").alias("company_name")
    ).agg(F.count(F.lit(1)).alias("suppliers"))


# ---- part types and dictionaries -----------------------------------------------------------

def add_part_types(t: Tables) -> DataFrame:
    """Register new parts; an unknown category name creates the category
    once (matched ignoring case and trailing blanks), later requests reuse it."""
    reqs = R.accepted(t, "add_part_type")
    ints = ["unit_space", "min_units", "max_units"]
    bad = (
        ~R.has("part_name") | ~R.has("category_name")
        | R.reduce_or([R.has(k) & ~R.is_int(k) for k in ints])
        | ~R.has("min_units") | ~R.has("max_units")
        | (F.coalesce(R.arg_int("unit_space"), F.lit(1)) <= 0) | (R.arg_int("min_units") < 0)
    )
    r = reqs.select(
        "request_id", "requested_at", R.arg("part_name").alias("part_name"), R.arg("category_name").alias("given"),
        E.ci_rtrim(R.arg("category_name")).alias("key"), bad.alias("bad"),
    )
    cats = t.codes("part_category").groupBy(E.ci_rtrim("code_name").alias("key")).agg(
        F.min_by("code_name", "code_id").alias("existing")
    )
    ok = r.filter(~F.col("bad")).join(cats, "key", "left")
    creators = first_per_key(ok.filter(F.col("existing").isNull()), ["key"]).join(
        ok.select(F.col("request_id").alias("first_request_id"), F.col("given").alias("created_name")),
        "first_request_id",
    )
    acc = ok.join(creators, "key", "left").select(
        "request_id", "part_name",
        F.coalesce("existing", "created_name").alias("category_name"),
        F.coalesce(F.col("first_request_id") == F.col("request_id"), F.lit(False)).alias("category_created"),
        F.lit("accepted").alias("outcome"),
    )
    refused = r.filter(F.col("bad")).select(
        "request_id", "part_name", F.lit(None).cast("string").alias("category_name"),
        F.lit(False).alias("category_created"), F.lit("bad_value").alias("outcome"),
    )
    return acc.unionByName(refused)


DICTIONARY_ACTIONS = {"add_role": ("role", "name"), "add_product_category": ("product_category", "name"),
                      "add_work_place": ("work_place", "description")}


def dictionary_additions(t: Tables) -> DataFrame:
    """New roles, product categories and work places; role and category
    names may not repeat (ignoring case and trailing blanks)."""
    reqs = R.accepted(t, *DICTIONARY_ACTIONS)
    list_name = F.create_map(*[F.lit(x) for a, (ln, _) in DICTIONARY_ACTIONS.items() for x in (a, ln)])[F.col("action")]
    text = F.when(F.col("action") == "add_work_place", R.arg("description")).otherwise(R.arg("name"))
    r = reqs.select("request_id", "requested_at", list_name.alias("list_name"), text.alias("code_name"))
    r = r.withColumn("key", E.ci_rtrim("code_name")).withColumn(
        "empty", F.coalesce(F.length(F.trim("code_name")), F.lit(0)) == 0
    )
    existing = t.raw("code_lists").filter(F.col("list_name").isin("role", "product_category")).select(
        "list_name", E.ci_rtrim("code_name").alias("key")
    ).distinct().withColumn("exists", F.lit(True))
    named = r.filter(F.col("list_name") != "work_place")
    firsts = first_per_key(named.filter(~F.col("empty")), ["list_name", "key"])
    r = r.join(existing, ["list_name", "key"], "left").join(firsts, ["list_name", "key"], "left")
    dup = (F.col("list_name") != "work_place") & (
        F.coalesce("exists", F.lit(False)) | (F.col("first_request_id") != F.col("request_id"))
    )
    outcome = F.when(F.col("empty"), "missing_key").when(dup, "duplicate_name").otherwise("accepted")
    return r.select("request_id", "list_name", "code_name", outcome.alias("outcome"))


SHIPPER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("shipper_id", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
])


def _shipper_init(row):
    listed = row["ships"] or []
    ships = {s["code_id"]: s["detail"].strip().lower() if s["detail"] is not None else None for s in listed}
    return {"ships": ships, "next": max(ships, default=0) + 1,
            "names": {s["code_id"]: (s["code_name"], s["detail"]) for s in listed}}


def _shipper_step(state, row):
    ships = state["ships"]
    matches = set()
    if row["sid"] is not None and row["sid"] in ships:
        matches.add(row["sid"])
    if row["key"] is not None:
        matches |= {i for i, mail in ships.items() if mail == row["key"]}
    if len(matches) > 1:
        return state, [{"request_id": row["request_id"], "shipper_id": None, "outcome": "ambiguous_match"}]
    if matches:
        (sid,) = matches
        name, mail = state["names"][sid]
        if row["key"] is not None:
            ships[sid] = row["key"]
            mail = row["email"]
        state["names"][sid] = (row["company_name"] if row["company_name"] is not None else name, mail)
        return state, [{"request_id": row["request_id"], "shipper_id": sid, "outcome": "updated"}]
    if not row["complete"]:
        return state, [{"request_id": row["request_id"], "shipper_id": None, "outcome": "missing_fields"}]
    ships[state["next"]] = row["key"]
    state["names"][state["next"]] = (row["company_name"], row["email"])
    state["next"] += 1
    return state, [{"request_id": row["request_id"], "shipper_id": None, "outcome": "inserted"}]


def upsert_shippers(t: Tables) -> DataFrame:
    """Update carriers found by id or e-mail, or add new ones, in request
    order: a request matching two different carriers is refused, an update
    may change the e-mail later requests are matched by, and an added carrier
    is found by later requests. The carrier list is a small dictionary, so
    the requests stream through one ordered pass that holds it."""
    return ordered_fold(_shipper_requests(t), ["k"], ORDER, _shipper_step, SHIPPER_SCHEMA, init=_shipper_init)


def _shipper_requests(t: Tables) -> DataFrame:
    ships = t.codes("shipper").agg(
        F.collect_list(F.struct("code_id", "code_name", "detail")).alias("ships")
    ).withColumn("k", F.lit(1))
    return R.accepted(t, "upsert_shipper").select(
        "request_id", "requested_at", F.lit(1).alias("k"),
        R.arg_int("shipper_id").cast("int").alias("sid"), E.ci(R.arg("email")).alias("key"),
        R.arg("email").alias("email"), R.arg("company_name").alias("company_name"),
        (R.has("company_name") & R.has("email")).alias("complete"),
    ).join(F.broadcast(ships), "k")


SHIPPER_CODES = T.StructType([
    T.StructField("code_id", T.IntegerType()),
    T.StructField("code_name", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def shippers_after_changes(t: Tables) -> DataFrame:
    """The carrier dictionary after all carrier requests (code_id, name,
    e-mail); empty when there are no carrier requests."""
    def quiet(state, row):
        state, _ = _shipper_step(state, row)
        return state, []

    def final(key, state):
        return [{"code_id": i, "code_name": n, "detail": d} for i, (n, d) in state["names"].items()]

    return ordered_fold(_shipper_requests(t), ["k"], ORDER, quiet, SHIPPER_CODES, init=_shipper_init, finish=final)
