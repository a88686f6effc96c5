"""Requests about productions: start, finish, crews, production orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions import expr as E
from woodshop.functions.allocation import allocate
from woodshop.functions.fold import ordered_fold
from woodshop.operators import requests as R
from woodshop.operators.order_requests import first_per_key
from woodshop.sources.storage import materialize
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


# ---- finishing -----------------------------------------------------------------------

def finish_productions(t: Tables) -> DataFrame:
    """Close productions as done (5) or cancelled (6). The first valid
    request of a production that is not final yet is accepted; later ones
    find it final. Done quantities go to the product's stock."""
    reqs = R.accepted(t, "finish_production").select(
        "request_id", "requested_at", R.arg_int("production_id").alias("production_id"),
        R.arg_int("final_status").alias("final_status"),
    )
    final_before = (
        t.track("production").filter(F.col("status_id").isin(5, 6))
        .select(F.col("subject_id").alias("production_id")).distinct().withColumn("was_final", F.lit(True))
    )
    runs = t.productions.select("production_id", "product_id", "quantity", F.lit(True).alias("exists")).join(
        t.products.select("product_id", F.col("stock").isNotNull().alias("stocked")), "product_id", "left"
    )
    bad = F.col("production_id").isNull() | F.col("final_status").isNull()
    valid = reqs.filter(~bad & F.col("final_status").isin(5, 6))
    firsts = first_per_key(valid, ["production_id"]).select("production_id", "first_request_id")
    r = (
        reqs.join(final_before, "production_id", "left")
        .join(runs, "production_id", "left")
        .join(firsts, "production_id", "left")
    )
    outcome = (
        F.when(bad, "bad_value")
        .when(~F.col("final_status").isin(5, 6), "not_final")
        .when(F.coalesce("was_final", F.lit(False)), "already_final")
        .when(F.col("exists").isNull(), "unknown_production")
        .when(F.col("first_request_id") != F.col("request_id"), "already_final")
        .otherwise("accepted")
    )
    added = F.when(
        (F.col("final_status") == 5) & F.coalesce("stocked", F.lit(False)), F.col("quantity").cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    return r.select(
        "request_id", "production_id", F.col("final_status").cast("int").alias("final_status"),
        outcome.alias("outcome"), F.when(outcome == "accepted", added).alias("stock_added"),
    )


# ---- crews ------------------------------------------------------------------------------

CREW_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("crew_size", T.IntegerType()),
])


def _crew_step(crew, row):
    if crew is None:
        return crew, [{**row, "outcome": row["early"] or "unknown_reference", "crew_size": None}]
    if row["early"] is not None:
        return crew, [{**row, "outcome": row["early"], "crew_size": len(crew)}]
    a, emp = row["action"], row["employee_id"]
    outcome = "accepted"
    if a == "set_crew":
        hours = row["hours"] if row["hours"] is not None else 0
        if any(c[0] == emp for c in crew):
            crew = [(c[0], hours) if c[0] == emp else c for c in crew]
        else:
            crew = crew + [(emp, hours)]
    elif a == "remove_crew":
        crew = [c for c in crew if c[0] != emp]
    else:
        old, new = row["old_employee_id"], row["new_employee_id"]
        if not any(c[0] == old for c in crew):
            outcome = "old_not_assigned"
        elif any(c[0] == new for c in crew):
            outcome = "new_already_assigned"
        else:
            crew = [(new, c[1]) if c[0] == old else c for c in crew]
    return crew, [{**row, "outcome": outcome, "crew_size": len(crew)}]


def _crew_init(row):
    if not row["production_exists"]:
        return None
    return [(c["employee_id"], c["hours_logged"]) for c in (row["crew"] or [])]


def crew_changes(t: Tables) -> DataFrame:
    """Assign, remove or hand over crew members in request order, each
    request seeing the crew left by the earlier ones."""
    return _crew_fold(t, final=False)


FINAL_CREW_SCHEMA = T.StructType([
    T.StructField("production_id", T.LongType()),
    T.StructField("crew", T.ArrayType(T.StructType([
        T.StructField("employee_id", T.LongType()), T.StructField("hours_logged", T.IntegerType()),
    ]))),
])


def crews_after_changes(t: Tables) -> DataFrame:
    """production_id and its crew after all crew requests, for every
    existing production named by one."""
    return _crew_fold(t, final=True)


def _final_crew(key, crew):
    if crew is None:
        return []
    return [{"production_id": key[0], "crew": [{"employee_id": e, "hours_logged": h} for e, h in crew]}]


def _silent(step):
    def run(crew, row):
        crew, _ = step(crew, row)
        return crew, []
    return run


def _crew_fold(t: Tables, final: bool) -> DataFrame:
    reqs = R.accepted(t, "set_crew", "remove_crew", "replace_crew").select(
        "request_id", "requested_at", "action", "m",
        R.arg_int("production_id").alias("production_id"), R.arg_int("employee_id").alias("employee_id"),
        R.arg_int("hours").alias("hours"), R.arg_int("old_employee_id").alias("old_employee_id"),
        R.arg_int("new_employee_id").alias("new_employee_id"),
    )
    staff = t.staff.select("employee_id")
    known_emp = staff.select(F.col("employee_id").alias("emp_ok"))
    known_new = staff.select(F.col("employee_id").alias("new_ok"))
    r = (
        reqs.join(known_emp, reqs["employee_id"] == known_emp["emp_ok"], "left")
        .join(known_new, reqs["new_employee_id"] == known_new["new_ok"], "left")
        .join(t.productions.select("production_id", "crew", F.lit(True).alias("production_exists")), "production_id", "left")
    )
    is_set, is_replace = F.col("action") == "set_crew", F.col("action") == "replace_crew"
    ints_bad = (
        ~R.is_int("production_id")
        | (~is_replace & ~R.is_int("employee_id"))
        | (is_replace & (~R.is_int("old_employee_id") | ~R.is_int("new_employee_id")))
        | (is_set & R.has("hours") & (~R.is_int("hours") | (F.col("hours") < 0)))
    )
    unknown = F.col("production_exists").isNull() | (is_set & F.col("emp_ok").isNull()) | (
        is_replace & F.col("new_ok").isNull()
    )
    r = r.withColumn("early", F.when(ints_bad, "bad_value").when(unknown, "unknown_reference"))
    decided = r.filter(F.col("production_id").isNull()).select(
        "request_id", "action", F.col("early").alias("outcome"), F.lit(None).cast("int").alias("crew_size")
    )
    live = r.filter(F.col("production_id").isNotNull()).select(
        "request_id", "requested_at", "action", "production_id", "employee_id", "hours", "old_employee_id",
        "new_employee_id", "early", F.coalesce("production_exists", F.lit(False)).alias("production_exists"), "crew",
    )
    if final:
        return ordered_fold(live, ["production_id"], ORDER, _silent(_crew_step), FINAL_CREW_SCHEMA,
                            init=_crew_init, finish=_final_crew)
    folded = ordered_fold(live, ["production_id"], ORDER, _crew_step, CREW_SCHEMA, init=_crew_init)
    return decided.unionByName(folded)


# ---- production orders ---------------------------------------------------------------------

def upsert_productions(t: Tables) -> DataFrame:
    """Patch existing production orders or create new ones in status 1."""
    reqs = R.accepted(t, "upsert_production")
    ints = ["production_id", "product_id", "quantity", "work_place_id", "supervisor_id"]
    r = reqs.select("request_id", "m", *[R.arg_int(k).alias(k) for k in ints])
    bad = R.reduce_or([R.has(k) & ~R.is_int(k) for k in ints]) | (R.has("quantity") & (F.col("quantity") <= 0))
    prods = t.products.select(F.col("product_id").alias("p_ok"))
    sups = t.staff.select(F.col("employee_id").alias("s_ok"))
    places = t.codes("work_place").select(F.col("code_id").cast("bigint").alias("w_ok"))
    runs = t.productions.select(F.col("production_id").alias("r_ok"))
    r = (
        r.join(prods, r["product_id"] == prods["p_ok"], "left")
        .join(sups, r["supervisor_id"] == sups["s_ok"], "left")
        .join(places, r["work_place_id"] == places["w_ok"], "left")
        .join(runs, r["production_id"] == runs["r_ok"], "left")
    )
    unknown = (
        (F.col("product_id").isNotNull() & F.col("p_ok").isNull())
        | (F.col("supervisor_id").isNotNull() & F.col("s_ok").isNull())
        | (F.col("work_place_id").isNotNull() & F.col("w_ok").isNull())
    )
    missing = ~R.has("product_id") | ~R.has("quantity") | ~R.has("supervisor_id")
    outcome = (
        F.when(bad, "bad_value").when(unknown, "unknown_reference").when(F.col("r_ok").isNotNull(), "updated")
        .when(missing, "missing_fields").otherwise("inserted")
    )
    return r.select(
        "request_id", F.when(outcome == "updated", F.col("production_id")).alias("production_id"), outcome.alias("outcome")
    )


# ---- starting -----------------------------------------------------------------------------

def start_productions(t: Tables) -> DataFrame:
    """Start productions in request order when every stocked recipe part
    covers its need; accepted starts consume the parts and open a running
    status, so later starts of the same production find it started. No join
    broadcasts: every table here grows with the plant, and a broadcast would
    send it through the driver."""
    reqs = R.accepted(t, "start_production").select(
        "request_id", "requested_at", R.arg_int("production_id").alias("production_id"),
        R.has("planned_end").alias("has_end"), R.arg_timestamp("planned_end").alias("given_end"),
    )
    runs = t.productions.select("production_id", "product_id", "quantity").join(
        t.products.select("product_id", "needed_hours").hint("merge"), "product_id", "left"
    )
    started = (
        t.track("production").filter(F.col("end_date").isNull() & (F.col("status_id") >= 2))
        .select(F.col("subject_id").alias("production_id")).distinct().withColumn("was_started", F.lit(True))
    )
    r = reqs.join(runs.hint("merge"), "production_id", "left").join(started.hint("merge"), "production_id", "left")
    known = F.col("quantity").isNotNull() | F.col("product_id").isNotNull()
    days = F.ceil(F.col("quantity") * F.coalesce("needed_hours", F.lit(1)) / 24)
    r = r.withColumn("known", known).withColumn(
        "planned", F.coalesce("given_end", E.add_days(F.col("requested_at"), days))
    ).withColumn(
        "end_problem",
        F.when(F.col("has_end") & F.col("given_end").isNotNull() & (F.col("given_end") <= F.col("requested_at")), "end_in_past")
        .when(F.col("has_end") & F.col("given_end").isNull(), "bad_value"),
    )
    # Written once: the requests feed the allocation rounds and the outcome.
    r = materialize(r, "start_requests")
    live = r.filter(F.col("known"))
    slot = live.select(
        "request_id", F.concat(F.lit("slot:"), F.col("production_id").cast("string")).alias("resource"),
        F.lit("slot").alias("cls"), F.lit(1).cast("bigint").alias("need"), F.lit(1).cast("bigint").alias("qty"),
    )
    slot_stock = live.select(
        F.concat(F.lit("slot:"), F.col("production_id").cast("string")).alias("resource"),
        F.when(F.col("was_started"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("available"),
    ).distinct()
    recipe = t.recipe()
    part_stock = t.part_stock().select("part_id", F.col("available_units").cast("bigint").alias("available"))
    parts = (
        live.select("request_id", "product_id", "quantity")
        .join(recipe.hint("merge"), "product_id")
        .join(part_stock.select("part_id").hint("merge"), "part_id")
        .groupBy("request_id", "part_id")
        .agg(
            F.max(F.col("quantity_needed").cast("bigint") * F.col("quantity")).alias("need"),
            F.sum(F.col("quantity_needed").cast("bigint") * F.col("quantity")).alias("qty"),
        )
        .select("request_id", F.concat(F.lit("part:"), F.col("part_id").cast("string")).alias("resource"),
                F.lit("parts").alias("cls"), "need", "qty")
    )
    stock = slot_stock.unionByName(
        part_stock.select(F.concat(F.lit("part:"), F.col("part_id").cast("string")).alias("resource"), "available")
    )
    alloc = allocate(
        live.select("request_id", "requested_at", F.col("end_problem").isNull().alias("candidate")),
        slot.unionByName(parts), stock,
    )
    for fits in {"fits_slot", "fits_parts"} - set(alloc.columns):
        alloc = alloc.withColumn(fits, F.lit(True))
    out = r.join(alloc.hint("merge"), "request_id", "left")
    outcome = (
        F.when(~F.col("known"), "unknown_production")
        .when(~F.col("fits_slot"), "already_started")
        .when(~F.col("fits_parts"), "parts_short")
        .when(F.col("end_problem").isNotNull(), F.col("end_problem"))
        .otherwise("accepted")
    )
    return out.select(
        "request_id", "production_id", F.when(outcome == "accepted", F.col("planned")).alias("planned_end_date"),
        outcome.alias("outcome"),
    )
