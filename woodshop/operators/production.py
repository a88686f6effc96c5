"""Production reports: delays, work places, crews, supervisors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables


def production_rows(t: Tables) -> DataFrame:
    """Distinct 'production' status rows keyed by production_id."""
    return t.track("production").withColumnRenamed("subject_id", "production_id")


def _late(now):
    end, planned = F.col("end_date"), F.col("planned_end_date")
    return (end.isNotNull() & (end > planned)) | (end.isNull() & (now > planned))


def production_delays(t: Tables, as_of) -> DataFrame:
    """One row per status row of an existing production of an existing
    product, with the delay in calendar days and a delay label."""
    now = E.ts(as_of)
    runs = t.productions.select("production_id", "product_id", "quantity", "supervisor_id", "work_place_id").join(
        t.products.select("product_id", "product_name"), "product_id"
    )
    late = _late(now)
    delay = (
        F.when(late & F.col("end_date").isNotNull(), E.calendar_days("end_date", "planned_end_date"))
        .when(late, E.calendar_days(now, "planned_end_date"))
        .otherwise(F.lit(0))
    )
    label = (
        F.when(late, E.DELAYED)
        .when(F.col("end_date").isNull() & (F.col("status_id") == 2), E.IN_PRODUCTION)
        .otherwise(E.ON_TIME)
    )
    return production_rows(t).join(runs, "production_id").select(
        "row_id",
        "production_id",
        "product_name",
        "quantity",
        "start_date",
        "planned_end_date",
        F.col("end_date").alias("actual_end_date"),
        delay.alias("delay_days"),
        "supervisor_id",
        "work_place_id",
        label.alias("status_delay"),
    )


def productions_planned(t: Tables, as_of) -> DataFrame:
    """Open status rows of productions without a work place."""
    return (
        production_delays(t, as_of)
        .filter(F.col("actual_end_date").isNull() & F.col("work_place_id").isNull())
        .select("row_id", "production_id", "product_name", "quantity", "supervisor_id", "start_date", "planned_end_date")
    )


def productions_in_progress(t: Tables, as_of, start_from, end_by) -> DataFrame:
    """Open status rows on assigned work places that started at or after
    `start_from` (None = no bound) and are planned to end by `end_by`
    (None gives no rows)."""
    df = production_delays(t, as_of).filter(
        F.col("actual_end_date").isNull()
        & F.col("work_place_id").isNotNull()
        & (F.col("planned_end_date") <= (E.ts(end_by) if end_by is not None else F.lit(None).cast("timestamp_ntz")))
    )
    if start_from is not None:
        df = df.filter(F.col("start_date") >= E.ts(start_from))
    return df.select(
        "row_id", "production_id", "product_name", "quantity", "start_date", "planned_end_date",
        "supervisor_id", "delay_days", "status_delay",
    )


def supervisor_delays(t: Tables, as_of) -> DataFrame:
    """Per supervisor: supervised status rows and how many are late (rows,
    not productions, are counted: the report's established definition)."""
    now = E.ts(as_of)
    per_prod = production_rows(t).groupBy("production_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(_late(now), 1)).alias("late")
    )
    per_sup = (
        t.productions.select("production_id", "supervisor_id")
        .join(per_prod, "production_id")
        .groupBy("supervisor_id")
        .agg(F.sum("n").alias("total_supervised"), F.sum("late").alias("count_of_delayed_productions"))
    )
    staff = t.staff.select(F.col("employee_id").alias("supervisor_id"), "first_name", "last_name")
    return staff.join(per_sup, "supervisor_id").select(
        F.col("supervisor_id").alias("employee_id"),
        E.full_name().alias("supervisor_name"),
        F.col("total_supervised").cast("bigint").alias("total_supervised"),
        F.col("count_of_delayed_productions").cast("bigint").alias("count_of_delayed_productions"),
    )


def work_places(t: Tables) -> DataFrame:
    return t.codes("work_place").select(
        F.col("code_id").alias("work_place_id"), F.col("code_name").alias("work_place_description")
    )


def work_place_status(t: Tables) -> DataFrame:
    """Each work place with its running productions (busy) or one empty row (free)."""
    staff = t.staff.select(F.col("employee_id").alias("supervisor_id"), "first_name", "last_name")
    running = (
        production_rows(t)
        .filter((F.col("status_id") == 2) & F.col("end_date").isNull())
        .join(t.productions.select("production_id", "product_id", "work_place_id", "supervisor_id"), "production_id")
        .join(t.products.select("product_id", F.col("product_name").alias("current_product")), "product_id")
        .join(staff, "supervisor_id")
        .select(
            "work_place_id", "production_id", "current_product", "start_date",
            F.col("planned_end_date").alias("estimated_free_date"), "supervisor_id",
            E.full_name().alias("supervisor_name"),
        )
    )
    return work_places(t).join(running, "work_place_id", "left").select(
        "work_place_id", "work_place_description", "production_id", "current_product", "start_date",
        "estimated_free_date", "supervisor_id", "supervisor_name",
        F.when(F.col("production_id").isNotNull(), E.BUSY).otherwise(E.FREE).alias("workplace_status"),
    )


def production_frequency(t: Tables) -> DataFrame:
    """How many productions of each existing product, and how much."""
    agg = t.productions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("production_orders_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity_produced"),
    )
    return t.products.select("product_id", "product_name").join(agg, "product_id")


def work_place_usage(t: Tables) -> DataFrame:
    """Productions per work place, unused places with 0."""
    agg = t.productions.groupBy("work_place_id").agg(F.count(F.lit(1)).alias("n"))
    return work_places(t).join(agg, "work_place_id", "left").select(
        "work_place_id", "work_place_description",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_productions_handled"),
    )


def production_team(t: Tables, production_id: int | None = None) -> DataFrame:
    """Crew of one production (or all) with roles, hours and supervisor."""
    runs = t.productions
    if production_id is not None:
        runs = runs.filter(F.col("production_id") == production_id)
    roles = t.codes("role").select(F.col("code_id").alias("role_id"), F.col("code_name").alias("employee_role"))
    members = t.staff.select(
        "employee_id", E.full_name().alias("employee_full_name"), "role_id"
    ).join(roles, "role_id")
    sups = t.staff.select(
        F.col("employee_id").alias("production_supervisor_id"),
        E.full_name().alias("production_supervisor_name"),
    )
    crew = runs.select(
        "production_id", "product_id", F.col("supervisor_id").alias("production_supervisor_id"),
        F.explode("crew").alias("c"),
    ).select("production_id", "product_id", "production_supervisor_id", "c.employee_id", "c.hours_logged")
    return (
        crew.join(t.products.select("product_id", "product_name"), "product_id")
        .join(members, "employee_id")
        .join(sups, "production_supervisor_id")
        .select(
            "production_id", "product_name", "employee_id", "employee_full_name", "employee_role",
            "hours_logged", "production_supervisor_id", "production_supervisor_name",
        )
    )


def employee_assignments(t: Tables, info: str) -> DataFrame:
    """Open production work of the employees matching `info` (id in digits
    or e-mail ignoring case and surrounding blanks)."""
    key = info.strip().lower()
    emp = t.staff.filter((E.int_text("employee_id") == F.lit(info)) | (E.ci("email") == F.lit(key))).select(
        "employee_id", E.full_name().alias("employee_name"), "email"
    )
    statuses = t.codes("production_status").select(
        F.col("code_id").alias("status_id"), F.col("code_name").alias("production_current_status")
    )
    open_rows = (
        production_rows(t).filter(F.col("end_date").isNull()).join(statuses, "status_id")
        .select("production_id", "production_current_status")
    )
    sups = t.staff.select(
        F.col("employee_id").alias("supervisor_id"),
        E.lenient_name("first_name", "last_name").alias("production_supervisor_name"),
        F.col("email").alias("production_supervisor_email"),
    )
    crew = t.crew().join(emp, "employee_id")
    return (
        crew.join(t.productions.select("production_id", "product_id", "quantity", "supervisor_id"), "production_id")
        .join(open_rows, "production_id")
        .join(t.products.select("product_id", "product_name"), "product_id")
        .join(sups, "supervisor_id")
        .select(
            "employee_id", "employee_name", "email", "production_id", "product_name",
            F.col("quantity").alias("quantity_to_make"), "production_current_status", "hours_logged",
            "supervisor_id", "production_supervisor_name", "production_supervisor_email",
        )
    )


def part_reorder_forecast(t: Tables) -> DataFrame:
    """Per part needed by planned productions (latest status row open and in
    status 1, i.e. not started, so their parts are not taken yet): units
    needed (recipe quantity x production quantity, every recipe entry),
    stock, units on the way and the shortage left after both."""
    latest = (
        t.track("production").groupBy("subject_id")
        .agg(F.max(F.struct("row_id", "status_id", "end_date")).alias("s"))
        .filter((F.col("s.status_id") == 1) & F.col("s.end_date").isNull())
        .select(F.col("subject_id").alias("production_id"))
    )
    needs = (
        latest.join(t.productions.select("production_id", "product_id", "quantity"), "production_id")
        .join(t.recipe(), "product_id")
        .groupBy("part_id")
        .agg(
            F.sum(F.col("quantity_needed").cast("bigint") * F.col("quantity")).alias("needed_units"),
            F.countDistinct("production_id").alias("productions"),
        )
    )
    pending = (
        t.purchases.filter(F.col("order_delivered").isNull())
        .join(t.offers.select("offer_id", "part_id", "pack_size"), "offer_id")
        .groupBy("part_id")
        .agg(F.sum(F.col("pack_quantity").cast("bigint") * F.coalesce("pack_size", F.lit(1))).alias("pending_units"))
    )
    covered = F.coalesce(F.col("available_units"), F.lit(0)) + F.coalesce(F.col("pending_units"), F.lit(0))
    return (
        needs.join(t.parts.select("part_id", "part_name", F.col("stock.available_units").alias("available_units")), "part_id")
        .join(pending, "part_id", "left")
        .select(
            "part_id", "part_name", "available_units",
            F.coalesce("pending_units", F.lit(0)).alias("pending_units"), "needed_units", "productions",
            F.greatest(F.col("needed_units") - covered, F.lit(0)).alias("shortage"),
        )
    )
