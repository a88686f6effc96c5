"""Staff reports: leaves, availability, dictionaries for user interfaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables


def employee_time_off_days(t: Tables) -> DataFrame:
    """Total leave days per employee, both ends counted; every listed leave
    counts, overlapping or reversed ones as they are."""
    days = (
        t.leaves()
        .groupBy("employee_id")
        .agg(F.sum((F.datediff("end_date", "start_date") + 1).cast("bigint")).alias("total_days_off"))
    )
    return t.staff.select("employee_id", "first_name", "last_name").join(days, "employee_id")


def _future_leaves(t: Tables, as_of, staff: DataFrame) -> DataFrame:
    today = F.to_date(E.ts(as_of))
    leaves = t.leaves().filter(F.col("end_date") >= today).dropDuplicates()
    return staff.select("employee_id", "first_name", "last_name").join(leaves, "employee_id").select(
        "employee_id",
        "first_name",
        "last_name",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("duration_days"),
        "reason",
    )


def current_future_time_offs(t: Tables, as_of) -> DataFrame:
    """Leaves running on or after as_of's date, with length in days."""
    return _future_leaves(t, as_of, t.staff)


def match_employee(search: str):
    key = search.strip().lower()
    return (E.int_text("employee_id") == F.lit(search)) | (E.ci("email") == F.lit(key))


def employee_future_time_offs(t: Tables, as_of, search: str) -> DataFrame:
    """Running and future leaves of the employees matching `search` (id in
    digits, or e-mail ignoring case and surrounding blanks)."""
    return _future_leaves(t, as_of, t.staff.filter(match_employee(search)))


def employee_availability(t: Tables, as_of) -> DataFrame:
    """Active production staff (roles 1-3): when their running production
    work is planned to end and when their next leave starts."""
    now = E.ts(as_of)
    roles = t.codes("role").select(F.col("code_id").alias("role_id"), F.col("code_name").alias("role"))
    staff = (
        t.staff.filter(F.col("role_id").isin(1, 2, 3) & F.coalesce("is_active", F.lit(True)))
        .join(roles, "role_id")
        .select("employee_id", "first_name", "last_name", "email", "role")
    )
    running = (
        t.track("production")
        .filter((F.col("status_id") == 2) & F.col("end_date").isNull())
        .groupBy(F.col("subject_id").alias("production_id"))
        .agg(F.max("planned_end_date").alias("planned_end_date"))
    )
    busy = (
        t.crew()
        .join(running, "production_id")
        .groupBy("employee_id")
        .agg(F.max("planned_end_date").alias("available_from"))
    )
    next_off = (
        t.leaves()
        .filter(E.midnight("start_date") >= now)
        .groupBy("employee_id")
        .agg(F.min("start_date").alias("next_time_off"))
    )
    return (
        staff.join(busy, "employee_id", "left")
        .join(next_off, "employee_id", "left")
        .select(
            "employee_id",
            E.full_name().alias("full_name"),
            "email",
            "role",
            "available_from",
            "next_time_off",
            F.when(F.col("available_from").isNotNull(), E.WORKING)
            .otherwise(E.AVAILABLE_NOW)
            .alias("current_state"),
        )
    )


def code_list_lookup(t: Tables, list_name: str) -> DataFrame:
    """One dictionary as (code_id, code_name, detail) pairs."""
    return t.raw("code_lists").filter(F.col("list_name") == list_name).select("code_id", "code_name", "detail")
