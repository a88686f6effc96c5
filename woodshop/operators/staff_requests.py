"""Requests about staff: leave requests, employee updates and hiring."""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions.fold import ordered_fold
from woodshop.operators import requests as R
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]

TIME_OFF_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def _overlaps_listed(reqs: DataFrame, leaves: DataFrame) -> DataFrame:
    """request_id of requests sharing a day with a listed leave (a null end
    is open-ended; a listed leave ending before it starts has no day)."""
    r, lv = reqs.alias("r"), leaves.alias("l")
    cond = (
        (F.col("r.employee_id") == F.col("l.employee_id"))
        & (F.col("l.start_date") <= F.coalesce(F.col("l.end_date"), F.col("l.start_date")))
        & (F.col("r.start_date") <= F.coalesce(F.col("l.end_date"), F.col("r.end_date")))
        & (F.col("l.start_date") <= F.col("r.end_date"))
    )
    return r.join(lv, cond, "left_semi").select("request_id")


class _Intervals:
    """Disjoint accepted intervals of one employee, kept sorted by start."""

    def __init__(self):
        self.starts: list = []
        self.ends: list = []

    def overlaps(self, s, e) -> bool:
        i = bisect.bisect_right(self.starts, e)
        return i > 0 and self.ends[i - 1] >= s

    def add(self, s, e):
        i = bisect.bisect_right(self.starts, s)
        self.starts.insert(i, s)
        self.ends.insert(i, e)


def _time_off_step(state, row):
    if row["listed_overlap"] or state.overlaps(row["start_date"], row["end_date"]):
        return state, [{**row, "outcome": "overlap"}]
    if not row["known"]:
        return state, [{**row, "outcome": "unknown_employee"}]
    state.add(row["start_date"], row["end_date"])
    return state, [{**row, "outcome": "accepted"}]


def time_off_requests(t: Tables) -> DataFrame:
    """Record leave requests in order, refusing bad values, reversed dates,
    inactive employees and leaves sharing a day with a listed or earlier
    accepted leave."""
    reqs = R.accepted(t, "add_time_off").select(
        "request_id", "requested_at", R.arg_int("employee_id").alias("employee_id"),
        R.arg_date("start").alias("start_date"), R.arg_date("end").alias("end_date"),
        R.arg("reason").alias("reason"),
    )
    staff = t.staff.select("employee_id", F.lit(True).alias("known"), F.coalesce("is_active", F.lit(True)).alias("active"))
    r = reqs.join(staff, "employee_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    bad = F.col("employee_id").isNull() | F.col("start_date").isNull() | F.col("end_date").isNull()
    early = (
        F.when(bad, "bad_value")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
        .when(F.col("known") & ~F.col("active"), "inactive_employee")
    )
    r = r.withColumn("early", early)
    decided = r.filter(F.col("early").isNotNull()).select(
        "request_id", "employee_id", "start_date", "end_date", "reason", F.col("early").alias("outcome")
    )
    live = r.filter(F.col("early").isNull())
    listed = _overlaps_listed(live.select("request_id", "employee_id", "start_date", "end_date"), t.leaves())
    live = live.join(listed.withColumn("listed_overlap", F.lit(True)), "request_id", "left").select(
        "request_id", "requested_at", "employee_id", "start_date", "end_date", "reason", "known",
        F.coalesce("listed_overlap", F.lit(False)).alias("listed_overlap"),
    )
    folded = ordered_fold(live, ["employee_id"], ORDER, _time_off_step, TIME_OFF_SCHEMA,
                          init=lambda row: _Intervals())
    return decided.unionByName(folded)


# ---- employee updates --------------------------------------------------------------------

EMPLOYEE_FIELDS = {
    "first_name": T.StringType(), "last_name": T.StringType(), "base_salary": T.DecimalType(19, 4),
    "is_active": T.BooleanType(), "role_id": T.IntegerType(), "supervisor_id": T.LongType(),
    "email": T.StringType(), "phone": T.StringType(),
}


def _typed(key: str, dtype: T.DataType):
    if isinstance(dtype, T.BooleanType):
        return F.when(R.arg(key).isin("true", "false"), R.arg(key) == "true")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return R.arg_int(key).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return R.arg_decimal(key)
    return R.arg(key)


def employee_updates(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(patched staff_members rows of updated employees, first deactivation
    day per employee). A later given value replaces an earlier one, so the
    final value of a field is the last non-null value given for it."""
    reqs = R.accepted(t, "update_employee").select(
        "request_id", "requested_at", R.arg_int("employee_id").alias("employee_id"),
        *[_typed(k, d).alias(k) for k, d in EMPLOYEE_FIELDS.items()],
    ).join(t.staff.select("employee_id"), "employee_id", "left_semi")
    last = [
        F.max_by(F.col(k), F.when(F.col(k).isNotNull(), F.struct(*[F.col(c) for c in ORDER]))).alias(k)
        for k in EMPLOYEE_FIELDS
    ]
    per_emp = reqs.groupBy("employee_id").agg(
        *last,
        F.min(F.when(F.col("is_active") == F.lit(False), F.to_date("requested_at"))).alias("off_day"),
    )
    staff = t.staff.alias("s").join(per_emp.alias("u"), "employee_id")
    patched = staff.select(
        "employee_id",
        *[F.coalesce(F.col(f"u.{k}"), F.col(f"s.{k}")).alias(k) for k in EMPLOYEE_FIELDS],
        F.col("s.hired_date").alias("hired_date"), F.col("s.leaves").alias("leaves"), F.col("u.off_day").alias("off_day"),
    )
    return patched, per_emp.select("employee_id", "off_day")


def cut_leaves(leaves_col: str = "leaves", day_col: str = "off_day"):
    """Leaves after a deactivation day: later leaves removed, running ones
    end that day. Only the first deactivation matters, since it already
    leaves nothing after its day."""
    kept = F.filter(F.col(leaves_col), lambda l: (l["start_date"] <= F.col(day_col)) | l["start_date"].isNull())
    cut = F.transform(
        kept,
        lambda l: l.withField(
            "end_date",
            F.when((l["start_date"] <= F.col(day_col)) & (F.col(day_col) < l["end_date"]), F.col(day_col))
            .otherwise(l["end_date"]),
        ),
    )
    return F.when(F.col(day_col).isNull(), F.col(leaves_col)).otherwise(cut)


def update_employees(t: Tables) -> DataFrame:
    """Leaves (and active flag) of every updated employee after all
    requests; an employee left without leaves gives one row of nulls."""
    patched, _ = employee_updates(t)
    cut = patched.withColumn("leaves", cut_leaves())
    return cut.select("employee_id", "is_active", F.explode_outer("leaves").alias("l")).select(
        "employee_id", "is_active", F.col("l.start_date").alias("start_date"), F.col("l.end_date").alias("end_date")
    )


def new_staff_members(t: Tables) -> DataFrame:
    """staff_members after all updates (untouched employees unchanged)."""
    patched, _ = employee_updates(t)
    cols = t.staff.columns
    changed = patched.withColumn("leaves", cut_leaves()).select(*cols)
    return t.staff.join(changed.select("employee_id"), "employee_id", "left_anti").select(*cols).unionByName(changed)


# ---- hiring ----------------------------------------------------------------------------------

def add_employees(t: Tables) -> DataFrame:
    """Validate hiring requests; accepted ones become active employees hired
    on the given date or the request's date."""
    reqs = R.accepted(t, "add_employee")
    roles = t.codes("role").select(F.col("code_id").cast("bigint").alias("role_id"), F.lit(True).alias("role_ok"))
    sups = t.staff.select(F.col("employee_id").alias("supervisor_id"), F.lit(True).alias("sup_ok"))
    r = (
        reqs.select(
            "request_id", "requested_at", "m",
            R.arg_int("role_id").alias("role_id"), R.arg_int("supervisor_id").alias("supervisor_id"),
            R.arg("email").alias("email"),
        )
        .join(roles, "role_id", "left")
        .join(sups, "supervisor_id", "left")
    )
    missing = R.reduce_or([~R.has(k) for k in ("first_name", "last_name", "base_salary", "role_id", "email", "phone")])
    salary = R.arg_decimal("base_salary")
    bad_hired = R.has("hired_date") & R.arg_date("hired_date").isNull()
    outcome = (
        F.when(missing, "missing_key")
        .when(salary.isNull() | (salary < 0) | bad_hired, "bad_value")
        .when(F.col("role_ok").isNull(), "unknown_role")
        .when(R.has("supervisor_id") & F.col("sup_ok").isNull(), "unknown_supervisor")
        .otherwise("accepted")
    )
    hired = F.coalesce(R.arg_date("hired_date"), F.to_date("requested_at"))
    return r.select(
        "request_id", "email",
        F.when(outcome == "accepted", hired).alias("hired_date"), outcome.alias("outcome"),
    )
