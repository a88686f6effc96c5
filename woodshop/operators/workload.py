"""Time at work: hours against leaves, time spent in each status, planned
against worked hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources import storage
from woodshop.sources.tables import Tables


def _leave_days(t: Tables) -> DataFrame:
    """employee_id, month, leave_days. Overlapping leaves are first cut so that
    each starts behind all that came before it; what is left shares no day and
    can be counted month by month."""
    earlier = Window.partitionBy("employee_id").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("end_date").over(earlier)
    alone = (
        t.leaves().filter("start_date <= end_date")
        .withColumn("start_date", F.greatest("start_date", F.date_add(covered, 1)))
        .filter("start_date <= end_date")
    )
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month"))
    last, first = F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")
    return (
        alone.withColumn("month", F.explode(months))
        .groupBy("employee_id", "month").agg(F.sum(F.datediff(last, first) + 1).alias("leave_days"))
    )


def staff_workload(t: Tables) -> DataFrame:
    """Per employee and month: hours and days worked against days of leave."""
    days = t.work_log.groupBy("employee_id", "work_date").agg(F.coalesce(F.sum("hours"), F.lit(0)).alias("hours"))
    worked = days.select("employee_id", F.trunc("work_date", "month").alias("month"), "hours", F.lit(1).alias("work_days"))
    both = worked.unionByName(_leave_days(t), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("hours", "work_days", "leave_days")]
    return both.groupBy("employee_id", "month").agg(*sums)


def status_flow_times(t: Tables) -> DataFrame:
    """Per move from one status to the next: how many, how long the first one
    lasted, and how many moves came after the planned end."""
    history = Window.partitionBy("track", "subject_id").orderBy("start_date", "row_id")
    moves = t.status.select(
        "track", F.col("status_id").alias("from_status"), F.lead("status_id").over(history).alias("to_status"),
        "start_date", "planned_end_date", F.lead("start_date").over(history).alias("moved_at"),
    ).filter(F.col("moved_at").isNotNull())
    days = F.timestamp_diff("MICROSECOND", F.col("start_date"), F.col("moved_at")) / F.lit(86_400_000_000.0)
    return moves.groupBy("track", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days"),
        F.count(F.when(F.col("moved_at") > F.col("planned_end_date"), 1)).alias("late_moves"),
    )


def production_hours_variance(t: Tables) -> DataFrame:
    """Per product, planned against worked hours of its finished productions."""
    done = t.track("production").filter(F.col("status_id") == 5).select(F.col("subject_id").alias("production_id")).distinct()
    worked = t.work_log.groupBy("production_id").agg(F.coalesce(F.sum("hours"), F.lit(0)).alias("worked"))
    finished = t.productions.select("production_id", "product_id", "quantity").join(done, "production_id").join(worked, "production_id")
    units = F.col("units")
    return (
        finished.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("productions"), F.sum("quantity").alias("units"), F.sum("worked").alias("worked_hours"))
        .join(t.products.select("product_id", "needed_hours"), "product_id")
        .select(
            "product_id", "productions", "units", (units * F.col("needed_hours")).alias("planned_hours"), "worked_hours",
            F.when(units > 0, F.col("worked_hours").cast("double") / units).alias("hours_per_unit"),
        )
    )


# ---- teams ------------------------------------------------------------------------------

def reports_to(t: Tables) -> DataFrame:
    """employee_id, manager_id: everyone with every manager above them, over any
    number of steps; people in a loop are above each other.

    Each round joins the pairs with themselves, so after k rounds all managers up
    to 2**k steps away are known."""
    steps = t.staff.select("employee_id", F.col("supervisor_id").alias("manager_id"))
    known = t.staff.select(F.col("employee_id").alias("manager_id"))
    pairs = storage.materialize(steps.join(known, "manager_id", "left_semi").select("employee_id", "manager_id"), "managers")
    size = pairs.count()
    while True:
        further = pairs.select("employee_id", F.col("manager_id").alias("via")).join(
            pairs.select(F.col("employee_id").alias("via"), "manager_id"), "via").drop("via")
        pairs = storage.materialize(pairs.unionByName(further).distinct(), "managers")
        before, size = size, pairs.count()
        if size == before:
            return pairs.filter("employee_id <> manager_id")


def team_rollup(t: Tables) -> DataFrame:
    """Per manager: active people right below, all active people below at any
    level, and these people's pay."""
    people = t.staff.select("employee_id", "supervisor_id", "base_salary", F.coalesce("is_active", F.lit(True)).alias("active"))
    active, direct = F.col("active"), F.col("supervisor_id") == F.col("manager_id")
    return (
        reports_to(t).join(people, "employee_id")
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.when(active & direct, 1)).alias("direct_reports"), F.count(F.when(active, 1)).alias("all_reports"),
             E.money(F.coalesce(F.sum(F.when(active, F.col("base_salary"))), F.lit(0))).alias("payroll"))
    )
