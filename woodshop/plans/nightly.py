"""The nightly report set: every report at one point in time, each written
to its own folder under one run folder; the run is marked complete only
after all reports are written, so an interrupted run is never taken for a
finished one and a rerun simply writes a new run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.operators import catalog, orders, production, purchasing, staff
from woodshop.sources import storage
from woodshop.sources.tables import Tables


def reports(t: Tables, as_of) -> dict[str, DataFrame]:
    return {
        "part_stock_status": purchasing.part_stock_status(t),
        "delivery_delays": purchasing.delivery_delays(t, as_of),
        "supplier_summary": purchasing.supplier_summary(t, as_of),
        "product_stock_status": catalog.product_stock_status(t),
        "active_delayed_orders": orders.active_delayed_orders(t, as_of),
        "orders_started_today": orders.orders_started_today(t, as_of),
        "orders_due_per_day": orders.orders_due_per_day(t),
        "critical_orders_today": orders.critical_orders_today(t, as_of),
        "work_place_status": production.work_place_status(t),
        "employee_availability": staff.employee_availability(t, as_of),
        "daily_order_stats": orders.daily_order_stats(t),
        "order_financial_summary": orders.order_financial_summary(t),
    }


def nightly_report_run(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Write the report set of `as_of` and return (report, rows) read back
    from the written folders."""
    root = root or storage.work_root(spark, "nightly")
    run = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{run}"
    t = Tables(spark, folder)
    for name, df in reports(t, as_of).items():
        df.write.parquet(f"{target}/{name}")
    storage.publish(spark, root, run)
    counts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in reports(t, as_of)
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
