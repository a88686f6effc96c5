"""Orders, order lines and status rows published by month, so that a report
over a period reads that period's files only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources import storage
from woodshop.sources.tables import Tables, table_path

DATED = ("furniture_orders", "order_lines", "status_history")


def _by_month(t: Tables, name: str) -> DataFrame:
    rows = t.distinct(name)
    if name != "order_lines":
        date = "order_date" if name == "furniture_orders" else "start_date"
        return rows.withColumn("month", F.trunc(date, "month"))
    months = t.orders.select("order_id", F.trunc("order_date", "month").alias("month"))
    return rows.join(months, "order_id", "left").select(*rows.columns, "month")


def publish_dated_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the distinct rows of the three tables by month as one version, a
    line going with its order, and return the rows written per table and month.

    Rows are rebalanced by month: files of a small month are joined, and a large
    month is spread over as many tasks as its size asks for."""
    root = root or storage.work_root(spark, "dated")
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    t = Tables(spark, folder)
    for name in DATED:
        _by_month(t, name).hint("rebalance", "month").write.partitionBy("month").parquet(table_path(target, name))
    storage.publish(spark, root, version)
    written = [
        _published(spark, target, name).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "month", "rows")
        for name in DATED
    ]
    return reduce(DataFrame.unionByName, written)


def _published(spark: SparkSession, version: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(version, name)).withColumn("month", F.col("month").cast("date"))


def tables_of_period(t: Tables, version: str, start, end) -> Tables:
    """`t` with orders and their lines placed from the month of `start` to that
    of `end`, and status rows that start in these months, read from a published
    version; other months' files are not opened."""
    months = F.col("month").between(F.trunc(E.day(start), "month"), F.trunc(E.day(end), "month"))
    return t.with_frames(**{name: _published(t.spark, version, name).filter(months).drop("month") for name in DATED})
