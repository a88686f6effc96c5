"""Per-day order counts and placed values kept current while order headers
and lines arrive as two streams, in any order and with late rows for old
days. A line counts in its order's day as soon as both have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.storage import lasting_root
from woodshop.streaming.ledger import LedgerSink, run_available, stream_source

EVENT_COLS = ["row_key", "kind", "order_id", "order_date", "order_discount", "item_id", "quantity", "unit_price"]


def _orders_as_events(df: DataFrame) -> DataFrame:
    return df.select(
        F.concat(F.lit("o:"), F.col("order_id").cast("string")).alias("row_key"), F.lit("order").alias("kind"),
        "order_id", "order_date", "order_discount", F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("decimal(19,4)").alias("unit_price"),
    )


def _lines_as_events(df: DataFrame) -> DataFrame:
    return df.select(
        F.concat(F.lit("l:"), F.col("item_id").cast("string")).alias("row_key"), F.lit("line").alias("kind"),
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.lit(None).cast("decimal(3,2)").alias("order_discount"), "item_id", "quantity", "unit_price",
    )


def placed_per_day(events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    orders = events.filter(F.col("kind") == "order").select(
        "order_id", "order_date", "order_discount", F.to_date("order_date").alias("report_date")
    )
    if days is not None:
        orders = orders.join(days, "report_date", "left_semi")
    lines = events.filter(F.col("kind") == "line").select("order_id", "quantity", "unit_price")
    return (
        lines.join(orders, "order_id")
        .groupBy("report_date")
        .agg(F.countDistinct("order_id").alias("total_orders_placed"), F.sum(E.line_value()).alias("v"))
        .select("report_date", "total_orders_placed", E.money("v").alias("value_placed_today"))
    )


def daily_order_stats_stream(spark: SparkSession, folder: str, root: str | None = None,
                             orders_source: str | None = None, lines_source: str | None = None) -> DataFrame:
    """Run both streams over everything available, then return the per-day
    table; a later call over the same sources resumes."""
    root = root or lasting_root(spark, "streams/daily_orders", f"{orders_source or folder} {lines_source or folder}")
    orders = spark.readStream.schema(SCHEMAS["furniture_orders"]).parquet(
        orders_source or stream_source(folder, "furniture_orders"))
    lines = spark.readStream.schema(SCHEMAS["order_lines"]).parquet(
        lines_source or stream_source(folder, "order_lines"))
    events = _orders_as_events(orders).unionByName(_lines_as_events(lines))

    def affected(new: DataFrame, full: DataFrame) -> DataFrame:
        new_days = new.filter(F.col("kind") == "order").select(F.to_date("order_date").alias("report_date"))
        line_orders = new.filter(F.col("kind") == "line").select("order_id").distinct()
        line_days = (
            full.filter(F.col("kind") == "order").join(line_orders, "order_id", "left_semi")
            .select(F.to_date("order_date").alias("report_date"))
        )
        return new_days.unionByName(line_days)

    def compute(full: DataFrame, days: DataFrame) -> DataFrame:
        return placed_per_day(full, days)

    s = LedgerSink(root, ["row_key"], ["report_date"], affected, compute)
    run_available(events, s, f"{root}/checkpoint")
    return s.current(spark)
