"""What clients buy together, and how much they will order next month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables

# Weights of the newest month that the forecast chooses from; 1 repeats the last month.
SMOOTHING = (0.05, 0.1, 0.2, 0.4, 1.0)


def products_bought_together(t: Tables, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least `min_orders` orders hold, with the lift:
    how much more often than if products were ordered independently.

    A pair is no more frequent than its rarer product, so products in too few
    orders are dropped before any pair is formed. Pairs come from a join of the
    order with itself, whose large orders Spark may split over many tasks, and
    are counted before they are shuffled."""
    held = t.raw("order_lines").select("order_id", "product_id").distinct()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = held.join(per_product.filter(F.col("orders") >= min_orders), "product_id")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    all_orders = held.select("order_id").distinct().count()
    return (
        a.join(b, "order_id").filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b"))
        .filter(F.col("orders_together") >= min_orders)
        .withColumn("lift", F.col("orders_together") * F.lit(float(all_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b")))
    )


def monthly_units(t: Tables, before: Column) -> DataFrame:
    """Units ordered per product and month, for months before `before`."""
    orders = t.orders.filter(F.col("order_date") < E.midnight(before)).select("order_id", F.trunc("order_date", "month").alias("month"))
    return (
        t.lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
        .groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    )


def demand_forecast(t: Tables, as_of) -> DataFrame:
    """Units of each product that clients will order in the month of `as_of`.

    Exponential smoothing: the level moves towards each new month by a weight.
    Every product takes the weight that would have forecast its own past months
    best, so steady products average over years and moving ones follow the last
    months. A product's history is one short array, a number for each month."""
    month = F.trunc(E.ts(as_of), "month")
    known = F.map_from_entries(F.collect_list(F.struct("month", "units")))
    months = F.sequence(F.min("month"), F.add_months(month, -1), F.expr("interval 1 month"))
    series = monthly_units(t, month).groupBy("product_id").agg(known.alias("known"), months.alias("months")).select(
        "product_id", F.transform("months", lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0)).cast("double")).alias("units")
    )

    def smoothed(weight: float) -> Column:
        """Error of the forecasts of all months but the first, and the level."""
        start = F.struct(F.lit(0.0).alias("error"), F.get("units", F.lit(0)).alias("level"))
        return F.aggregate("units", start, lambda s, x: F.struct(
            (s["error"] + F.abs(x - s["level"])).alias("error"), (s["level"] + weight * (x - s["level"])).alias("level")))

    best = F.array_min(F.array(*map(smoothed, SMOOTHING)))
    return (
        series.join(t.products.select("product_id"), "product_id", "left_semi")
        .select("product_id", month.alias("month"), F.greatest(best["level"], F.lit(0.0)).alias("forecast_units"))
    )
