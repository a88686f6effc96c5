"""The books by month, and what hangs on single suppliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables

AMOUNTS = ("sales_net", "vat_due", "payments_received", "parts_ordered")


def _vat_periods(t: Tables) -> DataFrame:
    """Each product's VAT periods in one array, the one that decides last."""
    rates = t.codes("vat").select(F.col("code_id").alias("vat_id"), "rate")
    period = F.struct("start_date", (-F.col("vat_id")).alias("preference"), "end_date", F.coalesce("rate", F.lit(0).cast("decimal(3,2)")).alias("rate"))
    return t.vat_periods().join(rates, "vat_id", "left").groupBy("product_id").agg(F.collect_list(period).alias("periods"))


def _rate_on(date: Column) -> Column:
    valid = F.filter("periods", lambda p: (E.midnight(p["start_date"]) <= date)
                     & (p["end_date"].isNull() | (date <= E.midnight(p["end_date"]))))
    return F.coalesce(F.array_max(valid)["rate"], F.lit(0).cast("decimal(3,2)"))


def monthly_accounts(t: Tables) -> DataFrame:
    """Net sales, VAT due, payments received and parts ordered by month.

    Every source is summed by month before the sources meet, so they never
    multiply each other; a line finds its VAT rate inside its product's row."""
    lines = t.lines.select("order_id", "product_id", "quantity", "unit_price")
    sales = (
        lines.join(t.orders.select("order_id", "order_date", "order_discount"), "order_id")
        .join(_vat_periods(t), "product_id", "left")
        .select(F.trunc("order_date", "month").alias("month"), E.line_value().alias("net"), _rate_on(F.col("order_date")).alias("rate"))
        .groupBy("month").agg(F.sum("net").alias("sales_net"), F.sum(F.col("net") * F.col("rate")).alias("vat_due"))
    )
    received = t.payments().groupBy(F.trunc("payment_date", "month").alias("month")).agg(F.sum("amount").alias("payments_received"))
    ordered = (
        t.purchases.select("offer_id", "order_date", "pack_quantity").join(t.offers.select("offer_id", "price"), "offer_id")
        .groupBy(F.trunc("order_date", "month").alias("month")).agg(F.sum(F.col("price") * F.col("pack_quantity")).alias("parts_ordered"))
    )
    books = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sales, received, ordered])
    return books.groupBy("month").agg(*[E.money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in AMOUNTS])


def supplier_dependency(t: Tables, as_of) -> DataFrame:
    """Per supplier: parts that nobody else offers, products whose recipes need
    them, and these products' sales over the last year."""
    now = E.ts(as_of)
    sole = (
        t.offers.groupBy("part_id").agg(F.min("supplier_id").alias("supplier_id"), F.max("supplier_id").alias("other"))
        .filter("supplier_id = other").drop("other").join(t.parts.select("part_id"), "part_id", "left_semi")
    )
    hanging = t.recipe().select("product_id", "part_id").join(sole, "part_id").select("supplier_id", "product_id").distinct()
    recent = t.orders.filter((F.col("order_date") <= now) & (F.col("order_date") > now - F.expr("INTERVAL '1' YEAR")))
    sold = (
        t.lines.join(recent.select("order_id", "order_discount"), "order_id")
        .groupBy("product_id").agg(F.sum(E.line_value()).alias("value"))
    )
    products = hanging.join(sold, "product_id", "left").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("value").alias("value"))
    names = t.codes("supplier").select(F.col("code_id").alias("supplier_id"), F.col("code_name").alias("supplier_name"))
    return (
        sole.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("sole_parts"))
        .join(products, "supplier_id", "left").join(names, "supplier_id", "left")
        .select("supplier_id", "supplier_name", "sole_parts", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                E.money(F.coalesce("value", F.lit(0))).alias("sales_value"))
    )
