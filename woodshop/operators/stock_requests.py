"""Requests that move part stock: manual corrections and part purchases.

Checks that depend only on the request (values, known ids) are joins and
column expressions; the part of each decision that depends on earlier
requests for the same part runs as an ordered fold per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions.fold import ordered_fold
from woodshop.operators import requests as R
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


# ---- manual stock corrections -----------------------------------------------------

ADJUST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("change", T.IntegerType()),
    T.StructField("stock_after", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def _adjust_step(stock, row):
    new = stock + row["change"]
    if new < 0:
        return stock, [{**row, "stock_after": None, "outcome": "negative_stock"}]
    return new, [{**row, "stock_after": new, "outcome": "accepted"}]


def adjust_part_stock(t: Tables) -> DataFrame:
    """Manual part stock corrections in request order; a correction that
    would make stock negative is refused and does not affect later ones."""
    reqs = R.accepted(t, "adjust_part_stock").select(
        "request_id", "requested_at",
        R.arg_int("part_id").alias("part_id"),
        R.arg_int("change").alias("change64"),
    )
    reqs = reqs.withColumn(
        "change", F.when(F.col("change64").between(-(2**31), 2**31 - 1), F.col("change64").cast("int"))
    )
    bad = F.col("part_id").isNull() | F.col("change").isNull()
    stock = t.part_stock().select("part_id", F.col("available_units").cast("bigint").alias("stock0"))
    r = reqs.join(stock, "part_id", "left")
    decided = r.filter(bad | F.col("stock0").isNull()).select(
        "request_id", "part_id", "change", F.lit(None).cast("bigint").alias("stock_after"),
        F.when(bad, "bad_value").otherwise("unknown_part").alias("outcome"),
    )
    folded = ordered_fold(
        r.filter(~bad & F.col("stock0").isNotNull()).select("request_id", "requested_at", "part_id", "change", "stock0"),
        ["part_id"], ORDER, _adjust_step, ADJUST_SCHEMA, init=lambda row: row["stock0"],
    )
    return decided.unionByName(folded)


# ---- part purchases ------------------------------------------------------------------

PLACE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def pending_units(t: Tables) -> DataFrame:
    """part_id, pending: units of undelivered purchases per part."""
    return (
        t.purchases.filter(F.col("order_delivered").isNull())
        .join(t.offers.select("offer_id", "part_id", "pack_size"), "offer_id")
        .groupBy("part_id")
        .agg(F.sum(F.col("pack_quantity").cast("bigint") * F.coalesce("pack_size", F.lit(1))).alias("pending"))
    )


def _place_step(used, row):
    if row["max_units"] is None:
        return used, [{**row, "outcome": "accepted"}]
    if used + row["units"] > row["max_units"]:
        return used, [{**row, "outcome": "no_space"}]
    return used + row["units"], [{**row, "outcome": "accepted"}]


def _place_init(row):
    return (row["available_units"] or 0) + (row["pending"] or 0)


def place_part_orders(t: Tables) -> DataFrame:
    """Accept purchase requests while stock + units on the way + earlier
    accepted units stay within the part's maximum; parts without stock are
    not limited."""
    reqs = R.accepted(t, "place_part_order").select(
        "request_id", "requested_at", R.arg_int("offer_id").alias("offer_id"), R.arg_int("packs").alias("packs")
    )
    offers = t.offers.select("offer_id", "part_id", "pack_size")
    r = reqs.join(offers, "offer_id", "left").withColumn(
        "units", F.col("packs") * F.coalesce("pack_size", F.lit(1))
    )
    bad = F.col("offer_id").isNull() | F.col("packs").isNull() | (F.col("packs") <= 0)
    decided = r.filter(bad | F.col("part_id").isNull()).select(
        "request_id", "offer_id", "part_id",
        F.when(F.col("part_id").isNotNull(), F.col("units")).alias("units"),
        F.when(bad, "bad_value").otherwise("unknown_offer").alias("outcome"),
    )
    stock = t.part_stock().select("part_id", "available_units", "max_units")
    live = (
        r.filter(~bad & F.col("part_id").isNotNull())
        .join(stock, "part_id", "left")
        .join(pending_units(t), "part_id", "left")
        .select("request_id", "requested_at", "offer_id", "part_id", "units", "available_units", "max_units", "pending")
    )
    folded = ordered_fold(live, ["part_id"], ORDER, _place_step, PLACE_SCHEMA, init=_place_init)
    return decided.unionByName(folded)


def append_accepted_purchases(t: Tables, outcomes: DataFrame) -> DataFrame:
    """part_purchases with accepted purchase requests appended as open
    purchases dated by the request; ids are max existing + request_id."""
    base = t.raw("part_purchases")
    top = int(base.agg(F.max("order_part_id")).first()[0] or 0)
    reqs = R.accepted(t, "place_part_order").select("request_id", "requested_at", R.arg_int("packs").alias("packs"))
    new = outcomes.filter(F.col("outcome") == "accepted").join(reqs, "request_id").select(
        (F.lit(top) + F.col("request_id")).alias("order_part_id"), "offer_id",
        F.to_date("requested_at").alias("order_date"), F.col("packs").cast("int").alias("pack_quantity"),
        F.lit(None).cast("date").alias("order_delivered"),
    )
    return base.unionByName(new)
