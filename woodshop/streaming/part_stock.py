"""Part stock kept current from the request log read as a stream.

Deliveries and manual corrections are replayed per part in business order
(requested_at, request_id) whatever order they arrive in: a delivery adds
its purchase's units (first request per purchase, open purchases only), a
correction adds its change unless stock would fall below zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.functions.fold import ordered_fold
from woodshop.operators import requests as R
from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.storage import lasting_root
from woodshop.sources.tables import Tables
from woodshop.streaming.ledger import LedgerSink, run_available, stream_source

ORDER = ["requested_at", "request_id"]
ACTIONS = ("deliver_part_order", "adjust_part_stock")

RESULT = T.StructType([
    T.StructField("part_id", T.LongType()),
    T.StructField("available_units", T.LongType()),
    T.StructField("deliveries_applied", T.LongType()),
    T.StructField("adjustments_applied", T.LongType()),
    T.StructField("adjustments_rejected", T.LongType()),
])


def stock_events(t: Tables, raw_requests: DataFrame) -> DataFrame:
    """part_id, requested_at, request_id, kind, amount for every counted
    delivery and every integer correction on a tracked (stocked) part."""
    reqs = R.parse(raw_requests.dropDuplicates(["request_id"])).filter(
        F.col("accepted") & F.col("action").isin(*ACTIONS)
    )
    deliveries = (
        reqs.filter(F.col("action") == "deliver_part_order")
        .select("request_id", "requested_at", R.arg_int("order_part_id").alias("order_part_id"))
        .filter(F.col("order_part_id").isNotNull())
        .groupBy("order_part_id").agg(F.min(F.struct(*ORDER)).alias("f"))
        .select("order_part_id", "f.requested_at", "f.request_id")
        .join(
            t.purchases.filter(F.col("order_delivered").isNull())
            .select("order_part_id", "offer_id", "pack_quantity").dropDuplicates(["order_part_id"]),
            "order_part_id",
        )
        .join(t.offers.select("offer_id", "part_id", "pack_size"), "offer_id")
        .select("part_id", "requested_at", "request_id", F.lit("delivery").alias("kind"),
                (F.col("pack_quantity").cast("bigint") * F.coalesce("pack_size", F.lit(1))).alias("amount"))
    )
    change = R.arg_int("change")
    adjustments = reqs.filter(F.col("action") == "adjust_part_stock").select(
        R.arg_int("part_id").alias("part_id"), "requested_at", "request_id", F.lit("adjustment").alias("kind"),
        F.when(change.between(-(2**31), 2**31 - 1), change).alias("amount"),
    ).filter(F.col("part_id").isNotNull() & F.col("amount").isNotNull())
    tracked = t.part_stock().select("part_id", F.col("available_units").cast("bigint").alias("stock0"))
    return deliveries.unionByName(adjustments).join(tracked, "part_id")


def _step(state, row):
    stock, d, a, r = state
    if row["kind"] == "delivery":
        return (stock + row["amount"], d + 1, a, r), []
    if stock + row["amount"] < 0:
        return (stock, d, a, r + 1), []
    return (stock + row["amount"], d, a + 1, r), []


def _finish(key, state):
    stock, d, a, r = state
    return [{"part_id": key[0], "available_units": stock, "deliveries_applied": d,
             "adjustments_applied": a, "adjustments_rejected": r}]


def replay(t: Tables, raw_requests: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Stock per tracked part after the requests (only `parts` if given)."""
    events = stock_events(t, raw_requests)
    if parts is not None:
        events = events.join(parts, "part_id", "left_semi")
    return ordered_fold(
        events, ["part_id"], ORDER, _step, RESULT, init=lambda row: (row["stock0"], 0, 0, 0), finish=_finish
    )


def with_untouched(t: Tables, result: DataFrame | None) -> DataFrame:
    """Every tracked part: replayed figures, or its stored stock and zeros."""
    spark = t.spark
    base = t.part_stock().select("part_id", F.col("available_units").cast("bigint").alias("stock0"))
    if result is None:
        result = spark.createDataFrame([], RESULT)
    return base.join(result, "part_id", "left").select(
        "part_id",
        F.coalesce("available_units", "stock0").alias("available_units"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in
          ("deliveries_applied", "adjustments_applied", "adjustments_rejected")],
    )


def part_stock_batch(t: Tables) -> DataFrame:
    """The same figures computed from the whole request log at once."""
    return with_untouched(t, replay(t, t.raw("change_requests")))


def sink(t: Tables, root: str) -> LedgerSink:
    def affected(new: DataFrame, full: DataFrame) -> DataFrame:
        return stock_events(t, new).select("part_id")

    def compute(full: DataFrame, keys: DataFrame) -> DataFrame:
        return replay(t, full, keys)

    return LedgerSink(root, ["request_id"], ["part_id"], affected, compute)


def part_stock_stream(spark: SparkSession, folder: str, root: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Run the stream over everything available in `source` (default: the
    request log of `folder`), then return the current stock table. A later
    call over the same source, or with the same `root`, resumes from the
    stream's checkpoint."""
    t = Tables(spark, folder)
    root = root or lasting_root(spark, "streams/part_stock", source or folder)
    stream = (
        spark.readStream.schema(SCHEMAS["change_requests"])
        .parquet(source or stream_source(folder, "change_requests"))
        .filter(F.lower(F.trim("action")).isin(*ACTIONS))
    )
    s = sink(t, root)
    run_available(stream, s, f"{root}/checkpoint")
    return with_untouched(t, s.current(spark))
