"""Stock reactions on a stream: parts are ordered and productions planned as
soon as a request leaves stock at or below its minimum.

Part stock is keyed state: every part keeps its own requests, a few numbers
each, between micro-batches. New ones are put in their place by business time,
late ones too, and only the parts that they touch are replayed; earlier input is
never read again. Parts with neighbouring ids share one state, since handing a
group to Python costs far more than replaying a part. Confirmations take several products at once or none, so one
late order may change what others get: they are kept as a small log and decided
together when the stream has caught up.

Both streams write with Spark's file sink, which publishes each micro-batch
once, whatever is repeated after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from woodshop.functions import expr as E
from woodshop.functions.running import sums_before
from woodshop.operators import reactions
from woodshop.operators import requests as R
from woodshop.operators.order_requests import confirm_orders
from woodshop.plans.appliers import orders_confirmed
from woodshop.sources import storage
from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.tables import Tables, table_path
from woodshop.streaming.ledger import stream_source

NO_PURCHASE = -1
PARTS_PER_BLOCK = 128
# One request on a part's stock: part, time, request, purchase delivered (none for a correction), units.
MOVE = np.dtype([("part_id", "i8"), ("at", "i8"), ("request_id", "i8"), ("purchase", "i8"), ("units", "i8")])
STATE = "moves binary"
PART = "part_id bigint, moves bigint, available_units bigint, request_id bigint, requested_at timestamp_ntz, stock_units bigint, target bigint"


def part_moves(t: Tables, log: DataFrame) -> DataFrame:
    """Deliveries of open purchases and stock corrections in `log`, which may be
    a stream, with what is known of their parts."""
    reqs = R.parse(log, ("deliver_part_order", "adjust_part_stock")).filter("accepted")
    offers = t.offers.select("offer_id", "part_id", F.coalesce("pack_size", F.lit(1)).alias("pack"))
    coming = t.purchases.filter("order_delivered is null").join(offers, "offer_id").select(
        F.col("order_part_id").alias("purchase"), "part_id", (F.col("pack_quantity").cast("bigint") * F.col("pack")).alias("units"))
    on_the_way = coming.groupBy("part_id").agg(F.count(F.lit(1)).alias("on_the_way"))
    sold = t.offers.filter("price is not null and delivery_days is not null").select("part_id", F.lit(True).alias("sold")).distinct()
    parts = t.part_stock().join(on_the_way, "part_id", "left").join(sold, "part_id", "left").fillna({"on_the_way": 0, "sold": False})

    at = F.unix_micros(F.col("requested_at").cast("timestamp")).alias("at")
    delivered = reqs.filter("action = 'deliver_part_order'").select(at, "request_id", R.arg_int("order_part_id").alias("purchase"))
    change = R.arg_int("change")
    corrected = reqs.filter("action = 'adjust_part_stock'").select(
        at, "request_id", F.lit(NO_PURCHASE).cast("bigint").alias("purchase"), R.arg_int("part_id").alias("part_id"),
        F.when(change.between(-(2**31), 2**31 - 1), change).alias("units"),
    )
    moves = delivered.join(coming, "purchase").unionByName(corrected).filter("units is not null")
    return moves.join(parts, "part_id")


def _replay(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For each part of a block with new requests, its stock after all its
    requests and the first one after which it had to be ordered."""
    rows = pd.concat(list(batches))
    new = np.zeros(len(rows), MOVE)
    for name in MOVE.names:
        new[name] = rows[name]
    old = np.frombuffer(state.get[0], MOVE) if state.exists else new[:0]
    moves = np.concatenate([old, new])
    moves = moves[np.unique(moves[["part_id", "request_id"]], return_index=True)[1]]
    moves = moves[np.lexsort((moves["request_id"], moves["at"], moves["part_id"]))]
    state.update((moves.tobytes(),))
    parts = {part.part_id: part for part in rows.drop_duplicates("part_id").itertuples()}
    touched = moves[np.isin(moves["part_id"], new["part_id"])].tolist()
    replayed = [(part_id, *_stock_after(parts[part_id], list(own))) for part_id, own in groupby(touched, itemgetter(0))]
    yield pd.DataFrame(replayed, columns=[f.split()[0] for f in PART.split(", ")])


def _stock_after(part, moves: list[tuple]) -> tuple:
    stock, arrived, ordered = int(part.available_units), set(), (None, pd.NaT, None, None)
    for _, at, request, purchase, units in moves:
        if purchase in arrived or (purchase == NO_PURCHASE and stock + units < 0):
            continue
        if purchase != NO_PURCHASE:
            arrived.add(purchase)
        stock += units
        target = (8 * part.max_units - 10 * stock) / 10  # no limits: not a number, never ordered
        if ordered[0] is None and stock <= part.min_units and target >= 1 and len(arrived) == part.on_the_way and part.sold:
            ordered = (request, pd.Timestamp(at, unit="us"), stock, int(target))
    return len(moves), stock, *ordered


def product_reactions(t: Tables, confirmed: DataFrame) -> DataFrame:
    """item_id, request_id, requested_at, stock_units, target: the confirmation
    after which each product had to be produced."""
    times = t.requests.select("request_id", "requested_at")
    taken = (
        confirmed.filter("outcome = 'accepted'").select("request_id", "order_id").join(times, "request_id")
        .join(t.lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("taken")), "order_id")
        .join(t.product_stock(), "product_id")
    )
    after = sums_before(taken, "product_id", "requested_at", "request_id", {"before": F.col("taken")}).withColumn(
        "available_units", F.col("available_units") - F.col("before") - F.col("taken"))
    low = after.withColumn("target", reactions.refill_target()).filter("available_units <= min_units and target > 0")
    first = F.min(F.struct("requested_at", "request_id", F.col("available_units").alias("stock_units"), "target")).alias("first")
    return (
        low.join(reactions.open_planned_or_running(t), "product_id", "left_anti")
        .groupBy(F.col("product_id").alias("item_id")).agg(first).select("item_id", "first.*")
    )


def _run(stream: DataFrame, root: str, name: str) -> str:
    """Append everything available to the folder of that name."""
    query = (
        stream.writeStream.format("parquet").outputMode("append").option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/checkpoint-{name}").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return f"{root}/{name}"


def _part_orders(t: Tables, low: DataFrame) -> DataFrame:
    """Purchase proposals for parts (`part_id`, `requested_at`, `target`), from
    the cheapest offer, then the fastest."""
    offers = t.offers.filter("price is not null and delivery_days is not null")
    best = offers.groupBy("part_id").agg(F.min(F.struct("price", "delivery_days", "offer_id", "pack_size")).alias("o"))
    pack = F.coalesce("o.pack_size", F.lit(1))
    packs = F.ceil(F.col("target") / pack)
    return low.join(best, "part_id").select(
        "part_id", "request_id", "stock_units", F.col("o.offer_id").alias("offer_id"), packs.cast("int").alias("packs"),
        (packs * pack).cast("bigint").alias("ordered_units"), F.to_date("requested_at").alias("order_date"))


def _planned(t: Tables, low: DataFrame) -> tuple[DataFrame, DataFrame]:
    """production_runs and status_history with a planned production for each
    product of `low` (`item_id`, `requested_at`, `target`)."""
    runs, history = t.raw("production_runs"), t.raw("status_history")
    top_run, top_row = reactions.max_id(runs, "production_id"), reactions.max_id(history, "row_id")
    new = low.join(t.products.select(F.col("product_id").alias("item_id"), "needed_hours"), "item_id").select(
        "item_id", "requested_at", "target", (F.lit(top_run) + F.col("item_id")).alias("production_id"),
        F.ceil(F.col("target") * F.coalesce("needed_hours", F.lit(1)) / 24).alias("days"))
    new_runs = new.select(
        "production_id", F.col("item_id").alias("product_id"), F.col("target").cast("int").alias("quantity"),
        F.lit(None).cast("int").alias("work_place_id"), F.lit(1).cast("bigint").alias("supervisor_id"),
        F.array().cast(runs.schema["crew"].dataType).alias("crew"))
    new_rows = new.select(
        (F.lit(top_row) + F.col("item_id")).alias("row_id"), F.lit("production").alias("track"), F.col("production_id").alias("subject_id"),
        F.lit(1).alias("status_id"), F.col("requested_at").alias("start_date"), E.add_days("requested_at", "days").alias("planned_end_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.col("requested_at").alias("recorded_at"))
    return runs.unionByName(new_runs), history.unionByName(new_rows)


def stock_reaction_stream(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Take in all requests that have arrived in `source` (default: the request
    log of `folder`), publish stock, purchases, productions and status rows as
    they are now, and return what was ordered and which request set it off. A
    later call over the same source resumes where this one ended."""
    t = Tables(spark, folder)
    root = root or storage.lasting_root(spark, "streams/stock_reactions", source or folder)
    log = spark.readStream.schema(SCHEMAS["change_requests"]).parquet(source or stream_source(folder, "change_requests"))
    moves = part_moves(t, log).withColumn("block", F.floor(F.col("part_id") / PARTS_PER_BLOCK))
    replayed = moves.groupBy("block").applyInPandasWithState(_replay, PART, STATE, "append", GroupStateTimeout.NoTimeout)
    parts = spark.read.schema(PART).parquet(_run(replayed, root, "part-blocks"))
    now = parts.groupBy("part_id").agg(F.max_by(F.struct(*parts.columns[2:]), "moves").alias("now")).select("part_id", "now.*")
    now = storage.materialize(now, "part-stock")
    confirmations = _run(log.filter(F.lower(F.trim("action")) == "confirm_order"), root, "confirmations")
    asked = t.with_frames(change_requests=spark.read.schema(SCHEMAS["change_requests"]).parquet(confirmations))
    confirmed = storage.materialize(confirm_orders(asked), "confirmed")
    low_products = storage.materialize(product_reactions(asked, confirmed), "low-products")
    orders = storage.materialize(_part_orders(t, now.filter("request_id is not null")), "part-orders")

    version = storage.new_version(root)
    target = f"{root}/versions/{version}"
    runs, history = _planned(t, low_products)
    stock = F.when(F.col("units").isNull(), F.col("stock")).otherwise(F.col("stock").withField("available_units", F.col("units").cast("int")))
    changed = {
        "part_master": t.parts.join(now.select("part_id", F.col("available_units").alias("units")), "part_id", "left")
        .withColumn("stock", stock).select(*t.parts.columns),
        "product_master": orders_confirmed(asked, confirmed)["product_master"],
        "part_purchases": reactions.append_part_orders(t, orders),
        "production_runs": runs,
        "status_history": history,
    }
    for name, rows in changed.items():
        rows.write.parquet(table_path(target, name))
    storage.publish(spark, root, version)
    return orders.select(F.lit("part").alias("level"), F.col("part_id").alias("item_id"), "request_id", "stock_units", "ordered_units").unionByName(
        low_products.select(F.lit("product").alias("level"), "item_id", "request_id", "stock_units", F.col("target").alias("ordered_units")))
