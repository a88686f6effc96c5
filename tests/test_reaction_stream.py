"""The reaction stream orders what a plain replay, one request after the other,
orders, however the requests are cut and whenever the stream stops."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_streams import _feed, _split
from woodshop.operators import requests as R
from woodshop.sources import storage
from woodshop.sources.tables import Tables
from woodshop.streaming.reactions import NO_PURCHASE, _replay, stock_reaction_stream


def serial(t):
    """level, item, request, stock and ordered units by applying each request."""
    parts = {r.part_id: r for r in t.part_stock().collect()}
    products = {r.product_id: r for r in t.product_stock().collect()}
    part_units, product_units = ({k: r.available_units for k, r in x.items()} for x in (parts, products))
    offers = {r.offer_id: r for r in t.offers.collect()}
    coming = {r.order_part_id: r for r in t.purchases.filter("order_delivered is null").collect() if r.offer_id in offers}
    lines = {}
    for r in t.lines.collect():
        order = lines.setdefault(r.order_id, {})
        order[r.product_id] = order.get(r.product_id, 0) + r.quantity
    making = {r.subject_id for r in t.track("production").filter("end_date is null and status_id in (1, 2)").collect()}
    busy = {r.product_id for r in t.productions.collect() if r.production_id in making}
    out = {}

    def target(limits, units):
        if limits.min_units is None or limits.max_units is None or units > limits.min_units:
            return 0
        return max(0, (8 * limits.max_units - 10 * units) // 10)

    def part_changed(part, request):
        on_the_way = any(offers[p.offer_id].part_id == part for p in coming.values())
        best = min(((o.price, o.delivery_days, o.offer_id, o.pack_size or 1) for o in offers.values()
                    if o.part_id == part and None not in (o.price, o.delivery_days)), default=None)
        wanted = target(parts[part], part_units[part])
        if wanted and not on_the_way and best and ("part", part) not in out:
            out["part", part] = (request, part_units[part], -(-wanted // best[3]) * best[3])

    args = ("order_part_id", "part_id", "change", "order_id")
    log = R.parsed(t).filter("accepted").select("request_id", "action", "requested_at", *[R.arg_int(a).alias(a) for a in args])
    for r in log.orderBy("requested_at", "request_id").collect():
        if r.action == "deliver_part_order" and r.order_part_id in coming:
            bought = coming.pop(r.order_part_id)
            offer = offers[bought.offer_id]
            if offer.part_id in parts:
                part_units[offer.part_id] += bought.pack_quantity * (offer.pack_size or 1)
                part_changed(offer.part_id, r.request_id)
        if r.action == "adjust_part_stock" and r.part_id in parts and r.change is not None and part_units[r.part_id] + r.change >= 0:
            part_units[r.part_id] += r.change
            part_changed(r.part_id, r.request_id)
        if r.action == "confirm_order" and r.order_id in lines:
            wanted = {p: q for p, q in lines[r.order_id].items() if p in products}
            if all(product_units[p] >= q for p, q in wanted.items()):
                for product, quantity in wanted.items():
                    product_units[product] -= quantity
                    units = target(products[product], product_units[product])
                    if units and product not in busy and ("product", product) not in out:
                        out["product", product] = (r.request_id, product_units[product], units)
    return {(*k, *v) for k, v in out.items()}, part_units


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_orders_equal_a_serial_replay(spark, which):
    folder, work = os.path.join(os.environ["TEST_DATA_DIR"], which), tempfile.mkdtemp(prefix="run-")
    files = _split(f"{folder}/change_requests.parquet", f"{work}/src", 3)
    for upto in (1, 3, 3):
        _feed(files, upto)
        got = stock_reaction_stream(spark, folder, root=f"{work}/state", source=f"{work}/src").collect()
    want, stock = serial(Tables(spark, folder))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 3
    version = storage.latest(spark, f"{work}/state")
    parts = spark.read.parquet(f"{version}/part_master.parquet").filter(F.col("stock").isNotNull()).collect()
    assert {r.part_id: r.stock.available_units for r in parts} == stock
    bought = spark.read.parquet(f"{version}/part_purchases.parquet").count() - Tables(spark, folder).raw("part_purchases").count()
    assert bought == sum(level == "part" for level, *_ in want)


class Kept:
    """State kept between two calls."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_parts_that_share_a_state_are_replayed_apart():
    def call(*moves):
        rows = [(part, at, request, NO_PURCHASE, units, 10, 5, 20, 0, True) for part, at, request, units in moves]
        names = ["part_id", "at", "request_id", "purchase", "units", "available_units", "min_units", "max_units", "on_the_way", "sold"]
        out = pd.concat(_replay((0,), iter([pd.DataFrame(rows, columns=names)]), state))
        return [(r.part_id, r.moves, r.available_units, None if pd.isna(r.request_id) else r.request_id) for r in out.itertuples()]

    state = Kept()
    assert call((1, 20, 102, -6), (2, 10, 101, -1), (1, 30, 103, 9)) == [(1, 2, 13, 102), (2, 1, 9, None)]
    # A late request, which comes first, and a repeated one; only their part is replayed.
    assert call((1, 10, 100, -8), (1, 20, 102, -6)) == [(1, 3, 11, 100)]
