"""Roundings, refusals and decisions worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.functions.allocation import allocate
from woodshop.operators.requests import parse


def test_quotients_are_rounded_once(spark):
    rows = [("35.5853", "3.254257", "10.93"), ("4.9999", "1000", "0.00"), ("5", "1000", "0.01"), ("-5", "1000", "-0.01"), ("10", "3", "3.33")]
    df = spark.createDataFrame(rows, "a string, b string, want string")
    got = df.select(E.money_ratio(F.col("a").cast("decimal(19,4)"), F.col("b").cast("decimal(19,6)")).alias("x"), "want")
    assert [(r.x, Decimal(r.want)) for r in got.collect()] == [(Decimal(w), Decimal(w)) for *_, w in rows]


def test_only_one_whole_json_object_is_accepted(spark):
    bad = ["{'order_id': 5}", '{"order_id": 5}{"order_id": 6}', '{"order_id": NaN}', '{"order_id": 5} x }', "", "[]", '{"order_id": 5},{"order_id": 5}']
    good = ['{"order_id": 5}', ' {"order_id": "5", "x": {"y": 1}} ']
    rows = [(i, dt.datetime(2025, 1, 1), "confirm_order", a) for i, a in enumerate(bad + good)]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, action string, args string")
    got = [r.reason for r in parse(df).orderBy("request_id").collect()]
    assert got == ["bad_json"] * len(bad) + [None] * len(good)


def test_a_long_chain_of_competing_requests_equals_one_at_a_time(spark):
    start, n = dt.datetime(2025, 1, 1), 12
    requests = [(i, start + dt.timedelta(hours=5 * i), True) for i in range(n)]
    # each request needs two neighbouring resources, of which there is one each
    demands = [(i, f"r{k}", "stock", 1, 1) for i in range(n) for k in (i, i + 1)]
    left, want = dict.fromkeys((f"r{k}" for k in range(n + 1)), 1), {}
    for i in range(n):
        want[i] = all(left[f"r{k}"] >= 1 for k in (i, i + 1))
        for k in (i, i + 1):
            left[f"r{k}"] -= want[i]
    out = allocate(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp_ntz, candidate boolean"),
        spark.createDataFrame(demands, "request_id long, resource string, cls string, need long, qty long"),
        spark.createDataFrame([(r, 1) for r in (f"r{k}" for k in range(n + 1))], "resource string, available long"),
    )
    assert {r.request_id: r.accepted for r in out.collect()} == want


def test_refused_requests_report_every_kind_of_demand(spark):
    start = dt.datetime(2025, 1, 1)
    # The second request would fit but is none to be accepted, the third finds
    # its slot taken and its parts left, the fourth its parts short, the fifth needs nothing.
    requests = [(1, start, True), (2, start, False), (3, start, True), (4, start, True), (5, start, True)]
    demands = [(1, "a", "slot", 1, 1), (1, "p", "parts", 3, 3), (2, "b", "slot", 1, 1), (2, "p", "parts", 2, 2),
               (3, "a", "slot", 1, 1), (3, "p", "parts", 2, 2), (4, "b", "slot", 1, 1), (4, "p", "parts", 3, 3)]
    out = allocate(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp_ntz, candidate boolean"),
        spark.createDataFrame(demands, "request_id long, resource string, cls string, need long, qty long"),
        spark.createDataFrame([("a", 1), ("b", 1), ("p", 5)], "resource string, available long"),
    )
    got = {r.request_id: (r.accepted, r.fits_slot, r.fits_parts) for r in out.collect()}
    assert got == {1: (True, True, True), 2: (False, True, True), 3: (False, False, True), 4: (False, True, False),
                   5: (True, True, True)}
