"""Streams fed in pieces, across a restart, end in the same table as the
batch computation over the whole input."""

import os
import tempfile

import pytest

import pyarrow.parquet as pq

from tests.rowcompare import norm_rows
from woodshop import jobs
from woodshop.operators.orders import daily_order_stats
from woodshop.operators.requests import change_request_intake
from woodshop.sources import storage
from woodshop.sources.tables import Tables
from woodshop.streaming import daily_orders, order_status, part_stock


def _split(src_file, out_dir, parts, reverse=True):
    """Write the table as `parts` files; with reverse the last rows come
    first, so later files hold rows that belong earlier in business time."""
    table = pq.read_table(src_file)
    n = table.num_rows
    step = max(1, -(-n // parts))
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(out_dir, exist_ok=True)
    return [(os.path.join(out_dir, f"part-{i:03d}.parquet"), c) for i, c in enumerate(chunks)]


def _feed(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _same(a, b):
    ga, gb = norm_rows(a.collect()), norm_rows(b.collect())
    assert ga == gb, f"missing {list((gb - ga))[:3]} extra {list((ga - gb))[:3]}"
    assert sum(gb.values()) > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_order_status_stream_matches_batch(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    work = tempfile.mkdtemp(prefix="run-")
    files = _split(f"{sf001}/status_history.parquet", f"{work}/src", 3)
    root = f"{work}/state"
    _feed(files, 2)
    order_status.order_status_stream(spark, sf001, root=root, source=f"{work}/src")
    _feed(files, 3)
    got = order_status.order_status_stream(spark, sf001, root=root, source=f"{work}/src")
    _same(got, order_status.order_status_batch(Tables(spark, sf001)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_part_stock_stream_matches_batch(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    work = tempfile.mkdtemp(prefix="run-")
    files = _split(f"{sf001}/change_requests.parquet", f"{work}/src", 3)
    root = f"{work}/state"
    _feed(files, 1)
    part_stock.part_stock_stream(spark, sf001, root=root, source=f"{work}/src")
    _feed(files, 3)
    got = part_stock.part_stock_stream(spark, sf001, root=root, source=f"{work}/src")
    _same(got, part_stock.part_stock_batch(Tables(spark, sf001)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_order_stats_stream_matches_batch(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    work = tempfile.mkdtemp(prefix="run-")
    lines = _split(f"{sf001}/order_lines.parquet", f"{work}/lines", 2)
    orders = _split(f"{sf001}/furniture_orders.parquet", f"{work}/orders", 2)
    root = f"{work}/state"
    _feed(lines, 2)
    _feed(orders, 1)
    daily_orders.daily_order_stats_stream(spark, sf001, root=root, orders_source=f"{work}/orders",
                                          lines_source=f"{work}/lines")
    _feed(orders, 2)
    got = daily_orders.daily_order_stats_stream(spark, sf001, root=root, orders_source=f"{work}/orders",
                                                lines_source=f"{work}/lines")
    want = daily_order_stats(Tables(spark, sf001)).select("report_date", "total_orders_placed", "value_placed_today")
    _same(got, want)


def test_a_second_call_takes_only_what_is_new(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    pq.write_table(pq.read_table(f"{sf0001}/code_lists.parquet"), f"{folder}/code_lists.parquet")
    files = _split(f"{sf0001}/status_history.parquet", f"{folder}/status_history.parquet", 2)
    requests = _split(f"{sf0001}/change_requests.parquet", f"{folder}/change_requests.parquet", 2)
    for upto in (1, 2):
        _feed(files, upto)
        _feed(requests, upto)
        status = jobs.order_status_stream(spark, folder)
        intake = jobs.change_request_intake(spark, folder)
    _same(status, order_status.order_status_batch(Tables(spark, sf0001)))
    _same(intake, change_request_intake(Tables(spark, sf0001)))
    root = storage.lasting_root(spark, "intake", folder)
    assert len(storage.Storage(spark).names(f"{root}/_published")) == 2
    taken = spark.read.parquet(f"{storage.latest(spark, root)}/taken")
    assert 0 < taken.count() < intake.count()
