"""Runs that write: intake routing and rerun, request jobs with tables."""

import tempfile

from pyspark.sql import functions as F

from woodshop.plans import runs
from woodshop.sources import storage
from woodshop.sources.tables import Tables


def test_intake_rerun_takes_nothing_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    first = runs.run_intake(spark, sf001, root=root)
    n = first.count()
    assert n == Tables(spark, sf001).requests.count()
    assert runs.run_intake(spark, sf001, root=root).count() == 0
    latest = storage.latest(spark, root)
    assert spark.read.parquet(f"{latest}/taken").count() == 0


def test_adjustments_and_confirmations_write_new_stock(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    out = runs.run_request_job(spark, sf001, "adjust_part_stock", root=root)
    latest = storage.latest(spark, root)
    parts = spark.read.parquet(f"{latest}/part_master")
    last = (out.filter(F.col("outcome") == "accepted").join(
        Tables(spark, sf001).requests.select("request_id", "requested_at"), "request_id")
        .groupBy("part_id").agg(F.max_by("stock_after", F.struct("requested_at", "request_id")).alias("s")))
    got = parts.join(last, "part_id").filter(F.col("stock.available_units") != F.col("s")).count()
    assert got == 0
    assert parts.count() == Tables(spark, sf001).parts.count()


def test_status_changes_keep_one_open_row_per_changed_order(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    out = runs.run_request_job(spark, sf001, "order_status_changes", root=root)
    hist = spark.read.parquet(f"{storage.latest(spark, root)}/status_history")
    changed = out.filter(F.col("outcome") == "accepted").select(F.col("order_id").alias("subject_id")).distinct()
    open_rows = hist.filter((F.col("track") == "order") & F.col("end_date").isNull()).join(changed, "subject_id")
    assert open_rows.groupBy("subject_id").count().filter("count != 1").count() == 0
    assert open_rows.select("subject_id").distinct().count() == changed.count()


def test_overflow_lines_keep_every_unit_and_unique_ids(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    out = runs.run_request_job(spark, sf001, "order_line_overflow", root=root)
    t = Tables(spark, sf001)
    latest = storage.latest(spark, root)
    lines = spark.read.parquet(f"{latest}/order_lines")
    orders = spark.read.parquet(f"{latest}/furniture_orders")
    asked = out.filter(F.col("outcome") == "accepted").join(
        t.requests.select("request_id", F.get_json_object("args", "$.quantity").cast("long").alias("q")), "request_id"
    ).agg(F.sum("q")).first()[0]
    added = lines.agg(F.sum("quantity")).first()[0] - t.raw("order_lines").agg(F.sum("quantity")).first()[0]
    assert asked > 0 and asked == added
    new_orders = out.agg(F.sum("new_orders")).first()[0]
    assert orders.count() - t.raw("furniture_orders").count() == new_orders
    dup = lines.dropDuplicates().groupBy("item_id").count().filter("count > 1").count()
    assert dup == 0


def test_whole_log_apply_gives_every_request_one_outcome(spark, sf0001):
    from woodshop.plans.apply_all import apply_change_requests
    from woodshop.sources.schemas import TABLE_NAMES

    root = tempfile.mkdtemp(prefix="run-")
    out = apply_change_requests(spark, sf0001, root=root)
    n = Tables(spark, sf0001).requests.select("request_id").distinct().count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    assert out.filter(F.col("outcome").isNull()).count() == 0
    latest = storage.latest(spark, root)
    for name in TABLE_NAMES:
        assert spark.read.parquet(f"{latest}/{name}").count() > 0
