"""Laws the jobs must keep, checked on the regular test tables."""

from pyspark.sql import functions as F

from tests.rowcompare import norm_rows
from woodshop import jobs
from woodshop.operators import purchasing, reactions, stock_requests
from woodshop.sources.tables import Tables

AS_OF = "2025-06-30 12:00:00"


def test_part_orders_are_not_proposed_twice(spark, sf001):
    t = Tables(spark, sf001)
    proposals = reactions.auto_part_orders(t, AS_OF)
    assert proposals.count() > 0
    t2 = t.with_frames(part_purchases=reactions.append_part_orders(t, proposals))
    assert reactions.auto_part_orders(t2, AS_OF).count() == 0


def test_productions_are_not_planned_twice(spark, sf001):
    t = Tables(spark, sf001)
    plans = reactions.auto_planned_productions(t, AS_OF)
    assert plans.count() > 0
    runs, hist = reactions.append_planned_productions(t, plans, AS_OF)
    t2 = t.with_frames(production_runs=runs, status_history=hist)
    assert reactions.auto_planned_productions(t2, AS_OF).count() == 0


def test_deliveries_count_once(spark, sf001):
    t = Tables(spark, sf001)
    parts, purchases = reactions.apply_deliveries(t)
    t2 = t.with_frames(part_master=parts, part_purchases=purchases)
    assert reactions.stock_after_deliveries(t).count() > 0
    assert reactions.stock_after_deliveries(t2).count() == 0


def test_corrections_never_push_stock_below_zero(spark, sf001):
    t = Tables(spark, sf001)
    out = stock_requests.adjust_part_stock(t)
    assert out.filter((F.col("outcome") == "accepted") & (F.col("stock_after") < 0)).count() == 0
    assert out.count() == t.requests.filter(F.lower(F.trim("action")) == "adjust_part_stock").count() - \
        jobs.change_request_intake(spark, sf001).filter(
            (F.col("action") == "adjust_part_stock") & ~F.col("accepted")).count()


def test_overflow_keeps_the_quantity(spark, sf001):
    out = jobs.order_line_overflow(spark, sf001).filter(F.col("outcome") == "accepted")
    reqs = Tables(spark, sf001).requests.select(
        "request_id", F.get_json_object("args", "$.quantity").cast("int").alias("q"))
    joined = out.join(reqs, "request_id")
    # in_order plus the new orders (full ones of `space`, the last one the rest) is the quantity
    bad = joined.filter(
        (F.col("in_order") + F.when(F.col("new_orders") > 0, F.col("q") - F.col("in_order")).otherwise(0) != F.col("q"))
        | (F.col("new_orders") != F.ceil((F.col("q") - F.col("in_order")) / F.col("space")))
    )
    assert joined.count() > 0 and bad.count() == 0


def test_search_ignores_case(spark, sf001):
    t = Tables(spark, sf001)
    a = norm_rows(purchasing.supplier_offer_search(t, "varnish").collect())
    b = norm_rows(purchasing.supplier_offer_search(t, "VARNISH").collect())
    assert a == b and sum(a.values()) > 0
