"""Approximate reports stay within their allowed error against exact
counts and ranks computed by Spark."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from woodshop.operators import catalog, purchasing
from woodshop.sources.tables import Tables


def test_buyer_counts_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = (
        catalog.sales_lines(t).withColumn("month", F.trunc("order_date", "month"))
        .groupBy("product_id", "month").agg(F.countDistinct("client_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = catalog.product_buyer_counts(t).join(exact, ["product_id", "month"])
    total = got.count()
    assert total == exact.count()
    assert got.filter(F.col("lines") != F.col("n")).count() == 0
    assert got.filter((F.col("buyers") < 1) | (F.col("buyers") > F.col("lines"))).count() == 0
    close = got.filter(F.abs(F.col("buyers") - F.col("exact")) <= 0.05 * F.col("exact")).count()
    assert close >= 0.95 * total


def test_buyer_sketches_are_not_held_for_all_products_at_once(spark, sf001):
    t = Tables(spark, sf001)
    got = catalog.product_buyer_counts(t)
    assert "partial_approx_count_distinct" not in got._jdf.queryExecution().toString()
    lines = catalog.sales_lines(t).withColumn("month", F.trunc("order_date", "month"))
    grouped = lines.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("client_id", 0.02).alias("est"))
    want = grouped.select("product_id", "month", "lines", F.least("est", "lines"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_delay_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    q = purchasing.supplier_delay_quantiles(t)
    offers = t.offers.filter(F.col("delivery_days").isNotNull()).select("offer_id", "supplier_id", "delivery_days")
    delays = (
        t.purchases.filter(F.col("order_delivered").isNotNull()).join(offers, "offer_id")
        .join(t.codes("supplier").select(F.col("code_id").alias("supplier_id")), "supplier_id")
        .select("supplier_id", F.datediff("order_delivered", F.date_add("order_date", F.col("delivery_days"))).alias("d"))
    )
    w = Window.partitionBy("supplier_id")
    ranks = delays.select("supplier_id", "d").groupBy("supplier_id", "d").count().withColumn(
        "upto", F.sum("count").over(w.orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("below", F.col("upto") - F.col("count"))
    for p, col in ((0.5, "p50_delay"), (0.9, "p90_delay")):
        j = q.join(ranks, (q["supplier_id"] == ranks["supplier_id"]) & (q[col] == ranks["d"]))
        # the reported value's rank range [below, upto] lies within 1% of n (+1) of the exact rank p*n
        off = j.filter(
            (F.col("below") - p * F.col("deliveries") > 0.01 * F.col("deliveries") + 1)
            | (p * F.col("deliveries") - F.col("upto") > 0.01 * F.col("deliveries") + 1)
        )
        assert j.count() == q.count() and off.count() == 0
