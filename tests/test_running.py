"""Running sums split by time bucket equal a plain per-key window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from woodshop.functions.running import sums_before


def test_sums_before_equal_plain_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # one very busy key
        rows.append((i, key, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20)), rnd.randint(-5, 9)))
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v long")
    got = sums_before(df, "k", "ts", "id", {"before": F.col("v")}).select("id", "before")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("before"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_totals_stay_off_the_driver(spark):
    """Totals of many keys are joined where they are, however few the statistics promise."""
    df = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), 5)], "id long, k long, ts timestamp_ntz, v long")
    plan = sums_before(df, "k", "ts", "id", {"before": F.col("v")})._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
