"""Running sums per key in time order that do not put a whole key into one
task.

A plain window `partitionBy(key).orderBy(time)` sends every row of a key to
one task; when one key holds a large share of the rows, that task holds a
large share of the job. Here the sum before each row is split in two:

* the total of all earlier time buckets of the key (bucket totals come from
  a grouped sum with map-side partial aggregation; their running total is a
  window over one row per key and bucket, which is small), plus
* the running sum inside the row's own (key, bucket) group.

The largest group any task sees is one key's rows of one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_before(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    values: dict[str, Column],
    bucket: str = "day",
) -> DataFrame:
    """Add, for each name in `values`, a column `<name>` holding the sum of
    that value over rows of the same key strictly before the row in
    (time_col, tie_col) order (0 for the first row)."""
    b = F.date_trunc(bucket, F.col(time_col)).alias("_bucket")
    tagged = df.withColumn("_bucket", b)
    for name, expr in values.items():
        tagged = tagged.withColumn(f"_v_{name}", expr)
    totals = tagged.groupBy(key, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    inside = Window.partitionBy(key, "_bucket").orderBy(time_col, tie_col).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)).alias(f"_l_{n}") for n in values]
    )
    # Both sides are dealt out by the key already; a broadcast would send the
    # totals of all keys through the driver.
    out = local.join(offsets.hint("merge"), [key, "_bucket"])
    for n in values:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_l_{n}"))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in values for p in ("v", "o", "l")]
    return out.drop(*drop)
