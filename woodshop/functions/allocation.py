"""All-or-nothing allocation of shared stock to requests in request order.

A request needs several resources at once (the products of an order, the
parts of a production) and is accepted only if every one of them still has
enough left after the requests accepted before it. Done one request at a
time this is serial; here it is decided in rounds of set operations:

* optimistic use of a resource before request r counts every earlier
  accepted request and the possible consumption of every undecided one;
  pessimistic use counts the accepted ones and only the possible returns of
  undecided ones (negative quantities). Real use lies between the two.
* if r fits even under optimistic use it is surely accepted; if it fails
  under pessimistic use it is surely refused; otherwise it waits.
* the earliest undecided request has no undecided predecessors, so both
  bounds agree for it: every round decides at least one request, and in
  practice most of them.

Each round is one running-sum pass per resource in request order and one
decision per request. Only undecided requests go on to the next round, each
demand carrying what the requests accepted so far have left for it, so the
rounds get smaller and smaller. The running sums are split by day
(`running.py`), so no task sorts all rows of a resource. Rounds are written to
the checkpoint folder, which cuts the lineage, and broadcast nothing: only the
number of undecided requests passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from woodshop.functions.running import sums_before
from woodshop.sources.storage import Storage, materialize, work_root

ROUND = ("request_id bigint, requested_at timestamp_ntz, resource string, need bigint, qty bigint, available bigint, "
         "state string")


def _decide(rows: DataFrame) -> DataFrame:
    """The undecided demands (state U) with the state of their request after
    this round. Requests accepted (A) in the round before lower what is
    available to later ones; then they are done."""
    open_use = F.when(F.col("state") == "U", F.col("qty")).otherwise(F.lit(0))
    # Undecided requests count with their larger (optimistic bound) or
    # smaller (pessimistic bound) possible use: their quantity or nothing.
    rows = sums_before(rows, "resource", "requested_at", "request_id", {
        "taken": F.when(F.col("state") == "A", F.col("qty")).otherwise(F.lit(0)),
        "opt_used": F.greatest(open_use, F.lit(0)),
        "pes_used": F.least(open_use, F.lit(0)),
    })
    rows = rows.filter(F.col("state") == "U").withColumn("available", F.col("available") - F.col("taken"))
    request = Window.partitionBy("request_id")
    fits_opt = F.min(F.col("available") - F.col("opt_used") >= F.col("need")).over(request)
    fits_pes = F.min(F.col("available") - F.col("pes_used") >= F.col("need")).over(request)
    return rows.select(
        "request_id", "requested_at", "resource", "need", "qty", "available",
        F.when(fits_opt, "A").when(~fits_pes, "R").otherwise("U").alias("state"),
    )


def _refused(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """request_id of every request that some demand in `rows` refuses."""
    fs = Storage(spark)
    rounds = f"{work_root(spark, 'materialized')}/rounds-{uuid.uuid4().hex}"
    number, undecided = 0, 1
    while undecided:
        seen = Observation()
        decided = _decide(rows).observe(seen, F.count_if(F.col("state") == "U").alias("undecided"))
        decided.write.partitionBy("state").parquet(f"{rounds}/round={number}")
        undecided = seen.get["undecided"]
        # The round before is fully replaced by the one just written, but for
        # its refused requests; it was made by this run, so it is removed.
        for state in ("A", "U") if number else ():
            fs.delete_own(f"{rounds}/round={number - 1}/state={state}")
        rows = spark.read.schema(ROUND).parquet(f"{rounds}/round={number}").filter(F.col("state") != "R")
        number += 1
    done = spark.read.schema(f"{ROUND}, round int").parquet(rounds)
    return done.filter(F.col("state") == "R").select("request_id").distinct()


def allocate(requests: DataFrame, demands: DataFrame, stock: DataFrame) -> DataFrame:
    """requests: request_id, requested_at, candidate (would consume if all
    its demands fit). demands: request_id, resource, cls, need (what must be
    left for the request to fit), qty (what it consumes when accepted); a
    request may need several resources per class. stock: resource,
    available.

    Returns request_id with, per class in `demands`, a column fits_<cls>
    (true when no demand of that class is present) and accepted."""
    # Read once and written to the checkpoint folder, instead of being
    # recomputed from the raw tables for the rounds and the outcome. Requests
    # and stock grow with the tables: a broadcast would send them all through
    # the driver.
    demands = materialize(
        demands.join(requests.hint("merge"), "request_id").join(stock.hint("merge"), "resource"), "demands")
    classes = [r[0] for r in demands.select("cls").distinct().collect()]
    refused = _refused(requests.sparkSession, demands.filter("candidate").withColumn("state", F.lit("U")))
    accepted = F.coalesce(F.col("candidate"), F.lit(False)) & F.col("refused").isNull()
    refused = refused.withColumn("refused", F.lit(True)).hint("merge")
    used = sums_before(
        demands.join(refused, "request_id", "left"), "resource", "requested_at", "request_id",
        {"used": F.when(accepted, F.col("qty")).otherwise(F.lit(0))},
    )
    out = requests.join(refused, "request_id", "left").select("request_id", accepted.alias("accepted"))
    if not classes:
        return out
    fits = F.col("available") - F.col("used") >= F.col("need")
    final = used.groupBy("request_id").agg(*[F.min(F.when(F.col("cls") == c, fits)).alias(f"fits_{c}") for c in classes])
    return out.join(final.hint("merge"), "request_id", "left").select(
        "request_id", "accepted", *[F.coalesce(f"fits_{c}", F.lit(True)).alias(f"fits_{c}") for c in classes])
