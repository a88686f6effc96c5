"""Chained runs: replenishment (deliveries, then part orders) and production
(finishing, then planning). Each step's new tables are written to a fresh
version folder and read back before the next step, which cuts the lineage
and makes the step's output the durable input of the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from woodshop.operators import production_requests, reactions
from woodshop.plans import appliers
from woodshop.sources import storage
from woodshop.sources.tables import Tables


def _persist(spark: SparkSession, target: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in frames.items():
        df.write.parquet(f"{target}/{name}")
    return {name: spark.read.parquet(f"{target}/{name}") for name in frames}


def replenishment_cycle(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Apply pending deliveries, then propose purchases for parts at or below
    minimum on the new state; the new stock and purchases (with proposals
    appended) are published as one version."""
    root = root or storage.work_root(spark, "replenishment")
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    t = Tables(spark, folder)
    parts, purchases = reactions.apply_deliveries(t)
    state = _persist(spark, f"{target}/after_deliveries", {"part_master": parts, "part_purchases": purchases})
    t2 = t.with_frames(**state)
    proposals = reactions.auto_part_orders(t2, as_of)
    proposals_df = _persist(spark, target, {"proposals": proposals})["proposals"]
    _persist(spark, target, {"part_master": t2.parts, "part_purchases": reactions.append_part_orders(t2, proposals_df)})
    storage.publish(spark, root, version)
    return proposals_df


def production_cycle(spark: SparkSession, folder: str, as_of, root: str | None = None) -> DataFrame:
    """Finish productions from the requests, then plan productions for
    products left at or below minimum. Productions counted as planned or
    running are those that were open in status 1 or 2 before finishing:
    finishing only closes rows, so that set is taken from the input."""
    root = root or storage.work_root(spark, "production")
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    t = Tables(spark, folder)
    busy = reactions.open_planned_or_running(t)
    finished = storage.materialize(production_requests.finish_productions(t), "finished")
    state = _persist(spark, f"{target}/after_finishing", appliers.productions_finished(t, finished))
    t2 = t.with_frames(**state)
    plans = reactions.auto_planned_productions(t2, as_of, busy=busy)
    plans_df = _persist(spark, target, {"plans": plans})["plans"]
    runs, hist = reactions.append_planned_productions(t2, plans_df, as_of)
    _persist(spark, target, {"production_runs": runs, "status_history": hist, "product_master": t2.products})
    storage.publish(spark, root, version)
    return plans_df
