"""Every request job publishes the tables that it changes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators import production_requests
from woodshop.plans import cycles, runs
from woodshop.sources import storage
from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.tables import Tables

AS_OF = "2025-06-30 12:00:00"


def _published(spark, root):
    version = Path(storage.latest(spark, root).removeprefix("file:"))
    return {p.name: spark.read.parquet(str(p)) for p in version.iterdir() if p.name in SCHEMAS}


@pytest.mark.parametrize("name", sorted(runs.APPLIERS))
def test_request_job_publishes_its_tables(spark, sf001, tmp_path, name):
    runs.run_request_job(spark, sf001, name, root=str(tmp_path))
    tables = _published(spark, str(tmp_path))
    assert tables
    for table, df in tables.items():
        assert df.columns == SCHEMAS[table].fieldNames()
        assert not df.isEmpty()


def test_reactions_publish_their_rows(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    orders = runs.run_part_orders(spark, sf001, AS_OF, root=str(tmp_path / "orders")).count()
    after = _published(spark, str(tmp_path / "orders"))["part_purchases"]
    assert after.count() == t.raw("part_purchases").count() + orders
    plans = runs.run_planned_productions(spark, sf001, AS_OF, root=str(tmp_path / "plans")).count()
    after = _published(spark, str(tmp_path / "plans"))["production_runs"]
    assert after.count() == t.raw("production_runs").count() + plans


def test_published_suppliers_match_the_report(spark, sf001, tmp_path):
    report = runs.run_request_job(spark, sf001, "upsert_suppliers", root=str(tmp_path))
    codes = _published(spark, str(tmp_path))["code_lists"].where("list_name = 'supplier'")
    assert codes.select("code_id").distinct().count() == codes.count()
    found = codes.groupBy(E.ci("detail").alias("email_key"), "code_name").count()
    assert sorted(map(str, found.collect())) == sorted(
        map(str, report.toDF("email_key", "code_name", "count").collect()))


def test_production_cycle_publishes_finished_productions(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    cycles.production_cycle(spark, sf001, AS_OF, root=str(tmp_path))
    tables = _published(spark, str(tmp_path))
    assert set(tables) == {"product_master", "production_runs", "status_history"}
    finished = production_requests.finish_productions(t).where("outcome = 'accepted'").select("production_id").distinct()
    top = t.raw("status_history").agg(F.max("row_id")).first()[0]
    added = tables["status_history"].where(F.col("row_id") > top).select(F.col("subject_id").alias("production_id"))
    assert finished.join(added, "production_id", "left_anti").isEmpty()
