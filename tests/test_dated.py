"""Tables published by month hold the same rows, and a report over a period
opens that period's files only."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rowcompare import norm_rows
from woodshop.operators.catalog import revenue_report
from woodshop.plans.dated import DATED, publish_dated_tables, tables_of_period
from woodshop.sources import storage
from woodshop.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_published_months_hold_all_distinct_rows(spark, request, tables):
    root = tempfile.mkdtemp(prefix="run-")
    t = Tables(spark, request.getfixturevalue(tables))
    counts = publish_dated_tables(spark, t.folder, root).collect()
    version = storage.latest(spark, root)
    whole = tables_of_period(t, version, "1900-01-01", "2999-12-31")
    for name in DATED:
        lost = norm_rows(t.distinct(name).collect()) - norm_rows(whole.raw(name).collect())
        if name != "order_lines":
            assert not lost
        orphans = sum(r.rows for r in counts if r.table_name == name and r.month is None)
        assert sum(lost.values()) == orphans
        assert sum(r.rows for r in counts if r.table_name == name) == t.distinct(name).count()
    orders = {r.month: r.rows for r in counts if r.table_name == "furniture_orders"}
    days = t.orders.groupBy(F.trunc("order_date", "month").alias("m")).count().collect()
    assert orders == {r.m: r["count"] for r in days} and dt.date(2024, 5, 1) in orders


def test_report_over_a_period_reads_its_months(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    t = Tables(spark, sf0001)
    publish_dated_tables(spark, sf0001, root)
    year = tables_of_period(t, storage.latest(spark, root), "2024-01-01", "2024-12-31")
    from_months = revenue_report(year, 2024, None, True, True)
    assert norm_rows(from_months.collect()) == norm_rows(revenue_report(t, 2024, None, True, True).collect())
    assert len(year.raw("order_lines").inputFiles()) > 12
    plan = year.raw("order_lines")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "PartitionFilters: [isnotnull(month" in text and "2024-01-01" in text
