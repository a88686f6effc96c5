"""The production schedule keeps its laws: every planned production without a
place gets one, nothing overlaps, and no production ends late."""

import datetime as dt
import tempfile

import pytest

from tests.fixtures import codes, write_tables
from woodshop.plans.runs import run_production_schedule
from woodshop.sources import storage
from woodshop.sources.tables import Tables

NOW = dt.datetime(2025, 6, 30, 12)


def check_schedule(spark, folder, as_of=NOW):
    t, root = Tables(spark, folder), tempfile.mkdtemp(prefix="run-")
    rows = run_production_schedule(spark, folder, str(as_of), root).collect()
    runs = {r.production_id: r for r in t.productions.collect()}
    hours = {r.product_id: r.needed_hours for r in t.products.collect()}
    open_rows = {}
    for r in t.track("production").filter("end_date is null").collect():
        open_rows.setdefault(r.subject_id, []).append(r)
    free_at = {r.code_id: as_of for r in t.codes("work_place").collect()}
    wanted = {}
    for i, run in runs.items():
        statuses = open_rows.get(i, [])
        if run.work_place_id is None and statuses and max(r.status_id for r in statuses) == 1:
            wanted[i] = max(1, -(-run.quantity * hours.get(run.product_id, 1) // 24))
        if run.work_place_id in free_at:
            busy = [r.planned_end_date for r in statuses if r.status_id == 2]
            free_at[run.work_place_id] = max([free_at[run.work_place_id], *busy])
    assert {r.production_id: r.days for r in rows} == wanted and len(rows) == len(wanted)
    load = sum((x - as_of for x in free_at.values()), dt.timedelta()) + dt.timedelta(days=sum(wanted.values()))
    latest = as_of + load / len(free_at) + dt.timedelta(days=max(wanted.values(), default=0))
    until = dict(free_at)
    for r in sorted(rows, key=lambda r: r.start_at):
        assert r.start_at >= until[r.work_place_id] and r.end_at == r.start_at + dt.timedelta(days=r.days)
        assert r.end_at <= latest
        until[r.work_place_id] = r.end_at
    written = {r.production_id: r.work_place_id for r in spark.read.parquet(f"{storage.latest(spark, root)}/production_runs").collect()}
    places = {r.production_id: r.work_place_id for r in rows}
    assert written == {i: places.get(i, run.work_place_id) for i, run in runs.items()}
    return len(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_schedule_of_the_extract(spark, request, tables):
    assert check_schedule(spark, request.getfixturevalue(tables)) > 0


@pytest.mark.parametrize("planned", [0, 1, 2, 40])
def test_schedule_around_a_busy_place(spark, planned):
    def opened(i, status, days):
        return {"row_id": i, "track": "production", "subject_id": i, "status_id": status, "start_date": NOW,
                "planned_end_date": NOW + dt.timedelta(days=days, microseconds=1)}

    folder = write_tables(
        spark,
        code_lists=codes("work_place", *[(i, f"Bench {i}") for i in (1, 2, 3)]),
        product_master=[{"product_id": 1, "needed_hours": 7, "recipe": [], "vat_periods": []}],
        production_runs=[{"production_id": 100, "product_id": 1, "quantity": 1, "work_place_id": 2}]
        + [{"production_id": i, "product_id": i % 2, "quantity": i * 3} for i in range(planned)],
        status_history=[opened(100, 2, 30)] + [opened(i, 1, 5) for i in range(planned)],
    )
    assert check_schedule(spark, folder) == planned
