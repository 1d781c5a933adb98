"""Expected rows worked out by hand for the small month."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shiftwise import entrypoints as q
from shiftwise.operators import capacity
from shiftwise.plans import jobs, refresh
from shiftwise.sources import Inputs
from tests.small_month import FEBRUARY, HOURS

EXPECTED = {
    q.plan_config: [(1, 0, FEBRUARY, "XA", 46, 28, "S", False, [5]),
                    (2, None, dt.date(2025, 3, 1), "XB", None, 31, None, None, None)],
    q.working_dates: [(1, "LU", [3, 10, 17, 24]), (1, "MA", [11, 18, 25]), (1, "MN", [])],
    q.weekday_dates: [(1, "LU", [3, 10, 17, 24]), (1, "MA", [4, 11, 18, 25]), (1, "MN", [])],
    q.worker_work_streaks: [(1, "A", 2, 3, 1), (1, "C", 1, 10, 1)],
    q.leave_conflicts: [(2, 0, 3, "overlap"), (2, 0, 3, "repeated"), (2, 0, 40, "outside_month")],
    q.open_hours_uncovered: [(1, "S", d, 8.0, 20.0, 6.0, 6.0) for d in (3, 4, 10, 11, 17, 18, 24, 25)],
    q.approx_roster_headcount: [("XA", FEBRUARY, 2, 3)],
    q.input_validation_report: [(1, "no_slots", 1), (2, "malformed_leave", 1), (2, "missing_weekly_hours", 1)],
    q.workforce_candidates: [(1, 0, "A", True, 184, 48.0, 184, -136.0, None), (1, 1, "C", False, 184, 48.0, 184, -136.0, 1),
                             (2, 0, "D", False, None, 0.0, 0, 0.0, 1), (2, 1, "E", False, None, 0.0, 0, 0.0, 2)],
    q.workforce_summary: [(1, 48.0, 184, 1, ["A"], True), (2, 0.0, 0, 0, [], True)],
    q.store_worker_hours: [(1, "S", "A", 12.0, 2), (1, "S", "C", 6.0, 1)],
    jobs.workforce_selection_job: [(1, 48.0, 184, 1, ["A"], True), (2, 0.0, 0, 0, [], True)],
    jobs.demand_stage_job: [(1, "S", 2, 8, 8, 48.0)],
    jobs.plan_settings_ingest: [(1, 2, 1, True, None), (2, 1, 0, False, "missing weekly_hours")],
    jobs.report_job: [(1, 2, 1, 18.0, 0, 5)],
    jobs.calendar_export_job: [(1, "store", "S", 28, 3), (1, "worker", "A", 28, 2), (1, "worker", "C", 28, 1)],
    jobs.roster_audit_job: [(1, "K1", 5)],
    jobs.assignment_job: [(1, "FEASIBLE", 8), (2, "FEASIBLE", 0)],
    q.status_shares: [("FEASIBLE", 2, 1.0)],
    q.shift_metrics: [(1, 0, "S", "LU, MA", 2, 12.0, 6.0, 1, 12.0), (1, 1, "S", "MN", 1, 12.0, 6.0, 1, 6.0)],
    q.assignment_details: [(1, i, 0, i // 4, 0, "A", "S", "LU" if i < 4 else "MA", *HOURS, day)
                           for i, day in enumerate([3, 10, 17, 24, 4, 11, 18, 25])],
    jobs.monthly_plan_run: [(1, "FEASIBLE", 8, 8, 48.0, 2, 8), (2, "FEASIBLE", 0, 0, 0.0, 2, 0)],
}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda f: f.__name__)
def test_rows_worked_out_by_hand(spark, month, query):
    assert rows(query(spark, month)) == sorted(EXPECTED[query], key=str)


def test_capacity_and_dashboard(spark, month):
    assert tuple(jobs.capacity_stage_job(spark, month).where("plan_id = 1").first()) == (1, 2, 1, 0, 0, 368)
    kpis = q.plan_kpis(spark, month).where("plan_id = 1").first()
    assert (kpis.required_hours, kpis.capacity_hours, kpis.worked_hours, kpis.n_idle, kpis.n_unassigned) == (48, 368, 18, 0, 5)
    assert kpis.utilisation_pct == pytest.approx(100 * 18 / 368)
    total = q.demand_capacity_by_country_month(spark, month).where("country IS NULL AND month_start IS NULL").first()
    assert (total.n_plans, total.required_hours, total.capacity_hours, total.n_workers) == (2, 48, 368, 4)


def test_calendars(spark, month):
    grid = {(r.plan_id, r.day): (r.date, r.weekday, r.weekday_name, r.week_row) for r in q.month_grid(spark, month).collect()}
    assert len(grid) == 28 + 31
    assert grid[1, 1] == (FEBRUARY, 5, "Sábado", 0) and grid[1, 28] == (dt.date(2025, 2, 28), 4, "Viernes", 4)
    people = {(r.worker, r.day): (r.status, r.store, r.shift_label) for r in q.worker_calendar(spark, month).collect()}
    assert len(people) == 2 * 28
    assert {k: v for k, v in people.items() if v != ("rest", None, None)} == dict.fromkeys(
        [("A", 3), ("A", 4), ("C", 10)], ("worked", "S", "8 - 14"))
    store = {r.day: (r.marker, [tuple(x) for x in r.staff]) for r in q.store_calendar(spark, month).collect()}
    assert len(store) == 28 and [store[d] for d in (3, 4, 5, 6)] == [
        (None, [("A", "8 - 14")]), ("holiday", [("A", "8 - 14")]), ("maintenance", []), (None, [])]


def test_productivity_by_country(spark, month):
    (found,) = q.productivity_quantiles(spark, month).collect()
    assert (found.country, found.n) == ("XA", 2)
    assert (found.p50, found.p90) == pytest.approx((100 * 6 / 184, 100 * 12 / 184), abs=0.01)


def test_roster_merge_and_refresh_take_rows_in_any_split(spark, month, tmp_path):
    inputs = Inputs.read(spark, month)
    plans, all_rows = inputs.plans(), inputs.roster_assignments
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    table, state = str(tmp_path / "roster"), str(tmp_path / "state")
    for part in (all_rows.where("assignment_id = 2"), all_rows, all_rows):
        jobs.merge_roster_rows(spark, part, plans, table)
        refresh.refresh_reports(spark, part, cap, plans, state)
    assert rows(jobs.read_roster_table(spark, table)) == rows(all_rows.distinct())
    report = q.worker_report(spark, month)
    assert rows(refresh.current_report(spark, state).select(report.columns)) == rows(report)


def test_refresh_reads_only_months_that_get_rows(spark, month, tmp_path):
    inputs = Inputs.read(spark, month)
    plans, sent = inputs.plans(), inputs.roster_assignments
    cap, state = capacity.worker_capacity(inputs.staff_roster, plans), str(tmp_path / "state")
    assert refresh.refresh_reports(spark, sent.limit(0), cap, plans, state) == 0
    other = sent.withColumns({"plan_id": F.lit(2).cast("long"), "assignment_id": F.col("assignment_id") + 10})
    assert refresh.refresh_reports(spark, sent, cap, plans, state) == 1
    assert refresh.refresh_reports(spark, other, cap, plans, state) == 1
    kept = refresh.stored_rows(spark, state).where(jobs.stored_months(other, plans))
    assert {r.plan_id for r in kept.collect()} == {2}
    assert {r.plan_id for r in refresh.current_report(spark, state).collect()} == {1, 2}


def test_calendar_documents(spark, month, tmp_path):
    found = jobs.run_calendar_export(spark, Inputs.read(spark, month), str(tmp_path))
    assert rows(found) == [(1, "store", "S", 28, 3), (1, "worker", "A", 28, 2), (1, "worker", "C", 28, 1)]
    legend = spark.read.json(str(tmp_path / "legends")).select("plan_id", "dimension", "ordinal", "value")
    assert rows(legend) == [(1, "shift", 0, "8 - 14"), (1, "store", 0, "S"), (1, "worker", 0, "A"), (1, "worker", 1, "C")]
    grids = {r.plan_id: len(r.month_grid) for r in spark.read.json(str(tmp_path / "month_grids")).collect()}
    assert grids == {1: 28, 2: 31}
    store = spark.read.json(str(tmp_path / "store_calendars")).first()
    assert store.days[4].marker == "maintenance" and [tuple(h) for h in store.staff_hours] == [(12.0, 2, "A"), (6.0, 1, "C")]


def test_shifts_as_json(spark, month):
    found = {r.worker: json.loads(r.records) for r in jobs.json_export(spark, month).collect()}
    assert [r["day"] for r in found["A"]] == [3, 4] and [r["store"] for r in found["C"]] == ["S"]
