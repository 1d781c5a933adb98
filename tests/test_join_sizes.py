"""Tables that grow with the plans are shuffled by joins, and never gathered for a broadcast."""

from __future__ import annotations

import re

import pytest

from shiftwise import entrypoints as q
from shiftwise.operators import assignment, demand
from shiftwise.plans import jobs, payroll
from shiftwise.sources import Inputs
from shiftwise.sources.tables import read_table


class Slots(Exception):
    """Ends a query once it has its slots."""


def broadcast_keys(df) -> list[str]:
    return re.findall(r"BroadcastHashJoin \[(.*?)\]", df._jdf.queryExecution().executedPlan().toString())


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


SLOT_QUERIES = [
    q.expand_slots,
    q.absence_risk,
    q.unassigned_slots,
    q.understaffed_spans,
    q.workforce_candidates,
    q.daily_seat_matching,
    q.demand_capacity_by_country_month,
    jobs.demand_stage_job,
    q.input_validation_report,
    q.open_hours_uncovered,
    q.plan_kpis,
    jobs.report_job,
    q.required_hours,
    jobs.roster_audit_job,
    q.roster_coverage_by_day,
    q.roster_violations,
    q.feasibility_precheck,
    q.assign_shifts,
    q.assignment_details,
    jobs.assignment_job,
]


@pytest.mark.parametrize("query", SLOT_QUERIES, ids=lambda query: query.__name__)
def test_dated_codes_are_not_broadcast(spark, month, monkeypatch, query):
    expand = demand.expand_slots

    def stop(*tables):
        raise Slots(expand(*tables))

    monkeypatch.setattr(demand, "expand_slots", stop)
    with pytest.raises(Slots) as slots:
        query(spark, month)
    assert not [keys for keys in broadcast_keys(slots.value.args[0]) if "country" not in keys]


MONTH_QUERIES = [
    q.year_outlook,
    q.policy_choices,
]


@pytest.mark.parametrize("query", MONTH_QUERIES, ids=lambda query: query.__name__)
def test_months_of_stores_are_not_broadcast(spark, month, query):
    assert not [keys for keys in broadcast_keys(query(spark, month)) if "day_code" in keys or "store" in keys or "day#" in keys]


STAFF_QUERIES = [
    q.roster_violations,
    q.plan_kpis,
    q.worker_report,
    q.store_report,
    q.worker_calendar,
]


@pytest.mark.parametrize("query", STAFF_QUERIES, ids=lambda query: query.__name__)
def test_staff_are_not_broadcast(spark, month, query):
    assert not [keys for keys in broadcast_keys(query(spark, month)) if "worker" in keys]


TOTAL_QUERIES = [
    jobs.demand_stage_job,
    jobs.report_job,
    jobs.assignment_job,
]


@pytest.mark.parametrize("query", TOTAL_QUERIES, ids=lambda query: query.__name__)
def test_stored_totals_are_not_broadcast(spark, month, query):
    assert not broadcast_keys(query(spark, month))


def test_what_is_known_of_each_plan_is_not_broadcast(spark, month):
    p = q.Planning(spark, month)
    status = assignment.plan_status(p.plans, p.slots, p.capacity, p.inputs.shift_patterns, p.inputs.staff_roster)
    plan_id = status._jdf.queryExecution().analyzed().output().head().toString()
    assert plan_id not in broadcast_keys(status)


def test_worker_calendar_shuffles_no_single_days(spark, month):
    assert not [keys for keys in shuffle_keys(q.worker_calendar(spark, month)) if "day#" in keys or "assignment_id" in keys]


def test_stand_ins_need_no_shuffle_by_id(spark, month):
    assert not [keys for keys in shuffle_keys(q.stand_in_list(spark, month)) if "assignment_id" in keys]


def test_calendar_documents_are_compressed(spark, month, tmp_path):
    jobs.run_calendar_export(spark, Inputs.read(spark, month), str(tmp_path))
    for name in ("worker_calendars", "store_calendars", "month_grids", "legends"):
        files = list((tmp_path / name).glob("part-*"))
        assert files and all(f.name.endswith(".json.gz") for f in files)


def test_new_roster_rows_are_stored_by_worker(spark, month):
    rows = read_table(spark, month, "roster_assignments")
    (keys,) = shuffle_keys(jobs.unseen_rows(rows, None))
    assert "worker" in keys and "assignment_id" not in keys


def test_roster_rows_are_shuffled_before_they_are_split_into_hours(spark, month):
    assert not [keys for keys in shuffle_keys(q.staffing_by_hour(spark, month)) if "hour#" in keys]


def test_json_export_shuffles_roster_rows_once(spark, month):
    assert len(shuffle_keys(jobs.json_export(spark, month))) == 1


def test_payroll_needs_no_shuffle_by_day(spark, month):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        assert not [keys for keys in shuffle_keys(payroll.payroll_close_job(spark, month)) if "day#" in keys]
    finally:
        spark.conf.set(name, before)


def test_only_unseen_rows_are_left_to_store(spark, month):
    rows = read_table(spark, month, "roster_assignments")
    assert sorted(r.assignment_id for r in jobs.unseen_rows(rows, None).collect()) == [1, 2, 3]
    assert [r.assignment_id for r in jobs.unseen_rows(rows, rows.where("assignment_id != 2")).collect()] == [2]
    assert jobs.unseen_rows(rows, rows).isEmpty()
