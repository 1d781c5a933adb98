"""Edge cases the golden month does not reach, on tiny hand-built plans.

All names, dates and leave texts below are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from shiftwise.functions import leave_array
from shiftwise.operators import assignment as asg
from shiftwise.operators import calendars, capacity, demand, workforce
from shiftwise.sources.tables import SCHEMAS, distinct_plans

STAMP = datetime.datetime(2025, 1, 1)


def settings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["plan_settings"])


def plan_row(pid, year=2025, month=1, weekly=46, stores=None, country="XA"):
    return (pid, year, month, country, weekly, stores, STAMP)


def templates(spark, rows):
    return spark.createDataFrame(
        [(pid, i, st, d, float(o), float(c), float(s), float(e), h, None) for i, (pid, st, d, o, c, s, e, h)
         in enumerate(rows)], SCHEMAS["shift_patterns"])


def roster(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["staff_roster"])


def holidays(spark, rows):
    return spark.createDataFrame([(c, d, "made-up holiday") for c, d in rows], SCHEMAS["holiday_calendar"])


@pytest.mark.parametrize("month,year,expected", [(2, 2025, 184), (2, 2024, 190), (4, 2025, 197), (1, 2025, 204)])
def test_monthly_hours_by_month_length(spark, month, year, expected):
    plans = distinct_plans(settings(spark, [plan_row(1, year, month)]))
    assert capacity.monthly_hours(plans).first()["monthly_hours"] == expected


def test_monthly_hours_rounding(spark):
    plans = distinct_plans(settings(spark, [plan_row(1, 2025, 4, 50), plan_row(2, 2024, 2, 25),
                                            plan_row(3, 2025, 1, None)]))
    got = {r["plan_id"]: r["monthly_hours"] for r in capacity.monthly_hours(plans).collect()}
    assert got == {1: 214, 2: 103, 3: None}


def test_leave_text_forms(spark):
    texts = [None, "", "[]", "[2, 3,]", "[x", " [4, 4, 40] ", "1,2", "5", "  ", "[3, 4, x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["b"], r["s"]) for r in df.select(leave_array("t", bare=True).alias("b"),
                                               leave_array("t", bare=False).alias("s")).collect()]
    assert got == [([], []), ([], []), ([], []), ([2, 3], [2, 3]), (None, None), ([4, 4, 40], [4, 4, 40]),
                   ([1, 2], []), ([5], []), ([], []), (None, None)]


def test_capacity_floor_and_overtime(spark):
    plans = distinct_plans(settings(spark, [plan_row(1)]))
    many = "[" + ", ".join(str(d) for d in range(1, 28)) + "]"
    staff = roster(spark, [(1, 0, "W_A", None, many, None, None), (1, 1, "W_B", None, "[1]", "[1]", "[2]"),
                           (1, 2, "W_C", None, None, "[x", None), (2, 0, "W_D", None, None, None, None)])
    cap = {r["worker"]: r for r in capacity.worker_capacity(staff, plans).collect()}
    assert cap["W_A"]["available_hours"] == 0
    assert cap["W_B"]["available_hours"] == 188 and cap["W_B"]["overtime_hours"] == 0
    assert cap["W_C"]["available_hours"] is None and cap["W_C"]["overtime_hours"] == 0
    assert cap["W_D"]["available_hours"] is None
    base = spark.createDataFrame([(200,), (201,), (None,)], "available_hours long")
    assert [r["overtime_hours"] for r in capacity.overtime_allowance(base).collect()] == [0, 10, 0]


def test_day_lists_without_blanks_and_odd_codes(spark):
    plans = distinct_plans(settings(spark, [plan_row(1, stores=[("S_1", False, [])])]))
    pat = templates(spark, [(1, "S_1", "LU,MA", 9, 18, 9, 17, 1), (1, "S_1", "FE, MN, XX", 9, 18, 9, 17, 1),
                            (1, "S_2", "DO ", 9, 18, 9, 17, 1)])
    hol = holidays(spark, [("XA", datetime.date(2025, 1, 6))])
    slots = demand.expand_slots(plans, pat, hol)
    per = {r["template_seq"]: r["count"] for r in slots.groupBy("template_seq").count().collect()}
    assert per == {0: 8, 2: 4}
    codes = {r["day_code"] for r in slots.where("template_seq = 0").collect()}
    assert codes == {"LU", "MA"}
    pol = {r["store"]: r for r in calendars.store_policy(pat, plans).collect()}
    assert pol["S_2"]["has_policy"] is False and pol["S_2"]["holidays_available"] is True
    assert pol["S_2"]["maintenance_days"] == []


def test_tightest_workforce_can_be_infeasible(spark):
    plans = distinct_plans(settings(spark, [plan_row(1)]))
    pat = templates(spark, [(1, "S_1", "LU", 9, 18, 9, 17, 2)])
    staff = roster(spark, [(1, 0, "W_A", None, None, None, None), (1, 1, "W_B", None, None, None, None)])
    hol = holidays(spark, [("XB", datetime.date(2025, 1, 1))])
    slots = demand.expand_slots(plans, pat, hol).where("day = 6")
    cap = capacity.worker_capacity(staff, plans)
    chosen = workforce.minimum_workforce(workforce.workforce_candidates(slots, cap))
    assert chosen.count() == 1
    narrow = staff.join(chosen.select("plan_id", "worker_seq"), ["plan_id", "worker_seq"], "left_semi")
    narrow_cap = cap.join(chosen.select("plan_id", "worker_seq"), ["plan_id", "worker_seq"], "left_semi")
    assert asg.assign_shifts(plans, slots, narrow_cap, pat, narrow).first()["status"] == "INFEASIBLE"
    full = asg.assign_shifts(plans, slots, cap, pat, staff)
    assert {r["status"] for r in full.collect()} == {"FEASIBLE"} and full.count() == 2


def test_invalid_plans(spark):
    plans = distinct_plans(settings(spark, [plan_row(1), plan_row(2)]))
    pat = templates(spark, [(1, "S_1", "LU", 22, 6, 22, 6, 1), (2, "S_1", "LU", 9, 18, 9, 17, 1)])
    staff = roster(spark, [(1, 0, "W_A", None, None, None, None), (2, 0, "W_A", None, None, None, None),
                           (2, 1, "W_A", None, None, None, None)])
    hol = holidays(spark, [("XB", datetime.date(2025, 1, 1))])
    slots = demand.expand_slots(plans, pat, hol)
    cap = capacity.worker_capacity(staff, plans)
    got = {r["plan_id"]: r["status"] for r in asg.assign_shifts(plans, slots, cap, pat, staff).collect()}
    assert got == {1: "INVALID", 2: "INVALID"}
