"""The golden month end to end: slots, capacity, selection, assignment and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftwise import entrypoints as q
from shiftwise.operators import capacity, demand, matching
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def by_store(df, col):
    return {r["store"]: r[col] for r in df.collect()}


def test_slots_per_store(spark, golden):
    slots = q.expand_slots(spark, golden)
    counts = by_store(slots.groupBy("store").count(), "count")
    assert counts == {"T_MB": 31, "T_EC": 52, "T_CT": 62}
    ec_days = {r["day"] for r in slots.where("store = 'T_EC'").select("day").collect()}
    assert not ec_days & {1, 6, 20}
    assert q.explode_day_codes(spark, golden).count() == 36


def test_required_hours(spark, golden):
    req = {r["store"]: r["required_hours"] for r in q.required_hours(spark, golden).collect()}
    assert req == {"T_MB": 279.0, "T_EC": 420.0, "T_CT": 1504.0, None: 2203.0}


def test_capacity(spark, golden):
    cap = {r["worker"]: (r["available_hours"], r["overtime_hours"]) for r in q.worker_capacity(spark, golden).collect()}
    assert cap["E_YS"] == (89, 0)
    assert cap["E_LR"] == (188, 0)
    assert cap["E_NB"] == (173, 0)
    assert cap["E_AG"] == (204, 10)
    assert cap["E_CG"] == (204, 10)


def test_count_weekdays(spark, golden):
    n = {r["template_seq"]: r["n_dates"] for r in q.count_weekdays(spark, golden).collect()}
    assert n[4] == 18
    assert n[10] is None


def test_workforce_selection(spark, golden):
    cand = q.workforce_candidates(spark, golden)
    row = cand.select("manager_hours", "gap").first()
    assert (row["manager_hours"], row["gap"]) == (497, 1706.0)
    chosen = q.minimum_workforce(spark, golden)
    names = {r["worker"] for r in chosen.collect()}
    assert names == {w for w in ["E_AG", "E_CG", "E_YS", "E_ZC", "E_NJ", "E_LV", "E_LR", "E_JM", "E_AM", "E_NB",
                                 "E_JR", "E_AQ"]}
    assert chosen.agg(F.sum("available_hours")).first()[0] == 2286
    assert all(r["covers_demand"] for r in chosen.collect())


def test_eligible_pairs_of_selected_workers(spark, golden):
    pairs = q.eligible_pairs(spark, golden)
    roster = spark.read.parquet(f"{golden}/staff_roster.parquet")
    ad = roster.where("worker = 'E_AD'").select("worker_seq").first()[0]
    assert pairs.where(F.col("worker_seq") != ad).count() == 1393


def test_committed_roster_audit(spark, golden):
    assert q.roster_violations(spark, golden).count() == 0
    assert q.unassigned_slots(spark, golden).count() == 0
    assert [r["worker"] for r in q.idle_workers(spark, golden).collect()] == ["E_AD"]


def test_committed_roster_reports(spark, golden):
    rep = {r["worker"]: r for r in q.worker_report(spark, golden).collect()}
    ys = rep["E_YS"]
    assert ys["worked_hours"] == 81.0
    assert ys["n_worked"] == 10
    assert ys["rest_days"] == [1, 5, 6, 19, 24, 26]
    assert abs(rep["E_CG"]["productivity_pct"] - 201 / 204 * 100) < 1e-12
    stores = {r["store"]: r for r in q.store_report(spark, golden).collect()}
    assert {s: r["n_workers"] for s, r in stores.items()} == {"T_MB": 4, "T_EC": 8, "T_CT": 10}
    assert {s: r["available_hours"] for s, r in stores.items()} == {"T_MB": 769, "T_EC": 1486, "T_CT": 1993}
    assert {s: r["n_worked"] for s, r in stores.items()} == {"T_MB": 31, "T_EC": 28, "T_CT": 31}
    assert stores["T_MB"]["worker_labels"][0] == "E_AG: 204.00 horas"
    bal = {r["store"]: r for r in q.capacity_balance(spark, golden).collect()}
    assert bal[None]["staff_hours"] == 4248.0
    assert bal[None]["balance"] == 2045.0


def test_views(spark, golden):
    hours = q.store_opening_hours(spark, golden)
    assert by_store(hours.groupBy("store").count(), "count") == {"T_MB": 7, "T_EC": 7, "T_CT": 8}
    dims = q.roster_dimensions(spark, golden).where("dimension = 'shift'").orderBy("ordinal")
    assert [r["value"] for r in dims.collect()] == ["9 - 18", "7 - 15", "12 - 20", "6 - 14", "13 - 20", "13 - 21"]
    cal = q.store_calendar(spark, golden).where("store = 'T_EC' and day in (1, 20)").orderBy("day").collect()
    assert [r["marker"] for r in cal] == ["holiday", "maintenance"]


def test_daily_matching_and_precheck(spark, golden):
    p = q.Planning(spark, golden)
    m = matching.daily_seat_matching(p.slots, p.inputs.staff_roster)
    assert m.where("max_filled < n_seats").count() == 0
    pre = q.feasibility_precheck(spark, golden).first()
    assert pre["proven_infeasible"] is False
    assert demand.plan_required_hours(p.slots).first()["n_seats"] == 279
    assert capacity.unavailable_days(p.inputs.staff_roster).count() == 15 + 2 + 4
