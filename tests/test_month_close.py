"""Payroll, outlook and hour alerts, with rows worked out by hand. All names are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt

from shiftwise import entrypoints as q
from shiftwise.plans.payroll import run_payroll_close
from shiftwise.sources import Inputs
from shiftwise.sources.tables import ROSTER_ASSIGNMENTS

MAY = dt.datetime(2025, 5, 20)


def shift(number: int, worker: str, day: int, hours: float, sent: dt.datetime, plan: int = 1) -> tuple:
    return number, plan, worker, "S", "LU", 8.0, 20.0, 12.0, 8.0, 8.0 + hours, hours, day, sent


def payroll_inputs(spark, month: str, rows: list[tuple]) -> Inputs:
    return dataclasses.replace(Inputs.read(spark, month), roster_assignments=spark.createDataFrame(rows, ROSTER_ASSIGNMENTS))


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_closed_hours_never_change(spark, month, tmp_path):
    """A and C have 184 hours and no allowance; the 4th is a holiday; D's hours are unknown."""
    early, late, out = dt.datetime(2025, 2, 28, 23, 59), dt.datetime(2025, 3, 1), str(tmp_path / "payroll")
    first = [shift(1, "A", 3, 100.0, early), shift(2, "A", 4, 90.0, early), shift(3, "A", 5, 2.0, late), shift(3, "A", 5, 2.0, late),
             shift(4, "C", 4, 6.0, late), shift(5, "D", 3, 7.0, early, plan=2), shift(6, "X", 3, 1.0, early)]
    closed = [(1, "A", 190.0, 2.0, 192.0, 90.0, 184, 0.0, 8.0), (1, "C", 0.0, 6.0, 6.0, 6.0, 184, 0.0, 0.0),
              (1, "X", 1.0, 0.0, 1.0, 0.0, None, None, None), (2, "D", 7.0, 0.0, 7.0, 0.0, None, None, None)]
    for _ in range(2):
        assert found(run_payroll_close(spark, payroll_inputs(spark, month, first), out)) == closed
    # A row that claims an early date but comes after the month was closed is a correction too.
    more = payroll_inputs(spark, month, [*first, shift(7, "C", 6, 5.0, early)])
    assert found(run_payroll_close(spark, more, out)) == [closed[0], (1, "C", 0.0, 11.0, 11.0, 6.0, 184, 0.0, 0.0), *closed[2:]]
    months = spark.read.parquet(f"{out}/payroll_lines").groupBy("month").count().collect()
    assert {r.month: r["count"] for r in months} == {"2025-02": 3, "2025-03": 1}


def test_only_months_that_have_ended_are_closed(spark, month, tmp_path):
    rows = [shift(1, "A", 3, 6.0, MAY - dt.timedelta(100)), shift(5, "D", 3, 7.0, MAY - dt.timedelta(100), plan=2)]
    inputs = payroll_inputs(spark, month, rows)
    assert [r[0] for r in found(run_payroll_close(spark, inputs, str(tmp_path), dt.date(2025, 3, 1)))] == [1]
    assert [r[0] for r in found(run_payroll_close(spark, inputs, str(tmp_path), dt.date(2025, 4, 1)))] == [1, 2]


def test_outlook_of_a_year(spark, month):
    rows = {(r.plan_id, r.month_start): tuple(r)[2:] for r in q.year_outlook(spark, month).collect()}
    assert len(rows) == 24 and max(rows)[1] == dt.date(2026, 2, 1)
    # The holiday counts as a Tuesday, since the store has no special hours. March has 5 Mondays and 4 Tuesdays.
    assert rows[1, dt.date(2025, 2, 1)] == (48.0, 368, -320.0)
    assert rows[1, dt.date(2025, 3, 1)] == (54.0, 408, -354.0)
    assert rows[2, dt.date(2025, 5, 1)] == (0.0, 0, 0.0)
