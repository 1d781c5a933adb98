"""Ready-to-run queries: each reads the input tables under ``data_dir`` and returns
one DataFrame with a fixed set of columns.

``data_dir`` holds ``plan_settings``, ``holiday_calendar``, ``staff_roster``,
``shift_patterns`` and ``roster_assignments`` as ``<name>.parquet``. Nothing here
collects data to the driver; the caller decides how to act on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import assignment as asg
from shiftwise.operators import (
    audit, calendars, capacity, demand, hiring, matching, outlook, policy_choices as choices, reporting, rollups,
    stand_ins, views, workforce,
)
from shiftwise.sources import Inputs
from shiftwise.sources.settings import plan_config as flatten_settings
from shiftwise.sources.tables import published_by


class Planning:
    """Lazily built, shared intermediate tables of one planning run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = Inputs.read(spark, data_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def plans(self) -> DataFrame:
        return self._get("plans", self.inputs.plans)

    @property
    def roster(self) -> DataFrame:
        return self._get("roster", lambda: published_by(self.inputs.roster_assignments, "plan_id", "worker"))

    @property
    def slots(self) -> DataFrame:
        return self._get("slots", lambda: demand.expand_slots(
            self.plans, self.inputs.shift_patterns, self.inputs.holiday_calendar))

    @property
    def capacity(self) -> DataFrame:
        return self._get("capacity", lambda: capacity.worker_capacity(self.inputs.staff_roster, self.plans))

    @property
    def required(self) -> DataFrame:
        return self._get("required", lambda: demand.required_hours(self.slots))

    @property
    def worker_report(self) -> DataFrame:
        return self._get("worker_report", lambda: reporting.worker_report(self.roster, self.capacity, self.plans))

    @property
    def matching(self) -> DataFrame:
        return self._get("matching", lambda: matching.daily_seat_matching(self.slots, self.inputs.staff_roster))

    @property
    def candidates(self) -> DataFrame:
        return self._get("candidates", lambda: workforce.workforce_candidates(self.slots, self.capacity))

    def assigned(self) -> DataFrame:
        return self._get("assigned", lambda: asg.assign_shifts(
            self.plans, self.slots, self.capacity, self.inputs.shift_patterns, self.inputs.staff_roster))


# --- calendars -----------------------------------------------------------------

def explode_day_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return demand.explode_day_codes(p.inputs.shift_patterns).select(
        "plan_id", "template_seq", "code_seq", "day_code", "store")


def store_day_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.store_day_codes(p.plans, p.inputs.shift_patterns, p.inputs.holiday_calendar).select(
        "plan_id", "store", "date", "day", "day_code")


def expand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return p.slots.select("plan_id", "template_seq", "code_seq", "day", "store", "day_code", "date", "store_open",
                          "store_close", "open_hours", "shift_start", "shift_end", "shift_hours", "headcount")


def count_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.count_weekdays(p.plans, p.inputs.shift_patterns)


def working_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.working_dates(p.plans, p.inputs.shift_patterns, p.inputs.holiday_calendar)


def weekday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.weekday_dates(p.plans, p.inputs.shift_patterns)


def store_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.store_policy(p.inputs.shift_patterns, p.plans)


def month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.month_grid(Planning(spark, data_dir).plans)


def month_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return calendars.month_holidays(p.plans, p.inputs.holiday_calendar).select(
        "plan_id", "date", F.col("day").cast("int").alias("day"))


def plan_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_settings(Planning(spark, data_dir).inputs.plan_settings)


# --- demand and capacity -------------------------------------------------------

def shift_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return demand.shift_metrics(p.inputs.shift_patterns).select(
        "plan_id", "template_seq", "store", "days", "n_days", "open_hours", "shift_hours", "headcount",
        "weekly_person_hours")


def required_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).required


def normalize_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return capacity.normalize_leave(p.inputs.staff_roster, bare=True).select(
        "plan_id", "worker_seq", "worker", "vacation_days", "n_vacation", "sick_days", "n_sick",
        "requested_rest_days", "n_requested_rest")


def monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.monthly_hours(Planning(spark, data_dir).plans)


def worker_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).capacity


def overtime_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).capacity.select("plan_id", "worker_seq", "available_hours", "overtime_hours")


def unavailable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.unavailable_days(Planning(spark, data_dir).inputs.staff_roster)


def leave_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return capacity.leave_conflicts(p.inputs.staff_roster, p.plans)


def year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return outlook.year_outlook(p.plans, p.inputs.shift_patterns, p.inputs.holiday_calendar, p.inputs.staff_roster)


def policy_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return choices.policy_choices(p.plans, p.inputs.shift_patterns, p.inputs.holiday_calendar, p.inputs.staff_roster)


# --- eligibility, matching and assignment --------------------------------------

def eligible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return matching.eligible_pairs(p.slots, p.inputs.staff_roster)


def daily_seat_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).matching


def absence_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return matching.absence_risk(p.slots, p.inputs.staff_roster)


def hiring_need(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return hiring.hiring_needs(p.plans, p.slots, p.capacity)


def feasibility_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return matching.feasibility_precheck(p.plans, p.slots, p.capacity, p.matching)


def assignment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    pairs = asg.lowest_seq_pairs(p.slots, p.inputs.staff_roster)
    return asg.assignment_details(pairs, p.slots, p.capacity)


def assign_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).assigned()


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.status_shares(asg.statuses(Planning(spark, data_dir).assigned()))


def workforce_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).candidates


def minimum_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return workforce.minimum_workforce(p.candidates).select(
        "plan_id", "worker_seq", "worker", "is_manager", "available_hours", "covers_demand")


def workforce_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return workforce.workforce_summary(p.candidates, workforce.minimum_workforce(p.candidates))


# --- reports over the published roster ------------------------------------------

def worker_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return reporting.worker_productivity(p.roster, p.capacity)


def worker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.worker_activity(Planning(spark, data_dir).roster)


def worker_time_off(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return reporting.worker_time_off(p.roster, p.capacity, p.plans)


def worker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Planning(spark, data_dir).worker_report


def store_staff_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return reporting.store_staff_capacity(p.roster, p.capacity)


def store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return reporting.store_report(p.roster, p.capacity)


def capacity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return reporting.capacity_balance(p.required, reporting.store_staff_capacity(p.roster, p.capacity))


def store_worker_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.store_worker_hours(Planning(spark, data_dir).roster)


def staffing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.staffing_by_hour(Planning(spark, data_dir).roster)


def worker_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.worker_work_streaks(Planning(spark, data_dir).roster)


# --- audits --------------------------------------------------------------------

def roster_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.roster_violations(p.roster, p.slots, p.capacity)


def idle_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.idle_workers(p.inputs.staff_roster, p.inputs.roster_assignments)


def unassigned_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.unassigned_slots(p.slots, p.inputs.roster_assignments)


def roster_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.roster_coverage_by_day(p.slots, p.roster)


def open_hours_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.open_hours_uncovered(Planning(spark, data_dir).slots)


def understaffed_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.understaffed_spans(p.slots, p.roster)


def stand_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return stand_ins.stand_in_list(p.inputs.roster_assignments, p.capacity)


def late_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return audit.late_roster_rows(p.roster, p.plans)


# --- calendar views --------------------------------------------------------------

def worker_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return views.worker_calendar(p.inputs.roster_assignments, p.capacity, p.plans)


def store_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return views.store_calendar(p.roster, p.plans, p.inputs.holiday_calendar)


def store_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return views.store_opening_hours(p.inputs.shift_patterns, p.roster)


def roster_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.roster_dimensions(Planning(spark, data_dir).roster)


# --- roll-ups --------------------------------------------------------------------

def demand_capacity_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return rollups.demand_capacity_by_country_month(p.plans, p.required, p.capacity)


def plan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return rollups.plan_kpis(
        p.plans, p.required, p.capacity, p.roster,
        audit.idle_workers(p.inputs.staff_roster, p.inputs.roster_assignments),
        audit.unassigned_slots(p.slots, p.inputs.roster_assignments),
        audit.roster_violations(p.roster, p.slots, p.capacity))


def approx_roster_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return rollups.approx_roster_headcount(p.roster, p.plans)


def productivity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return rollups.productivity_quantiles(p.worker_report, p.plans)


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Planning(spark, data_dir)
    return rollups.input_validation_report(p.inputs, p.plans, p.slots)
