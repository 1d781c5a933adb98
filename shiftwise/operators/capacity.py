"""Capacity operators: leave lists, monthly contracted hours and worker capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import leave_array, leave_is_malformed
from shiftwise.sources.tables import PLANS_SQL_CTE

LEAVE_COLUMNS = ("vacation_days", "sick_days", "requested_rest_days")
COUNT_COLUMNS = {"vacation_days": "n_vacation", "sick_days": "n_sick", "requested_rest_days": "n_requested_rest"}
# Hours charged per sick or vacation day, whatever the weekly hours.
HOURS_PER_LEAVE_DAY = 7.66
# Overtime rule: workers with more than this many available hours may take the allowance.
OVERTIME_THRESHOLD = 200
OVERTIME_HOURS = 10


def normalize_leave(staff_roster: DataFrame, bare: bool = True) -> DataFrame:
    """Parse the three leave text columns into day arrays, each with its count.

    See :func:`shiftwise.functions.leave_array` for the accepted forms. A
    malformed text gives a null array and count; the row is kept.
    """
    out = staff_roster
    for col in LEAVE_COLUMNS:
        out = out.withColumn(col, leave_array(col, bare=bare))
        out = out.withColumn(COUNT_COLUMNS[col], F.size(col).cast("int"))
    return out


def malformed_leave(staff_roster: DataFrame) -> DataFrame:
    """Roster rows whose leave text cannot be read, with the columns at fault."""
    faults = F.filter(
        F.array(*[F.when(leave_is_malformed(c), F.lit(c)) for c in LEAVE_COLUMNS]),
        lambda x: x.isNotNull())
    return (staff_roster.withColumn("bad_columns", faults)
            .where(F.size("bad_columns") > 0))


def contracted_hours() -> Column:
    """Monthly hours from ``days_in_month`` and ``weekly_hours``; see :func:`monthly_hours`."""
    weeks = F.round(F.col("days_in_month") / F.lit(7.0), 2)
    return F.bround(F.col("weekly_hours").cast("double") * weeks, 0).cast("long")


def monthly_hours(plans: DataFrame) -> DataFrame:
    """Monthly contracted hours per plan.

    ``weeks = round(days_in_month / 7, 2)``; ``monthly_hours`` is ``weekly_hours *
    weeks`` rounded half to even, in double precision (46 h over 31 days gives 204).
    """
    return plans.select("plan_id", F.col("days_in_month").cast("int").alias("days_in_month"),
                        "weekly_hours", contracted_hours().alias("monthly_hours"))


def overtime_allowance(capacity: DataFrame, threshold: int = OVERTIME_THRESHOLD,
                       hours: int = OVERTIME_HOURS) -> DataFrame:
    """Add ``overtime_hours``: ``hours`` when ``available_hours > threshold``, else 0."""
    ot = F.when(F.col("available_hours") > threshold, F.lit(hours)).otherwise(F.lit(0))
    return capacity.withColumn("overtime_hours", ot.cast("int"))


def worker_capacity(staff_roster: DataFrame, plans: DataFrame,
                    hours_per_day: float = HOURS_PER_LEAVE_DAY) -> DataFrame:
    """Each worker's available monthly hours after sick and vacation leave.

    ``available_hours = floor(max(0, monthly - d*n_sick - d*n_vacation))`` with
    ``d = hours_per_day``. Requested rest costs no hours. Null when the plan or
    its weekly hours are missing, or the sick or vacation text is malformed.
    """
    leave = normalize_leave(staff_roster, bare=True)
    month = monthly_hours(plans).select("plan_id", "monthly_hours")
    left = (F.col("monthly_hours").cast("double") - F.lit(hours_per_day) * F.col("n_sick")
            - F.lit(hours_per_day) * F.col("n_vacation"))
    # greatest() skips nulls, so a missing plan, weekly hours or readable leave must stay null explicitly.
    avail = F.when(left.isNotNull(), F.floor(F.greatest(F.lit(0.0), left))).cast("long")
    cap = (leave.join(month, "plan_id", "left")
           .withColumn("available_hours", avail))
    cap = overtime_allowance(cap)
    return cap.select("plan_id", "worker_seq", "worker", "home_store",
                      "requested_rest_days", "n_requested_rest", "sick_days", "n_sick",
                      "vacation_days", "n_vacation", "available_hours", "overtime_hours")


def unavailable_day_list(capacity: DataFrame) -> DataFrame:
    """Add ``unavailable``: distinct union of sick, vacation and requested rest days.

    A malformed (null) array contributes no days.
    """
    empty = F.array().cast("array<int>")
    union = F.array_distinct(F.concat(*[F.coalesce(c, empty) for c in LEAVE_COLUMNS]))
    return capacity.withColumn("unavailable", union)


def unavailable_days(staff_roster: DataFrame) -> DataFrame:
    """One row per roster row and distinct day it cannot be rostered."""
    leave = unavailable_day_list(normalize_leave(staff_roster, bare=True))
    return leave.select("plan_id", "worker_seq", F.explode("unavailable").alias("day"))


def leave_conflicts(staff_roster: DataFrame, plans: DataFrame) -> DataFrame:
    """Leave entries that double-charge a day or fall outside the plan's month.

    Kinds: ``overlap`` (a day both sick and vacation), ``outside_month`` (below 1
    or past the month's end; only for plans with settings) and ``repeated`` (a
    day listed twice in one array). Malformed arrays are skipped.
    """
    empty = F.array().cast("array<int>")
    leave = (normalize_leave(staff_roster, bare=True)
             .join(plans.select("plan_id", "days_in_month"), "plan_id", "left"))
    sick, vac, rest = (F.coalesce(c, empty) for c in ("sick_days", "vacation_days", "requested_rest_days"))

    def repeated(arr):
        return F.array_distinct(F.filter(arr, lambda d: F.size(F.filter(arr, lambda e: e == d)) > 1))

    overlap = F.array_intersect(sick, vac)
    everything = F.array_distinct(F.concat(sick, vac, rest))
    outside = F.when(F.col("days_in_month").isNotNull(),
                     F.filter(everything, lambda d: (d < 1) | (d > F.col("days_in_month")))).otherwise(empty)
    rep = F.array_distinct(F.concat(repeated(sick), repeated(vac), repeated(rest)))
    kinds = F.concat(
        F.transform(overlap, lambda d: F.struct(d.alias("day"), F.lit("overlap").alias("kind"))),
        F.transform(outside, lambda d: F.struct(d.alias("day"), F.lit("outside_month").alias("kind"))),
        F.transform(rep, lambda d: F.struct(d.alias("day"), F.lit("repeated").alias("kind"))))
    return (leave.select("plan_id", "worker_seq", F.explode(kinds).alias("k"))
            .select("plan_id", "worker_seq", F.col("k.day").alias("day"), F.col("k.kind").alias("kind")))


def _leave_sql(col: str) -> str:
    """DuckDB expression parsing one leave text column (reference SQL)."""
    t = f"trim({col})"
    items = "list_transform(list_filter(list_transform(string_split({x}, ','), lambda v: trim(v)), lambda v: v <> ''), " \
            "lambda v: CAST(v AS INT))"
    num = r"[+-]?[0-9]{1,9}"
    bracketed = rf"\[\s*({num}\s*(,\s*{num}\s*)*(,\s*)?)?\]"
    bare = rf"{num}\s*(,\s*{num}\s*)*(,\s*)?"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN []::INT[] "
            f"WHEN regexp_full_match({t}, '{bracketed}') THEN {items.format(x=f'substr({t}, 2, length({t}) - 2)')} "
            f"WHEN regexp_full_match({t}, '{bare}') THEN {items.format(x=t)} ELSE NULL END")


# DuckDB statement of parsed leave and worker capacity (reference SQL).
CAPACITY_SQL_CTE = f"""
leave AS (
  SELECT plan_id, worker_seq, worker, home_store,
         {_leave_sql('vacation_days')} AS vacation_days,
         {_leave_sql('sick_days')} AS sick_days,
         {_leave_sql('requested_rest_days')} AS requested_rest_days
  FROM staff_roster
),
month_hours AS (
  SELECT plan_id, days_in_month, weekly_hours,
         CAST(round_even(weekly_hours * round(days_in_month / 7, 2), 0) AS BIGINT) AS monthly_hours
  FROM plans
),
capacity AS (
  SELECT l.*, CAST(len(vacation_days) AS INT) AS n_vacation, CAST(len(sick_days) AS INT) AS n_sick,
         CAST(len(requested_rest_days) AS INT) AS n_requested_rest,
         CASE WHEN m.monthly_hours IS NOT NULL AND sick_days IS NOT NULL AND vacation_days IS NOT NULL THEN
           CAST(floor(greatest(0.0, CAST(m.monthly_hours AS DOUBLE) - 7.66::DOUBLE * len(sick_days)
                                    - 7.66::DOUBLE * len(vacation_days))) AS BIGINT) END
           AS available_hours
  FROM leave l LEFT JOIN month_hours m USING (plan_id)
)"""

NORMALIZE_LEAVE_SQL = "WITH " + PLANS_SQL_CTE + "," + CAPACITY_SQL_CTE + """
SELECT plan_id, worker_seq, worker, vacation_days, n_vacation, sick_days, n_sick, requested_rest_days,
       n_requested_rest FROM capacity"""

MONTHLY_HOURS_SQL = "WITH " + PLANS_SQL_CTE + "," + CAPACITY_SQL_CTE + """
SELECT plan_id, days_in_month, weekly_hours, monthly_hours FROM month_hours"""

WORKER_CAPACITY_SQL = "WITH " + PLANS_SQL_CTE + "," + CAPACITY_SQL_CTE + """
SELECT plan_id, worker_seq, worker, home_store, requested_rest_days, n_requested_rest, sick_days, n_sick,
       vacation_days, n_vacation, available_hours,
       CAST(CASE WHEN available_hours > 200 THEN 10 ELSE 0 END AS INT) AS overtime_hours
FROM capacity"""

OVERTIME_ALLOWANCE_SQL = "WITH " + PLANS_SQL_CTE + "," + CAPACITY_SQL_CTE + """
SELECT plan_id, worker_seq, available_hours,
       CAST(CASE WHEN available_hours > 200 THEN 10 ELSE 0 END AS INT) AS overtime_hours
FROM capacity"""

UNAVAILABLE_DAYS_SQL = "WITH " + PLANS_SQL_CTE + "," + CAPACITY_SQL_CTE + """
SELECT DISTINCT plan_id, worker_seq, day FROM (
  SELECT plan_id, worker_seq,
         UNNEST(list_concat(coalesce(sick_days, []::INT[]), coalesce(vacation_days, []::INT[]),
                            coalesce(requested_rest_days, []::INT[]))) AS day
  FROM capacity)"""
