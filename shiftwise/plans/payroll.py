"""Closing of a month's payroll.

When a month is closed, the roster rows published before its end are stored as its payroll
lines. A closed plan is never closed again, so rows that come later can't change it,
whatever their date. They are corrections, which every run writes anew and apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.calendars import month_holidays
from shiftwise.operators.capacity import worker_capacity
from shiftwise.operators.reporting import matched_workers
from shiftwise.plans.stores import commit, committed, new_unit_id
from shiftwise.session import run_dir
from shiftwise.sources import Inputs, published_roster

LINES = "assignment_id long, plan_id long, worker string, shift_hours double, unit string, month string"


def close_months(spark: SparkSession, roster: DataFrame, plans: DataFrame, out_dir: str,
                 ended_by: dt.date | None = None) -> None:
    """Store the payroll lines, by month, of plans that aren't closed yet and whose month ended by a date.

    Without ``ended_by`` every plan is closed. A run that stops before its plans are
    committed leaves files that nobody reads.
    """
    end = F.add_months("month_start", 1)
    due = (plans.where(F.lit(True) if ended_by is None else end <= F.lit(ended_by))
           .select("plan_id", end.cast("timestamp_ntz").alias("month_end"), F.date_format("month_start", "yyyy-MM").alias("month"))
           .join(committed(spark, f"{out_dir}/closed_plans").select("plan_id"), "plan_id", "left_anti"))
    unit, folder = new_unit_id(), run_dir(spark, "closing")
    due.write.parquet(folder)
    due = spark.read.parquet(folder)
    (roster.join(due, "plan_id").where("submitted_at < month_end")
     .select("assignment_id", "plan_id", "worker", "shift_hours", F.lit(unit).alias("unit"), "month")
     .write.mode("append").partitionBy("unit", "month").parquet(f"{out_dir}/payroll_lines"))
    commit(spark, f"{out_dir}/closed_plans", unit, due)


def closed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Payroll lines of all closed plans."""
    return (spark.read.schema(LINES).parquet(f"{out_dir}/payroll_lines")
            .join(committed(spark, f"{out_dir}/closed_plans"), ["unit", "plan_id"], "left_semi"))


def run_payroll_close(spark: SparkSession, inputs: Inputs, out_dir: str, ended_by: dt.date | None = None) -> DataFrame:
    """Close all months that are due and return the payroll of every closed plan with its corrections.

    Hours above ``available_hours`` are overtime up to the worker's allowance, and excess
    beyond it; both are null for workers whose available hours aren't known. Holiday hours
    count every row on a public holiday of the plan's country.
    """
    plans, roster = inputs.plans(), published_roster(inputs.roster_assignments)
    close_months(spark, roster, plans, out_dir, ended_by)
    closed = closed_lines(spark, out_dir)
    closed_plans = committed(spark, f"{out_dir}/closed_plans").select("plan_id").distinct()
    corrections = f"{out_dir}/corrections/{new_unit_id()}"
    # Closed lines are taken out first, so only the corrections are shuffled again to meet their plans.
    (roster.join(closed.select("assignment_id"), "assignment_id", "left_anti").join(closed_plans, "plan_id", "left_semi")
     .write.parquet(corrections))
    holidays = (month_holidays(plans, inputs.holiday_calendar).groupBy("plan_id")
                .agg(F.collect_set("day").alias("holidays")))
    key = ["plan_id", "worker"]
    # Holidays come as one row per plan, so one shuffle by plan serves the join and the sums.
    worked = (roster.join(closed_plans.join(holidays, "plan_id", "left"), "plan_id").groupBy(*key)
              .agg(F.sum(F.when(F.array_contains("holidays", F.col("day")), F.col("shift_hours")).otherwise(0.0))
                   .alias("holiday_hours")))
    sums = [rows.groupBy(*key).agg(F.sum("shift_hours").alias(name))
            for rows, name in ((closed, "closed_hours"), (spark.read.parquet(corrections), "correction_hours"))]
    limits = matched_workers(worker_capacity(inputs.staff_roster, plans)).select(*key, "available_hours", "overtime_hours")
    known, over = F.col("available_hours").isNotNull(), F.col("worked_hours") - F.col("available_hours")
    return (worked.join(sums[0], key, "left").join(sums[1], key, "left").join(limits, key, "left")
            .withColumns({name: F.coalesce(name, F.lit(0.0)) for name in ("closed_hours", "correction_hours")})
            .withColumn("worked_hours", F.col("closed_hours") + F.col("correction_hours"))
            .select(*key, "closed_hours", "correction_hours", "worked_hours", "holiday_hours", "available_hours",
                    F.when(known, F.greatest(F.lit(0.0), F.least(over, "overtime_hours"))).alias("overtime_used"),
                    F.when(known, F.greatest(F.lit(0.0), over - F.col("overtime_hours"))).alias("excess_hours")))


def payroll_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the payroll of every month, with corrections for rows that arrived after its end."""
    return run_payroll_close(spark, Inputs.read(spark, data_dir), run_dir(spark, "payroll"))
