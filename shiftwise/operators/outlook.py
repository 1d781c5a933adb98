"""Demand and capacity of the months ahead, if templates, policies and staff stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import days_in_month
from shiftwise.operators.calendars import effective_codes, plan_stores
from shiftwise.operators.capacity import contracted_hours, worker_capacity
from shiftwise.operators.demand import explode_day_codes
from shiftwise.sources.tables import shuffled

MONTHS = 12


def year_outlook(plans: DataFrame, shift_patterns: DataFrame, holiday_calendar: DataFrame, staff_roster: DataFrame,
                 months: int = MONTHS) -> DataFrame:
    """Required hours against capacity for each plan's month and those that follow it.

    Maintenance days and leave belong to the plan's own month; later months have none. Each
    store needs the same hours on every date with the same day code, so dates are counted
    by code, and no month is expanded into slots. ``gap`` is positive when staff is short.
    """
    ahead = plans.where("month_start IS NOT NULL").select(
        "plan_id", "weekly_hours", F.col("month_start").alias("first_month"),
        F.explode(F.expr(f"sequence(month_start, add_months(month_start, {months - 1}), interval 1 month)")).alias("month_start"))
    stores = (plan_stores(plans, shift_patterns).drop("month_start").join(shuffled(ahead), "plan_id")
              .withColumn("maintenance_days", F.when(F.col("month_start") == F.col("first_month"), F.col("maintenance_days"))
                          .otherwise(F.array().cast("array<int>"))))
    dates = (effective_codes(stores, holiday_calendar).groupBy("plan_id", "store", "month_start", "day_code")
             .agg(F.count("*").alias("n_dates")))
    hours = (explode_day_codes(shift_patterns).groupBy("plan_id", "store", "day_code")
             .agg(F.sum((F.col("shift_end") - F.col("shift_start")) * F.col("headcount")).alias("hours")))
    required = (dates.join(shuffled(hours), ["plan_id", "store", "day_code"]).groupBy("plan_id", "month_start")
                .agg(F.sum(F.col("hours") * F.col("n_dates")).alias("required_hours")))
    staff = (worker_capacity(staff_roster, plans).groupBy("plan_id")
             .agg(F.count("*").alias("n_workers"), F.sum("available_hours").alias("own_hours")))
    capacity = (F.when(F.col("month_start") == F.col("first_month"), F.col("own_hours"))
                .otherwise(F.col("n_workers") * contracted_hours()))
    return (ahead.withColumn("days_in_month", days_in_month("month_start"))
            .join(shuffled(required), ["plan_id", "month_start"], "left").join(staff, "plan_id", "left")
            .select("plan_id", "month_start", F.coalesce("required_hours", F.lit(0.0)).cast("double").alias("required_hours"),
                    F.coalesce(capacity, F.lit(0)).cast("long").alias("capacity_hours"))
            .withColumn("gap", F.col("required_hours") - F.col("capacity_hours")))
