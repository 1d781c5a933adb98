"""What a store's other policy would mean for a single day: staff-hours and seats nobody can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import HOLIDAY_CODE, WEEKDAY_CODES
from shiftwise.operators.calendars import dated_stores, day_code, plan_stores
from shiftwise.operators.demand import explode_day_codes
from shiftwise.operators.matching import with_free_floaters, with_free_managers
from shiftwise.sources.tables import shuffled


def _seats_left(seats: str):
    """Seats that a store's own managers leave to floaters."""
    return F.greatest(F.lit(0), F.col(seats) - F.col("m"))


def policy_choices(plans: DataFrame, shift_patterns: DataFrame, holiday_calendar: DataFrame,
                   staff_roster: DataFrame) -> DataFrame:
    """Per plan, store and day, what each choice that changes the day's shifts would do.

    ``maintenance`` closes the store that day, unless it opens for a holiday; ``holiday``
    reverses whether it opens on holidays. Each choice is taken alone. A store's demand
    depends only on the day's code, and only the seats that it leaves to floaters concern
    other stores. So a choice moves the plan's day by one difference, and nothing is
    planned again. Choices without shifts before and after are left out.
    """
    codes = (explode_day_codes(shift_patterns).where(F.col("day_code").isin(HOLIDAY_CODE, *WEEKDAY_CODES))
             .groupBy("plan_id", "store", "day_code")
             .agg(F.sum("headcount").cast("long").alias("seats"),
                  F.sum((F.col("shift_end") - F.col("shift_start")) * F.col("headcount")).alias("hours")))
    demand = codes.groupBy("plan_id", "store").agg(
        F.map_from_entries(F.collect_list(F.struct("day_code", F.struct("seats", "hours")))).alias("demand"))
    opens, closed = F.col("holidays_available"), F.col("is_maintenance")
    dated = (dated_stores(plan_stores(plans, shift_patterns), holiday_calendar).join(shuffled(demand), ["plan_id", "store"])
             .select("plan_id", "store", "day", "demand", day_code(opens, closed).alias("code"),
                     day_code(opens, F.lit(True)).alias("maintenance"), day_code(~opens, closed).alias("holiday"))
             .withColumn("before", F.col("demand")[F.col("code")]))
    dated = (with_free_managers(dated, staff_roster)
             .withColumn("seats_before", F.coalesce("before.seats", F.lit(0)))
             .withColumn("left_before", _seats_left("seats_before")))
    days = with_free_floaters(dated.groupBy("plan_id", "day").agg(F.sum("left_before").alias("residual")), staff_roster)
    choices = F.array(*[F.struct(F.lit(name).alias("choice"), F.col(name).alias("new_code")) for name in ("maintenance", "holiday")])
    changed = (dated.select("*", F.inline(choices)).where("NOT (code <=> new_code)")
               .withColumn("after", F.col("demand")[F.col("new_code")])
               .where("before IS NOT NULL OR after IS NOT NULL")
               .withColumn("seats_after", F.coalesce("after.seats", F.lit(0))))
    residual_after = F.col("residual") - F.col("left_before") + _seats_left("seats_after")
    return changed.join(shuffled(days), ["plan_id", "day"]).select(
        "plan_id", "store", "day", "choice",
        F.coalesce("before.hours", F.lit(0.0)).alias("hours_before"), F.coalesce("after.hours", F.lit(0.0)).alias("hours_after"),
        F.greatest(F.lit(0), F.col("residual") - F.col("f")).cast("long").alias("short_before"),
        F.greatest(F.lit(0), residual_after - F.col("f")).cast("long").alias("short_after"))
