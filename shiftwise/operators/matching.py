"""Slot-worker eligibility, daily seat matching and cheap infeasibility proofs.

A worker may take a seat when they are a floater (no home store) or the slot is
at their home store, and the day is not one of their unavailable days. So
eligibility depends only on (store, day, worker): every slot of a store and day
has the same eligible workers. This makes the largest daily matching a closed
formula over counts, with no need to pair slots with workers:

    max_filled = sum_s min(seats_s, m_s) + min(F, sum_s (seats_s - min(seats_s, m_s)))

where ``seats_s`` are the day's seats at store ``s``, ``m_s`` its managers free
that day and ``F`` the floaters free that day. Managers fill their own store
first; floaters can fill any remaining seat, so no other matching is larger.
"""

from __future__ import annotations

from functools import reduce
from math import gcd
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.operators.capacity import normalize_leave, unavailable_day_list
from shiftwise.sources.tables import shuffled

# Floaters per salt bucket when pairing a plan's slots with its floaters. A plan
# with more floaters is spread over ceil(n / width) join keys, so one large plan
# does not land in one task.
SALT_WIDTH = 64


def roster_availability(staff_roster: DataFrame) -> DataFrame:
    """Per roster row: home store and the array of days the worker is unavailable."""
    leave = unavailable_day_list(normalize_leave(staff_roster, bare=True))
    return leave.select("plan_id", "worker_seq", "worker", "home_store", "unavailable")


def eligible_pairs(slots: DataFrame, staff_roster: DataFrame, salt_width: int = SALT_WIDTH) -> DataFrame:
    """All (slot, worker) pairs the home-store and leave rules allow.

    Managers pair through an equi-join on (plan, store). Floaters pair with every
    slot of their plan; both sides are split by a salt so that the pairs of one
    plan are produced by ``ceil(floaters / salt_width)`` tasks. The leave rule is
    a residual filter on the joined row (no second shuffle).
    """
    avail = roster_availability(staff_roster)
    slot_cols = slots.select("plan_id", "template_seq", "code_seq", "day", "store")
    not_away = ~F.coalesce(F.array_contains("unavailable", F.col("day")), F.lit(False))

    managers = (avail.where(F.col("home_store").isNotNull())
                .select("plan_id", F.col("home_store").alias("store"), "worker_seq", "unavailable"))
    by_manager = slot_cols.join(managers, ["plan_id", "store"]).where(not_away)

    floaters = avail.where(F.col("home_store").isNull())
    buckets = (floaters.groupBy("plan_id")
               .agg(F.ceil(F.count("*") / F.lit(float(salt_width))).cast("int").alias("n_salt")))
    salted_floaters = (floaters.join(buckets, "plan_id")
                       .select("plan_id", "worker_seq", "unavailable",
                               F.pmod(F.col("worker_seq"), F.col("n_salt")).alias("salt")))
    salted_slots = (slot_cols.join(buckets, "plan_id")
                    .select("plan_id", "template_seq", "code_seq", "day",
                            F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt")))
    by_floater = salted_slots.join(salted_floaters, ["plan_id", "salt"]).where(not_away)

    cols = ["plan_id", "template_seq", "code_seq", "day", "worker_seq"]
    return by_manager.select(*cols).unionByName(by_floater.select(*cols))


def _free_counts(staff_roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster size per (plan, home store) and absences per (plan, home store, day).

    A null home store stands for the floaters.
    """
    avail = roster_availability(staff_roster)
    sizes = avail.groupBy("plan_id", "home_store").agg(F.count("*").alias("n_total"))
    away = (avail.select("plan_id", "home_store", F.explode("unavailable").alias("day"))
            .groupBy("plan_id", "home_store", "day").agg(F.count("*").alias("n_away")))
    return shuffled(sizes), shuffled(away)


def with_free_managers(store_days: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Rows with ``plan_id``, ``store`` and ``day``, and the store's managers free that day as ``m``."""
    sizes, away = (t.where("home_store IS NOT NULL").withColumnRenamed("home_store", "store")
                   for t in _free_counts(staff_roster))
    return (store_days.join(sizes, ["plan_id", "store"], "left").join(away, ["plan_id", "store", "day"], "left")
            .withColumn("m", F.coalesce("n_total", F.lit(0)) - F.coalesce("n_away", F.lit(0)))
            .drop("n_total", "n_away"))


def with_free_floaters(days: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Rows with ``plan_id`` and ``day``, and the plan's floaters free that day as ``f``."""
    sizes, away = (t.where("home_store IS NULL").drop("home_store") for t in _free_counts(staff_roster))
    return (days.join(sizes, "plan_id", "left").join(away, ["plan_id", "day"], "left")
            .withColumn("f", F.coalesce("n_total", F.lit(0)) - F.coalesce("n_away", F.lit(0)))
            .drop("n_total", "n_away"))


def _store_days(slots: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Per plan, store and day with slots: seats, managers free (``m``) and seats they fill."""
    seats = slots.groupBy("plan_id", "day", "store").agg(F.sum("headcount").cast("long").alias("seats"))
    return with_free_managers(seats, staff_roster).withColumn("by_managers", F.least("seats", "m"))


def _days(store_days: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Per plan and day with slots: seats, seats left by managers (``residual``) and floaters free (``f``)."""
    per_day = store_days.groupBy("plan_id", "day").agg(
        F.sum("seats").cast("long").alias("n_seats"),
        F.sum("m").alias("n_managers_free"),
        F.sum("by_managers").alias("by_managers"),
        F.sum(F.col("seats") - F.col("by_managers")).alias("residual"))
    return (with_free_floaters(per_day, staff_roster)
            .withColumn("max_filled", (F.col("by_managers") + F.least("f", "residual")).cast("long")))


def daily_seat_matching(slots: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Per plan and day with slots: seats, free workers and the largest feasible fill.

    Ignores monthly hours; see the module docstring for the formula.
    """
    return _days(_store_days(slots, staff_roster), staff_roster).select(
        "plan_id", F.col("day").cast("int").alias("day"), "n_seats",
        (F.col("n_managers_free") + F.col("f")).cast("long").alias("n_free_workers"), "max_filled")


def absence_risk(slots: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Workers whose absence on a day would leave one more seat that nobody can fill.

    While there are more free floaters than seats that managers leave, anybody can be
    replaced. On other days every free floater is needed, and so is every free manager of
    a store that has no more free managers than seats. Monthly hours are ignored.
    """
    store_days = _store_days(slots, staff_roster)
    tight = _days(store_days, staff_roster).where("f <= residual").select("plan_id", "day", "n_seats", "max_filled")
    day = F.struct(F.col("day").cast("int").alias("day"), "n_seats", "max_filled")
    needed = (store_days.where("m <= seats").select("plan_id", "store", "day").join(shuffled(tight), ["plan_id", "day"])
              .groupBy("plan_id", "store").agg(F.collect_list(day).alias("days"))
              .unionByName(tight.groupBy("plan_id").agg(F.collect_list(day).alias("days"))
                           .withColumn("store", F.lit(None).cast("string")))
              .withColumnRenamed("plan_id", "of_plan"))
    # One row for each store and plan meets the workers, so a plan with many workers is split without harm.
    workers = roster_availability(staff_roster)
    return (workers.join(shuffled(needed), (F.col("plan_id") == F.col("of_plan")) & F.col("home_store").eqNullSafe(F.col("store")))
            .select("plan_id", "worker_seq", "worker",
                    F.inline(F.filter("days", lambda d: ~F.array_contains("unavailable", d["day"]))))
            .select("plan_id", "day", "worker_seq", "worker", "n_seats", "max_filled"))


def feasibility_precheck(plans: DataFrame, slots: DataFrame, capacity: DataFrame, matching: DataFrame) -> DataFrame:
    """Cheap proofs that a plan's month cannot be fully staffed.

    A plan is proven infeasible when it needs more staff-hours than its workers
    have in total, or when some day has more seats than any matching can fill.
    """
    need = slots.groupBy("plan_id").agg(F.sum(F.col("shift_hours") * F.col("headcount")).alias("required_hours"))
    have = capacity.groupBy("plan_id").agg(F.sum(F.coalesce("available_hours", F.lit(0))).alias("capacity_hours"))
    short = (matching.where(F.col("max_filled") < F.col("n_seats")).groupBy("plan_id")
             .agg(F.count("*").alias("short_days")))
    df = plans.select("plan_id")
    for per_plan in (need, have, short):
        df = df.join(shuffled(per_plan), "plan_id", "left")
    df = df.select("plan_id",
                   F.coalesce("required_hours", F.lit(0.0)).cast("double").alias("required_hours"),
                   F.coalesce("capacity_hours", F.lit(0)).cast("long").alias("capacity_hours"),
                   F.coalesce("short_days", F.lit(0)).cast("int").alias("short_days"))
    return df.withColumn("proven_infeasible",
                         (F.col("required_hours") > F.col("capacity_hours")) | (F.col("short_days") > 0))


@F.pandas_udf(T.LongType())
def _packed(seconds: pd.Series, days: pd.Series, lengths: pd.Series) -> pd.Series:
    """The longest time up to ``seconds`` that so many shifts of the given lengths at most can add up to."""
    known: dict[tuple, int] = {}

    def longest(most: int, n: int, sizes: tuple[int, ...]) -> int:
        unit = gcd(*sizes)
        if not unit:
            return 0
        # Bit t says that shifts can add up to t units.
        sums, within = 1, (1 << (most // unit + 1)) - 1
        for _ in range(n):
            sums = reduce(or_, (sums << size // unit for size in sizes), sums) & within
        return (sums.bit_length() - 1) * unit

    out = []
    for most, n, sizes in zip(seconds, days, lengths, strict=True):
        key = (int(most), int(n), tuple(sorted(int(size) for size in sizes if 0 < size <= most)))
        if key not in known:
            known[key] = longest(*key)
        out.append(known[key])
    return pd.Series(out, dtype="int64")


def short_of_packed_hours(slots: DataFrame, capacity: DataFrame) -> DataFrame:
    """``plan_id`` of plans whose workers can't turn enough of their hours into whole shifts.

    Someone with 20 hours can work two shifts of 8 hours, not two and a half. So each
    worker counts with the longest time that whole shifts on their free days can fill.
    Managers can only spare their own store's seats, and floaters must cover the rest.
    """
    length = F.round(F.col("shift_hours") * 3600).cast("long")
    asked = (slots.where("headcount > 0 AND shift_hours IS NOT NULL")
             .select("plan_id", "store", "day", length.alias("length"), (length * F.col("headcount")).alias("seconds")))
    wanted = [F.collect_set("day").alias("days"), F.collect_set("length").alias("lengths"), F.sum("seconds").alias("required")]
    stores = asked.groupBy("plan_id", "store").agg(*wanted)
    pools = stores.unionByName(asked.groupBy("plan_id").agg(*wanted).withColumn("store", F.lit(None).cast("string")))
    workers = unavailable_day_list(capacity).select(
        F.col("plan_id").alias("of_plan"), "home_store", "unavailable",
        (F.coalesce("available_hours", F.lit(0)) * 3600).cast("long").alias("most"))
    usable = (workers.join(shuffled(pools), (F.col("of_plan") == F.col("plan_id")) & F.col("home_store").eqNullSafe(F.col("store")))
              .select("plan_id", "store", _packed("most", F.size(F.array_except("days", "unavailable")), "lengths").alias("usable"))
              .groupBy("plan_id", "store").agg(F.sum("usable").alias("usable")))
    by_floaters = usable.where("store IS NULL").select("plan_id", F.col("usable").alias("by_floaters"))
    left = (stores.join(shuffled(usable.where("store IS NOT NULL")), ["plan_id", "store"], "left").groupBy("plan_id")
            .agg(F.sum(F.greatest(F.lit(0), F.col("required") - F.coalesce("usable", F.lit(0)))).alias("left")))
    return left.join(shuffled(by_floaters), "plan_id", "left").where("left > coalesce(by_floaters, 0)").select("plan_id")
