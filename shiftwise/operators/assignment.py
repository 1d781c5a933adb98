"""Shift assignment for every plan, and widening of chosen pairs into roster rows.

Plan status, in order of precedence:

* ``INVALID`` -- a template has an overnight shift (end before start) or a worker
  name repeats in the plan's roster;
* ``FEASIBLE`` -- the plan has no seats, or every seat was filled under K1-K5;
* ``INFEASIBLE`` -- proven by Spark aggregates: more required hours than total
  capacity or than whole shifts can make of it, or a day whose largest matching leaves seats open;
* ``UNKNOWN`` -- the bounded search ended without a full assignment.

Plans are independent, and all are searched in the same way. In each round the workers
of a plan are dealt over ``ceil(seats / SHARD_SEATS)`` shards, so that a large plan is
many small tasks. Filled seats go with their worker and open ones are dealt out. A
worker is in one shard at a time, so rules K4 and K5 hold for the union, and with K4 the
seats of a slot have different workers (K1). Seats that a shard can't fill are dealt
again in the next round, among other workers. Only seats that stay open at the end make
a plan UNKNOWN. The dealing depends only on the plan's own rows, so results don't depend
on other plans or on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.capacity import unavailable_day_list
from shiftwise.operators.matching import (
    daily_seat_matching, feasibility_precheck, roster_availability, short_of_packed_hours,
)
from shiftwise.operators.ranking import row_numbers
from shiftwise.operators.search import SCALE, Seat, Worker, fill_seats, repair_seats
from shiftwise.session import run_dir
from shiftwise.sources.tables import shuffled

SHARD_SEATS = 4000
SEARCH_STEPS = 5_000_000
ROUNDS = 12
"""Open seats of a plan with several shards are dealt out so many times at most."""

SEATS = ("plan_id long, n_shards int, template_seq int, code_seq int, day int, seat_no int, store string, "
         "length long, worker_seq int, problem string")


def _search_shard(seats: pd.DataFrame, workers: pd.DataFrame, search: Search) -> pd.DataFrame:
    """The seats of one shard with the workers found for them.

    An error of the search must not end the run for all other plans. Its message goes into
    ``problem``, and the seats stay as they were.
    """
    seats = seats.sort_values(["template_seq", "code_seq", "day", "seat_no"])
    try:
        places, people = _shard(seats, workers)
        search(places, people)
        seats["worker_seq"] = pd.array([s.worker for s in places], "Int32")
    except Exception as error:
        seats["problem"] = f"{type(error).__name__}: {error}"
    return seats[[field.split()[0] for field in SEATS.split(", ")]]


def _shard(seats: pd.DataFrame, workers: pd.DataFrame) -> tuple[list[Seat], list[Worker]]:
    places = [Seat(slot=(r.template_seq, r.code_seq, r.day), day=r.day, store=r.store, length=r.length,
                   worker=None if pd.isna(r.worker_seq) else int(r.worker_seq))
              for r in seats.itertuples(index=False)]
    people = [Worker(seq=r.worker_seq, home=r.home_store if isinstance(r.home_store, str) else None,
                     capacity=r.available_hours * SCALE, overtime=getattr(r, "overtime_hours", 0) * SCALE,
                     away=frozenset(r.unavailable if r.unavailable is not None else ()))
              for r in workers.sort_values("worker_seq").itertuples(index=False)]
    return places, people


def _fill_or_repair(seats: list[Seat], workers: list[Worker]) -> None:
    search = fill_seats if all(s.worker is None for s in seats) else repair_seats
    search(seats, workers, steps=SEARCH_STEPS)


def invalid_plans(shift_patterns: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Plans with an overnight template or a repeated worker name."""
    overnight = shift_patterns.where(F.col("shift_end") < F.col("shift_start")).select("plan_id")
    repeated = (staff_roster.groupBy("plan_id", "worker").count().where(F.col("count") > 1).select("plan_id"))
    return overnight.unionByName(repeated).distinct()


def plan_status(plans: DataFrame, slots: DataFrame, capacity: DataFrame, shift_patterns: DataFrame,
                staff_roster: DataFrame) -> DataFrame:
    """Per plan: seats, shard count and the status known before any search.

    ``pre_status`` is INVALID, FEASIBLE (no seats), INFEASIBLE (proven) or null
    (to be searched).
    """
    seats = slots.groupBy("plan_id").agg(F.sum("headcount").cast("long").alias("n_seats"))
    pre = feasibility_precheck(plans, slots, capacity, daily_seat_matching(slots, staff_roster))
    bad = invalid_plans(shift_patterns, staff_roster).withColumn("invalid", F.lit(True))
    short = short_of_packed_hours(slots, capacity).withColumn("short", F.lit(True))
    df = pre
    for per_plan in (seats, bad, short):
        df = df.join(shuffled(per_plan), "plan_id", "left")
    df = df.withColumn("n_seats", F.coalesce("n_seats", F.lit(0)).cast("long"))
    status = (F.when(F.col("invalid").isNotNull(), F.lit("INVALID"))
              .when(F.col("n_seats") == 0, F.lit("FEASIBLE"))
              .when(F.col("proven_infeasible") | F.col("short"), F.lit("INFEASIBLE")))
    n_shards = F.greatest(F.lit(1), F.ceil(F.col("n_seats") / F.lit(float(SHARD_SEATS)))).cast("int")
    return df.select("plan_id", "n_seats", n_shards.alias("n_shards"), status.alias("pre_status"))


def open_seats(status: DataFrame, slots: DataFrame) -> DataFrame:
    """Every seat of the plans to be searched, as :data:`SEATS`."""
    # A shift of unknown length fits nobody's hours.
    length = F.coalesce(F.round(F.col("shift_hours") * SCALE).cast("long"), F.lit(1 << 60))
    return (slots.where(F.col("headcount") > 0)
            .join(status.where("pre_status IS NULL").select("plan_id", "n_shards"), "plan_id")
            .select("plan_id", "n_shards", "template_seq", "code_seq", "day",
                    F.explode(F.sequence(F.lit(0), F.col("headcount") - 1)).alias("seat_no"), "store",
                    length.alias("length"), F.lit(None).cast("int").alias("worker_seq"),
                    F.lit(None).cast("string").alias("problem")))


def staff_hours(capacity: DataFrame, *more: str) -> DataFrame:
    """What a search needs to know of each worker; with ``overtime_hours`` as one more column, it may use them."""
    return unavailable_day_list(capacity).select(
        "plan_id", "worker_seq", "home_store", "unavailable", *more,
        F.coalesce("available_hours", F.lit(0)).cast("long").alias("available_hours"))


def search_shards(seats: DataFrame, workers: DataFrame, search: Search) -> DataFrame:
    """Search each ``shard`` of a plan by itself."""
    return (seats.groupBy("plan_id", "shard").cogroup(workers.groupBy("plan_id", "shard"))
            .applyInPandas(lambda places, people: _search_shard(places, people, search), SEATS))


def search_round(seats: DataFrame, workers: DataFrame, number: int, search: Search = _fill_or_repair) -> DataFrame:
    """Deal seats and workers over their plan's shards and search each shard."""
    own = F.xxhash64("worker_seq", F.lit(number))
    dealt = F.col("template_seq") + F.col("code_seq") + F.col("day") + F.col("seat_no") + number
    seats = seats.withColumn("shard", F.pmod(F.when(F.col("worker_seq").isNull(), dealt).otherwise(own), "n_shards"))
    workers = (workers.join(seats.select("plan_id", "n_shards").distinct(), "plan_id")
               .withColumn("shard", F.pmod(own, "n_shards")).drop("n_shards"))
    return search_shards(seats, workers, search)


def search_seats(status: DataFrame, slots: DataFrame, capacity: DataFrame) -> DataFrame:
    """Every seat of the searched plans as :data:`SEATS`, with a worker or null.

    Each round is stored. A round takes only plans that have open seats and several
    shards; in a single shard, all workers have been tried already.
    """
    spark, folder = slots.sparkSession, run_dir(slots.sparkSession, "seat-search")
    workers = staff_hours(capacity)
    seats, finished = open_seats(status, slots), []
    for number in range(ROUNDS):
        search_round(seats, workers, number).write.parquet(f"{folder}/{number}")
        found = spark.read.parquet(f"{folder}/{number}")
        unfinished = found.where("worker_seq IS NULL AND n_shards > 1").select("plan_id").distinct()
        if number == ROUNDS - 1 or unfinished.isEmpty():
            finished.append(found)
            break
        finished.append(found.join(unfinished, "plan_id", "left_anti"))
        seats = found.join(unfinished, "plan_id", "left_semi")
    return reduce(DataFrame.unionByName, finished)


def assign_shifts(plans: DataFrame, slots: DataFrame, capacity: DataFrame, shift_patterns: DataFrame,
                  staff_roster: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Fill every seat of every plan from its full roster, with one status per plan.

    Returns ``plan_id, status, template_seq, code_seq, day, worker_seq``: one row
    per seat for FEASIBLE plans with seats, and one row with null seat columns for
    every other plan.
    """
    if status is None:
        # Both the search and its result need the status, so it is worked out once.
        folder = run_dir(slots.sparkSession, "plan-status")
        plan_status(plans, slots, capacity, shift_patterns, staff_roster).write.parquet(folder)
        status = slots.sparkSession.read.parquet(folder)
    return combine_status(status, search_seats(status, slots, capacity))


def combine_status(status: DataFrame, searched: DataFrame) -> DataFrame:
    """Plan status from the searched seats, and the seat rows of FEASIBLE plans."""
    filled = searched.groupBy("plan_id").agg(F.count("worker_seq").alias("n_filled"))
    final = (status.join(shuffled(filled), "plan_id", "left")
             .select("plan_id", "n_seats",
                     F.coalesce(F.col("pre_status"),
                                F.when(F.col("n_filled") == F.col("n_seats"), F.lit("FEASIBLE"))
                                .otherwise(F.lit("UNKNOWN"))).alias("status")))
    has_seats = (F.col("status") == "FEASIBLE") & (F.col("n_seats") > 0)
    seat_rows = (searched.join(final.where(has_seats).select("plan_id"), "plan_id", "left_semi")
                 .select("plan_id", F.lit("FEASIBLE").alias("status"), "template_seq", "code_seq", "day",
                         "worker_seq"))
    null_int = F.lit(None).cast("int")
    plan_rows = (final.where(~has_seats)
                 .select("plan_id", "status", null_int.alias("template_seq"), null_int.alias("code_seq"),
                         null_int.alias("day"), null_int.alias("worker_seq")))
    return seat_rows.unionByName(plan_rows)


def assignment_details(pairs: DataFrame, slots: DataFrame, capacity: DataFrame) -> DataFrame:
    """Widen chosen (slot, worker) pairs into published roster rows.

    ``assignment_seq`` is the 0-based position within the plan ordered by
    template, token, day and roster position.
    """
    slot_cols = slots.select("plan_id", "template_seq", "code_seq", "day", "store", "day_code", "store_open",
                             "store_close", "open_hours", "shift_start", "shift_end", "shift_hours")
    names = capacity.select("plan_id", "worker_seq", "worker")
    rows = (pairs.select("plan_id", "template_seq", "code_seq", "day", "worker_seq")
            .join(shuffled(slot_cols), ["plan_id", "template_seq", "code_seq", "day"])
            .join(names, ["plan_id", "worker_seq"]))
    rows = row_numbers(rows, ["plan_id"], ["template_seq", "code_seq", "day", "worker_seq"], "pos")
    return rows.withColumn("assignment_seq", (F.col("pos") - 1).cast("long")).select(
        "plan_id", "assignment_seq", "template_seq", "code_seq", "worker_seq", "worker", "store", "day_code",
        "store_open", "store_close", "open_hours", "shift_start", "shift_end", "shift_hours",
        F.col("day").cast("int").alias("day"))


def lowest_seq_pairs(slots: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """For each slot, its eligible workers with the lowest ``worker_seq``, up to headcount.

    Every slot of a store and day has the same eligible workers, so workers are ranked once
    per (plan, store, day). No store takes more floaters on a day than its largest headcount,
    so only the first free floaters of each day are joined with the stores.
    """
    avail = roster_availability(staff_roster)
    free = ~F.coalesce(F.array_contains("unavailable", F.col("day")), F.lit(False))
    groups = (slots.where(F.col("headcount") > 0)
              .groupBy("plan_id", "store", "day").agg(F.max("headcount").alias("k")))
    managers = (avail.where(F.col("home_store").isNotNull())
                .select("plan_id", F.col("home_store").alias("store"), "worker_seq", "unavailable")
                .join(shuffled(groups), ["plan_id", "store"]).where(free))
    days = groups.groupBy("plan_id", "day").agg(F.max("k").alias("most"))
    floaters = (avail.where(F.col("home_store").isNull()).select("plan_id", "worker_seq", "unavailable")
                .join(shuffled(days), "plan_id").where(free).select("plan_id", "day", "worker_seq", "most"))
    first = row_numbers(floaters, ["plan_id", "day"], ["worker_seq"], "pos").where(F.col("pos") <= F.col("most"))
    cols = ["plan_id", "store", "day", "worker_seq", "k"]
    pool = managers.select(cols).unionByName(
        first.join(shuffled(groups), ["plan_id", "day"]).where(F.col("pos") <= F.col("k")).select(cols))
    ranked = row_numbers(pool, ["plan_id", "store", "day"], ["worker_seq"], "pos").where(F.col("pos") <= F.col("k"))
    return (slots.where(F.col("headcount") > 0)
            .select("plan_id", "template_seq", "code_seq", "day", "store", "headcount")
            .join(shuffled(ranked.select("plan_id", "store", "day", "worker_seq", "pos")), ["plan_id", "store", "day"])
            .where(F.col("pos") <= F.col("headcount"))
            .select("plan_id", "template_seq", "code_seq", "day", "worker_seq"))


def seat_rows_to_pairs(assigned: DataFrame) -> DataFrame:
    """The (slot, worker) pairs of an :func:`assign_shifts` result."""
    return assigned.where(F.col("worker_seq").isNotNull()).select(
        "plan_id", "template_seq", "code_seq", "day", "worker_seq")


def statuses(assigned: DataFrame) -> DataFrame:
    """One status row per plan from an :func:`assign_shifts` result."""
    return assigned.groupBy("plan_id").agg(F.first("status").alias("status"),
                                           F.count("worker_seq").alias("n_seat_rows"))

