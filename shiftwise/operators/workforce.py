"""Workforce selection: mandatory managers plus the tightest set of floaters.

Managers (workers with a home store) are always selected. Floaters are ranked
by capacity, highest first, ties in roster order. When the plan's required
hours exceed the managers' capacity by ``gap``, the selected floaters are the
subset whose capacity sum reaches ``gap`` with

1. the least total capacity, then
2. the fewest workers, then
3. the lexicographically smallest ascending tuple of ranks.

Capacities are whole hours, so floaters with equal capacity are interchangeable
except for rank, and rule 3 prefers lower ranks. A subset is therefore fixed by
how many floaters it takes of each capacity value, and taking ``m`` of a value
means taking its ``m`` first-ranked floaters. Rule 3 then maximises those counts
lexicographically from the highest value down. The search runs over (value,
count) groups, whose number is bounded by the range of capacities (a few hundred
at most) rather than by the number of workers, so even a pooled plan with
thousands of floaters is a small grouped task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.operators.ranking import row_numbers

_INF = np.int32(2 ** 30)


def workforce_candidates(slots: DataFrame, capacity: DataFrame) -> DataFrame:
    """Mark managers, compute the hour gap floaters must cover, and rank floaters.

    ``gap`` = plan required hours (0 without slots) - managers' capacity.
    ``available_hours`` may be null, which counts as 0. ``floater_rank`` numbers floaters from 1 by capacity (null as 0) descending,
    ties by ``worker_seq``; it is null for managers.
    """
    need = slots.groupBy("plan_id").agg(F.sum(F.col("shift_hours") * F.col("headcount")).alias("required_hours"))
    cand = (capacity.select("plan_id", "worker_seq", "worker", "home_store",
                            F.col("available_hours").cast("long").alias("available_hours"),
                            F.coalesce("available_hours", F.lit(0)).cast("long").alias("hours"))
            .withColumn("is_manager", F.col("home_store").isNotNull()))
    mgr = (cand.groupBy("plan_id")
           .agg(F.sum(F.when(F.col("is_manager"), F.col("hours")).otherwise(0)).alias("manager_hours")))
    ranked = row_numbers(cand, ["plan_id", "is_manager"], ["hours", "worker_seq"], "pos",
                         descending=("hours",))
    return (ranked.withColumn("floater_rank", F.when(~F.col("is_manager"), F.col("pos")).cast("int"))
            .join(mgr, "plan_id")
            .join(need, "plan_id", "left")
            .withColumn("required_hours", F.coalesce("required_hours", F.lit(0.0)).cast("double"))
            .withColumn("gap", F.col("required_hours") - F.col("manager_hours"))
            .select("plan_id", "worker_seq", "worker", "is_manager", "available_hours", "required_hours",
                    F.col("manager_hours").cast("long").alias("manager_hours"), "gap", "floater_rank"))


def certain_counts(values: list[int], counts: list[int], target: int) -> list[int]:
    """Floaters of each value (descending) that every best selection takes.

    Any v workers with smaller values than v hold some whose sum is a multiple of v.
    Fewer workers of value v could replace those. So a best selection has fewer than v
    workers below v, with a sum under v * v, or leaves fewer than v - 1 workers of value v.
    """
    certain, larger = [], 0
    for v, n in zip(values, counts):
        certain.append(max(0, min(n - v + 2, n, -((v * v + larger - target) // v))))
        larger += v * n
    return certain


def tightest_counts(values: list[int], counts: list[int], gap: float) -> tuple[list[int], bool]:
    """How many floaters to take of each capacity value (values in descending order).

    Returns the counts and whether ``gap`` is covered. Workers that are certain to be
    taken are set aside, so what is left to search doesn't grow with the gap.
    """
    target = math.ceil(gap)
    if target <= 0:
        return [0] * len(values), True
    if sum(v * c for v, c in zip(values, counts)) < target:
        return [0] * len(values), False
    certain = certain_counts(values, counts, target)
    rest = _searched_counts(values, [n - c for n, c in zip(counts, certain)],
                            target - sum(v * c for v, c in zip(values, certain)))
    return [a + b for a, b in zip(certain, rest)], True


def _searched_counts(values: list[int], counts: list[int], target: int) -> list[int]:
    """Bounded knapsack on exact sums up to ``target + max(values)``.

    Groups are split in powers of two; suffix tables give the lexicographic reconstruction.
    """
    if target <= 0:
        return [0] * len(values)
    size = target + max(values)
    n = len(values)
    # suffix[j][s]: fewest floaters from groups j.. that sum to exactly s.
    suffix = np.full((n + 1, size), _INF, dtype=np.int32)
    suffix[n][0] = 0
    for j in range(n - 1, -1, -1):
        cur = suffix[j + 1].copy()
        v, left, b = values[j], counts[j], 1
        while left > 0:
            take = min(b, left)
            w = take * v
            if w < size:
                shifted = np.full(size, _INF, dtype=np.int32)
                shifted[w:] = cur[:size - w] + take
                np.minimum(cur, shifted, out=cur)
            left -= take
            b *= 2
        suffix[j] = cur
    reach = np.nonzero(suffix[0][target:] < _INF)[0]
    best_sum = target + int(reach[0])
    remaining_sum, remaining_cnt = best_sum, int(suffix[0][best_sum])
    chosen = []
    for j in range(n):
        v = values[j]
        pick = 0
        for m in range(min(counts[j], remaining_sum // v, remaining_cnt), -1, -1):
            if suffix[j + 1][remaining_sum - m * v] == remaining_cnt - m:
                pick = m
                break
        chosen.append(pick)
        remaining_sum -= pick * v
        remaining_cnt -= pick
    return chosen


_COUNTS_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("available_hours", T.LongType()),
    T.StructField("take", T.LongType()),
    T.StructField("covers_demand", T.BooleanType()),
])


def _plan_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("available_hours", ascending=False)
    plan_id = int(pdf["plan_id"].iloc[0])
    gap = float(pdf["gap"].iloc[0])
    groups = pdf[pdf["available_hours"] > 0]
    values = [int(v) for v in groups["available_hours"]]
    counts = [int(c) for c in groups["n"]]
    chosen, covers = tightest_counts(values, counts, gap)
    rows = [(plan_id, v, m, covers) for v, m in zip(values, chosen)]
    rows.append((plan_id, -1, 0, covers))  # carries covers_demand for plans with no usable floater
    return pd.DataFrame(rows, columns=["plan_id", "available_hours", "take", "covers_demand"])


def minimum_workforce(candidates: DataFrame) -> DataFrame:
    """All managers plus the tightest floater subset (see the module docstring)."""
    candidates = candidates.withColumnRenamed("available_hours", "capacity").withColumn(
        "available_hours", F.coalesce("capacity", F.lit(0)))
    floaters = candidates.where(~F.col("is_manager"))
    groups = (candidates.groupBy("plan_id").agg(F.first("gap").alias("gap"))
              .join(floaters.groupBy("plan_id", "available_hours").agg(F.count("*").alias("n")), "plan_id", "left")
              .select("plan_id", F.coalesce("available_hours", F.lit(0)).alias("available_hours"),
                      F.coalesce("n", F.lit(0)).alias("n"), "gap"))
    counts = groups.groupBy("plan_id").applyInPandas(_plan_counts, _COUNTS_SCHEMA)
    covers = counts.groupBy("plan_id").agg(F.first("covers_demand").alias("covers_demand"))
    # Floaters of one capacity value hold consecutive ranks in roster order, so
    # taking the first ``take`` of a value means ranks below first_rank + take.
    first_rank = floaters.groupBy("plan_id", "available_hours").agg(F.min("floater_rank").alias("first_rank"))
    take = (counts.where(F.col("take") > 0).select("plan_id", "available_hours", "take")
            .join(first_rank, ["plan_id", "available_hours"]))
    picked = (floaters.join(take, ["plan_id", "available_hours"])
              .where(F.col("floater_rank") < F.col("first_rank") + F.col("take")))
    managers = candidates.where(F.col("is_manager"))
    cols = ["plan_id", "worker_seq", "worker", "is_manager", F.col("capacity").alias("available_hours"), "floater_rank"]
    chosen = managers.select(*cols).unionByName(picked.select(*cols))
    return chosen.join(covers, "plan_id")


def workforce_summary(candidates: DataFrame, selected: DataFrame) -> DataFrame:
    """Per plan: required hours, selected capacity and headcount, and the names.

    Names list managers in roster order, then floaters by rank.
    """
    plans = candidates.groupBy("plan_id").agg(F.first("required_hours").alias("required_hours"),
                                              F.first("gap").alias("gap"))
    order = F.struct((F.col("is_manager").cast("int") * -1).alias("group"),
                     F.coalesce("floater_rank", F.col("worker_seq")).alias("pos"), F.col("worker").alias("worker"))
    agg = selected.groupBy("plan_id").agg(
        F.sum("available_hours").alias("selected_hours"),
        F.count("*").alias("n_selected"),
        F.first("covers_demand").alias("covers_demand"),
        F.transform(F.array_sort(F.collect_list(order)), lambda x: x["worker"]).alias("names"))
    return plans.join(agg, "plan_id", "left").select(
        "plan_id", "required_hours", F.coalesce("selected_hours", F.lit(0)).alias("selected_hours"),
        F.coalesce("n_selected", F.lit(0)).cast("int").alias("n_selected"),
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("covers_demand", F.col("gap") <= 0).alias("covers_demand"))
