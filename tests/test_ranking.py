"""Spread-out row numbering agrees with a window row_number, hot groups included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwise.operators.ranking import row_numbers


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # Most rows fall in one plan, as a pooled plan would.
        plan = 7 if rng.random() < 0.6 else rng.randint(1, 40)
        store = None if rng.random() < 0.5 else f"S{rng.randint(1, 3)}"
        rows.append((plan, store, rng.randint(0, 5), i, [rng.randint(1, 3)]))
    return rows + rows[:40]  # fully repeated rows


def _as_set(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_matches_window_row_number(spark):
    df = spark.createDataFrame(_rows(1), "plan long, store string, cap int, seq int, away array<int>")
    got = row_numbers(df, ["plan", "store"], ["cap", "seq"], "pos", descending=("cap",), partitions=7)
    w = Window.partitionBy("plan", "store").orderBy(F.desc("cap"), "seq")
    assert _as_set(got) == _as_set(df.withColumn("pos", F.row_number().over(w)))


def test_single_group_over_many_partitions(spark):
    df = spark.createDataFrame([(1, i % 97, i) for i in range(2000)], "plan long, cap int, seq int")
    # One group cut into 16 range partitions still numbers 1..n without gaps.
    got = row_numbers(df, ["plan"], ["cap", "seq"], "pos", partitions=16)
    pos = [r["pos"] for r in got.orderBy("cap", "seq").collect()]
    assert pos == list(range(1, 2001))
