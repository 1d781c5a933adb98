"""Budgets against a plain sharing-out, and the mix against its budgets."""

from __future__ import annotations

import random

import pytest

from shiftwise.llm import mixture
from tests.llm.tables import ODD, prose

SCHEMA = "doc_id long, text string, source string, size string, key string, target string"


def plain_budgets(sizes: dict) -> dict:
    """Share all words by weight; what a source can't take goes to the others, until nothing is left over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x") for i, t, s in rows], SCHEMA)


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_a_plain_sharing_out(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(rng.paretovariate(0.5)) * rng.randrange(2, 90) for s in ["a", "b", "é", "B", "", None, "z9"][:3 + seed]}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixture.budgets(totals).collect()}
    assert found == pytest.approx(plain_budgets(sizes))


def test_mix_meets_every_budget(spark):
    rng = random.Random(5)
    rows = [(i, prose(i, rng.randrange(40)), rng.choices(["hot", "b", "c", None], [20, 3, 1, 1])[0]) for i in range(600)]
    rows += [(i, t, "odd") for i, t in ODD]
    found = mixture.mixed(table(spark, rows), stretch_rows=50).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = plain_budgets(sizes)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=1)
        assert own[0].target == pytest.approx(target[source])
        # One document at most is cut.
        assert sum(0 < r.part < r.size for r in own) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    again = mixture.mixed(table(spark, rows[::-1]).repartition(5), stretch_rows=50).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_no_words(spark):
    assert mixture.mixed(table(spark, [])).count() == 0
    assert [r.taken for r in mixture.mixed(table(spark, [(1, None, "a"), (2, "", None)])).collect()] == [0, 0]
