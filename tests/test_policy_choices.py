"""Policy choices against planning every choice anew as a plan of its own."""

from __future__ import annotations

import datetime as dt
import random

from shiftwise import entrypoints as q
from tests.small_month import write_tables

SENT, FIRST_COPY = dt.datetime(2025, 1, 20), 100
HOLIDAYS = (4, 12, 20)
DAYS = "LU MA MI JU VI SA DO FE MN".split()


def made_up_plans(rng: random.Random) -> dict[int, dict]:
    plans = {}
    for plan in range(1, 7):
        stores = ["A", "B", "C"][:rng.randrange(1, 4)]
        plans[plan] = {
            # The last store has no policy in the settings.
            "policies": {store: (rng.random() < 0.5, rng.sample(range(1, 29), 3) + [12]) for store in stores[:-1]},
            "staff": [(rng.choice([*stores, None]), rng.choice([None, "[4, 5]", "12"])) for _ in range(rng.randrange(6))],
            "shifts": [(rng.choice(stores), ", ".join(rng.sample(DAYS, 4)), rng.choice([12.0, 14.5]), rng.randrange(4))
                       for _ in range(rng.randrange(1, 5))]}
    return plans


def tables(plans: dict[int, dict]) -> dict[str, list]:
    return {
        "plan_settings": [(n, 2025, 2, "XA", 40, [(s, opens, days) for s, (opens, days) in p["policies"].items()], SENT)
                          for n, p in plans.items()],
        "holiday_calendar": [("XA", dt.date(2025, 2, day), "made-up day") for day in HOLIDAYS],
        "staff_roster": [(n, i, f"W{i}", home, None, None, rest) for n, p in plans.items() for i, (home, rest) in enumerate(p["staff"])],
        "shift_patterns": [(n, i, store, days, 8.0, 20.0, 8.0, end, headcount, None)
                           for n, p in plans.items() for i, (store, days, end, headcount) in enumerate(p["shifts"])]}


def test_choices_equal_a_new_plan_for_each(spark, tmp_path):
    plans = made_up_plans(random.Random(5))
    every, asked = dict(plans), {}
    for n, plan in plans.items():
        for store in {s for s, *_ in plan["shifts"]} | set(plan["policies"]):
            opens, closed = plan["policies"].get(store, (True, []))
            for day in range(1, 29):
                for choice, policy in (("maintenance", (opens, [*closed, day])), ("holiday", (not opens, closed))):
                    copy = FIRST_COPY + len(asked)
                    asked[copy] = (n, store, day, choice)
                    every[copy] = plan | {"policies": plan["policies"] | {store: policy}}
    folder = write_tables(spark, tables(every), str(tmp_path / "every"))
    codes = {(r.plan_id, r.store, r.day): r.day_code for r in q.store_day_codes(spark, folder).collect()}
    short = {(r.plan_id, r.day): r.n_seats - r.max_filled for r in q.daily_seat_matching(spark, folder).collect()}
    hours: dict[tuple, float] = {}
    for s in q.expand_slots(spark, folder).collect():
        key = (s.plan_id, s.store, s.day)
        hours[key] = hours.get(key, 0.0) + s.shift_hours * s.headcount
    expected = set()
    for copy, (n, store, day, choice) in asked.items():
        before, after = (n, store, day), (copy, store, day)
        if codes.get(before) != codes.get(after) and (before in hours or after in hours):
            expected.add((n, store, day, choice, hours.get(before, 0.0), hours.get(after, 0.0),
                          short.get((n, day), 0), short.get((copy, day), 0)))
    found = [tuple(r) for r in q.policy_choices(spark, write_tables(spark, tables(plans), str(tmp_path / "given"))).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {choice for _, _, _, choice, *_ in found} == {"maintenance", "holiday"}
    assert any(row[6] != row[7] for row in found)
