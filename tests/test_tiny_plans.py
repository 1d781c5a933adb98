"""Staffing operators against plain searches over many small, made-up plans."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shiftwise import entrypoints as q
from shiftwise.operators import matching
from shiftwise.plans import jobs
from tests.small_month import write_tables

SENT, PLANS = dt.datetime(2025, 1, 20), range(1, 41)
LENGTHS = {"A": (8.0, 14.0), "B": (8.0, 16.5)}


def tiny_tables(rng: random.Random) -> dict[str, list]:
    """February 2025, few hours a week and shifts on two weekdays, so that hours, days and stores all matter."""
    tables = defaultdict(list)
    number = 0
    for plan in PLANS:
        tables["plan_settings"].append((plan, 2025, 2, "XA", rng.choice([3, 5, 8]), None, SENT))
        staff = [(rng.choice(["A", "B", None, None]), rng.choice([None, "[3]", "4,10"])) for _ in range(rng.randrange(2, 7))]
        tables["staff_roster"] += [(plan, i, f"W{i}", home, None, None, rest) for i, (home, rest) in enumerate(staff)]
        for i in range(rng.randrange(1, 4)):
            store = rng.choice("AB")
            tables["shift_patterns"].append((plan, i, store, rng.choice(["LU", "MA", "LU, MA"]), 8.0, 20.0, *LENGTHS[store], rng.randrange(3), None))
        for _ in range(rng.randrange(12)):
            store, day, number = rng.choice("AB"), rng.choice([3, 4, 10, 11, 17]), number + 1
            start, end = rng.choice([LENGTHS[store], LENGTHS[store], (10.0, 12.0)])
            row = (number, plan, f"W{rng.randrange(7)}", store, "LU", 8.0, 20.0, 12.0, start, end, end - start, day, SENT)
            tables["roster_assignments"] += [row] * rng.choice([1, 1, 2])
    return tables


class Tiny:
    def __init__(self, spark, folder: str) -> None:
        p = q.Planning(spark, folder)
        self.slots = defaultdict(list)
        for s in p.slots.collect():
            self.slots[s.plan_id].append(s)
        self.staff = defaultdict(dict)
        away = defaultdict(set)
        for r in q.unavailable_days(spark, folder).collect():
            away[r.plan_id, r.worker_seq].add(r.day)
        for c in p.capacity.collect():
            self.staff[c.plan_id][c.worker_seq] = (c.home_store, away[c.plan_id, c.worker_seq], c.available_hours, c.worker)
        self.roster = [r for r in p.roster.collect()]

    def allowed(self, plan: int, seq: int, store: str, day: int) -> bool:
        home, away, _, _ = self.staff[plan][seq]
        return home in (None, store) and day not in away

    def most_filled(self, plan: int, day: int, staff: set[int]) -> int:
        """Largest matching of the day's seats, by augmenting paths."""
        seats = [s.store for s in self.slots[plan] if s.day == day for _ in range(s.headcount)]
        holder: dict[int, int] = {}

        def place(seat: int, seen: set[int]) -> bool:
            for w in staff - seen:
                if self.allowed(plan, w, seats[seat], day):
                    seen.add(w)
                    if w not in holder or place(holder[w], seen):
                        holder[w] = seat
                        return True
            return False

        return sum(place(i, set()) for i in range(len(seats)))

    def can_staff(self, plan: int, staff: frozenset[int]) -> bool:
        """Whether some valid roster exists, by trying every choice day by day."""
        seats = [(s.day, s.store, s.shift_hours) for s in self.slots[plan] for _ in range(s.headcount)]
        states = {tuple(sorted((w, float(self.staff[plan][w][2] or 0)) for w in staff))}
        for day in sorted({d for d, _, _ in seats}):
            today = {(s, frozenset()) for s in states}
            for _, store, hours in (s for s in seats if s[0] == day):
                today = {(tuple((v, left - hours * (v == w)) for v, left in state), busy | {w})
                         for state, busy in today for w, own in state
                         if w not in busy and own >= hours and self.allowed(plan, w, store, day)}
            states = {state for state, _ in today}
        return bool(states)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tiny_tables(random.Random(8)), str(tmp_path_factory.mktemp("tiny")))


@pytest.fixture(scope="module")
def tiny(spark, folder):
    return Tiny(spark, folder)


def test_absence_risk_equals_removing_each_worker(spark, folder, tiny):
    expected = set()
    for plan in PLANS:
        staff = set(tiny.staff[plan])
        for day in {s.day for s in tiny.slots[plan]}:
            most, seats = tiny.most_filled(plan, day, staff), sum(s.headcount for s in tiny.slots[plan] if s.day == day)
            expected |= {(plan, day, w, tiny.staff[plan][w][3], seats, most)
                         for w in staff if tiny.most_filled(plan, day, staff - {w}) < most}
    found = list(map(tuple, q.absence_risk(spark, folder).collect()))
    assert len(expected) > 50 and len(found) == len(expected) and set(found) == expected


def test_proofs_never_contradict_a_roster(spark, folder, tiny):
    short = {r.plan_id for r in matching.short_of_packed_hours(*(getattr(q.Planning(spark, folder), t) for t in ("slots", "capacity"))).collect()}
    proven = {r.plan_id for r in q.feasibility_precheck(spark, folder).where("proven_infeasible").collect()}
    assert short - proven  # the proof finds plans that the others miss
    assert not [plan for plan in short if tiny.can_staff(plan, frozenset(tiny.staff[plan]))]


def most_shares(tiny: Tiny, plan: int, extra: int, month_hours: int) -> float:
    """The most seats that can be filled in shares, by the simplex method over every worker and slot."""
    staff = [*(w[:3] for w in tiny.staff[plan].values()), *[(None, set(), month_hours)] * extra]
    slots = tiny.slots[plan]
    pairs = [(i, j) for i, (home, away, _) in enumerate(staff) for j, s in enumerate(slots) if home in (None, s.store) and s.day not in away]
    limits = {("seats", j): s.headcount for j, s in enumerate(slots)}
    limits |= {("day", i, s.day): 1 for i in range(len(staff)) for s in slots} | {("hours", i): w[2] or 0 for i, w in enumerate(staff)}
    row = {name: n for n, name in enumerate(limits)}
    table = np.zeros((len(row) + 1, len(pairs) + len(row) + 1))
    for n, (i, j) in enumerate(pairs):
        table[[row["seats", j], row["day", i, slots[j].day], row["hours", i], -1], n] = 1, 1, slots[j].shift_hours, -1
    table[:-1, len(pairs):-1] = np.eye(len(row))
    table[:-1, -1] = list(limits.values())
    basis = list(range(len(pairs), len(pairs) + len(row)))
    while (better := np.flatnonzero(table[-1, :-1] < -1e-9)).size:
        column = better[0]
        rows = np.flatnonzero(table[:-1, column] > 1e-9)
        ratios = table[rows, -1] / table[rows, column]
        leaves = min(rows[ratios <= ratios.min() + 1e-12], key=basis.__getitem__)
        table[leaves] /= table[leaves, column]
        others = np.arange(len(table)) != leaves
        table[others] -= np.outer(table[others, column], table[leaves])
        basis[leaves] = column
    return table[-1, -1]


def test_hiring_need_equals_a_plain_linear_program(spark, folder, tiny):
    month_hours = {r.plan_id: r.monthly_hours for r in q.monthly_hours(spark, folder).collect()}
    rows = {r.plan_id: r for r in q.hiring_need(spark, folder).collect()}
    assert set(rows) == set(PLANS)
    for plan, r in rows.items():
        assert r.n_seats == sum(s.headcount for s in tiny.slots[plan])

        def unfilled(extra: int) -> float:
            return r.n_seats - most_shares(tiny, plan, extra, month_hours[plan]) if r.n_seats else 0

        exact = unfilled(0)
        assert exact - 1e-4 * r.n_seats <= r.unfillable_seats <= exact + 1e-9, plan
        assert unfilled(r.extra_floaters) <= 1e-4 * r.n_seats, plan
        assert r.extra_floaters == 0 or unfilled(r.extra_floaters - 1) > 1e-6, plan
        if r.unfillable_seats > 0:
            assert not tiny.can_staff(plan, frozenset(tiny.staff[plan])), plan
    assert {0, 1, 2} <= {r.extra_floaters for r in rows.values()}


def test_lean_roster_calls_in_the_fewest_floaters(spark, folder, tiny):
    ranks, chosen = defaultdict(list), defaultdict(set)
    for r in q.minimum_workforce(spark, folder).collect():
        chosen[r.plan_id].add(r.worker_seq)
    for r in q.workforce_candidates(spark, folder).where("NOT is_manager").orderBy("floater_rank").collect():
        if r.worker_seq not in chosen[r.plan_id]:
            ranks[r.plan_id].append(r.worker_seq)
    rows = defaultdict(list)
    for r in jobs.lean_roster_job(spark, folder).collect():
        rows[r.plan_id].append(r)
    seen = Counter()
    for plan in PLANS:
        able = [n for n in range(len(ranks[plan]) + 1) if tiny.can_staff(plan, frozenset(chosen[plan] | set(ranks[plan][:n])))]
        status, added = rows[plan][0].status, rows[plan][0].n_added
        seats = sum(s.headcount for s in tiny.slots[plan])
        seen[status, (added or 0) > 0] += 1
        assert (status == "FEASIBLE") == bool(able) and added == (min(able) if able and seats else 0 if able else None), plan
        if status == "FEASIBLE" and seats:
            assert len(rows[plan]) == seats
            assert {r.worker_seq for r in rows[plan]} <= chosen[plan] | set(ranks[plan][:added])
    assert seen["FEASIBLE", False] and seen["FEASIBLE", True] and sum(n for (s, _), n in seen.items() if s != "FEASIBLE")


def worth(tiny: Tiny, plan: int, seats: list, holders: list, extra: dict) -> tuple[int, float] | None:
    """Filled seats and minus the overtime of a roster; None if it breaks a rule."""
    hours, busy = Counter(), set()
    for (store, day, length), w in zip(seats, holders, strict=True):
        if w is not None:
            if (w, day) in busy or not tiny.allowed(plan, w, store, day):
                return None
            busy.add((w, day))
            hours[w] += length
    over = {w: max(0.0, h - (tiny.staff[plan][w][2] or 0)) for w, h in hours.items()}
    return None if any(o > extra[plan, w] for w, o in over.items()) else (len(busy), -sum(over.values()))


def single_steps(seats: list, holders: list, staff: set[int]):
    """Every roster that one step leads to, allowed or not."""
    for i, w in enumerate(holders):
        for x in staff:
            yield [x if k == i else h for k, h in enumerate(holders)]
            for j, v in enumerate(holders) if w is None else ():
                if v is not None and seats[j][1] == seats[i][1]:
                    yield [v if k == i else x if k == j else h for k, h in enumerate(holders)]
        for j, v in enumerate(holders[:i]):
            if w is not None and v is not None:
                yield [v if k == i else w if k == j else h for k, h in enumerate(holders)]


def test_understaffed_spans_equal_a_count_every_half_hour(spark, folder, tiny):
    def short(plan: int, store: str, day: int, hour: float) -> tuple[int, int] | None:
        def on(rows):
            return [r for r in rows if (r.store, r.day) == (store, day) and r.shift_start <= hour < r.shift_end]
        needed = sum(s.headcount for s in on(tiny.slots[plan]))
        present = len({r.worker for r in on(r for r in tiny.roster if r.plan_id == plan)})
        return (needed, present) if present < needed else None

    expected = []
    for plan in PLANS:
        for store, day in sorted({(s.store, s.day) for s in tiny.slots[plan]}):
            for half in range(16, 41):
                now = short(plan, store, day, half / 2)
                if now and expected and expected[-1][:3] == [plan, store, day] and expected[-1][4:] == [half / 2, *now]:
                    expected[-1][4] += 0.5
                elif now:
                    expected.append([plan, store, day, half / 2, half / 2 + 0.5, *now])
    found = sorted(map(list, q.understaffed_spans(spark, folder).collect()))
    assert found == sorted(expected)


def test_stand_ins_equal_a_look_at_every_colleague(spark, folder, tiny):
    booked, busy = Counter(), set()
    for r in tiny.roster:
        booked[r.plan_id, r.worker] += r.shift_hours
        busy.add((r.plan_id, r.worker, r.day))
    rows = {r.assignment_id: r for r in q.stand_in_list(spark, folder).collect()}
    assert len(rows) == len(tiny.roster)
    for r in tiny.roster:
        able = [((hours or 0) - booked[r.plan_id, name], -i, name) for i, (_, _, hours, name) in tiny.staff[r.plan_id].items()
                if (r.plan_id, name, r.day) not in busy and tiny.allowed(r.plan_id, i, r.store, r.day)]
        able = [a for a in able if a[0] >= r.shift_hours]
        most, _, name = max(able, default=(None, None, None))
        assert (rows[r.assignment_id].n_stand_ins, rows[r.assignment_id].stand_in, rows[r.assignment_id].hours_left) == (len(able), name, most)
