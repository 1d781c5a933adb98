"""Seat-filling search for one plan shard, run inside a grouped pandas function.

Rules (see :mod:`shiftwise.operators.audit`): every seat gets a distinct eligible
worker (K1, K2, K3), one seat per worker and day (K4), and a worker's assigned
time stays within capacity (K5). Only K5 ties the days together.

The search fills days one by one. On each day, managers take seats at their
home store first, then floaters take the remaining seats, longest shifts first.
Floaters are ordered by *urgency*: remaining capacity divided by the number of
remaining days they could still work. Workers with hours to spend and few
chances left go first, which spreads capacity over the month. A seat left
open is repaired with short chains:

* hand one of a blocked worker's earlier shifts to someone free that day, so
  the blocked worker has the hours for this seat;
* move a floater who works another seat the same day to this seat, and give
  their seat to a worker free that day.

Every step counts against a fixed budget (never a clock), so a retried task
gives the same answer. Seats that no move can fill stay open, and the caller may
try them again among other workers (:func:`repair_seats`). Proofs of infeasibility
are made beforehand by Spark aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SCALE = 3600  # time is handled in whole seconds


@dataclass
class Seat:
    slot: tuple            # (template_seq, code_seq, day)
    day: int
    store: str
    length: int            # seconds
    worker: int | None = None


@dataclass
class Worker:
    seq: int
    home: str | None
    capacity: int          # seconds
    away: frozenset
    left: int = 0
    busy: dict = field(default_factory=dict)   # day -> Seat
    overtime: int = 0      # seconds beyond capacity; only improve_roster grants them


class Budget:
    def __init__(self, steps: int):
        self.steps = steps

    def spend(self, n: int = 1) -> bool:
        self.steps -= n
        return self.steps >= 0


def _eligible(w: Worker, seat: Seat) -> bool:
    return (w.home is None or w.home == seat.store) and seat.day not in w.away and seat.day not in w.busy


def _take(w: Worker, seat: Seat) -> None:
    seat.worker = w.seq
    w.busy[seat.day] = seat
    w.left -= seat.length


def _release(w: Worker, seat: Seat) -> None:
    seat.worker = None
    del w.busy[seat.day]
    w.left += seat.length


def _fill_day(day: int, seats: list[Seat], workers: list[Worker], chances: dict, managers_by_store: dict) -> None:
    seats = sorted(seats, key=lambda s: (-s.length, s.store, s.slot))
    for seat in seats:
        for w in managers_by_store.get(seat.store, ()):
            if _eligible(w, seat) and w.left >= seat.length:
                _take(w, seat)
                break
    open_seats = [s for s in seats if s.worker is None]
    if not open_seats:
        return
    floaters = [w for w in workers if w.home is None and day not in w.away and day not in w.busy]
    floaters.sort(key=lambda w: (-(w.left / max(1, chances[w.seq])), -w.left, w.seq))
    for seat in open_seats:
        for i, w in enumerate(floaters):
            if w.left >= seat.length:
                _take(w, seat)
                floaters.pop(i)
                break


def _repair(seat: Seat, workers: list[Worker], budget: Budget) -> bool:
    """Try short chains of moves that free a worker for ``seat``."""
    if not budget.spend(len(workers)):
        return False
    blocked = [w for w in workers if _eligible(w, seat)]
    for w in blocked:
        if w.left >= seat.length:
            _take(w, seat)
            return True
    # Chain 1: a free-but-short worker hands an earlier shift to someone else.
    for w in blocked:
        need = seat.length - w.left
        for other_day, other in sorted(w.busy.items()):
            if not budget.spend():
                return False
            if other.length < need:
                continue
            if not budget.spend(len(workers)):
                return False
            for x in workers:
                if x is w or not _eligible(x, other) or x.left < other.length:
                    continue
                _release(w, other)
                _take(x, other)
                _take(w, seat)
                return True
    # Chain 2: a floater working another seat today moves here; a free worker takes their seat.
    for w in workers:
        other = w.busy.get(seat.day)
        if other is None or w.home is not None or w.left + other.length < seat.length:
            continue
        if not budget.spend(len(workers)):
            return False
        for x in workers:
            if x is w or not _eligible(x, other) or x.left < other.length:
                continue
            _release(w, other)
            _take(x, other)
            _take(w, seat)
            return True
    return False


def _attempt(seats: list[Seat], workers: list[Worker], day_order: list[int], budget: Budget) -> int:
    """Fill the days in the given order from an empty month; returns how many seats stay open."""
    for w in workers:
        w.left = w.capacity
        w.busy = {}
    for s in seats:
        s.worker = None
    by_day: dict[int, list[Seat]] = {}
    for s in seats:
        by_day.setdefault(s.day, []).append(s)
    stores_by_day = {d: {s.store for s in ss} for d, ss in by_day.items()}
    chances = {}
    for w in workers:
        chances[w.seq] = sum(1 for d in day_order if d not in w.away
                             and (w.home is None or w.home in stores_by_day[d]))
    managers_by_store: dict[str, list[Worker]] = {}
    for w in workers:
        if w.home is not None:
            managers_by_store.setdefault(w.home, []).append(w)
    n_open = 0
    for d in day_order:
        budget.spend(len(by_day[d]) + len(workers))
        _fill_day(d, by_day[d], workers, chances, managers_by_store)
        for w in workers:
            if d not in w.away and (w.home is None or w.home in stores_by_day[d]):
                chances[w.seq] -= 1
        n_open += sum(seat.worker is None and not _repair(seat, workers, budget) for seat in by_day[d])
    return n_open


def fill_seats(seats: list[Seat], workers: list[Worker], steps: int = 2_000_000) -> bool:
    """Fill the seats from an empty month and keep the best of a few orders of days.

    Seats carry their worker afterwards, or None. True if none stays open.
    """
    if not seats:
        return True
    days = sorted({s.day for s in seats})
    seat_count = {d: 0 for d in days}
    for s in seats:
        seat_count[s.day] += 1
    free = {d: sum(1 for w in workers if d not in w.away) for d in days}
    scarce_first = sorted(days, key=lambda d: (-(seat_count[d] / max(1, free[d])), d))
    budget = Budget(steps)
    fewest, best = len(seats) + 1, []
    for order in (days, scarce_first, list(reversed(days))):
        n_open = _attempt(seats, workers, order, budget)
        if n_open < fewest:
            fewest, best = n_open, [s.worker for s in seats]
        if not n_open or budget.steps <= 0:
            break
    for seat, worker in zip(seats, best, strict=True):
        seat.worker = worker
    return not fewest


def repair_seats(seats: list[Seat], workers: list[Worker], steps: int = 2_000_000) -> bool:
    """Fill open seats while the other seats keep a worker, though maybe another one."""
    by_seq = {w.seq: w for w in workers}
    for w in workers:
        w.left = w.capacity
    for seat in seats:
        if seat.worker is not None:
            _take(by_seq[seat.worker], seat)
    budget = Budget(steps)
    left = [not _repair(seat, workers, budget) for seat in seats if seat.worker is None]
    return not any(left)


def take_open_seats(seats: list[Seat], workers: list[Worker]) -> None:
    """Let workers take open seats until no worker could take another one.

    Seats that have a worker keep them. Each open seat goes to the worker with most time
    left, managers first. Taking a seat never frees anyone, so one pass is enough.
    """
    by_seq = {w.seq: w for w in workers}
    for w in workers:
        w.left, w.busy = w.capacity, {}
    for seat in seats:
        if seat.worker is not None:
            _take(by_seq[seat.worker], seat)
    for seat in seats:
        if seat.worker is None:
            able = [w for w in workers if w.left >= seat.length and _eligible(w, seat)]
            if able:
                _take(max(able, key=lambda w: (w.home is not None, w.left, -w.seq)), seat)


def improve_roster(seats: list[Seat], workers: list[Worker]) -> None:
    """Fill more seats, with overtime if need be, and then save overtime.

    Afterwards no single step does either: a worker takes an open seat, if need be passing
    their seat of that day to a colleague; a seat passes to another worker; two workers
    exchange seats. Every step fills a seat or saves overtime, so this ends.
    """
    by_seq = {w.seq: w for w in workers}
    for w in workers:
        w.left, w.busy = w.capacity, {}
    by_day: dict[int, list[Seat]] = {}
    for seat in sorted(seats, key=lambda s: (s.day, s.length, s.store, s.slot)):
        by_day.setdefault(seat.day, []).append(seat)
        if seat.worker is not None:
            _take(by_seq[seat.worker], seat)
    better = True
    while better:
        better = False
        for overtime in (False, True):
            for today in by_day.values():
                better |= _fill_more(today, by_seq, overtime)
        for w in workers:
            while w.left < 0 and _relieve(w, workers):
                better = True


def _fill_more(today: list[Seat], by_seq: dict[int, Worker], overtime: bool) -> bool:
    """Fill open seats of one day; True if any was filled."""
    def room(w: Worker) -> int:
        return w.left + w.overtime * overtime

    def most_room() -> dict[str | None, Worker]:
        """The free worker with most room, among floaters and among each store's managers."""
        most: dict[str | None, Worker] = {}
        for w in by_seq.values():
            if day not in w.away and day not in w.busy and (w.home not in most or room(w) > room(most[w.home])):
                most[w.home] = w
        return most

    def taker(seat: Seat) -> Worker | None:
        able = [most[home] for home in (seat.store, None) if home in most and room(most[home]) >= seat.length]
        return able[0] if able else None

    day, filled = today[0].day, False
    most = most_room()
    for seat in today:
        if seat.worker is not None or not most:
            continue
        free = taker(seat)
        if free is None:
            for other in today:
                w = by_seq.get(other.worker)
                if (w is not None and w.home in (None, seat.store) and room(w) + other.length >= seat.length
                        and (free := taker(other)) is not None):
                    _release(w, other)
                    _take(free, other)
                    _take(w, seat)
                    break
        else:
            _take(free, seat)
        if seat.worker is not None:
            filled, most = True, most_room()
    return filled


def _relieve(w: Worker, workers: list[Worker]) -> bool:
    """Pass a seat of ``w`` to a colleague, or exchange it for a shorter one, if that saves overtime."""
    for x in workers:
        if x.left <= 0:
            continue
        for seat in w.busy.values():
            if x.home not in (None, seat.store) or seat.day in x.away:
                continue
            same_day = x.busy.get(seat.day)
            for other in (same_day,) if same_day else (None, *x.busy.values()):
                if other and (w.home not in (None, other.store) or other.day in w.away
                              or (other.day in w.busy and other is not same_day)):
                    continue
                time = seat.length - (other.length if other else 0)
                if 0 < time <= x.left + x.overtime and min(time, -w.left) > time - x.left:
                    _release(w, seat)
                    if other:
                        _release(x, other)
                        _take(w, other)
                    _take(x, seat)
                    return True
    return False
