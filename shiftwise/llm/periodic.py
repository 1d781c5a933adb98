"""Runs of repeated words in long texts, such as a sentence or a menu that comes again and again.

A run with period q repeats its first q words. To find all runs, every period is tried at
the points of a grid whose step grows with the period, so that there are about n log n
points for n words. From a point, two queries for the longest common extension say how far
the text goes on repeating itself in each direction.

The queries need no full suffix array. Only suffixes at the places of a difference cover
are sorted. Any two places reach places of the cover together after fewer than
:data:`PERIOD` steps; up to there words are compared, and from there the answer is the
least common prefix of neighbours between the two in sorted order, which a sparse table gives at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import slices, text_buffer

PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
"""Every number below PERIOD is a difference of two of these, modulo PERIOD."""

LEAST_LENGTH, LEAST_REPEATS = 6, 4
"""A run has so many words at least, and so many times its period."""

_NUMBER = np.full(PERIOD, -1)
_NUMBER[COVER] = np.arange(len(COVER))
_STEPS = np.array([[next(d for d in range(PERIOD) if _NUMBER[(a + d) % PERIOD] >= 0 and _NUMBER[(b + d) % PERIOD] >= 0)
                    for b in range(PERIOD)] for a in range(PERIOD)])

RUN = "start: long, length: long, period: long"
FOUND = f"doc_id long, n_words long, runs array<struct<{RUN}>>, collapsed string"


class _LeastBetween:
    """Sparse table: the least value of any stretch of an array, from two overlapping powers of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp(end - first)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][end[own] - (1 << int(k))])
        return out


class CommonExtension:
    """Answers how many words the suffixes at two places have in common."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 0."""
        self.words = np.append(words, np.full(PERIOD, -1, words.dtype))
        places = np.flatnonzero(_NUMBER[np.arange(len(words)) % PERIOD] >= 0)
        order, self.rank = np.arange(len(places)), np.zeros(len(places), np.int64)
        common = np.full(len(places), len(words) + 1, np.int32)
        common[:1] = 0
        tied, depth = np.arange(len(places) if len(places) > 1 else 0), 0
        while len(tied):
            group, own = self.rank[order[tied]], order[tied]
            # Suffixes that agree on some words are told apart by the next word, and from
            # PERIOD words on by the rank of the suffix that follows, which doubles the depth.
            key = self.words[places[own] + depth] if depth < PERIOD else self._ranks(places[own] + depth)
            by = np.lexsort((key, group))
            own, key = own[by], key[by]
            split = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
            fresh = np.flatnonzero(split[1:] & (group[1:] == group[:-1])) + 1
            if depth < PERIOD:
                common[tied[fresh]] = depth
            elif len(fresh):
                a, b = np.sort([key[fresh - 1], key[fresh]], axis=0)
                common[tied[fresh]] = depth + _LeastBetween(common)(a + 1, b + 1)
            order[tied] = own
            self.rank[own] = np.maximum.accumulate(np.where(split, tied, 0))
            alone = split & np.append(split[1:], True)
            tied = tied[~alone]
            depth = depth + 1 if depth < PERIOD else 2 * depth
        self.least = _LeastBetween(common)

    @staticmethod
    def _number(places: np.ndarray) -> np.ndarray:
        """Number of a place of the cover among all such places."""
        return places // PERIOD * len(COVER) + _NUMBER[places % PERIOD]

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words in common from ``a`` and ``b`` on, which differ."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        out, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(PERIOD):
            synchronised = left[steps[left] == k]
            ranks = np.sort([self._ranks(a[synchronised] + k), self._ranks(b[synchronised] + k)], axis=0)
            inside = ranks[0] >= 0
            out[synchronised] = k
            out[synchronised[inside]] += self.least(ranks[0][inside] + 1, ranks[1][inside] + 1)
            left = left[steps[left] > k]
            same = self.words[a[left] + k] == self.words[b[left] + k]
            out[left[~same]] = k
            left = left[same]
            if not len(left):
                break
        return out

    def _ranks(self, places: np.ndarray) -> np.ndarray:
        """Rank of the suffixes at places of the cover, or -1 past the end."""
        ranks = np.full(len(places), -1)
        inside = places < len(self.words) - PERIOD
        ranks[inside] = self.rank[self._number(places[inside])]
        return ranks


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``start, length, period`` of every run, by start and period.

    A run has its smallest period and can't be longer with it. ``words`` are numbers from 0
    and may hold many texts, if no number occurs in two; ``longest`` is then the length of the longest text.
    """
    n, grid = len(words), []
    for period in range(1, (longest or n) // LEAST_REPEATS + 1):
        # The places of a run that equal the place one period later are at least three periods long.
        step = (LEAST_REPEATS - 1) * period
        hits = np.flatnonzero(words[:n - period:step] == words[period::step])
        if len(hits):
            grid.append(np.stack([hits * step, np.full(len(hits), period)]))
    if not grid:
        return np.zeros((0, 3), np.int64)
    at, period = np.concatenate(grid, axis=1)
    ends = at + period + CommonExtension(words)(at, at + period)
    # Read backwards, the word before place i stands at n - i. Places before the first word have nothing in common.
    back, inner = np.zeros(len(at), np.int64), at > 0
    back[inner] = CommonExtension(words[::-1])(n - at[inner], n - at[inner] - period[inner])
    starts = at - back
    long = ends - starts >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * period)
    starts, ends, period = starts[long], ends[long], period[long]
    # A stretch found with several periods is a run with the smallest; the others are its multiples.
    by = np.lexsort((period, ends, starts))
    starts, ends, period = starts[by], ends[by], period[by]
    first = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[:len(starts)]
    runs = np.stack([starts, ends - starts, period], axis=1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Words of all texts as numbers, with one more number after each text. No number occurs in two texts."""
    parts, base = [], 0
    for words in texts:
        table: dict[bytes, int] = {}
        parts.append(np.fromiter((table.setdefault(w, len(table)) for w in words), np.int64, len(words)) + base)
        base += len(table) + 1
        parts.append(np.array([base - 1]))
    return np.concatenate(parts)


def _kept(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Words that no run repeats: all but those after the first period of a run."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in slices(batches):
        data, bounds = text_buffer(batch.column("text"))
        # bytes.split cuts at the same six white-space characters as everywhere in this package.
        texts = [data[a:b].tobytes().split() for a, b in zip(bounds, bounds[1:], strict=False)]
        sizes = np.array([len(t) for t in texts])
        runs = find_runs(_numbered(texts), int(sizes.max()))
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        cuts = np.searchsorted(runs[:, 0], begins)
        own = [runs[a:b] - [begin, 0, 0] for a, b, begin in zip(cuts, cuts[1:], begins, strict=False)]
        collapsed = [b" ".join(words if not len(r) else [words[i] for i in np.flatnonzero(_kept(len(words), r))])
                     for words, r in zip(texts, own, strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.concatenate(own)[:, k]) for k in range(3)], names=["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), lists.cast(kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs (doc_id, text)``.

    ``runs`` lists each run's first word, length and period in words, by start and period.
    ``collapsed`` is the text with the repeats of every run taken out and its words joined by
    one blank. Null and empty texts have no runs and collapse to an empty text. Rows that
    repeat a doc_id are each searched.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_found, FOUND)


# Runs come by start and period, so of equally repetitive ones the first stays.
_BEST = ("aggregate(runs, cast(NULL AS struct<start: long, length: long, period: long>), "
         "(best, r) -> IF(best IS NULL OR r.length * best.period > best.length * r.period, r, best))")
_LINES = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))"


def strongest_runs(found: DataFrame) -> DataFrame:
    """The most repetitive run of every row of :func:`repeated_runs`, with digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down. Of equally
    repetitive runs the first one counts, then the one with the smaller period. Without a
    run, these four columns are null.
    """
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.expr(_BEST).alias("best"),
        F.sha2(F.expr(_LINES), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
