"""Words and shingles of many texts at once, as 64-bit hashes.

White space is blank, tab, line feed, vertical tab, form feed and carriage return;
only A-Z are lower-cased. Texts are hashed straight from Arrow's buffers, without
making a Python string for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
"""Texts are hashed in slices of about this size; a longer text is a slice of its own."""


@dataclass(frozen=True)
class Alphabet:
    """What counts as a word: a run of bytes of one ``kind`` (0 separates words), hashed by ``value``."""

    kind: np.ndarray
    value: np.ndarray


def _alphabet(lower: bool, marks: int) -> Alphabet:
    kind = np.ones(256, np.int8)
    kind[[b for b in range(33, 127) if not chr(b).isalnum()]] = marks
    kind[[9, 10, 11, 12, 13, 32]] = 0
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[65:91] += np.uint64(32)
    value[kind == 0] = 0
    return Alphabet(kind, value)


PLAIN = _alphabet(lower=True, marks=1)
"""Words between white space, in lower case."""
LETTERS = _alphabet(lower=True, marks=0)
"""As PLAIN, but ASCII punctuation separates words too."""
MARKS = _alphabet(lower=False, marks=2)
"""Runs of punctuation are words of their own, and case is kept."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(n, 1), _BASE, np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` numbers each, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass
class Words:
    """Hashes of all words of a slice of texts; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, size: int) -> Words:
        """Hashes of every ``size`` consecutive words; none for a text with fewer words."""
        counts = np.maximum(self.counts() - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = ranges(self.bounds[:-1], counts)
        out = np.zeros(len(first), np.uint64)
        for k in range(size):
            out = mix(out * _BASE + self.hashes[first + k])
        return Words(out, bounds)

    def shingles(self, size: int) -> Words:
        """As :meth:`runs`, but a text with 1 to ``size - 1`` words has its whole sequence as one shingle."""
        runs, counts = self.runs(size), self.counts()
        short = np.flatnonzero((counts > 0) & (counts < size))
        if not len(short):
            return runs
        whole = np.empty(len(short), np.uint64)
        for i, text in enumerate(short):
            value = np.full(1, counts[text], np.uint64)
            for word in self.hashes[self.bounds[text]:self.bounds[text + 1]]:
                value = mix(value * _BASE + word)
            whole[i] = value[0]
        hashes = np.insert(runs.hashes, runs.bounds[short], whole)
        sizes = np.diff(runs.bounds)
        sizes[short] = 1
        return Words(hashes, np.concatenate([[0], np.cumsum(sizes)]))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, alphabet: Alphabet = PLAIN) -> Words:
    """Hash the words of all texts."""
    data, bounds = text_buffer(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    kind = alphabet.kind[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    begins[cuts] = kind[cuts] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = alphabet.value[data[starts[0]:]] * _powers(int(place.max()) + 1)[place]
    return Words(mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffer(batch.column(column))[1][1:]
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
