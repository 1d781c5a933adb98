"""How text filters interact: what each one removes in every order in which they can run.

A finite-state transducer reads the UTF-8 bytes of a text once. Its table says for every
state and byte what that byte counts as: the start of a word, a capital, a symbol or the
rest of a code point. Word spans go into a hash table that compares bytes before it calls
two words equal, which gives the number of distinct words.

Which filters a document fails doesn't depend on their order. So documents are counted by
the set of filters that they fail, and all orders are worked out from these few counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import mix, slices, text_buffer
from shiftwise.session import run_dir

CHUNK = 1 << 20
"""So many bytes are read at once, so memory doesn't grow with the bytes of a long text."""
SHORT = 64
"""Longer words are compared as wholes, shorter ones byte by byte, many words at once."""

GAP, WORD = 0, 1
BEGIN, CAPITAL, REST, SYMBOL = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"

AFTER = np.ones(256, np.uint16)
"""State after a byte. It depends on that byte alone, so all bytes can be stepped at once."""
AFTER[[9, 10, 11, 12, 13, 32]] = GAP

OUTPUT = np.zeros((2, 256), np.uint8)
"""What a byte counts as, by the state before it."""
OUTPUT[GAP, AFTER == WORD] |= BEGIN
OUTPUT[:, ord("A"):ord("Z") + 1] |= CAPITAL
OUTPUT[:, 0x80:0xC0] |= REST
OUTPUT[:, list(SYMBOLS)] |= SYMBOL

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(CHUNK, _BASE, np.uint64))
_VALUES = np.where(AFTER == WORD, np.arange(1, 257), 0).astype(np.uint64)

MEASURES = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]
MEASURED = "doc_id long, part string, " + ", ".join(f"{m} long" for m in MEASURES) + ", digest binary"


def _read(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of every output by text, and the start, length and hash of every word."""
    opens = bounds[:-1][np.diff(bounds) > 0]
    counts = {kind: np.zeros(len(bounds) - 1, np.int64) for kind in (CAPITAL, REST, SYMBOL)}
    starts, lengths, hashes = [], [], []
    for a in range(0, len(data), CHUNK):
        part = data[a:a + CHUNK]
        before = AFTER[data[a - 1:a + len(part) - 1]] if a else np.append(np.uint16(GAP), AFTER[part[:-1]])
        before[opens[np.searchsorted(opens, a):np.searchsorted(opens, a + len(part))] - a] = GAP
        output = OUTPUT.ravel()[(before << 8) + part]
        for kind, total in counts.items():
            total += np.diff(np.searchsorted(np.flatnonzero(output & kind) + a, bounds))
        begins = np.flatnonzero(output & BEGIN)
        # What stands before the first start in this chunk belongs to the last word of the chunk before.
        cuts = begins if len(begins) and begins[0] == 0 else np.append(0, begins)
        place = np.arange(len(part)) - np.repeat(cuts, np.diff(np.append(cuts, len(part))))
        sums = np.add.reduceat(_VALUES[part] * _POWERS[place], cuts)
        sizes = np.add.reduceat(AFTER[part].astype(np.int64), cuts)
        if len(cuts) > len(begins):
            if starts and sizes[0]:
                hashes[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, int(a - starts[-1][-1]), 1 << 64))
                lengths[-1][-1] += sizes[0]
            sums, sizes = sums[1:], sizes[1:]
        if len(begins):
            starts.append(begins + a)
            lengths.append(sizes)
            hashes.append(sums)
    empty = np.zeros(0, np.int64)
    return (counts, np.concatenate([empty, *starts]), np.concatenate([empty, *lengths]),
            mix(np.concatenate([empty.astype(np.uint64), *hashes])))


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans at ``a`` and ``b`` of equal ``lengths`` hold the same bytes."""
    same, rest = np.ones(len(a), bool), np.arange(len(a))
    for k in range(SHORT):
        rest = rest[lengths[rest] > k]
        if not len(rest):
            return same
        differs = data[a[rest] + k] != data[b[rest] + k]
        same[rest[differs]] = False
        rest = rest[~differs]
    for i in rest:
        same[i] = np.array_equal(data[a[i]:a[i] + lengths[i]], data[b[i]:b[i] + lengths[i]])
    return same


def first_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray,
                texts: np.ndarray) -> np.ndarray:
    """True for one span of each distinct word of each text.

    All spans enter an open-addressed table together. Equal words try the same places in
    the same order, so the copies of a word meet at the one that got a place.
    """
    table = np.full(1 << (2 * len(starts)).bit_length(), -1)
    first, left = np.zeros(len(starts), bool), np.arange(len(starts))
    tries = mix(hashes + mix(texts.astype(np.uint64)))
    while len(left):
        places = tries & np.uint64(len(table) - 1)
        free = table[places] < 0
        table[places[free]] = left[free]
        held = table[places]
        first[held[held == left]] = True
        same = (hashes[held] == hashes[left]) & (texts[held] == texts[left]) & (lengths[held] == lengths[left])
        copies = np.flatnonzero(same & (held != left))
        same[copies] = _same_bytes(data, starts[held[copies]], starts[left[copies]], lengths[left[copies]])
        left, tries = left[~same], mix(tries[~same] + np.uint64(1))
    return first


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The :data:`MEASURES` of every text; a null text is an empty one."""
    data, bounds = text_buffer(texts)
    counts, starts, lengths, hashes = _read(data, bounds)
    words = np.diff(np.searchsorted(starts, bounds))
    owner = np.repeat(np.arange(len(words)), words)
    distinct = np.bincount(owner[first_spans(data, starts, lengths, hashes, owner)], minlength=len(words))
    return dict(zip(MEASURES, (words, distinct, counts[CAPITAL], np.diff(bounds) - counts[REST], counts[SYMBOL]),
                    strict=True))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = text_buffer(batch.column("text"))
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), *map(pa.array, measure(batch.column("text")).values()),
             pa.array(digests, pa.binary())], names=["doc_id", "part", *MEASURES, "digest"])


def measured(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id, part``, the :data:`MEASURES` and ``repeated`` for every row of ``docs``.

    ``part`` is the column that splits the report; null is the part ``''``. ``repeated``
    says that a smaller doc_id has the same whole text. Rows that repeat a doc_id are
    measured each, and a row without doc_id neither repeats a text nor is repeated.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "filter-audit")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
     .mapInArrow(_measured, MEASURED).write.parquet(folder))
    rows = spark.read.schema(MEASURED).parquet(folder)
    # Joined by the id of each text's first document, so many copies of one text don't meet in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return (rows.join(firsts, ["doc_id", "digest"], "left")
            .withColumn("repeated", F.col("is_first").isNull() & F.col("doc_id").isNotNull())
            .drop("digest", "is_first"))


def interactions(rows: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """What every filter removes from every part, in every order of the ``filters``.

    ``rows`` come from :func:`measured`. ``filters`` gives each filter a letter and the SQL
    condition on which a document fails. ``labels`` has ``doc_id, quality, toxic``; a
    document labelled twice is good or toxic if one of its labels says so.

    One row per part, order and step, also where nothing is removed: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fails, but was removed before),
    ``unique_fails`` (fails no other filter), ``good_lost`` and ``toxic_lost`` (removed here),
    and ``shapley``: what the filter removes, added up over all orders. Without rows there are no parts.
    """
    bits = {letter: 1 << k for k, letter in enumerate(filters)}
    fails = "|".join(f"IF({condition}, {bits[letter]}, 0)" for letter, condition in filters.items())
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    counts = (rows.select("doc_id", "part", F.expr(fails).alias("fails")).join(marks, "doc_id", "left")
              .groupBy("part", "fails")
              .agg(F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"),
                   F.count_if(F.col("toxic") == 1).alias("toxic")))
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": bits[letter],
              "before": sum(bits[other] for other in order[:k])}
             for order in permutations(filters) for k, letter in enumerate(order)]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    total = {
        "kept": "IF(fails & (own | before) = 0, n, 0)",
        "removed": "IF(fails & own > 0 AND fails & before = 0, n, 0)",
        "redundant": "IF(fails & own > 0 AND fails & before > 0, n, 0)",
        "unique_fails": "IF(fails = own, n, 0)",
        "good_lost": "IF(fails & own > 0 AND fails & before = 0, good, 0)",
        "toxic_lost": "IF(fails & own > 0 AND fails & before = 0, toxic, 0)",
        # Each of the filters that a document fails comes first in an equal share of all orders.
        "shapley": f"IF(fails & own > 0, n * {factorial(len(filters))} div bit_count(fails), 0)",
    }
    return (counts.select("part", "fails", "n", "good", "toxic", F.inline(every))
            .groupBy("part", "filter_order", "step")
            .agg(*(F.expr(f"sum({of})").cast("long").alias(name) for name, of in total.items())))
