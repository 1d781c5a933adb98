"""Filter interactions against a plain run of every order of the filters."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import filter_audit
from tests.llm.tables import ODD, documents, prose

FILTERS = {"s": "n_words < 4", "r": "2 * n_distinct < n_words", "u": "10 * n_capitals > n_code_points",
           "x": "n_symbols > 0", "e": "repeated"}


def plain_measures(text: str | None) -> list[int]:
    words = (text or "").encode().split()
    return [len(words), len(set(words)), sum("A" <= c <= "Z" for c in text or ""), len(text or ""),
            sum(c in "#$%&*|" for c in text or "")]


def measures(texts: list) -> list[list[int]]:
    return [list(map(int, row)) for row in zip(*filter_audit.measure(pa.array(texts, pa.string())).values(), strict=True)]


@given(st.lists(st.none() | st.text("aAbZ é \U0001F600#|\t\n\x0b\x1f", max_size=30), min_size=1, max_size=8))
@settings(max_examples=300, deadline=None)
def test_measures_equal_plain_counts(texts):
    assert measures(texts) == list(map(plain_measures, texts))


def test_words_over_chunks(monkeypatch):
    """Words, texts and code points may lie across the borders of chunks of any size."""
    texts = [prose(1, 200), "é" * 50 + " " + "é" * 50, "", None, "word " * 30, "A" * 300 + " " + "A" * 299 + "B " + "A" * 300]
    for size in (1, 2, 7, 64, 1000):
        monkeypatch.setattr(filter_audit, "CHUNK", size)
        assert measures(texts) == list(map(plain_measures, texts))


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    firsts = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    out = Counter()
    for doc_id, text, part in docs:
        n, distinct, capitals, points, symbols = plain_measures(text)
        fails = {"s": n < 4, "r": 2 * distinct < n, "u": 10 * capitals > points, "x": symbols > 0,
                 "e": doc_id is not None and firsts[text or ""] != doc_id}
        good, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("sruxe")):
            gone = False
            for step, letter in enumerate(order, 1):
                key = (part or "", order, step)
                here = fails[letter] and not gone
                out[(*key, "redundant")] += fails[letter] and gone
                out[(*key, "unique_fails")] += fails[letter] and sum(fails.values()) == 1
                out[(*key, "removed")] += here
                out[(*key, "good_lost")] += here and good == 1
                out[(*key, "toxic_lost")] += here and toxic == 1
                gone |= fails[letter]
                out[(*key, "kept")] += not gone
                out[(part or "", letter, "shapley")] += here
    return out


def test_every_order_equals_a_plain_run(spark):
    rng = random.Random(3)
    texts = [prose(i % 40, rng.randrange(9)) + rng.choice(["", " A", " #", " so so so so so"]) for i in range(90)]
    docs = [(i, t, rng.choice(["en", "fr", None])) for i, t in enumerate(texts)] + [(i, t, "odd") for i, t in ODD]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 90, 2)}
    table = spark.createDataFrame([(i, t, p, 1) for i, t, p in docs], "doc_id long, text string, lang string, fails int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.interactions(filter_audit.measured(table), marks, FILTERS).collect()
    expected = plain_audit(docs, labels)
    assert len(rows) == 4 * 120 * 5
    for row in rows:
        letter = row.filter_order[row.step - 1]
        assert row.shapley == expected[row.part, letter, "shapley"]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert row[name] == expected[row.part, row.filter_order, row.step, name], (row, name)


def test_no_documents(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.measured(documents(spark, [])), marks, FILTERS).count() == 0
