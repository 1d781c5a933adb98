"""Runs found by the grid against a plain search over all stretches."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import periodic
from tests.llm.tables import ODD, documents, prose


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, without those that have a smaller one."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((a, n, q) for (a, n), q in found.items())


@given(st.lists(st.integers(0, 1), max_size=60) | st.lists(st.integers(0, 3), max_size=40).flatmap(
    lambda unit: st.integers(1, 9).map(lambda k: [7, *unit * k, 8, *unit[:5] * k])))
@settings(max_examples=300, deadline=None)
def test_runs_equal_a_plain_search(words):
    assert [tuple(r) for r in periodic.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


@pytest.mark.parametrize("period", [1, 2, 31, 57, 400])
def test_long_periodic_text(period):
    rng = random.Random(period)
    words = [rng.randrange(50) for _ in range(700)] + [100 + i % period for i in range(3000)] + [1, 2, 3] * 40
    assert [tuple(r) for r in periodic.find_runs(np.array(words)).tolist()] == plain_runs(words)


def test_common_extension_counts_words():
    rng = random.Random(1)
    words = np.array([rng.randrange(2) for _ in range(300)] * 3 + [5])
    a, b = np.array([(i, j) for i in range(0, 901, 7) for j in range(1, 901, 11) if i != j]).T
    plain = [next(k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b, strict=True)]
    assert periodic.CommonExtension(words)(a, b).tolist() == plain


def test_texts_of_a_table(spark):
    texts = [*ODD, (20, "a b " * 3), (21, "x a\tb  a b a b a b y"), (22, prose(1, 500) + " so on" * 9), (23, "t " * 5)]
    rows = {}
    for row in periodic.strongest_runs(periodic.repeated_runs(documents(spark, texts))).collect():
        rows.setdefault(row.doc_id, []).append(row)
    assert sum(map(len, rows.values())) == len(texts)
    for doc_id, text in texts:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 2000 else [(0, len(words), 1)]
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        expected = (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                    hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
        assert expected in [tuple(r) for r in rows[doc_id]]
    assert periodic.repeated_runs(documents(spark, [])).count() == 0
