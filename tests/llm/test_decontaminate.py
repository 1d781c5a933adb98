"""Benchmark passages in documents."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import decontaminate, queries
from tests.llm.tables import ODD, documents, edited, prose


def greedy(text: list, item: list, least: int) -> int:
    """Words covered by tiling with the longest free common run, found by trying all places."""
    free, covered = [[True] * len(text), [True] * len(item)], 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free[0][i + n] and free[1][j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < least:
            return covered
        covered += n
        free[0][i:i + n], free[1][j:j + n] = [False] * n, [False] * n


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=25), st.lists(st.integers(1, 3), max_size=15))
def test_tiles_are_common_runs_that_do_not_overlap(text, item):
    found = decontaminate.tiles(np.array(text, np.uint64), np.array(item, np.uint64), 3)
    assert all(text[a:a + n] == item[b:b + n] for a, b, n in found)
    for side in (0, 1):
        places = [p for t in found for p in range(t[side], t[side] + t[2])]
        assert len(places) == len(set(places))
    first = greedy(text, item, 3)
    assert bool(found) == bool(first)
    assert [t[2] for t in found] == sorted((t[2] for t in found), reverse=True)


def test_moved_and_edited_passages_are_found(spark):
    passage = prose(7, 40)
    words = passage.split()
    moved = " ".join(words[20:] + ["between"] * 30 + words[:20])
    texts = {1: f"{prose(1, 300)} {passage} {prose(2, 300)}", 2: moved, 3: edited(passage, 12), 4: prose(3, 500),
             5: passage.upper().replace(" ", ",\n"), 6: " ".join(words[:8]) + " " + prose(4, 100)}
    items = spark.createDataFrame([(1, passage), (2, None), (3, "too short"), (None, passage)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontaminate.contaminated(documents(spark, texts), items).collect()}
    assert found == {1: [1], 2: [1], 3: [1], 5: [1]}


def test_long_runs_of_longer_items_are_found(spark, tmp_path):
    item = prose(8, 400)
    words = item.split()
    texts = {1: f"{prose(1, 50)} {' '.join(words[100:290])} {prose(2, 50)}", 2: " ".join(words[:40]), 3: "nothing shared"}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    assert {i: (r.contaminated, r.item_ids) for i, r in rows.items()} == {1: (True, [1]), 2: (False, []), 3: (False, [])}
    assert rows[1].coverage >= 190 / 400 and 0.1 <= rows[2].coverage < 0.5 and rows[3].coverage == 0


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "word " * 20), (1, "word " * 20)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.contaminated(documents(spark, ODD), items).collect()] == [10]
    assert decontaminate.contaminated(documents(spark, []), items).count() == 0
    assert decontaminate.contaminated(documents(spark, ODD), items.limit(0)).count() == 0


def test_a_phrase_in_all_texts_pairs_no_text_with_every_item(spark):
    """Every item and document opens with one phrase; one document holds half an item besides."""
    phrase = "which of the following is"
    passages = {i: f"{phrase} {prose(100 + i, 35)}" for i in range(30)}
    items = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    texts = {i: f"{phrase} {prose(i, 40)}" for i in range(60)} | {70: " ".join(passages[3].split()[:20])}
    rows = decontaminate.benchmark_overlap(documents(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.longest) for r in rows] == [(70, 3, 0.5, 20)]
