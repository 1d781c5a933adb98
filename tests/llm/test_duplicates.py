"""Exact and near duplicates against brute force."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shiftwise.llm import exact_dedup, near_dedup
from shiftwise.llm.components import connected_components
from tests.llm.tables import ODD, documents, edited, prose


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def components(texts: dict, size: int) -> dict:
    """Smallest reachable id by comparing all pairs."""
    sets, found = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 120)
    texts = {i: edited(base, 25 + 7 * i) for i in range(12)} | {20 + i: prose(50 + i, 60) for i in range(10)}
    texts |= {40: texts[25] + " tail", 41: "a b c", 42: "A b  c", 43: None, 44: "", 45: "a b", 46: base, 47: base + " " + prose(3, 100)}
    for size in (4, 5):
        rows = near_dedup.near_duplicates(documents(spark, texts), size=size).collect()
        assert {r.doc_id: r.component_id for r in rows} == components(texts, size)
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t, size)) for i, t in texts.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_clusters_compared_in_blocks_give_the_same_groups(spark, monkeypatch):
    texts = {i: edited(prose(1, 100), 30 + i) for i in range(15)} | {90: prose(2, 100)}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 200)
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts, 5)


def test_pages_with_one_template_are_split_by_what_is_their_own(spark, monkeypatch):
    """Made-up pages share a third of their words; every tenth page has a near copy."""
    template = prose(1, 60)
    texts = {i: f"{template} {prose(100 + i, 120)}" for i in range(40)}
    texts |= {50 + i: texts[i] + " tail" for i in range(0, 40, 10)}
    copies = {i for i, first in components(texts, 5).items() if i != first} | set(range(0, 40, 10))
    cluster = spark.createDataFrame([(i, 0, 6) for i in texts], "node long, component long, blocks long")
    docs = documents(spark, texts).select("doc_id", "text")
    split = near_dedup.split_clusters(docs, cluster, near_dedup.SHINGLE_WORDS, near_dedup.SIMILARITY).collect()
    left = {r.node: r.component for r in split}
    assert copies <= set(left) and len(left) < len(texts) / 2  # a few pages go on alike after the template
    assert all(left[i] == left[50 + i] for i in range(0, 40, 10))
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts, 5)


def test_near_duplicates_of_odd_rows(spark):
    rows = near_dedup.near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert [by_id[i].component_id for i in (1, 2, 3, 4, 5, 8)] == [1, 2, 3, 4, 4, 8]
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_shingle_hashes_do_not_depend_on_neighbours():
    texts = ["a b c d e f", "", "x", None, "c d e f"]
    together = near_dedup.distinct_shingles(near_dedup.hash_words(pa.array(texts)), 4)
    for i, text in enumerate(texts):
        alone = near_dedup.distinct_shingles(near_dedup.hash_words(pa.array([text], pa.string())), 4)
        assert np.array_equal(alone.hashes, together.hashes[together.bounds[i]:together.bounds[i + 1]])


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 60), (60, 50), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40, 60: 40}


def test_exact_duplicates_equal_sql(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == sorted(con.sql(exact_dedup.WINNERS_SQL).fetchall())


def test_exact_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == len(ODD)
    keep = {r.doc_id: (r.keep_id, r.group_size) for r in rows if r.doc_id is not None}
    assert keep[1] == keep[2] == keep[3] == (3, 4)
    assert keep[4] == keep[5] == (4, 3) and keep[8] == (8, 2)
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == docs.select(exact_dedup.normalised(F.col("text"))).distinct().count()
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0
    assert exact_dedup.without_duplicates(documents(spark, [])).count() == 0


def test_rows_that_stay_are_the_winners(spark):
    """Rows that share an id are told apart by their texts; repeated rows leave one."""
    made_up = [(1, "a b"), (2, "a  b"), (3, "c"), (3, "d"), (3, "d "), (4, "d"), (5, "e"), (5, "e"), (None, "f"), (None, "f"), (6, "g")]
    for table in (made_up, [r for r in made_up if r[0] in (1, 2, 6)]):
        best = {}
        for i, text in table:
            key = "".join(text.split())
            best[key] = max(best.get(key, (0, -99, "")), (len(text), -(i or 98), text))
        left = [(r.text, r.doc_id) for r in exact_dedup.without_duplicates(documents(spark, table)).collect()]
        assert sorted(left, key=str) == sorted(((t, None if i == -98 else -i) for _, i, t in best.values()), key=str)
