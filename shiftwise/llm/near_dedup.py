"""Near-duplicate groups by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least :data:`SIMILARITY`. Documents with equal sets first become
one class. Each class gets two small collections of half keys, each half key made
of a few minimum hashes; every pair of a left and a right half key is the key of
one hash table. So 32 minimum hashes give 64 tables of four hashes each, where
plain banding would need 256.

Classes that meet in a table are only candidates. Candidates are gathered to
clusters, and every link inside a cluster is confirmed on full shingle sets. Pages
that share a template can form a large cluster without being near copies, so large
clusters are first split by the shingles that are rare in them (:func:`split_clusters`). A
link is skipped only when its two ends are known to be connected already, so
thousands of near copies of one text need few comparisons and give few rows.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.components import connected_components
from shiftwise.llm.words import Words, hash_words, mix, ranges, slices
from shiftwise.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = (80, 100)
HALF_KEYS = 8
HASHES_PER_HALF = 2
BLOCK_SHINGLES = 1_500_000
"""Clusters with more shingles are compared block by block."""
BROADCAST_IDS = 2_000_000
"""Up to so many ids of candidates (16 MB) go to every executor, so that other texts need not be shuffled."""

_FACTORS = mix(np.arange(1, 2 * HALF_KEYS * HASHES_PER_HALF + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_high long, set_low long, left array<long>, right array<long>"


def distinct_shingles(words: Words, size: int) -> Words:
    """Each text's shingles without repeats, in rising order."""
    shingles = words.shingles(size)
    owner = np.repeat(np.arange(len(shingles.bounds) - 1), shingles.counts())
    order = np.lexsort((shingles.hashes, owner))
    hashes, owner = shingles.hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(shingles.bounds))))


def half_keys(sets: Words) -> np.ndarray:
    """One row per non-empty set: left half keys, then right ones, each of a few minimum hashes."""
    starts = sets.bounds[:-1][sets.counts() > 0]
    keys = np.zeros((len(starts), 2 * HALF_KEYS), np.uint64)
    for i, factor in enumerate(_FACTORS if len(starts) else ()):
        least = np.minimum.reduceat(sets.hashes * factor, starts)
        keys[:, i // HASHES_PER_HALF] = mix(keys[:, i // HASHES_PER_HALF] + least)
    return keys.view(np.int64)


def _sketches(size: int):
    def run(batches):
        for batch in slices(batches):
            sets = distinct_shingles(hash_words(batch.column("text")), size)
            full = sets.counts() > 0
            keys = np.zeros((batch.num_rows, 2 * HALF_KEYS), np.int64)
            keys[full] = half_keys(sets)
            digest = np.zeros((2, batch.num_rows), np.uint64)
            for row, salt in zip(digest, (1, 2), strict=True):
                if full.any():
                    row[full] = np.add.reduceat(mix(sets.hashes + np.uint64(salt)), sets.bounds[:-1][full])
            ends = np.arange(0, HALF_KEYS * batch.num_rows + 1, HALF_KEYS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.counts()), *map(pa.array, digest.view(np.int64)),
                 *(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(half).ravel()))
                   for half in (keys[:, :HALF_KEYS], keys[:, HALF_KEYS:]))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "left", "right"])
    return run


def linked_groups(sets: list[np.ndarray], similarity: tuple[int, int] = SIMILARITY) -> np.ndarray:
    """A group number for each set; sets share it when a chain of links connects them.

    A set of n shingles can only be linked with sets that share one of its rarest
    n - ceil(similarity * n) + 1 shingles, so only those are compared.
    """
    part, whole = similarity
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    seen, group = defaultdict(list), np.arange(len(sets))
    marked = np.zeros(len(counts), bool)
    for i in np.argsort(sizes, kind="stable"):
        own = flat[bounds[i]:bounds[i + 1]]
        rare = own[np.lexsort((own, counts[own]))][:len(own) - -(-part * len(own) // whole) + 1]
        rare = [seen[s] for s in rare[counts[rare] > 1].tolist()]
        marked[own] = True
        for others in rare:
            at, step = len(others), 16
            while at > 0:
                near = np.array(others[max(0, at - step):at])
                at, step = at - step, step * 4
                near = near[(group[near] != group[i]) & (whole * sizes[near] >= part * sizes[i])]
                if not len(near):
                    continue
                lengths = sizes[near]
                starts = np.cumsum(lengths) - lengths
                shared = np.add.reduceat(marked[flat[ranges(bounds[near], lengths)]].astype(np.int64), starts)
                for j in near[whole * shared >= part * (lengths + len(own) - shared)]:
                    group[group == group[j]] = group[i]
        marked[own] = False
        for others in rare:
            others.append(int(i))
    return group


def _common_shingles(size: int):
    """Shingles that texts of one cluster share, with their number of texts."""
    def run(table: pa.Table) -> pa.Table:
        hashes = [distinct_shingles(hash_words(batch.column("text")), size).hashes for batch in slices(iter(table.to_batches()))]
        common, counts = np.unique(np.concatenate(hashes), return_counts=True)
        shared = counts > 1
        return pa.table({"component": table.column("component")[:1], "common": pa.array([common[shared].view(np.int64)], pa.list_(pa.int64())),
                         "counts": pa.array([counts[shared]], pa.list_(pa.int64()))})
    return run


def _rare_shingles(size: int, similarity: tuple[int, int]):
    """Of each text, the rarest shingles: a linked text must share at least one of them."""
    part, whole = similarity

    def run(texts: pa.Table, cluster: pa.Table) -> pa.Table:
        common, counts = (np.concatenate([np.asarray(cluster.column(name).combine_chunks().flatten()), [0]]).astype(np.int64)
                          for name in ("common", "counts"))
        common = common.view(np.uint64)
        found = []
        for batch in slices(iter(texts.to_batches())):
            sets = distinct_shingles(hash_words(batch.column("text")), size)
            place = np.searchsorted(common[:-1], sets.hashes)
            seen = np.where(common[place] == sets.hashes, counts[place], 0)
            owner = np.repeat(np.arange(batch.num_rows), sets.counts())
            order = np.lexsort((sets.hashes, seen, owner))
            needed = sets.counts() - -(-part * sets.counts() // whole) + 1
            first = order[ranges(sets.bounds[:-1], np.minimum(needed, sets.counts()))]
            found.append(pa.table({"doc_id": batch.column("doc_id").take(pa.array(owner[first])),
                                   "shingle": sets.hashes[first].view(np.int64)}))
        return pa.concat_tables(found) if found else pa.table({"doc_id": pa.array([], pa.int64()), "shingle": pa.array([], pa.int64())})
    return run


def _meeting(keys: DataFrame) -> DataFrame:
    """Clusters ``(node, component)`` of documents that share a ``key``, also over others."""
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    candidates = keys.join(heads.where("head < last").select("key", "head"), "key").where("doc_id <> head")
    return connected_components(candidates.select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def split_clusters(texts: DataFrame, members: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """Split clusters ``(node, component, blocks)`` without parting linked documents: ``(node, component)``.

    Linked documents share one of their rarest shingles, in whichever order shingles are
    ranked. So one block of a cluster is enough to tell its common shingles. Documents that
    share no rare shingle are linked with nothing and left out.
    """
    spark = texts.sparkSession
    folder = run_dir(spark, "near-dedup-split")
    dealt = texts.join(members.select(F.col("node").alias("doc_id"), "component", "blocks",
                                      F.expr("pmod(xxhash64(node), blocks)").alias("block")), "doc_id")
    # A block may be empty by chance, so the first one that isn't is taken.
    first = members.groupBy("component").agg(F.min(F.expr("pmod(xxhash64(node), blocks)")).alias("block"))
    common = (dealt.join(first, ["component", "block"]).groupBy("component")
              .applyInArrow(_common_shingles(size), "component long, common array<long>, counts array<long>"))
    everywhere = (common.join(members.select("component", "blocks").distinct(), "component")
                  .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))))
    (dealt.groupBy("component", "block").cogroup(everywhere.groupBy("component", "block"))
     .applyInArrow(_rare_shingles(size, similarity), "doc_id long, shingle long").write.parquet(folder))
    return _meeting(spark.read.parquet(folder).withColumnRenamed("shingle", "key"))


def _confirm(size: int, similarity: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in slices(iter(table.to_batches())):
            own = distinct_shingles(hash_words(batch.column("text")), size)
            ids += batch.column("doc_id").to_pylist()
            sets += np.split(own.hashes, own.bounds[1:-1])
        _, group = np.unique(linked_groups(sets, similarity), return_inverse=True)
        ids, least = np.array(ids), np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        linked = ids > least[group]
        return pa.table({"a": ids[linked], "b": least[group][linked]})
    return run


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks
    that document. A text without words (null, empty or blank) has no shingles and
    is linked with nothing. Rows that share a doc_id count as one document; a row
    without doc_id takes the component of texts with the same shingles, and stays
    if there are none. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = run_dir(spark, "near-dedup")
    texts.mapInArrow(_sketches(size), SKETCH).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    same_set = ["n_shingles", "set_high", "set_low"]

    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
               .agg(F.min_by(F.struct("doc_id", "left", "right"), "doc_id").alias("first"))
               .select(*same_set, "first.*"))
    keys = (classes.select("doc_id", "right", F.posexplode("left").alias("i", "l"))
            .select("doc_id", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("doc_id", F.xxhash64("i", "j", "l", "r").alias("key")))
    sizes = classes.select(F.col("doc_id").alias("node"), "n_shingles")

    def in_blocks(clusters: DataFrame, name: str) -> DataFrame:
        """Members of each cluster, with the number of blocks that it fills."""
        members = clusters.join(sizes, "node")
        blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
        members.join(blocks, "component").select("node", "component", "blocks").write.parquet(f"{folder}-{name}")
        return spark.read.parquet(f"{folder}-{name}")

    members = in_blocks(_meeting(keys), "clusters")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        members = members.where("blocks = 1").unionByName(in_blocks(split_clusters(texts, large, size, similarity), "split"))
    if members.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(members.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    dealt = (members
             .withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
             .select(F.col("node").alias("doc_id"), "component", "own",
                     F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select("doc_id", "component", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    links = (texts.join(dealt, "doc_id").groupBy("component", "low", "high")
             .applyInArrow(_confirm(size, similarity), "a long, b long"))
    components = connected_components(links)

    found = (classes.select(*same_set, F.col("doc_id").alias("node"))
             .join(components, "node", "left")
             .select(*same_set, F.coalesce("component", "node").alias("component")))
    return (sketches.select("doc_id", *same_set).join(found, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
