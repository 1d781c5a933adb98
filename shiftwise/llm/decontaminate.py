"""Benchmark passages in documents, found by greedy string tiling.

A seed is a run of five words. Documents that share no seed with the benchmark are
left out by a bitmap of fixed size; the others are joined with the benchmark's
items on exact seeds. For each pair the longest common run of unmarked words is
marked as a tile, again and again, by comparing rolling (Karp-Rabin) hashes. The
tiles may lie in any order, so a passage whose sentences were moved is still
covered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.words import LETTERS, hash_words, slices
from shiftwise.session import run_dir

SEED_WORDS = 5
COVERAGE = 0.5
"""A document holds an item when tiles cover at least this share of the item's words."""
LONG_RUN = 50
"""It also holds an item when one tile has at least so many words, however long the item is."""
BITMAP_BITS = 26

_BASE = np.uint64(0xD6E8FEB86659FD93)


def _rolling(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and powers from which the hash of any run follows."""
    powers = np.multiply.accumulate(np.full(len(words) + 1, _BASE, np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)]), powers


def tiles(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(start in text, start in item, words)`` of two sequences of word hashes, longest first."""
    sides = [(*_rolling(s), np.zeros(len(s) + 1, np.int64)) for s in (text, item)]
    top = max(len(text), len(item)) + 1
    powers = max((s[1] for s in sides), key=len)
    free = [np.ones(len(text), bool), np.ones(len(item), bool)]

    def runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for (sums, _, used), unmarked in zip(sides, free, strict=True):
            np.cumsum(~unmarked, out=used[1:])
            starts = np.flatnonzero(used[length:] == used[:len(used) - length])
            out.append((starts, (sums[starts + length] - sums[starts]) * powers[top - 1 - starts]))
        return out

    def common(length: int) -> bool:
        (_, ours), (_, theirs) = runs(length)
        return bool(np.isin(theirs, ours).any())

    found, longest = [], min(len(text), len(item))
    while longest >= least and common(least):
        low, high = least, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        longest = low
        (starts, ours), (places, theirs) = runs(longest)
        order = np.argsort(ours, kind="stable")
        ours, starts = ours[order], starts[order]
        for place, value in zip(places, theirs, strict=True):
            if not free[1][place:place + longest].all():
                continue
            for start in starts[np.searchsorted(ours, value):np.searchsorted(ours, value, side="right")]:
                if free[0][start:start + longest].all():
                    free[0][start:start + longest] = free[1][place:place + longest] = False
                    found.append((int(start), int(place), longest))
                    break
    return found


def _sequences(kept: np.ndarray | None = None):
    """Map texts to their words and distinct seeds; with a bitmap, only texts with a seed in it."""
    def run(batches):
        for batch in slices(batches):
            words = hash_words(batch.column("text"), LETTERS)
            seeds = words.runs(SEED_WORDS)
            hit = np.ones(len(seeds.hashes), bool)
            if kept is not None:
                bits = seeds.hashes >> np.uint64(64 - BITMAP_BITS)
                hit = kept[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 > 0
            owner = np.searchsorted(seeds.bounds, np.flatnonzero(hit), side="right") - 1
            rows, first = np.unique(owner, return_index=True)
            own = [np.unique(s).view(np.int64) for s in np.split(seeds.hashes[hit], first[1:])] if len(rows) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(own, pa.list_(pa.int64())),
                 pa.array([words.hashes[words.bounds[r]:words.bounds[r + 1]].tobytes() for r in rows], pa.binary())],
                names=["id", "seeds", "words"])
    return run


def _covered(batches):
    for batch in batches:
        found, longest = [], []
        for text, item in zip(batch.column("text_words"), batch.column("item_words"), strict=True):
            item = np.frombuffer(item.as_py(), np.uint64)
            sizes = [t[2] for t in tiles(np.frombuffer(text.as_py(), np.uint64), item)]
            found.append(sum(sizes) / len(item))
            longest.append(max(sizes, default=0))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(found, pa.float64()),
                                          pa.array(longest, pa.int64())],
                                         names=["doc_id", "item_id", "coverage", "longest"])


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit for each leading :data:`BITMAP_BITS` bits that a seed has: 8 MB for a benchmark of any size."""
    lead = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    bytes_ = (seeds.groupBy(F.shiftright(lead, 3).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1, int(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 7))")).alias("bits")))
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for batch in bytes_.toArrow().to_batches():
        out[batch.column("at").to_numpy()] = batch.column("bits").to_numpy()
    return out


def _telling_seeds(items: DataFrame, text_seeds: DataFrame) -> DataFrame:
    """``item, seed`` without each item's commonest seeds, by which every document would meet every item.

    Tiles over half of n words have n / 10 seeds at least, and a long run has
    ``LONG_RUN - SEED_WORDS + 1``. Fewer are left out, so a document that holds an item still shares another
    seed with it. Items that repeat a seed keep all of theirs.
    """
    spare = F.expr(f"IF(size(seeds) = n - {SEED_WORDS - 1}, "
                   f"least(ceil(n * {COVERAGE} / {SEED_WORDS}) - 1, {LONG_RUN - SEED_WORDS}), 0)")
    seeds = (items.withColumn("n", F.length("words") / 8).select("item", spare.alias("spare"), F.explode("seeds").alias("seed")))
    common = seeds.select("seed").distinct().join(text_seeds, "seed").groupBy("seed").agg(F.count("*").alias("n_texts"))
    nth = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n_texts"), "seed"))
    return seeds.join(common, "seed").withColumn("nth", nth).where("nth > spare").select("item", "seed")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, longest`` of every document and item that share a seed.

    ``coverage`` is the share of the item's words under tiles, ``longest`` the words of the longest tile.
    Documents that share only an item's commonest phrases are left out; see :func:`_telling_seeds`.

    Null texts hold nothing, and items of fewer than five words are never found. Rows
    without an id are left out; rows that repeat an id are each compared.
    """
    spark = docs.sparkSession
    folder, schema = run_dir(spark, "decontaminate"), "id long, seeds array<long>, words binary"
    items = (benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id IS NOT NULL").distinct()
             .mapInArrow(_sequences(), schema))
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").withColumn("item", F.xxhash64("id", "words"))
    item_seeds = items.select("item", F.explode("seeds").alias("seed"))
    bits = spark.sparkContext.broadcast(_bitmap(item_seeds))

    def hits(batches):
        return _sequences(bits.value)(batches)

    (docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
     .mapInArrow(hits, schema).write.parquet(f"{folder}/documents"))
    texts = spark.read.parquet(f"{folder}/documents").withColumn("row", F.xxhash64("id", "words"))
    text_seeds = texts.select("row", F.explode("seeds").alias("seed"))
    pairs = text_seeds.join(_telling_seeds(items, text_seeds.select("seed")), "seed").select("row", "item").distinct()
    return (pairs.join(texts.select("row", F.col("id").alias("doc_id"), F.col("words").alias("text_words"))
                       .dropDuplicates(["row"]), "row")
            .join(items.select("item", F.col("id").alias("item_id"), F.col("words").alias("item_words")), "item")
            .mapInArrow(_covered, "doc_id long, item_id long, coverage double, longest long"))


def document_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                     long_run: int = LONG_RUN) -> DataFrame:
    """``doc_id, coverage, item_ids`` of every document that shares a seed with the benchmark.

    ``coverage`` is the best of all items, and ``item_ids`` are those that the document holds, if any.
    """
    held = (F.col("coverage") >= coverage) | (F.col("longest") >= long_run)
    return (benchmark_overlap(docs, benchmark).groupBy("doc_id")
            .agg(F.max("coverage").alias("coverage"),
                 F.sort_array(F.collect_set(F.when(held, F.col("item_id")))).alias("item_ids")))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                 long_run: int = LONG_RUN) -> DataFrame:
    """The rows of :func:`document_overlap` whose documents hold a benchmark item."""
    return document_overlap(docs, benchmark, coverage, long_run).where(F.size("item_ids") > 0)
