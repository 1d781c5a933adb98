"""Documents scored by the cross-entropy difference of two n-gram models.

A target model and a background model, matched in order, smoothing, weight of evidence
and vocabulary, give every word a loss; a document's score is the mean difference. Below 0 it reads
more like the target text. A document's own words are taken out of the models that score it, so
the score doesn't tell whether the document was itself target text.

Both models count every word and every pair of neighbours of all of their documents, so
the models grow with the corpus and no machine holds them whole. Documents are stored in
blocks. A block asks for the totals of its distinct words, then of its distinct pairs. The
questions are dealt out by hash, added up, and the totals go back to the blocks that asked.
Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import Words, hash_words, slices
from shiftwise.session import run_dir

LEAST_COUNT = 5
"""Words seen less often in the background share one entry of the vocabulary."""
WEIGHT = 100.0
"""Weight of the one-word model in each two-word probability, in counts."""
BLOCK_WORDS = 1 << 20
"""A block is closed when it has so many words and documents."""
LEAST_RANGES = 1 << 8
RANGE_WORDS = 1 << 20
"""Hashes are dealt out in so many ranges at least, and in more when a range would get more words than this."""

TARGET, BACKGROUND, WANTED = 1, 2, 4
"""What a document is used for: counted in a model, or scored. Uses are added."""

BLOCKS = "block long, n_words long, doc_ids array<long>, uses binary, sizes binary, words binary, places binary"
QUESTIONS = "range long, block long, hashes binary, target binary, background binary"
VOCABULARY = ["known", "target_words", "background_words", "rare_target", "rare_background"]
ANSWERS = "range long, block long, target binary, background binary, " + ", ".join(f"{c} long" for c in VOCABULARY)
SCORED = "doc_id long, n_words long, target_loss double, background_loss double, difference double"


def pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _joined(parts: list[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [f.split(" ") for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                    names=[name for name, _ in fields])


def _blocks(batches):
    """Pack documents into blocks: distinct words, and for each word of the text its place among them."""
    number = TaskContext.get().partitionId() << 32
    parts, size = [], 0

    def block():
        words, places = np.unique(_joined([p[2] for p in parts], np.uint64), return_inverse=True)
        return _table([(number, len(places), [i for p in parts for i in p[0].to_pylist()],
                        pack(_joined([p[1] for p in parts])), pack(_joined([p[3] for p in parts])),
                        _pack_sorted(words), pack(places))], BLOCKS).to_batches()[0]

    for batch in slices(batches):
        words = hash_words(batch.column("text"))
        parts.append((batch.column("doc_id"), batch.column("uses").to_numpy(), words.hashes, words.counts()))
        size += len(words.hashes) + batch.num_rows
        if size >= BLOCK_WORDS:
            yield block()
            number, parts, size = number + 1, [], 0
    if parts:
        yield block()


class Block:
    """A stored block of documents, with the totals of its words once they are known."""

    def __init__(self, row: dict) -> None:
        self.number, self.doc_ids = row["block"], row["doc_ids"]
        self.uses, self.sizes, self.places = (unpack(row[c]) for c in ("uses", "sizes", "places"))
        self.words = _unpack_sorted(row["words"])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    def questions(self, hashes: np.ndarray, places: np.ndarray, sizes: np.ndarray, ranges: int) -> list[tuple]:
        """Sorted ``hashes`` with their counts in both models, cut into ranges; ``sizes`` are places by document."""
        uses = np.repeat(self.uses, sizes)
        counts = [np.bincount(places[uses & use > 0], minlength=len(hashes)) for use in (TARGET, BACKGROUND)]
        owner = hashes >> np.uint64(64 - ranges.bit_length() + 1)
        cuts = np.append(np.flatnonzero(np.diff(owner, prepend=np.uint64(ranges))), len(hashes))
        return [(int(owner[a]), self.number, _pack_sorted(hashes[a:b]), *(pack(c[a:b]) for c in counts))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def pairs(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of neighbours, the place of each pair of the text among them, and pairs by document."""
        words = np.where(known, self.words, np.uint64(0))[self.places]
        pairs = Words(words, self.bounds).runs(2)
        return *np.unique(pairs.hashes, return_inverse=True), pairs.counts()


def _added(least: int):
    """Add up one range of hashes over all blocks and answer each block in the order of its hashes."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [_unpack_sorted(r["hashes"]) for r in rows]
        ends = np.cumsum([len(h) for h in hashes])
        distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = []
        for model in ("target", "background"):
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, places, np.concatenate([unpack(r[model]) for r in rows]))
            sums.append(total)
        rare = sums[1] < least
        vocabulary = [int((~rare).sum()), *(int(s.sum()) for s in sums), *(int(s[rare].sum()) for s in sums)]
        return _table([(r["range"], r["block"], *(pack(s[p]) for s in sums), *(vocabulary if i == 0 else [0] * 5))
                       for i, (r, p) in enumerate(zip(rows, np.split(places, ends[:-1]), strict=True))], ANSWERS)
    return run


def _answers(table: pa.Table) -> np.ndarray:
    """Totals in both models, in the order of the block's hashes."""
    rows = sorted(table.select(["range", "target", "background"]).to_pylist(), key=lambda r: r["range"])
    return np.stack([_joined([unpack(r[model]) for r in rows]) for model in ("target", "background")])


def _own_counts(names: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each of the names of several documents, how often its own document has it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, places, counts = np.unique(owner * (names.max(initial=0) + 1) + names, return_inverse=True, return_counts=True)
    return counts[places]


def _means(block: Block, words: np.ndarray, pairs: np.ndarray, vocabulary: dict, least: int) -> np.ndarray:
    """Mean loss in bits of each document under both models, as if neither had counted that document.

    Both models are scaled to the target's number of words.
    """
    known, full = words[1] >= least, block.sizes > 0
    _, pair_places, pair_sizes = block.pairs(known)
    own = _own_counts(np.where(known, np.arange(len(known)), len(known))[block.places], block.sizes)
    own_pairs = _own_counts(pair_places, pair_sizes)
    follows = np.ones(len(block.places), bool)
    follows[block.bounds[:-1][full]] = False
    target_left = vocabulary["target_words"] - block.sizes * (block.uses & TARGET > 0)
    means = np.zeros((2, len(block.sizes)))
    for row, counts, pair_counts, model, use in zip(means, words, pairs, ("target", "background"), (TARGET, BACKGROUND), strict=True):
        counted = block.uses & use > 0
        total, scale = (np.repeat(v, block.sizes) for v in (
            target_left, target_left / np.maximum(vocabulary[f"{model}_words"] - block.sizes * counted, 1)))
        counts = np.where(known, counts, vocabulary[f"rare_{model}"])[block.places]
        counts = (counts - own * np.repeat(counted, block.sizes)) * scale
        single = (counts + 1) / (total + vocabulary["known"] + 1)
        seen, both = np.zeros((2, len(block.places)))
        seen[1:] = counts[:-1]
        seen[~follows] = 0
        both[follows] = (pair_counts[pair_places] - own_pairs * np.repeat(counted, pair_sizes)) * scale[follows]
        losses = -np.log2((both + WEIGHT * single) / (seen + WEIGHT))
        if full.any():
            row[full] = np.add.reduceat(losses, block.bounds[:-1][full]) / block.sizes[full]
    return means


def compared(texts: DataFrame) -> DataFrame:
    """Scores as in :func:`scored` from one table ``doc_id, text, uses``, in which a document can have several uses.

    A row that is counted and scored is scored without its own counts. Its copies in other rows still count.
    """
    spark, least = texts.sparkSession, LEAST_COUNT
    folder = run_dir(spark, "likeness")
    (texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("uses").cast("long").alias("uses"))
     .mapInArrow(_blocks, BLOCKS).write.parquet(f"{folder}/blocks"))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    ranges = max(LEAST_RANGES, 1 << (n_words // RANGE_WORDS).bit_length())

    def ask_words(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                yield from _table(block.questions(block.words, block.places, block.sizes, ranges), QUESTIONS).to_batches()

    (blocks.mapInArrow(ask_words, QUESTIONS).groupBy("range").applyInArrow(_added(least), ANSWERS)
     .write.parquet(f"{folder}/words"))
    words = spark.read.schema(ANSWERS).parquet(f"{folder}/words")
    vocabulary = {k: v or 0 for k, v in words.agg(*(F.sum(c).alias(c) for c in VOCABULARY)).first().asDict().items()}

    def ask_pairs(stored: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(stored.to_pylist()[0])
        return _table(block.questions(*block.pairs(_answers(answers)[1] >= least), ranges), QUESTIONS)

    def score(stored: pa.Table, answers: pa.Table) -> pa.Table:
        block, of_pairs = Block(stored.to_pylist()[0]), answers.column("of_pairs").to_numpy()
        means = _means(block, *(_answers(answers.filter(pa.array(of_pairs == k))) for k in (0, 1)), vocabulary, least)
        out = pa.table([pa.array(block.doc_ids, pa.int64()), pa.array(block.sizes), *map(pa.array, means),
                        pa.array(means[0] - means[1])],
                       names=["doc_id", "n_words", "target_loss", "background_loss", "difference"])
        return out.filter(pa.array(block.uses & WANTED > 0))

    words = words.select("range", "block", "target", "background")
    pairs = (blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(ask_pairs, QUESTIONS)
             .groupBy("range").applyInArrow(_added(least), ANSWERS).select(words.columns))
    answers = words.withColumn("of_pairs", F.lit(0)).unionAll(pairs.withColumn("of_pairs", F.lit(1)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED)


def scored(docs: DataFrame, target: DataFrame, background: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` for every row of ``docs``, in bits per word.

    ``target`` and ``background`` are tables with a ``text`` column. Null and empty texts
    have no words and a loss and difference of 0. With an empty target every difference is 0.
    """
    counted = [t.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(use).alias("uses"))
               for t, use in ((target, TARGET), (background, BACKGROUND))]
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(WANTED).alias("uses"))
    return compared(wanted.unionAll(counted[0]).unionAll(counted[1]))
