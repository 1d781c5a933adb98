"""Document quality by logistic regression over hashed word n-grams.

Words and word pairs are hashed to a fixed number of weights. Training follows the
regularised leader (FTRL-proximal) over a bounded sample of labelled documents;
scoring is the mean weight of a document's n-grams, a sparse dot product that runs
on every task with the broadcast weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import MARKS, Words, hash_words, mix, ranges, slices

BUCKETS = 1 << 18
"""Hashed weights; bucket 0 is the bias."""
TRAINING_DOCS = 12_000
"""About so many labelled documents are used for training, however many there are."""
EPOCHS = 3
THRESHOLD = 0.7

ALPHA, BETA, L1, L2 = 0.5, 0.1, 0.0005, 0.0001
SCALE = 8.0


def ngram_buckets(texts: pa.Array) -> Words:
    """Buckets of each text's words and word pairs. A word that repeats the one before it counts as "again"."""
    words = hash_words(texts, MARKS)
    hashes = words.hashes.copy()
    again = words.hashes[1:] == words.hashes[:-1]
    hashes[1:][again] = 1
    words = Words(hashes, words.bounds)
    pairs = words.runs(2)
    sizes = words.counts() + pairs.counts()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], np.uint64)
    out[ranges(bounds[:-1], words.counts())] = words.hashes
    out[ranges(bounds[:-1] + words.counts(), pairs.counts())] = pairs.hashes
    return Words((mix(out) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32), bounds)


def train(examples: list[tuple[np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal weights from (n-gram buckets, label) pairs, taken in the given order."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    sparse = []
    for buckets, label in examples:
        at, counts = np.unique(buckets, return_counts=True)
        sparse.append((np.append(at, 0), np.append(SCALE * counts / max(len(buckets), 1), 1.0), label))

    def weights(at):
        lead = z[at]
        return np.where(np.abs(lead) > L1,
                        (np.sign(lead) * L1 - lead) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(epochs):
        for at, x, label in sparse:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(np.arange(BUCKETS)).astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the bias alone."""
    grams = ngram_buckets(texts)
    sums, counts = np.zeros(len(texts)), grams.counts()
    full = counts > 0
    if full.any():
        sums[full] = np.add.reduceat(weights[grams.hashes].astype(float), grams.bounds[:-1][full]) / counts[full]
    return 1 / (1 + np.exp(-np.clip(SCALE * sums + weights[0], -30, 30)))


def fit(labelled: DataFrame, sample: int = TRAINING_DOCS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights from ``labelled (doc_id, text, label)``; rows with a null label are ignored.

    The sample takes the documents whose hashed id falls under a share of all, so it is
    the same on every run. N-grams are hashed in parallel; one task then runs the updates.
    Without any labelled row all weights are 0 and every score is 0.5.
    """
    labelled = labelled.where("label IS NOT NULL")
    total = labelled.select("label").count()
    order = F.xxhash64("doc_id", F.lit("order"))
    share = min(1.0, sample / max(total, 1))
    chosen = labelled.where((F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)) <= share)

    def hashed(batches):
        for batch in slices(batches):
            grams = ngram_buckets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(grams.bounds, pa.int32()), pa.array(grams.hashes))],
                names=["place", "label", "buckets"])

    def learn(batches):
        examples = [(buckets.values.to_numpy(), float(label.as_py()))
                    for batch in batches
                    for buckets, label in zip(batch.column("buckets"), batch.column("label"), strict=True)]
        if examples:
            yield pa.RecordBatch.from_arrays([pa.array([train(examples, epochs).tobytes()])], names=["weights"])

    model = (chosen.select(order.alias("place"), F.col("label").cast("double").alias("label"), "text")
             .mapInArrow(hashed, "place long, label double, buckets array<int>")
             .repartition(1).sortWithinPartitions("place", "label").mapInArrow(learn, "weights binary").first())
    return np.frombuffer(model[0], np.float32) if model else np.zeros(BUCKETS, np.float32)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; null texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(batch.column("text"), shared.value))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(score(batch.column("text"), shared.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def judged(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """All rows of ``docs`` with their ``doc_id`` and ``text``, and whether they are ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score(batch.column("text"), shared.value) >= threshold)],
                names=["doc_id", "text", "accepted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, text string, accepted boolean"))
