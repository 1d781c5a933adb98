"""Quality, language and language-model scores: held-out accuracy and odd rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from statistics import mean, variance

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from shiftwise.llm import language, lm_score, quality, queries
from tests.llm.tables import ODD, documents, prose


def test_quality_of_documents_held_out_from_training(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality IS NOT NULL")
    rows = queries.quality_scored_documents(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows) > 0


def test_quality_of_odd_rows(spark):
    labelled = documents(spark, ODD).withColumn("label", F.expr("if(doc_id = 10, 0, if(doc_id = 8, 1, NULL))"))
    weights = quality.fit(labelled)
    rows = quality.scored(documents(spark, ODD), weights).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    kept = quality.accepted(documents(spark, ODD), weights, threshold=0.0)
    assert kept.columns == documents(spark, []).columns and kept.count() == len(ODD)
    nothing = quality.fit(labelled.limit(0))
    assert {r.score for r in quality.scored(documents(spark, ODD), nothing).collect()} == {0.5}


def test_quality_weights_equal_updates_one_by_one():
    """Follow-the-regularised-leader with plain numbers, one feature at a time."""
    texts = [(prose(i, 12), i % 2) for i in range(12)] + [("", 1), (prose(3, 12), 0)]
    grams = quality.ngram_buckets(pa.array([t for t, _ in texts]))
    buckets = [grams.hashes[a:b].tolist() for a, b in pairwise(grams.bounds)]
    # Every word and every pair of neighbours counts once for each time it occurs.
    assert [len(b) for b in buckets] == [max(0, 2 * len(t.split()) - 1) for t, _ in texts]
    z, n = Counter(), Counter()

    def weight(i):
        if abs(z[i]) <= quality.L1:
            return 0.0
        return (math.copysign(quality.L1, z[i]) - z[i]) / ((quality.BETA + math.sqrt(n[i])) / quality.ALPHA + quality.L2)

    def chance(own):
        total = sum(weight(i) * quality.SCALE * count / max(len(own), 1) for i, count in Counter(own).items())
        return 1 / (1 + math.exp(-total - weight(0)))

    for _ in range(2):
        for own, (_, label) in zip(buckets, texts, strict=True):
            error = chance(own) - label
            values = {i: quality.SCALE * count / max(len(own), 1) for i, count in Counter(own).items()} | {0: 1.0}
            now = {i: weight(i) for i in values}
            for i, x in values.items():
                grown = n[i] + (error * x) ** 2
                z[i] += error * x - (math.sqrt(grown) - math.sqrt(n[i])) / quality.ALPHA * now[i]
                n[i] = grown
    learned = quality.train([(np.array(own, np.int64), label) for own, (_, label) in zip(buckets, texts, strict=True)], epochs=2)
    assert np.flatnonzero(learned).size > 20
    assert {i: learned[i] for i in n} == pytest.approx({i: weight(i) for i in n}, abs=1e-5)
    assert quality.score(pa.array([t for t, _ in texts]), learned) == pytest.approx([chance(own) for own in buckets], abs=1e-4)


def test_language_equals_compressing_with_each_dictionary(spark):
    content = {lang: prose(seed, 400)[cut:].encode() for lang, seed, cut in (("aa", 1, 0), ("bb", 2, 7), ("cc", 3, 3))}
    texts = {i: prose(i % 5, 40 + i) for i in range(30)} | {40: "y" * 3_000_000 + prose(2, 300)}
    block = language.BLOCK_BYTES

    def plain(text: bytes) -> str:
        totals = {}
        for lang, data in content.items():
            own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=language.LEVEL, dict_data=own, write_content_size=False)
            totals[lang] = sum(len(packer.compress(text[i:i + block])) for i in range(0, len(text), block))
        return min(totals, key=lambda lang: (totals[lang], lang))

    rows = language.predicted(documents(spark, texts), content).collect()
    assert {r.doc_id: r.nearest for r in rows} == {i: plain(t.encode()) for i, t in texts.items()}
    assert {r.nearest for r in rows} == set(content)


def test_language_of_documents_held_out_from_dictionaries(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 0


def test_language_dictionaries_learn_more_than_openings(spark):
    """Texts that open with a long notice in other words still teach their own."""
    docs = documents(spark, {i: "notice " * 60 + prose(i, 600) for i in range(50)})
    learned = language.dictionaries(docs)["en"].decode().split()
    assert learned.count("notice") < 0.5 * len(learned)


def test_language_of_odd_rows(spark):
    content = {"aa": prose(1, 500).encode(), "bb": "zyx wvu qpo jjj kkk".encode() * 20}
    rows = language.predicted(documents(spark, [*ODD, (20, "123 !?"), (21, prose(2, 60))]), content).collect()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert all(by_id[i].nearest == "und" and by_id[i].score == 0 for i in (1, 2, 3, 20))
    assert by_id[21].lang == "aa" and by_id[9].nearest in content
    assert {r.lang for r in language.predicted(documents(spark, ODD), {}).collect()} == {"und"}
    assert language.dictionaries(documents(spark, [])) == {}


def test_model_losses_equal_counts_by_hand(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "LEAST_COUNT", 1)
    docs = documents(spark, [(1, "a b a b"), (2, None)])
    row = next(r for r in lm_score.scored(docs, docs, docs).collect() if r.doc_id == 1)
    # Three vocabulary entries: a, b and all other words. Each of a and b has (2 + 1) / (4 + 3) alone.
    single, weight = 3 / 7, lm_score.WEIGHT
    after_a, after_b = (2 + weight * single) / (2 + weight), (1 + weight * single) / (2 + weight)
    expected = -sum(map(math.log2, (single, after_a, after_b, after_a))) / 4
    assert row.target_loss == pytest.approx(expected, rel=1e-5) and row.difference == 0


def test_language_model_prefers_its_target(spark):
    target = documents(spark, {i: prose(i, 200) for i in range(20)})
    other = documents(spark, {i: " ".join(reversed(sorted(prose(i, 200).split()))) for i in range(20)})
    docs = documents(spark, [*ODD, (30, prose(99, 100)), (31, " ".join(reversed(sorted(prose(98, 100).split()))))])
    rows = lm_score.scored(docs, target, target.unionAll(other)).collect()
    by_id = {r.doc_id: r.difference for r in rows if r.doc_id is not None}
    assert len(rows) == len(ODD) + 2 and by_id[30] < 0 < by_id[31] and by_id[1] == by_id[2] == 0
    assert {r.difference for r in lm_score.scored(docs, target.limit(0), target).collect()} == {0.0}


def test_language_model_tells_good_documents_apart(spark, mid_dir):
    """A good document should score lower than a bad one, also when neither was target text."""
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    found = lm_score.scored(docs, docs.where("quality = 1 AND doc_id % 2 = 0"), docs)
    rows = found.join(docs.select("doc_id", "quality"), "doc_id").where("doc_id % 2 = 1").collect()
    good, bad = ([r.difference for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g < b for g in good for b in bad) >= 0.97 * len(good) * len(bad) > 0


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    """A word seen five times keeps its own counts beside 600,000 other words."""
    rare = [(i, "rare pair") for i in range(5)]
    others = [(i, " ".join(f"w{n}" for n in range(i * 10_000, (i + 1) * 10_000))) for i in range(60)]
    target = documents(spark, rare)
    row = lm_score.scored(documents(spark, rare[:1]), target, documents(spark, rare + others)).first()
    single, weight = (5 + 1) / (10 + 3), lm_score.WEIGHT
    expected = -(math.log2(single) + math.log2((5 + weight * single) / (5 + weight))) / 2
    assert row.target_loss == pytest.approx(expected, rel=1e-5) and row.difference < 0


def test_scores_do_not_tell_which_documents_were_target_text(spark):
    """All documents come from one distribution, and every second one is target text."""
    every = lm_score.BACKGROUND + lm_score.WANTED
    rows = documents(spark, {i: prose(i, 60) for i in range(400)}).withColumn(
        "uses", F.when(F.col("doc_id") % 2 == 0, every + lm_score.TARGET).otherwise(every))
    scores = {r.doc_id: r.difference for r in lm_score.compared(rows).collect()}
    target, others = ([s for i, s in scores.items() if i % 2 == k] for k in (0, 1))
    chance = math.sqrt((variance(target) + variance(others)) / 200)
    assert abs(mean(target) - mean(others)) < 3 * chance and chance < 0.1


def plain_losses(docs: dict, target: set, least: int) -> dict:
    """Both losses of every document from counts over all other documents."""
    words = {i: t.split() for i, t in docs.items()}
    total = Counter(w for ws in words.values() for w in ws)
    words = {i: [w if total[w] >= least else None for w in ws] for i, ws in words.items()}
    known, out = sum(n >= least for n in total.values()), {}
    for i, own in words.items():
        target_size = sum(len(words[j]) for j in target if j != i)
        losses = []
        for model in (target, set(words)):
            rest = [words[j] for j in model if j != i]
            single, pairs = Counter(w for ws in rest for w in ws), Counter(p for ws in rest for p in pairwise(ws))
            scale = target_size / max(sum(map(len, rest)), 1)
            loss = 0.0
            for before, word in zip([0, *own], own, strict=False):
                alone = (single[word] * scale + 1) / (target_size + known + 1)
                loss -= math.log2((pairs[before, word] * scale + lm_score.WEIGHT * alone) / (single[before] * scale + lm_score.WEIGHT))
            losses.append(loss / len(own))
        out[i] = losses
    return out


def test_losses_equal_plain_counts(spark):
    texts = {i: prose(i % 17, 12 + i % 9) + (" only here" if i == 4 else "") for i in range(25)}
    every = lm_score.BACKGROUND + lm_score.WANTED
    rows = documents(spark, texts).withColumn("uses", F.when(F.col("doc_id") < 9, every + lm_score.TARGET).otherwise(every))
    expected = plain_losses(texts, set(range(9)), lm_score.LEAST_COUNT)
    for r in lm_score.compared(rows).collect():
        assert [r.target_loss, r.background_loss] == pytest.approx(expected[r.doc_id], rel=1e-6)
