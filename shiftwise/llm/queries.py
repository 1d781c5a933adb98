"""The operators of this package applied to whole tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import decontaminate, filter_audit, language, lm_score, mixture, pieces, quality, shards
from shiftwise.llm.exact_dedup import duplicate_groups
from shiftwise.llm.near_dedup import near_duplicates
from shiftwise.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=4)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return duplicate_groups(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with nearly equal bytes, grown from seven.

    The first version of the stored slot map has seven shards. The second is an edit of it
    and moves little more than the slots that the eighth shard takes.
    """
    rows = shards.sized(_table(spark, data_dir, "documents"))
    folder = run_dir(spark, "shards")
    shards.slot_bytes(rows).write.parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots")
    maps = f"{folder}/map"
    shards.store_map(shards.edit_map(slots, shards=7), maps)
    shards.store_map(shards.edit_map(slots, shards=8, before=shards.stored_map(spark, maps)), maps)
    placed = shards.place(rows, shards.stored_map(spark, maps), slots)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def _remainder(divisor: int):
    """Which part of the documents a row belongs to, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Quality weights from the labelled documents; a quarter of all documents is held out."""
    labels = (_table(spark, data_dir, "labels").where(_remainder(4) != 2)
              .select("doc_id", F.col("quality").alias("label")))
    return quality.fit(_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def quality_scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, also of those held out from training."""
    documents = _table(spark, data_dir, "documents")
    return quality.scored(documents, quality_weights(spark, data_dir)).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, with the benchmark items that it holds and its best coverage of any item."""
    documents = _table(spark, data_dir, "documents")
    found = decontaminate.document_overlap(documents, _table(spark, data_dir, "benchmark"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("item_ids") > 0, F.lit(False)).alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every whole document, decoded again as a check."""
    return pieces.encoded(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from the dictionaries."""
    documents = _table(spark, data_dir, "documents")
    content = language.dictionaries(documents.where(_remainder(5) != 0).select("doc_id", "text", "lang"))
    found = language.predicted(documents, content)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("nearest").alias("lang_pred"),
                        "score", F.col("lang").alias("lang_or_undetermined"))


def good_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like good documents than like the whole corpus.

    Labels cover a part of the corpus, so the quality classifier says which documents are
    good. That also spares a join, which would shuffle the text of all documents.
    """
    documents = quality.judged(_table(spark, data_dir, "documents"), quality_weights(spark, data_dir))
    every = lm_score.BACKGROUND + lm_score.WANTED
    return lm_score.compared(documents.select(
        "doc_id", "text", F.when(F.col("accepted"), every + lm_score.TARGET).otherwise(every).alias("uses")))


COMMON_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "repeated",
}
"""When a document fails: too short, too repetitive, too many capitals, markup symbols, or a copy."""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the common filters removes from every language, in every order of the filters."""
    rows = filter_audit.measured(_table(spark, data_dir, "documents"), part="lang")
    return filter_audit.interactions(rows, _table(spark, data_dir, "labels"), COMMON_FILTERS).select(
        "part", "filter_order", F.col("step").cast("int").alias("step"), "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixture.mixed(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs", "part")
