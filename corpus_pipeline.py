"""From raw documents to training tokens, in five stages.

Each stage takes all rows that the one before kept. ``run`` stores every stage's rows
in a new folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.llm import decontaminate, exact_dedup, near_dedup, pieces, quality, queries
from shiftwise.session import run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id isn't in ``dropped``; rows without doc_id stay.

    The ids are stored first, so that Spark knows their size when it plans the join.
    """
    folder = run_dir(docs.sparkSession, "dropped")
    dropped.select("doc_id").distinct().write.parquet(folder)
    return docs.join(docs.sparkSession.read.parquet(folder), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, queries.quality_weights(spark, data_dir))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _without(docs, near_dedup.near_duplicates(docs).where("NOT kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return pieces.encoded(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
