"""Exact duplicates of normalised texts, merged in three stages.

Texts are equal when they are identical without white space. Copies are first
merged inside each input partition (Spark's partial aggregate), then inside salted
groups, then the winners of all salts are merged. So a text that makes up a third
of a table reaches its last task as a few rows. Every stage groups by the digest
and by the whole normalised text, so a digest collision can't merge two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.session import run_dir

WHITE_SPACE = "\t\n\x0b\x0c\r "
SALTS = 16

WINNERS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _merged(docs: DataFrame, row: Column) -> DataFrame:
    """``digest, content, best, copies``: one row per distinct text, with ``row`` of its best document."""
    rank = F.struct(F.length(F.coalesce("text", F.lit(""))).alias("points"), (-F.col("doc_id")).alias("early"))
    content = normalised(F.col("text"))
    salted = (docs.select(rank.alias("rank"), row.alias("row"), content.alias("content"),
                          F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
              .withColumn("digest", F.unhex(F.sha2("content", 256)))
              .groupBy("digest", "content", "salt")
              .agg(F.max(F.struct("rank", "row")).alias("best"), F.count("*").alias("copies")))
    return (salted.groupBy("digest", "content")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, copies, digest`` of every row; only digests meet here, texts have been compared before."""
    winners = _merged(docs, F.col("doc_id")).select(
        "digest", F.octet_length("content").alias("size"), F.col("best.row").alias("keep_id"), "copies")
    rows = docs.select("doc_id", normalised(F.col("text")).alias("content")).select(
        "doc_id", F.unhex(F.sha2("content", 256)).alias("digest"), F.octet_length("content").alias("size"))
    return rows.join(winners, ["digest", "size"]).select("doc_id", "keep_id", "copies", "digest")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points in its original form stays,
    then the smallest doc_id; a row without doc_id stays only if no copy has one.
    Null, empty and blank texts are equal. Rows that repeat a doc_id are each
    returned. Other columns of ``docs`` are not read.
    """
    return _judged(docs.select("doc_id", "text")).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    The merges carry ids alone. The ids of rows that go are stored, so that Spark knows
    their size when it joins them with the documents. Where rows that repeat a doc_id
    have the text that stays, those few are merged whole.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "exact-dedup")
    (_judged(docs.select("doc_id", "text"))
     .groupBy("doc_id", "digest").agg(F.first(F.expr("doc_id <=> keep_id")).alias("stays"), F.count("*").alias("n"))
     .where("NOT stays OR n > 1").write.parquet(folder))
    marked = spark.read.parquet(folder)
    same = docs["doc_id"].eqNullSafe(marked["doc_id"]) & (F.unhex(F.sha2(normalised(docs["text"]), 256)) == marked["digest"])
    single = docs.join(marked, same, "left_anti")
    if marked.where("stays").isEmpty():
        return single
    repeated = docs.join(marked.where("stays"), same, "left_semi")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return single.unionByName(_merged(repeated, F.struct(*columns)).select("best.row.*"))
