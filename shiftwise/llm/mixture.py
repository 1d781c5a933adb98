"""Mixing sources to target weights, exact to the word.

Every document gets a random key from a hash. Within its source, documents are put in the
order of their keys, and running totals of words say where the source's budget ends. A
source whose budget is larger than itself is taken whole as often as it fits, and the rest
comes from the start of its order. The document at the end is cut.

Keys are spread evenly, so equal stretches of keys hold about equal numbers of documents. A
source is sorted in as many stretches as it needs, and each stretch adds up its own words
after the totals of the stretches before it. No source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.session import run_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
STRETCH_ROWS = 5_000
"""Documents that are sorted together, on average."""

_WORD = r"[^\x20\x09-\x0D]+"


def budgets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: each source's share of all words by its weight.

    Sources take the ``weights`` in turn, by code point with null last. A source is taken
    ``most_repeats`` times at most; what it can't fill goes to the others by their weights. One row
    per source is small enough to be sorted in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * most_repeats
    # Sources reach their limit in the order of limit by weight. Each one is judged by what the others before it leave.
    by_limit = Window.orderBy("limit_by_weight", "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    full = F.col("limit_by_weight") * F.col("weight_left") <= F.col("words_left")
    return (totals.withColumn("turn", turn).withColumn("weight", weight).withColumn("most", most)
            .withColumn("limit_by_weight", F.col("most") / F.col("weight"))
            .withColumn("words_left", F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0)))
            .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("full", full)
            .withColumn("level", F.min(F.when(~F.col("full"), F.struct("limit_by_weight", "turn", (
                F.col("words_left") / F.col("weight_left")).alias("level")))).over(every)["level"])
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * F.col("level")).alias("target")))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
          seed: int = 0, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """How many words of every row of ``docs (doc_id, text, source)`` the mix takes.

    Returns ``doc_id, source, size, source_size, target, epochs, part, taken``: the document is taken
    whole ``epochs`` times and then with its first ``part`` words, ``taken`` words in all. Null and empty
    texts have no words. Keys come from doc_id, text and ``seed``, so reruns agree, and rows that are equal in
    both are interchangeable.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixture")
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                 key.alias("key")).write.parquet(f"{folder}/sizes"))
    rows = spark.read.parquet(f"{folder}/sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    sources = (budgets(totals.select("source", "source_size"), weights, most_repeats)
               .join(totals.select(F.col("source").alias("same"), "n_rows"), F.col("source").eqNullSafe(F.col("same")))
               .select(F.col("source").alias("same"), "source_size", "target",
                       F.ceil(F.col("n_rows") / stretch_rows).alias("n_stretches")))
    sources.write.parquet(f"{folder}/sources")
    rows = rows.join(spark.read.parquet(f"{folder}/sources"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    # The key as a number from 0 to 1 says which stretch of its source a document is in.
    place = (F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.col("n_stretches")
    rows = rows.withColumn("stretch", F.least(F.floor(place), F.col("n_stretches") - 1))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("same"), F.col("stretch").alias("here"),
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "stretch").orderBy("key", "doc_id", "size")
    before = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    left = F.round("target") - F.col("epochs") * F.col("source_size") - F.col("offset") - F.col("before")
    return (rows.withColumn("before", before)
            .join(offsets, F.col("source").eqNullSafe(F.col("same")) & (F.col("stretch") == F.col("here")))
            .withColumn("epochs", epochs.cast("long"))
            .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left.cast("long"))))
            .select("doc_id", "source", "size", "source_size", "target", "epochs", "part",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken")))
