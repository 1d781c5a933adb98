"""Documents and their token counts in flat token files that have no index.

A file is a plain run of little-endian token ids, with one id that ends each document.
Files are read in blocks of fixed size, in parallel; each block reports where it holds
that id. A prefix scan over the blocks then tells each one how many documents ended
before it and where the last one ended, which joins documents that cross blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.session import run_dir

BLOCK_TOKENS = 4_000_000
SCAN_GROUP = 1024
"""Blocks are scanned in groups of this size, then the groups themselves."""


def _separators(width: int, separator: int, block_tokens: int):
    """Map blocks to the positions of the separator in their file."""
    kind = np.dtype(f"<u{width}")

    def run(batches):
        for batch in batches:
            ends = []
            for row in batch.to_pylist():
                # Hadoop writes local paths as file:/..., which Arrow doesn't know.
                store, path = fs.FileSystem.from_uri(row["path"].replace("file:/", "file:///", 1)
                                                     if not row["path"].startswith("file://") else row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block_tokens, row["tokens"] - row["block"] * block_tokens) * width,
                                        row["block"] * block_tokens * width)
                ends.append(np.flatnonzero(np.frombuffer(data, kind) == separator) + row["block"] * block_tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("block"), batch.column("tokens"), pa.array(ends, pa.list_(pa.int64()))],
                names=["path", "block", "tokens", "ends"])
    return run


def _before(blocks: DataFrame) -> DataFrame:
    """Blocks with ``earlier`` (documents that ended before) and ``last`` (where the last of them ended, or -1)."""
    own = blocks.withColumn("n", F.size("ends")).withColumn("end", F.element_at(F.col("ends"), F.expr("if(n > 0, -1, NULL)")))
    own = own.withColumn("part", F.expr(f"block div {SCAN_GROUP}"))
    inside = Window.partitionBy("path", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("path", "part").agg(F.sum("n").alias("n"), F.max("end").alias("end")).select(
        "path", "part", F.sum("n").over(across).alias("n_parts"), F.max("end").over(across).alias("end_parts"))
    zero = F.lit(0)
    return (own.withColumn("n_inside", F.sum("n").over(inside)).withColumn("end_inside", F.max("end").over(inside))
            .join(parts, ["path", "part"])
            .select("path", "block", "tokens", "ends",
                    (F.coalesce("n_inside", zero) + F.coalesce("n_parts", zero)).alias("earlier"),
                    F.coalesce("end_inside", "end_parts", F.lit(-1)).alias("last")))


def document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, number, start, n_tokens`` of every document in the token files of ``folder``.

    ``number`` counts a file's documents from 0, ``start`` is the place of the first token,
    and the separator itself isn't counted. Tokens behind the last separator are one more
    document. An empty file has none. ``width`` is the bytes of a token id; a file whose
    size isn't a multiple of it is an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        "path", F.expr(f"if(length % {width} = 0, length div {width}, "
                       f"raise_error(concat('not whole tokens: ', path)))").alias("tokens"))
    blocks = files.where("tokens > 0").select(
        "path", "tokens", F.explode(F.expr(f"sequence(0, (tokens - 1) div {block_tokens})")).alias("block"))
    found = f"{run_dir(spark, 'token-files')}/separators"
    (blocks.repartition("path", "block").select("path", "block", "tokens")
     .mapInArrow(_separators(width, separator, block_tokens), "path string, block long, tokens long, ends array<long>")
     .write.parquet(found))
    scanned = _before(spark.read.parquet(found))
    is_last = F.expr(f"block = (tokens - 1) div {block_tokens}")
    last = F.coalesce(F.expr("try_element_at(ends, -1)"), "last")
    ends = F.when(is_last & (last < F.col("tokens") - 1), F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))
    spans = F.expr("transform(ends, (e, i) -> struct(if(i = 0, last, ends[i - 1]) + 1 AS start, e AS end))")
    return (scanned.withColumn("ends", ends).select("path", "earlier", F.posexplode(spans).alias("i", "span"))
            .select("path", (F.col("earlier") + F.col("i")).alias("number"), "span.start",
                    (F.col("span.end") - F.col("span.start")).alias("n_tokens")))
