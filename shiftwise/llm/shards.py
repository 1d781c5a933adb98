"""Balanced shards through a fixed set of virtual slots.

A document's slot is a hash of its id. Slots never change, so only the small
slot-to-shard map decides where rows lie. The map comes from the bytes in each
slot, is stored in versions, and is edited rather than rebuilt when shards are
added or sizes drift: slots stay where they are as long as their shard has room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP = "version int, virtual_slot int, shard int, bytes long"


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot``; a null text has no bytes, and each row counts one more."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_bytes(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, rows`` of every slot, empty ones too."""
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_map(slots: DataFrame, shards: int, before: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map, as :data:`MAP`, for the bytes in ``slots``.

    Slots of ``before`` keep their shard while its total stays within an equal share,
    largest slots first. All others go, largest first, to the shard with the fewest
    bytes. The fold runs over one row per slot, a fixed number. Equal sizes go by slot number,
    and without any documents every slot still gets a shard.
    """
    if before is None:
        placed = slots.select("virtual_slot", "bytes", F.lit(-1).alias("shard"), F.lit(0).alias("version"))
    else:
        placed = slots.select("virtual_slot", "bytes").join(
            before.select("virtual_slot", "shard", "version"), "virtual_slot")
    filling = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = placed.agg((F.sum("bytes") / shards).alias("share"))
    kept = (placed.withColumn("filled", F.sum("bytes").over(filling)).join(F.broadcast(share))
            .withColumn("stays", F.expr(f"shard BETWEEN 0 AND {shards - 1} AND filled <= share")))
    return kept.groupBy().agg(
        F.max("version").alias("version"),
        F.expr("collect_list(struct(virtual_slot, shard, bytes)) FILTER (WHERE stays)").alias("staying"),
        F.expr("sort_array(collect_list(struct(bytes, virtual_slot)) FILTER (WHERE NOT stays), false)").alias("moving"),
    ).withColumn("loads", F.expr(f"""
        transform(sequence(0, {shards - 1}), s -> struct(
            aggregate(filter(staying, x -> x.shard = s), 0L, (sum, x) -> sum + x.bytes) AS load, s AS shard))
    """)).withColumn("moved", F.expr("""
        aggregate(moving,
            struct(loads AS loads, cast(array() AS array<struct<virtual_slot: int, shard: int, bytes: bigint>>) AS out),
            (state, x) -> struct(
                transform(state.loads, l -> struct(
                    l.load + if(l.shard = array_min(state.loads).shard, x.bytes, 0L) AS load, l.shard AS shard)) AS loads,
                array_append(state.out, struct(
                    x.virtual_slot AS virtual_slot, array_min(state.loads).shard AS shard, x.bytes AS bytes)) AS out)).out
    """)).select((F.col("version") + 1).alias("version"), F.explode(F.concat("staying", "moved")).alias("s")).select(
        "version", "s.virtual_slot", "s.shard", "s.bytes")


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored maps; earlier versions stay readable."""
    slot_map.write.mode("append").parquet(path)


def stored_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the newest by default."""
    maps = spark.read.schema(MAP).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version)


def place(rows: DataFrame, slot_map: DataFrame, slots: DataFrame) -> DataFrame:
    """Each row of :func:`sized` with its ``shard`` and its ``position`` there, from 0 without gaps.

    Rows are numbered inside their slot; a slot begins after the slots before it in the same shard.
    Repeated rows each get a position of their own, and rows without doc_id share one slot.
    """
    begins = Window.partitionBy("shard").orderBy("virtual_slot")
    offsets = slot_map.join(slots.select("virtual_slot", "rows"), "virtual_slot").select(
        "virtual_slot", "shard", (F.sum("rows").over(begins) - F.col("rows")).alias("begin"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("number", F.row_number().over(within)).join(F.broadcast(offsets), "virtual_slot")
            .withColumn("position", F.col("begin") + F.col("number") - 1).drop("begin", "number"))
