"""Connected components of a link table, as Spark jobs.

Alternates two steps that point every node at smaller neighbours until each
component is a star around its smallest node. A node with very many links is
never gathered: its smallest neighbour is an aggregate with partial sums, and the
join back to its links can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.session import shared_dir


def _towards_smallest(links: DataFrame, keep: str) -> DataFrame:
    """For links (v, u): the smallest of v and its u, linked to each u that ``keep`` names."""
    least = links.groupBy("v").agg(F.min(F.least("u", "v")).alias("m"))
    return links.join(least, "v").where(keep).select(F.col("u").alias("v"), F.col("m").alias("u"))


def _stored(links: DataFrame) -> DataFrame:
    return links.where("v <> u").distinct().checkpoint()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has links (v, u) to one smaller node at most, and none if others link to it."""
    ends = links.select(F.col("v").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("u").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Null ends and links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    links = _stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                    .where("v IS NOT NULL AND u IS NOT NULL"))
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = _towards_smallest(both, "u > v").where("v <> u").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        links = _stored(large.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                        .unionByName(least.select("v", F.col("m").alias("u"))))
    nodes = links.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.unionByName(links.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
