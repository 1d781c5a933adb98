"""Row numbers within groups that stay spread out when one group is huge.

``row_number().over(Window.partitionBy(group).orderBy(...))`` sends each group to
a single task, and one plan may hold a large share of all rows. Here the rows
are instead range-partitioned on the full (group, order) key, so a hot group is
cut into many sorted partitions that are numbered in parallel:

1. each partition is sorted and its rows get ``monotonically_increasing_id``,
   which counts up by one inside a partition. These rows are checkpointed to the
   shared checkpoint folder, so the ids are fixed once and survive lost executors;
2. a small table of (partition, group) pieces gives each piece its row count and
   first id; a running sum over the earlier partitions of the same group gives
   the piece's offset. The table has at most ``groups + partitions`` rows;
3. joining it back on (partition, group) turns ids into row numbers. That join
   is keyed by partition too, so a hot group spreads over as many tasks as it
   has partitions.

The sort key is made total by appending every other column, so the numbering
is the same on every run; rows that are equal on every column are interchangeable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.session import shared_dir
from shiftwise.sources.tables import shuffled


def row_numbers(df: DataFrame, group_cols: list[str], order: list[str], name: str,
                descending: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each group of ``group_cols`` by ``order``.

    Same result as ``row_number()`` over ``Window.partitionBy(*group_cols).orderBy(...)``
    when ``order`` is total within a group. Columns of ``order`` listed in
    ``descending`` sort highest first.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Maps have no order; every other column joins the sort key as a tie-break.
    rest = [f.name for f in df.schema.fields
            if f.name not in set(group_cols) | set(order) and f.name != name and "map<" not in f.dataType.simpleString()]
    key = [*group_cols, *[F.desc(c) if c in descending else F.col(c) for c in order], *rest]
    shared_dir(spark)
    # The ids depend on how rows fell into partitions, so they are computed once
    # and stored: both uses below read the same checkpointed rows.
    tagged = (df.repartitionByRange(n, *key).sortWithinPartitions(*key)
              .withColumn("_rn_part", F.spark_partition_id())
              .withColumn("_rn_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pieces = tagged.groupBy("_rn_part", *group_cols).agg(F.count("*").alias("_rn_n"),
                                                         F.min("_rn_id").alias("_rn_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_rn_k{i}" for i in range(len(group_cols))]
    pieces = pieces.select(
        F.col("_rn_part").alias("_rn_p"), *[F.col(g).alias(k) for g, k in zip(group_cols, keys)], "_rn_first",
        F.coalesce(F.sum("_rn_n").over(earlier), F.lit(0)).alias("_rn_offset"))
    # Group keys may be null (floaters have no home store), hence null-safe equality.
    cond = reduce(lambda a, b: a & b, [tagged[g].eqNullSafe(pieces[k]) for g, k in zip(group_cols, keys)],
                  tagged["_rn_part"] == pieces["_rn_p"])
    number = F.col("_rn_offset") + F.col("_rn_id") - F.col("_rn_first") + 1
    return (tagged.join(shuffled(pieces), cond)
            .withColumn(name, number.cast("int"))
            .select(*df.columns, name))
