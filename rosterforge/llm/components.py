"""Connected components of a graph given by its links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest id that each linked node reaches: ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Every round ties each node's larger
    neighbours, then its smaller ones, to the smallest id among them, until all
    links are stars around the smallest ids.  The number of rounds grows with
    the logarithm of the number of nodes.  Both halves of a round are written
    below ``work_dir``, a new folder, so none repeats the work before it.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = f"{work_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema("a bigint, b bigint").parquet(path)

    stars, before = stored(links.select("a", "b").where("a != b")), None
    while True:
        stars = stored(_smaller_to_least(stored(_larger_to_least(stars))))
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.toDF("node", "component")
        before = state


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest ``other`` of each ``node``.

    A node may have a large share of all links.  The minimum is therefore taken
    before the shuffle and joined back, and adaptive execution can deal the
    node's links to several tasks.  It does so only when both sides are shuffled
    for the join, hence a key other than the grouped column.
    """
    key = F.bitwise_not("node")
    least = links.groupBy("node").agg(F.min("other").alias("least")).select(key.alias("key"), "least")
    return links.withColumn("key", key).join(least, "key").select("node", "other", "least")


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest id among it and its neighbours."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    tied = _with_least(links.select(F.inline(ends))).where("other > node")
    return tied.select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Tie each ``a`` and its neighbours, all smaller, to the smallest of them."""
    tied = _with_least(links.toDF("node", "other"))
    ends = F.array(F.struct(F.col("node").alias("a"), F.col("least").alias("b")), F.struct(F.col("other").alias("a"), F.col("least").alias("b")))
    return tied.select(F.inline(ends)).where("a != b").distinct()
