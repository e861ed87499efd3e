"""Connected components of a graph given as links.

Alternating star steps: the large step links every neighbour above a node to
the smallest node around it, the small step does so for those below. Each
round shortens all paths at once, and the links end as stars around the
smallest node of each component. Links stay in tables; a node with any number
of links is reduced by aggregation and joined back, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.session import new_workspace


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link of ``node`` with ``least``, the smallest node around it."""
    least = links.groupBy(F.col("node").alias("at")).agg(F.min("other").alias("least"))
    return links.join(least, F.col("node") == F.col("at")).select("node", "other", F.least("least", "node").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    small = _to_smallest(large)
    ends = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return ends.filter("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of ``links`` (two columns of one type) that is not itself a root.

    Each round is written to the work folder, so that a lost executor repeats
    one round at most.
    """
    spark = links.sparkSession
    first, second = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).filter("node > other").distinct()
    before = None
    while True:
        path = new_workspace(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == before:
            return links.withColumnRenamed("other", "root")
        before = state
        links = _round(links)
