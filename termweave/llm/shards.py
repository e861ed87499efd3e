"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; a row's place in the whole is its fractional rank
``(rank - 0.5) / rows of the source``, so every stretch of that order holds
each source in proportion. The order is cut into shards whose row counts
differ by one at most.

No window spans a source or the table. Rows are ranked inside buckets of the
hash (then of the fractional rank), and a small table of bucket counts gives
each bucket its offset, so a source with most of the rows is spread over
thousands of groups. Null sources form a source of their own. Repeated rows
each get a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.session import new_workspace

BUCKET_BITS = 12
ROW_OVERHEAD = 16  # bytes a stored row takes besides its text


def _offsets(rows: DataFrame, by: list[str], bucket: str) -> DataFrame:
    """Per group and bucket: rows of the group in earlier buckets
    (``before``), and rows of the whole group (``total``)."""
    counts = rows.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    running = group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(*by, bucket, (F.sum("n").over(running) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total"))


def _ranked(rows: DataFrame, by: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 by bucket and ``order``; adds
    ``name`` and ``total``."""
    offsets = _offsets(rows, by, bucket).select(*[F.col(c).alias(f"_{c}") for c in [*by, bucket]], "before", "total")
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*by, bucket).orderBy(*order)))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*by, bucket]]
    joined = local.join(offsets, match)
    return joined.withColumn(name, F.col("before") + F.col("_local") - 1).drop("_local", "before", *[f"_{c}" for c in [*by, bucket]])


def interleave(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (bytes of the text and row overhead),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = new_workspace(spark, "shard-rows")
    docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("draw", F.xxhash64("doc_id", "text_crc32", F.lit(seed))).write.parquet(path)

    rows = spark.read.parquet(path).withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS))
    ties = [F.col("draw"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = _ranked(rows, ["source"], "bucket", ties, "rank")
    placed = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("total")).drop("total", "bucket")
    placed = placed.withColumn("stretch", F.floor(F.col("fraction") * (1 << BUCKET_BITS))).withColumn("table", F.lit(0))
    ordered = _ranked(placed, ["table"], "stretch", [F.col("fraction"), F.col("source"), *ties], "position")
    shard = F.expr(f"position * {int(shards)} div total")
    first = F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")
    )
