"""A folder that holds an index as parts, published atomically.

Layout under the index folder::

    parts/<part>/doc_counts/   source, d             (additive over parts)
    parts/<part>/doc_freq/     term, df, bucket      (additive over parts)
    parts/<part>/term_freq/    doc_id, term, tf, bucket
    parts/<part>/status/       per-document status   (optional)
    _committed/<part>          marker, written last

A part is a batch segment (``b<batch id>``) or a compacted snapshot
(``c<batch id>``) that replaces every segment up to that batch. Readers list
the markers once and read only the parts they name, so D, DF and TF always
come from the same set of parts; a part without its marker is invisible.
Rewriting a part (a replayed batch) overwrites its folders before its marker
is written again.

The term tables are partitioned by ``bucket = pmod(xxhash64(term), buckets)``
so a search for a few terms reads only their buckets: the bucket is a join
key, and Spark prunes partitions dynamically.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.counts import Index
from termweave.sources import storage

DEFAULT_BUCKETS = 64


def term_bucket(term: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def segment_name(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def compacted_name(batch_id: int) -> str:
    return f"c{batch_id:012d}"


def _part_batch(name: str) -> int:
    return int(name[1:])


@dataclass
class StoredIndex:
    """The index as a reader sees it, with the parts it was read from."""

    index: Index
    parts: list[str]
    buckets: int
    status: DataFrame | None


def write_part(
    spark: SparkSession,
    root: str,
    part: str,
    index: Index,
    status: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Write one part and publish it with its marker.

    TF is written range-partitioned by (bucket, term, doc_id), so a common
    term spreads over several files; DF is counted from the same persisted TF
    rows (one per pair), so the analysis upstream runs once.
    """
    base = f"{root}/parts/{part}"
    tf = index.term_freq.select("doc_id", "term", "tf").withColumn("bucket", term_bucket(F.col("term"), buckets))
    tf = tf.persist(StorageLevel.MEMORY_AND_DISK)
    key_type = tf.schema["doc_id"].dataType.simpleString()
    try:
        (
            tf.repartitionByRange("bucket", "term", "doc_id")
            .sortWithinPartitions("bucket", "term", "doc_id")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(f"{base}/term_freq")
        )
        # DF has one row per term: hash-partitioned by bucket, each bucket is
        # one file of a small table.
        (
            tf.groupBy("bucket", "term")
            .agg(F.count(F.lit(1)).alias("df"))
            .repartition("bucket")
            .sortWithinPartitions("term")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(f"{base}/doc_freq")
        )
    finally:
        tf.unpersist()
    index.doc_counts.select("source", "d").write.mode("overwrite").parquet(f"{base}/doc_counts")
    if status is not None:
        status.write.mode("overwrite").parquet(f"{base}/status")
    meta = {"buckets": buckets, "key_type": key_type, "status": status is not None}
    storage.write_marker(spark, f"{root}/_committed/{part}", json.dumps(meta))


def _schema(table: str, key_type: str) -> str:
    """Declared schema of a part's table, so empty parts read back too."""
    return {
        "doc_counts": "source string, d bigint",
        "doc_freq": "term string, df bigint, bucket int",
        "term_freq": f"doc_id {key_type}, term string, tf bigint, bucket int",
        "status": f"doc_id {key_type}, fetch_id bigint, status string",
    }[table]


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Parts a reader uses: the latest compacted part and the segments after it."""
    names = storage.list_names(spark, f"{root}/_committed")
    compacted = [n for n in names if n.startswith("c")]
    floor = max((_part_batch(n) for n in compacted), default=-1)
    chosen = [max(compacted)] if compacted else []
    chosen += [n for n in names if n.startswith("b") and _part_batch(n) > floor]
    return chosen


def read_index(spark: SparkSession, root: str, parts: list[str] | None = None) -> StoredIndex:
    """Read the committed parts of an index folder as one index."""
    parts = committed_parts(spark, root) if parts is None else parts
    if not parts:
        raise FileNotFoundError(f"no committed index under {root}")
    meta = json.loads(storage.read_marker(spark, f"{root}/_committed/{parts[0]}"))
    buckets, key_type = meta["buckets"], meta["key_type"]
    paths = [f"{root}/parts/{p}" for p in parts]

    def load(table: str, chosen: list[str]) -> DataFrame:
        # Each part is read on its own (its bucket folders are partitions of
        # that part) and the parts are stacked.
        schema = _schema(table, key_type)
        return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(f"{p}/{table}") for p in chosen])

    doc_counts = load("doc_counts", paths)
    doc_freq = load("doc_freq", paths)
    term_freq = load("term_freq", paths)
    if len(paths) > 1:
        doc_counts = doc_counts.groupBy("source").agg(F.sum("d").cast("bigint").alias("d"))
        doc_freq = doc_freq.groupBy("bucket", "term").agg(F.sum("df").cast("bigint").alias("df"))
    with_status = [
        path for name, path in zip(parts, paths)
        if json.loads(storage.read_marker(spark, f"{root}/_committed/{name}")).get("status")
    ]
    status = load("status", with_status) if with_status else None
    return StoredIndex(Index(doc_counts, doc_freq, term_freq), parts, buckets, status)


def buckets_of(lemmas: DataFrame, buckets: int) -> list[int]:
    """The storage buckets that can hold the ``lemma`` values; at most ``buckets``."""
    found = lemmas.select(term_bucket(F.col("lemma"), buckets).alias("bucket")).distinct()
    return sorted(r["bucket"] for r in found.collect())


def only_buckets(index: Index, buckets: list[int]) -> Index:
    """The index with the terms of some storage buckets; a scan skips the others."""
    held = F.col("bucket").isin(buckets)
    return Index(index.doc_counts, index.doc_freq.filter(held), index.term_freq.filter(held))


def write_index(spark: SparkSession, root: str, index: Index, buckets: int = DEFAULT_BUCKETS, status: DataFrame | None = None) -> str:
    """Write a whole index as a new compacted part that replaces all before it."""
    names = storage.list_names(spark, f"{root}/_committed")
    last = max((_part_batch(n) for n in names), default=-1)
    part = compacted_name(last + 1)
    write_part(spark, root, part, index, status, buckets)
    return part


def compact_index(spark: SparkSession, root: str, buckets: int | None = None) -> str | None:
    """Merge every committed part into one compacted part.

    The compacted part carries the highest batch id it covers; readers switch
    to it when its marker appears, and later batch segments stack on top.
    Returns the new part's name, or None when there is nothing to merge.
    """
    parts = committed_parts(spark, root)
    if len(parts) <= 1:
        return None
    stored = read_index(spark, root, parts)
    part = compacted_name(max(_part_batch(p) for p in parts))
    write_part(spark, root, part, stored.index, stored.status, buckets or stored.buckets)
    return part
