"""Near duplicates by SimHash fingerprints and covering masks.

A text's fingerprint has a bit set where more than half of the hashes of its
word shingles have it set; near copies differ in few bits. To find all pairs
within a radius ``r``, every bit position gets a non-zero code of ``r + 1``
bits, and every non-zero code ``v`` gives a mask: the positions whose code has
an odd number of bits in common with ``v``. For any ``r`` positions some mask
leaves all of them out, so two fingerprints within the radius agree on that
mask and meet in its table. This is certain, not likely.

Fingerprints meet once per distinct value, however many documents have it. A
table's bucket that is still large is divided by a second covering of the bits
that its mask leaves free; what remains free after that bounds a bucket (4,096
fingerprints of 64 bits at radius 2). Inside a bucket only the links of a
spanning forest are passed on, and connected components join them.

Texts without words have fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.components import connected_components
from termweave.operators.joins import broadcast_if_small
from termweave.session import new_workspace

BITS = 64
SEED = 42
LARGE_BUCKET = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(joined)]))
    count = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:count], ends[-count:]
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for low in range(0, count, 1 << 16):
        spans = zip(starts[low : low + (1 << 16)].tolist(), ends[low : low + (1 << 16)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``; any ``radius`` of them are all outside one."""
    codes = (1 << (radius + 1)) - 1
    return [sum(1 << p for i, p in enumerate(positions) if ((1 + i % codes) & v).bit_count() % 2) for v in range(1, codes + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _in_tables(rows: DataFrame, masks: Column) -> DataFrame:
    """A row for each mask: its number, the bits under it and the fingerprint."""
    tables = rows.select("fingerprint", F.explode(masks).alias("mask"))
    return tables.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")


def spanning_links(bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over fingerprints within ``radius``."""
    rest, links = bucket.astype(np.int64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links.extend((int(at), int(x)) for x in found)
                reached.extend(found)
                rest = rest[~near]
    return links


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``one``, ``other``) that connect all distinct fingerprints whose
    distance is ``radius`` or less, directly or through others."""
    masks = covering_masks(list(range(BITS)), radius)
    finer = {m: [m | s for s in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)] for m in masks}
    tables = _in_tables(fingerprints, F.array(*[F.lit(_signed(m)) for m in masks]))

    large = tables.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LARGE_BUCKET).drop("n")
    divided = F.create_map(*[x for m, subs in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in subs]))])
    small = tables.join(large, ["mask", "key"], "left_anti")
    split = _in_tables(tables.join(large, ["mask", "key"], "left_semi"), divided[F.col("mask")])
    buckets = small.unionByName(split).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for members in batch.column(0) for pair in spanning_links(members.values.to_numpy(), radius)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["one", "other"])

    return buckets.select("members").filter(F.size("members") > 1).mapInArrow(link, "one bigint, other bigint")


def _grouped(rows: DataFrame, radius: int) -> DataFrame:
    """``fingerprint`` and ``root`` for fingerprints linked to a smaller one."""
    links = near_links(rows.select("fingerprint").distinct(), radius)
    return connected_components(links).select(F.col("node").alias("linked"), "root")


def mark_near_copies(docs: DataFrame, shingle: int, radius: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among the documents reachable over links, itself included."""
    spark = docs.sparkSession
    path = new_workspace(spark, "fingerprints")
    docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)

    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    rooted = smallest.join(_grouped(rows, radius), F.col("fingerprint") == F.col("linked"), "left")
    rooted = rooted.select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("fingerprint").alias("of"), "component_id")
    joined = rows.join(named, F.col("fingerprint") == F.col("of"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int, radius: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents with the smallest id of each component, with their own
    columns unchanged; of rows with the same id and component one stays.

    Which rows go is decided on fingerprints and ids alone. The documents are
    then read once more and filtered, and a text moves only if very many go.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "fingerprinted")
    doc_id, text = F.col(f"row.{id_col}"), F.col(f"row.{text_col}")
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text_col), shingle).alias("fingerprint"))
    numbered = rows.withColumns({"number": F.monotonically_increasing_id(), "rank": F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64(text).alias("hash"))})
    numbered.write.parquet(path)
    rows = spark.read.parquet(path)

    narrow = rows.select("fingerprint", "number", "rank")
    joined = narrow.join(_grouped(narrow, radius), F.col("fingerprint") == F.col("linked"), "left")
    joined = joined.select(F.coalesce("root", "fingerprint").alias("component"), "number", F.struct("rank", "number").alias("rank"))
    best = joined.groupBy(F.col("component").alias("of")).agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    dropped = joined.join(best, F.col("component") == F.col("of")).filter("number != best.number").select("number")
    gone = new_workspace(spark, "near-copies")
    dropped.write.parquet(gone)
    return rows.join(broadcast_if_small(spark.read.schema("number bigint").parquet(gone)), "number", "left_anti").select("row.*")
