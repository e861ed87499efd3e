"""Exact duplicates, with a Bloom filter that keeps unique texts out of the shuffle.

Two texts are equal when they are identical after deleting all ASCII white
space; they are compared by the SHA-256 of what remains. The first pass sets
two bits per text in a filter and keeps the bits that were set more than once.
A text whose two bits are both in that filter is possibly repeated; every
other text is certainly unique. The second pass shuffles only the possibly
repeated rows and settles them exactly, so a false positive costs one shuffled
row and never changes a result.

The filter grows with the number of rows. It is cut into pieces by digest, each
small enough to go to every task, and a row only ever meets the piece that its
digest falls in, so the share of unique rows that are shuffled stays the same at
any size. The row that stays has the most code points in its original text, then the smallest id (a null id
comes last). Of fully identical rows exactly one stays. Null texts are empty,
and all empty texts are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import broadcast_if_small
from termweave.session import new_workspace

FILTER_BITS = 1 << 26  # of one piece: 8 MiB, held as at most 2**20 words of 64 bits
BITS_PER_ROW = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text without its ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _bits(digest: Column, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(filter_bits)) for i in (0, 1)]


def repeated_bits(digests: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The filter: bits that more than one row set, as (word, bits) rows with
    64 bits each; at most ``filter_bits / 64`` rows."""
    bits = digests.select(F.explode(F.array(*_bits(F.col("digest"), filter_bits))).alias("bit"))
    again = bits.groupBy("bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return again.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))


def with_possible_repeats(rows: DataFrame, repeated: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Add ``possible``: whether both bits of the row's ``digest`` are in the
    filter. The filter's size is bounded, so it is broadcast."""
    out = rows
    for i, bit in enumerate(_bits(F.col("digest"), filter_bits)):
        side = F.broadcast(repeated.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        out = out.withColumn(f"_bit{i}", bit)
        out = out.join(side, F.shiftright(f"_bit{i}", 6) == F.col(f"_word{i}"), "left")
    hit = [F.coalesce(F.expr(f"getbit(_bits{i}, int(_bit{i} % 64)) = 1"), F.lit(False)) for i in (0, 1)]
    return out.withColumn("possible", hit[0] & hit[1]).drop(*[f"{c}{i}" for c in ("_word", "_bits", "_bit") for i in (0, 1)])


def _preference(n_chars: Column, doc_id: Column) -> list[Column]:
    """Ascending order of preference within a group of equal texts."""
    return [(-n_chars).alias("shorter"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id")]


def _digests(docs: DataFrame, text_col: str, id_col: str, filter_bits: int, path: str) -> list[DataFrame]:
    """Digest, id and length of every text, written once, in as many parts as
    the filter has pieces."""
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(text).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    pieces = -(-digests.count() * BITS_PER_ROW // filter_bits)
    if pieces < 2:
        return [digests]
    piece = F.pmod(F.xxhash64("digest", F.lit("piece")), F.lit(pieces)).cast("int")
    digests.withColumn("piece", piece).write.partitionBy("piece").parquet(f"{path}/pieces")
    parts = spark.read.parquet(f"{path}/pieces")
    return [parts.filter(F.col("piece") == i).drop("piece") for i in range(pieces)]


def _settled(docs: DataFrame, text_col: str, id_col: str, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """All rows with ``possible``, and the groups of equal texts among the
    possible repeats: ``group`` (digest), ``best`` and ``group_size``."""
    spark = docs.sparkSession
    path = new_workspace(spark, "text-digests")
    parts = _digests(docs, text_col, id_col, filter_bits, path)
    marked = reduce(DataFrame.unionByName, [with_possible_repeats(p, repeated_bits(p, filter_bits), filter_bits) for p in parts])
    order = F.struct(*_preference(F.col("n_chars"), F.col("doc_id")), F.col("row"))
    groups = marked.filter("possible").groupBy(F.col("digest").alias("group")).agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    # Written first, the groups join as a table of their own, and adaptive
    # execution can split the rows of a large group over tasks.
    groups.write.parquet(f"{path}/groups")
    return marked, spark.read.parquet(f"{path}/groups")


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document, dropped ones too: ``doc_id``, ``keep_id`` (of the
    row that stays), ``group_size``, ``kept``, ``text_sha256``.

    Texts are read once and never shuffled.
    """
    marked, groups = _settled(docs, text_col, id_col, filter_bits)
    unique = marked.filter(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.col("digest").alias("text_sha256")
    )
    settled = marked.filter("possible").join(groups, F.col("digest") == F.col("group")).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return unique.unionByName(settled)


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents that stay, with their own columns unchanged.

    Only groups that hold copies meet the texts again. Unique texts pass
    straight through; of a group, only rows like the one that stays are
    shuffled, which are several only where rows are repeated as a whole.
    """
    _, groups = _settled(docs, text_col, id_col, filter_bits)
    copied = broadcast_if_small(groups.filter("group_size > 1").select("group", F.struct("best.shorter", "best.unnamed", "best.doc_id").alias("best")))
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    joined = rows.withColumn("digest", text_digest(text)).join(copied, F.col("digest") == F.col("group"), "left")
    like_best = F.struct(*_preference(F.char_length(text).cast("long"), F.col(f"row.{id_col}"))).eqNullSafe(F.col("best"))
    chosen = joined.filter(F.col("group").isNotNull() & like_best).groupBy("digest").agg(F.first("row").alias("row"))
    return joined.filter(F.col("group").isNull()).select("row.*").unionByName(chosen.select("row.*"))
