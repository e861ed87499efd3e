"""Remove passages that stand anywhere else in the corpus, byte by byte.

A byte goes when a string of ``length`` bytes that covers it also starts at
another place, in another document or its own. This is suffix-array work:
suffixes are put in order, and neighbours that agree on ``length`` bytes are
repeats. To sort only what can match, strings are first grouped by their
anchors (see ``stretches``):

1. anchors that occur once cannot lie in a repeated string, and their
   stretches are left out; a fixed-size bitmap carries the others to the scan;
2. a stretch that occurs twice as a whole is repeated as a whole, which
   settles the inside of every long passage by one digest;
3. the rest, the edges of passages, are sorted as suffixes: sampled splitters
   range-partition them by their anchor, the leading token, so that equal
   strings meet in one bucket, and each bucket sorts its suffixes by multikey
   quicksort over hashed tokens of ``GRAM`` bytes and compares neighbours.

An anchor with very many different stretches is taken out of the buckets and
settled by counting its strings in an aggregation. Null texts are empty; texts
shorter than ``length`` lose nothing; repeated rows count as repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.stretches import GRAM, gram_hashes, stretches
from termweave.session import new_workspace

LENGTH = 200
MAP_BITS = 1 << 27  # 16 MiB
BUSY_ANCHOR = 20_000  # different stretches of one anchor


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """A fixed-size map of the ``anchor`` hashes; a false hit costs a row."""
    bit = F.pmod("anchor", F.lit(MAP_BITS))
    words = anchors.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    table, found = np.zeros(MAP_BITS // 64, np.int64), words.toArrow()  # at most MAP_BITS / 64 rows
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _hits(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = anchors % MAP_BITS
    return (table[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Key, bytes and stretches of every text long enough to have any."""
    for batch in batches:
        for i in range(len(batch)):
            data = batch.column(1)[i].as_buffer()
            if data.size >= length:
                yield batch.column(0)[i].as_py(), data, *stretches(np.frombuffer(data, np.uint8), length)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of all stretches, counted within runs of texts."""
    schema = "anchor bigint, n bigint"

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(held), return_counts=True)
        return _batch(schema, [pa.array(values), pa.array(n)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, _, _, _, anchors in _texts(batches, length):
            held.append(anchors)
            size += len(anchors)
            if size > 500_000:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return texts.mapInArrow(scan, schema).groupBy("anchor").agg(F.sum("n").alias("n"))


def _stretches_in(texts: DataFrame, table, length: int, with_bytes: bool) -> DataFrame:
    """The stretches whose anchor is in the broadcast bitmap: where they are,
    or else, once per task, their bytes."""
    schema = "anchor bigint, digest bigint, " + ("data binary" if with_bytes else "text_key binary, start bigint, n bigint")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen, digest = [], set(), xxhash.xxh3_64_intdigest
        for key, data, starts, counts, anchors in _texts(batches, length):
            hit = _hits(table.value, anchors)
            for start, n, anchor in zip(starts[hit].tolist(), counts[hit].tolist(), anchors[hit].tolist(), strict=True):
                part = data[start : start + n + length - 1]
                name = digest(part) - (1 << 63)
                if not with_bytes:
                    rows.append((anchor, name, key, start, n))
                elif (anchor, name) not in seen:
                    rows.append((anchor, name, bytes(part)))
                    if len(seen) < 1_000_000:
                        seen.add((anchor, name))
            if len(rows) > 20_000:
                yield _rows(rows)
                rows = []
        if rows:
            yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if c.endswith("binary") else pa.int64() for c in schema.split(", ")]
        return _batch(schema, [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)])

    return texts.mapInArrow(scan, schema)


def suffix_tokens(data: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` bytes of each suffix as a row of hashed tokens;
    the last token is aligned to the end of the string."""
    hashes = gram_hashes(data)
    count = len(data) - length + 1
    offsets = [*range(0, length - GRAM, GRAM), length - GRAM]
    return np.stack([hashes[o : o + count] for o in offsets], axis=1)


def equal_neighbours(tokens: np.ndarray) -> np.ndarray:
    """Which rows occur more than once. Multikey quicksort: sort by one token,
    then go on with the next inside runs of equal rows only."""
    rows, run = np.arange(len(tokens)), np.zeros(len(tokens), np.int64)
    for column in tokens.T:
        order = np.lexsort((column[rows], run))
        rows, run = rows[order], run[order]
        value = column[rows]
        new = np.concatenate(([True], (run[1:] != run[:-1]) | (value[1:] != value[:-1]))) if len(rows) else np.empty(0, bool)
        run = np.cumsum(new)
        more = np.bincount(run)[run] > 1
        rows, run = rows[more], run[more]
    repeated = np.zeros(len(tokens), bool)
    repeated[rows] = True
    return repeated


def _sorted_bucket(length: int):
    """Finds the repeated strings of the stretches in a range partition."""
    schema = "anchor bigint, digest bigint, first bigint, count bigint"

    def settle(held: list[tuple]) -> pa.RecordBatch:
        parts = [suffix_tokens(np.frombuffer(data, np.uint8), length) for _, _, data in held]
        sizes = np.array([len(p) for p in parts])
        owner = np.repeat(np.arange(len(held)), sizes)
        repeated = equal_neighbours(np.concatenate(parts))
        # Runs of repeated starts inside each stretch.
        edge = np.concatenate(([True], (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1])))
        first = np.flatnonzero(edge)
        count = np.diff(first, append=len(owner))
        keep = repeated[first]
        first, count = first[keep], count[keep]
        at = owner[first]
        names = np.array([(a, d) for a, d, _ in held], np.int64).reshape(-1, 2)[at]
        return _batch(schema, [pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(first - (np.cumsum(sizes) - sizes)[at]), pa.array(count)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > 200_000 and held[-1][0] != row[0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) - length + 1
        if held:
            yield settle(held)

    return run, schema


def _counted_strings(edges: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches: their strings are
    counted by digest in an aggregation, which spreads over all tasks."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = len(data) - length + 1
                strings = [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(count)]
                yield _batch("string, anchor, digest, first", [pa.array(strings), pa.array([anchor] * count), pa.array([digest] * count), pa.array(range(count), pa.int64())])

    strings = edges.mapInArrow(split, "string binary, anchor bigint, digest bigint, first bigint")
    again = strings.groupBy(F.col("string").alias("again")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return strings.join(again, F.col("string") == F.col("again")).select("anchor", "digest", "first", F.lit(1).cast("long").alias("count"))


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each text (``text_key``, ``data``) the starts of its repeated
    strings as runs: ``text_key``, ``start``, ``n``."""
    spark = texts.sparkSession
    context, path = spark.sparkContext, new_workspace(spark, "passages")
    table = context.broadcast(_bitmap(_anchors(texts, length).filter("n > 1")))
    _stretches_in(texts, table, length, with_bytes=False).write.parquet(f"{path}/stretches")
    places = spark.read.parquet(f"{path}/stretches")

    places.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    open_anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 AND least = 1")
    edge_table = context.broadcast(_bitmap(open_anchors))
    edges = _stretches_in(texts, edge_table, length, with_bytes=True).groupBy("anchor", "digest").agg(F.first("data").alias("data"))
    edges.write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")

    busy = open_anchors.filter(F.col("kinds") > BUSY_ANCHOR).select("anchor")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket, schema = _sorted_bucket(length)
    ordered = edges.join(busy, "anchor", "left_anti").repartitionByRange(partitions, "anchor").sortWithinPartitions("anchor")
    found = ordered.mapInArrow(bucket, schema).unionByName(_counted_strings(edges.join(busy, "anchor", "left_semi"), length))

    # A stretch that stands elsewhere as a whole is one run; edges have theirs.
    whole = kinds.filter("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("count"))
    partly = found.join(kinds.filter("n = 1"), ["anchor", "digest"], "left_semi")
    runs = places.join(whole.unionByName(partly), ["anchor", "digest"])
    return runs.select("text_key", (F.col("start") + F.col("first")).alias("start"), F.coalesce("count", "n").alias("n"))


def remove_passages(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (start and length of each removed
    run of bytes) and ``kept``, the remaining bytes in a row. A cut can fall
    inside a character, so ``kept`` is binary."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.cast("binary").alias("data"), _text_key(text).alias("text_key"))
    runs = repeated_strings(keyed.select("text_key", "data"), length)
    per_text = runs.distinct().groupBy(F.col("text_key").alias("of")).agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("runs"))
    joined = keyed.join(per_text, F.col("text_key") == F.col("of"), "left").select("doc_id", "data", "runs")
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, rests = [], [], []
            for data, runs in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = data.as_buffer(), []
                if runs.is_valid:
                    starts, counts = (runs.values.field(i).to_numpy().tolist() for i in (0, 1))
                    for start, n in zip(starts, counts, strict=True):
                        end = start + n + length - 1
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), data.size]
                sizes.append(data.size)
                spans.append([{"start": a, "length": b - a} for a, b in merged])
                rests.append(b"".join(bytes(data[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(rests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes bigint, spans array<struct<start:bigint,length:bigint>>, kept binary")
