"""The documents most like each document, by the cosine of their term scores,
and the documents that match a set of words best.

Joining documents on shared terms would emit every pair once per common term,
and a common word alone pairs most of the corpus. Instead documents are packed
into blocks of a fixed size, one row each, and each pair of blocks meets once,
as a product of two small matrices. Blocks are dealt to a fixed number of
partitions, and a task reads the two partitions that it compares, so no block
is copied once per other block. A task keeps the best ``k`` of each document
and writes those alone: disk grows with the documents. All pairs are compared,
so the work grows with their square, in equal pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scoring import positive
from termweave.operators.ranking import top_k_within
from termweave.session import new_workspace
from termweave.sources import storage

BLOCK_DOCUMENTS = 1000
TERMS_AT_ONCE = 4096
TIE_DIGITS = 6
PARTITIONS = 16  # of each side; every pair of them is a task
PAIRS_AT_ONCE = 4  # pairs of blocks that go to Python together
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def document_vectors(matrix: DataFrame) -> DataFrame:
    """``doc_id``, ``terms`` (64-bit hashes) and ``weights`` of length 1, from
    the positive scores of a score matrix (``doc_id, term, tfidf``)."""
    scores = matrix.filter(positive(F.col("tfidf"))).select("doc_id", F.struct(F.xxhash64("term").alias("term"), "tfidf").alias("score"))
    vectors = scores.groupBy("doc_id").agg(F.collect_list("score").alias("scores"))
    norm = F.sqrt(F.aggregate("scores", F.lit(0.0), lambda total, s: total + s["tfidf"] * s["tfidf"]))
    vectors = vectors.withColumn("norm", norm)
    return vectors.select("doc_id", F.col("scores.term").alias("terms"), F.transform("scores.tfidf", lambda x: x / F.col("norm")).alias("weights"))


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of every score."""
    terms, weights = rows["terms"].combine_chunks(), rows["weights"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
    return owner, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Sum over shared terms of the product of both weights, for every row of
    ``left`` with every row of ``right``: the cosine where lengths are 1."""
    sides = [_entries(left), _entries(right)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    found = np.zeros((len(left), len(right)))
    for low in range(0, len(shared), TERMS_AT_ONCE):
        some = shared[low : low + TERMS_AT_ONCE]
        parts = []
        for (owner, terms, weights), rows in zip(sides, (left, right), strict=True):
            column = np.minimum(np.searchsorted(some, terms), len(some) - 1)
            held = some[column] == terms
            part = np.zeros((len(rows), len(some)))
            part[owner[held], column[held]] = weights[held]
            parts.append(part)
        found += parts[0] @ parts[1].T
    return found


def _best(ids: pa.ChunkedArray, others: pa.ChunkedArray, found: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best columns of each row; ``others`` are in order of id, so a
    stable sort settles ties by id."""
    ties = np.rint(found * 10**TIE_DIGITS).astype(np.int64)
    columns = np.argsort(np.where(found > 0, -ties, 1), axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(found)), columns.shape[1])
    columns = columns.ravel()
    keep = found[rows, columns] > 0
    rows, columns = rows[keep], columns[keep]
    values = [ids.take(pa.array(rows)), others.take(pa.array(columns)), pa.array(found[rows, columns]), pa.array(ties[rows, columns])]
    return pa.table(values, names=["doc_id", "related_id", "similarity", "ties"])


def _best_of_both(held: pa.Table | None, new: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each document in two tables of ``_best``."""
    if held is None:
        return new
    rows = pa.concat_tables([held, new]).sort_by([("doc_id", "ascending"), ("ties", "descending"), ("related_id", "ascending")])
    owner = rows["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.searchsorted(owner, owner)  # codes are given in order of appearance
    return rows.filter(pa.array(np.arange(len(owner)) - first < k)).combine_chunks()


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Rows that hold a block are large: Python gets a few of them at a time.
    The session's own setting is put back afterwards."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, PAIRS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def _write_blocks(vectors: DataFrame, path: str, block_size: int) -> DataFrame:
    """Write ``doc_id, terms, weights`` as ``block, data``: one row per block,
    its documents in order of id as an Arrow stream."""
    spark = vectors.sparkSession
    vectors.write.parquet(f"{path}-rows")
    rows = spark.read.parquet(f"{path}-rows")
    blocks = max(1, -(-rows.count() // block_size))

    def pack(key: tuple, some: pa.Table) -> pa.Table:
        # Strings sort by code points here, as they do in Spark.
        some = some.select(["doc_id", "terms", "weights"]).sort_by("doc_id").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, some.schema) as stream:
            stream.write_table(some)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    dealt.groupBy("block").applyInArrow(pack, "block int, data binary").write.parquet(path)
    storage.remove_own_folder(spark, f"{path}-rows")
    return spark.read.schema("block int, data binary").parquet(path).repartitionByRange(min(blocks, PARTITIONS), "block")


def _best_matches(left: DataFrame, right: DataFrame, k: int, id_types: tuple[str, str], path: str, mutual: bool = False) -> DataFrame:
    """``doc_id, rank, related_id, similarity``: the ``k`` best documents of
    ``right`` for each one of ``left``, both as blocks. ``mutual``: both are
    the same documents, so a pair of blocks is compared once for both sides,
    and no document is its own match."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, pa.Table] = {}
        for batch in batches:
            for low, one, high, other in zip(*batch.columns, strict=True):
                low, high = low.as_py(), high.as_py()
                some, others = (pa.ipc.open_stream(data.as_buffer()).read_all() for data in (one, other))
                found = similarities(some, others)
                if mutual and low == high:
                    np.fill_diagonal(found, 0)
                best[low] = _best_of_both(best.get(low), _best(some["doc_id"], others["doc_id"], found, k), k)
                if mutual and low != high:
                    best[high] = _best_of_both(best.get(high), _best(others["doc_id"], some["doc_id"], found.T, k), k)
        for table in best.values():
            yield from table.to_batches()

    spark = left.sparkSession
    one = left.select(F.col("block").alias("low"), F.col("data").alias("one"))
    other = right.select(F.col("block").alias("high"), F.col("data").alias("other"))
    pairs = one.join(other.hint("shuffle_replicate_nl"), F.col("low") <= F.col("high") if mutual else F.lit(True))
    schema = f"doc_id {id_types[0]}, related_id {id_types[1]}, similarity double, ties bigint"
    with _few_rows_at_once(spark):
        pairs.mapInArrow(compare, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    top = top_k_within(found, ["doc_id"], [F.col("ties").desc(), F.col("related_id").asc()], k)
    return top.select("doc_id", F.col("rank").cast("int").alias("rank"), "related_id", "similarity")


def related_documents(matrix: DataFrame, k: int = 10, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``doc_id, rank, related_id, similarity``: the ``k`` other documents with
    the greatest positive similarity. Values equal to 6 decimals tie, and the
    smaller id comes first. Documents without a positive score are left out."""
    path = new_workspace(matrix.sparkSession, "vectors")
    blocks = _write_blocks(document_vectors(matrix), f"{path}/blocks", block_documents)
    id_type = matrix.schema["doc_id"].dataType.simpleString()
    return _best_matches(blocks, blocks, k, (id_type, id_type), f"{path}/best", mutual=True)


def best_documents(queries: DataFrame, matrix: DataFrame, k: int = 10, block_queries: int = BLOCK_DOCUMENTS, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``query_id, rank, doc_id, score``: for each query the ``k`` documents
    with the greatest positive sum of scores over the query's terms.

    ``queries`` has ``query_id`` and ``terms``, an array of distinct terms.
    Sums equal to 6 decimals tie, and the smaller document id comes first.
    Blocks of queries meet blocks of documents as in ``related_documents``.
    """
    path = new_workspace(matrix.sparkSession, "matches")
    asked = queries.select(F.col("query_id").alias("doc_id"), F.transform("terms", lambda t: F.xxhash64(t)).alias("terms"))
    asked = asked.withColumn("weights", F.transform("terms", lambda _: F.lit(1.0)))
    scores = matrix.filter(positive(F.col("tfidf"))).groupBy("doc_id").agg(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "tfidf")).alias("scores"))
    documents = scores.select("doc_id", F.col("scores.term").alias("terms"), F.col("scores.tfidf").alias("weights"))

    id_types = queries.schema["query_id"].dataType.simpleString(), matrix.schema["doc_id"].dataType.simpleString()
    left, right = _write_blocks(asked, f"{path}/queries", block_queries), _write_blocks(documents, f"{path}/documents", block_documents)
    top = _best_matches(left, right, k, id_types, f"{path}/best")
    return top.select(F.col("doc_id").alias("query_id"), "rank", F.col("related_id").alias("doc_id"), F.col("similarity").alias("score"))
