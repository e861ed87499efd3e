"""Postings stored best first, so that a search for a few results reads only these.

Every term's documents are ranked once, in the order in which a search would
return them, and stored by level: level 0 holds the best document of each
term, level 1 the next two, then four, and so on. A search for the best ``k``
documents of a word reads the levels up to that of rank ``k``, at most about
``2 * k`` rows a term, however many documents hold the word. The order depends
on all three counts, so the ranks belong to one snapshot of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scoring import positive, rounded
from termweave.operators.analysis import lemmatize_values
from termweave.operators.ranking import rank_within


def level_of(rank: Column) -> Column:
    """The number of binary digits of a rank, less one."""
    return (F.length(F.bin(rank)) - 1).cast("int")


def write_best_first(matrix: DataFrame, path: str) -> None:
    """Rank the positive scores of a score matrix (``doc_id, term, tfidf``) within
    each term, and write them by level. Scores equal to 6 decimals go by document."""
    scores = matrix.filter(positive(F.col("tfidf"))).select("term", "doc_id", "tfidf")
    ranked = rank_within(scores, ["term"], [rounded(F.col("tfidf")).desc(), F.col("doc_id").asc()])
    by_level = ranked.withColumn("level", level_of(F.col("rank")))
    ordered = by_level.repartitionByRange("level", "term", "rank").sortWithinPartitions("level", "term", "rank")
    ordered.write.partitionBy("level").parquet(path)


def read_best(spark: SparkSession, path: str, k: int, key_type: str = "string") -> DataFrame:
    """The ``k`` best documents of every term: ``term, doc_id, tfidf, rank``."""
    stored = spark.read.schema(f"term string, doc_id {key_type}, tfidf double, rank bigint, level int").parquet(path)
    return stored.filter((F.col("level") <= max(k, 1).bit_length() - 1) & (F.col("rank") <= k)).drop("level")


def search_best(queries: DataFrame, best: DataFrame, irregular_forms: DataFrame | None) -> DataFrame:
    """The rows of ``best`` for the lemma of each searched word (``query_id, value``)."""
    lemmas = lemmatize_values(queries.select("query_id", "value"), irregular_forms)
    found = lemmas.join(best, F.col("lemma") == F.col("term"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "tfidf")
