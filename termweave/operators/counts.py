"""The three counts of the index and the postings.

D (documents per source) is counted on documents, never on term rows, so a
document without terms still counts. TF is one aggregation keyed by document
and term, combined before the shuffle. DF is counted on TF rows, which are
already one per pair, so no distinct aggregation over raw occurrences is
needed. Postings stay rows; the list form is only for export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.scoring import tfidf
from termweave.functions.text import DEFAULT_SOURCE


def document_count(docs: DataFrame) -> DataFrame:
    """D: ``source, d`` with the number of documents of each source."""
    return docs.groupBy("source").agg(F.count(F.lit(1)).alias("d"))


def term_frequency(terms: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """TF: raw occurrences per document and term, no length normalization."""
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(term_freq: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """DF: distinct documents per term, counted on TF rows (one per pair)."""
    return term_freq.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("df"))


def distinct_postings(terms: DataFrame) -> DataFrame:
    """One row per document and term, compared by exact values."""
    return terms.select("doc_id", "term").dropDuplicates(["doc_id", "term"])


def inverted_index(term_freq: DataFrame) -> DataFrame:
    """Each term with the sorted list of distinct documents that hold it.

    This is an export format: a common term's list spans most of the corpus.
    Queries join the postings as rows instead.
    """
    return term_freq.groupBy("term").agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))


@dataclass
class Index:
    """D, DF and TF of one snapshot, as three tables."""

    doc_counts: DataFrame  # source, d
    doc_freq: DataFrame  # term, df
    term_freq: DataFrame  # doc_id, term, tf

    def d(self, source: str = DEFAULT_SOURCE) -> Column:
        """The number of documents of a source (0 for none), as a scalar subquery."""
        counted = self.doc_counts.filter(F.col("source") == source).select(
            F.coalesce(F.sum("d"), F.lit(0)).cast("bigint")
        )
        return counted.scalar()

    def term_keys(self) -> list[str]:
        """Join keys between the term tables: the storage bucket too when both
        carry it, so a stored index joins bucket to bucket."""
        both = "bucket" in self.term_freq.columns and "bucket" in self.doc_freq.columns
        return ["bucket", "term"] if both else ["term"]

    def rows(self, source: str = DEFAULT_SOURCE) -> DataFrame:
        """``doc_id, term, tf, df, d``: one row per document and term."""
        joined = self.term_freq.join(self.doc_freq, self.term_keys())
        return joined.select("doc_id", "term", "tf", "df", self.d(source).alias("d"))

    def scored(self, source: str = DEFAULT_SOURCE) -> DataFrame:
        """``doc_id, term, tf, df, d, tfidf`` for every pair: the full score matrix."""
        rows = self.rows(source)
        return rows.withColumn("tfidf", tfidf(F.col("tf"), F.col("d"), F.col("df")))


def build_index(docs: DataFrame, terms: DataFrame) -> Index:
    """Index of accepted documents and their term rows (one source)."""
    tf = term_frequency(terms)
    return Index(doc_counts=document_count(docs), doc_freq=document_frequency(tf), term_freq=tf)
