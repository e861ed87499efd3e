"""Jobs that count: D, DF, TF, postings, the index and the score matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import counts, related, scoring, topics
from termweave.plans import common
from termweave.session import new_workspace


def document_count(spark: SparkSession, folder: str) -> DataFrame:
    """D per source, counted on documents."""
    return counts.document_count(common.documents(spark, folder))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return counts.term_frequency(common.terms(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return counts.document_frequency(counts.term_frequency(common.terms(spark, folder)))


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    return counts.distinct_postings(common.terms(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Postings lists, written for export and read back."""
    path = f"{new_workspace(spark, 'postings')}/inverted_index"
    tf = counts.term_frequency(common.terms(spark, folder))
    counts.inverted_index(tf).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, term, tf, df, d``; the three count tables are written to the work folder."""
    return common.index(spark, folder, fresh=True).rows()


def persist_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index written as a published snapshot and read back."""
    return common.index(spark, folder, fresh=True).rows()


def tfidf_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document and term."""
    return common.index(spark, folder).scored().select("doc_id", "term", "tfidf")


def top_documents_per_term(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return scoring.top_documents_per_term(common.index(spark, folder).scored(), k)


def top_terms_per_document(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return scoring.top_terms_per_document(common.index(spark, folder).scored(), k)


def related_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each document the ``k`` others with the most similar term scores."""
    return related.related_documents(tfidf_matrix(spark, folder), k)


def group_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed pages grouped by what they are about, with the terms that tell."""
    return topics.group_by_topic(tfidf_matrix(spark, folder))


STAGES = ("responses", "documents", "tokens", "terms", "postings")


def observe_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index with a row-count tap at five stages and report the
    counts, taken from Spark's observed metrics, as ``tag, n_rows``.

    Taps change no row; each stage is written once to the work folder, so
    every tap is counted by exactly one action.
    """
    from pyspark.sql import Observation

    from termweave.operators import analysis as ops
    from termweave.operators.documents import accepted_documents, judge_fetches
    from termweave.sources import index_store

    workspace = new_workspace(spark, "observe")
    taps = {tag: Observation(tag) for tag in STAGES}

    def tap(df: DataFrame, tag: str) -> DataFrame:
        return df.observe(taps[tag], F.count(F.lit(1)).alias("n"))

    responses = tap(common.responses(spark, folder), "responses")
    docs = tap(accepted_documents(judge_fetches(responses)), "documents")
    docs.write.mode("overwrite").parquet(f"{workspace}/documents")
    docs = spark.read.parquet(f"{workspace}/documents")
    tokens = tap(ops.tokenize(docs.select("doc_id", "source", "text")), "tokens")
    lemmas = ops.lemmatize(ops.remove_stop_words(tokens), common.irregular_forms(spark, folder))
    found = ops.keep_dictionary_terms(ops.filter_terms(ops.clean_terms(lemmas)), common.dictionary(spark, folder))
    tap(found.select("doc_id", "pos", "source", "term"), "terms").write.mode("overwrite").parquet(f"{workspace}/terms")
    terms = spark.read.parquet(f"{workspace}/terms")
    tap(counts.term_frequency(terms), "postings").write.mode("overwrite").parquet(f"{workspace}/term_freq")
    tf = spark.read.parquet(f"{workspace}/term_freq")
    built = counts.Index(counts.document_count(docs), counts.document_frequency(tf), tf)
    index_store.write_index(spark, f"{workspace}/index", built)
    rows = [(tag, int(taps[tag].get["n"])) for tag in STAGES]
    return spark.createDataFrame(rows, "tag string, n_rows bigint")
