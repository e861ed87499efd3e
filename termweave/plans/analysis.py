"""Jobs over a folder of tables: from stored fetches to term rows.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import analysis as ops
from termweave.operators import documents as docs_ops
from termweave.plans import common
from termweave.session import new_workspace
from termweave.sources.dictionary import load_dictionary as clean_word_list
from termweave.sources.dictionary import require_words
from termweave.sources.tables import read_table


def filter_mime(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose bytes are HTML or plain text, with the detected type."""
    kept = docs_ops.filter_mime(common.responses(spark, folder))
    return kept.select("fetch_id", "url", "detected")


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch with its document id (trimmed URL) and source label."""
    return docs_ops.tag_source(common.responses(spark, folder)).select("fetch_id", "doc_id", "source")


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of each HTML or plain-text response within the size limit."""
    typed = docs_ops.filter_mime(common.responses(spark, folder))
    return docs_ops.extract_text(typed).select("fetch_id", "text")


def accept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted documents; the reason of every refused fetch is written to
    ``rejects`` in the job's work folder."""
    workspace = new_workspace(spark, "accept")
    common.judged(spark, folder).write.mode("overwrite").parquet(f"{workspace}/fetches")
    judged = spark.read.parquet(f"{workspace}/fetches")
    judged.filter(F.col("reason").isNotNull()).select("fetch_id", "url", "doc_id", "reason").write.mode(
        "overwrite"
    ).parquet(f"{workspace}/rejects")
    return docs_ops.accepted_documents(judged).select("doc_id", "fetch_id", "text", "source")


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tokenize(common.documents(spark, folder).select("doc_id", "text"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the accepted documents, with their places."""
    return _tokens(spark, folder).select("doc_id", "pos", "token")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.remove_stop_words(_tokens(spark, folder)).select("doc_id", "pos", "token")


def _lemmas(spark: SparkSession, folder: str) -> DataFrame:
    kept = ops.remove_stop_words(_tokens(spark, folder))
    return ops.lemmatize(kept, common.irregular_forms(spark, folder))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    return _lemmas(spark, folder).select("doc_id", "pos", "lemma")


def clean_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_terms(_lemmas(spark, folder)).select("doc_id", "pos", "term")


def filter_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_terms(ops.clean_terms(_lemmas(spark, folder))).select("doc_id", "pos", "term")


def keep_dictionary_terms(spark: SparkSession, folder: str) -> DataFrame:
    filtered = ops.filter_terms(ops.clean_terms(_lemmas(spark, folder)))
    return ops.keep_dictionary_terms(filtered, common.dictionary(spark, folder)).select("doc_id", "pos", "term")


def extract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis chain: one row per surviving term occurrence."""
    return common.terms(spark, folder)


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The allowed-word list, cleaned; fails when no word remains."""
    return require_words(clean_word_list(read_table(spark, folder, "dictionary")))
