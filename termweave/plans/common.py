"""Shared steps of the jobs: reading a table folder, analysing the stored
fetches, and building an index written to the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from termweave.functions.text import DEFAULT_SOURCE
from termweave.operators.analysis import extract_terms
from termweave.operators.counts import Index, build_index
from termweave.operators.documents import accepted_documents, judge_fetches
from termweave.session import new_workspace, work_root
from termweave.sources import index_store, storage
from termweave.sources.dictionary import load_dictionary
from termweave.sources.tables import read_table, spread, table_path


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "responses"))


def irregular_forms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "irregular_forms")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return load_dictionary(read_table(spark, folder, "dictionary"))


def judged(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return judge_fetches(responses(spark, folder), source=source)


def documents(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Accepted documents of the stored fetches."""
    return accepted_documents(judged(spark, folder, source))


def terms(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Term rows of the accepted documents: ``doc_id, pos, source, term``."""
    docs = documents(spark, folder) if docs is None else docs
    found = extract_terms(docs.select("doc_id", "source", "text"), irregular_forms(spark, folder), dictionary(spark, folder))
    return found.select("doc_id", "pos", "source", "term")


def stored_documents(spark: SparkSession, folder: str, workspace: str) -> DataFrame:
    """Accepted documents written once to the work folder, so the expensive
    text extraction runs once however often later steps read them."""
    path = f"{workspace}/documents"
    documents(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def written_index(spark: SparkSession, docs: DataFrame, found: DataFrame, root: str) -> Index:
    """Count D, DF and TF of documents and their term rows, write them as a
    published snapshot under ``root`` and read it back.

    Joins then plan on the true sizes of written tables rather than on
    estimates for exploded text, and every later reader skips the analysis.
    """
    index_store.write_index(spark, root, build_index(docs, found))
    return index_store.read_index(spark, root).index


INDEX_INPUTS = ("responses", "irregular_forms", "dictionary")


def build_index_root(spark: SparkSession, folder: str) -> str:
    """Build the index of the stored fetches in a new work folder; return its root."""
    workspace = new_workspace(spark, "index")
    docs = stored_documents(spark, folder, workspace)
    written_index(spark, docs, terms(spark, folder, docs), f"{workspace}/index")
    return f"{workspace}/index"


def index_root(spark: SparkSession, folder: str, fresh: bool = False) -> str:
    """Root of a published index of the folder's stored fetches.

    An index built earlier from the very same input files (same names, sizes
    and modification times) is reused, as a serving system reads its stored
    counts; otherwise, or with ``fresh``, it is built and published for later
    readers. Publishing is a marker naming the finished index folder.
    """
    key = storage.fingerprint(spark, [table_path(folder, name) for name in INDEX_INPUTS])
    registry = f"{work_root(spark)}/termweave/published-indexes/{key}"
    if not fresh:
        for name in storage.list_names(spark, registry):
            root = storage.read_marker(spark, f"{registry}/{name}")
            if index_store.committed_parts(spark, root):
                return root
    root = build_index_root(spark, folder)
    storage.write_marker(spark, f"{registry}/{uuid.uuid4().hex}", root)
    return root


def index(spark: SparkSession, folder: str, fresh: bool = False) -> Index:
    """The index of the folder's stored fetches, as read from storage."""
    return index_store.read_index(spark, index_root(spark, folder, fresh)).index
