"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of source tables; all but the last return the
columns of the documents table. ``run`` applies them to the ``documents``
table and writes each step's result before the next one reads it. Once the next
result is written too, the one before is deleted, so that the texts are stored
twice at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import exact_dedup, mixing, packing, quality, simhash
from termweave.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS
from termweave.session import new_workspace
from termweave.sources.storage import remove_own_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that the rules reject."""
    return quality.keep_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.replicate(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, placed in sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *steps, (_, last) = STAGES
    before = None
    for name, step in steps:
        path = new_workspace(spark, name.replace(" ", "-"))
        step(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_own_folder(spark, before)
        before = path
    return last(spark, docs, folder)
