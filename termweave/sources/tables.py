"""Declared schemas of the input tables and a reader that infers nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("followers", T.LongType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("author", AUTHOR),
        T.StructField("text", T.StringType()),
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("lang", T.StringType()),
        T.StructField("undelivered", T.LongType()),
    ]
)

FRONTIER = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("mime", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

DICTIONARY = T.StructType([T.StructField("word", T.StringType())])

IRREGULAR_FORMS = T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())])

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("args", T.StringType()),
    ]
)

WEB_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "posts": POSTS,
    "frontier": FRONTIER,
    "responses": RESPONSES,
    "dictionary": DICTIONARY,
    "irregular_forms": IRREGULAR_FORMS,
    "score_requests": SCORE_REQUESTS,
    "web_queries": WEB_QUERIES,
    "documents": DOCUMENTS,
    "pages": PAGES,
    "events": EVENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table of a folder as a stream.

    A table is one file or a folder of files. Whatever is named like the table
    is watched, so new landed files of that table join later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame whose scan gives fewer partitions than the
    cluster has cores (a small table stored as one row group), so per-row
    work such as text extraction runs in parallel. Large inputs already split
    into many partitions and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
