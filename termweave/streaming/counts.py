"""D, DF and TF kept as running state of a stream of fetches.

One streaming aggregation holds all three counts: a document adds 1 to its
source (D), and each of its terms adds 1 to the term (DF) and its occurrences
to the pair (TF). Common terms are summed up inside each task before they meet
their state. After every batch the counts that changed are published as one
segment. Counts only grow, so a reader takes the largest value of each key, and
publishing a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.counts import Index
from termweave.streaming import segments
from termweave.streaming.first_fetch import first_fetches, keyed_state

CHANGED = "source string, doc_id string, term string, n bigint"


def running_counts(responses: DataFrame, irregular_forms: DataFrame | None, dictionary: DataFrame | None) -> DataFrame:
    """``source, doc_id, term, n``: a source alone carries D, a term alone DF,
    and a document with a term TF. For a query in update mode."""
    counted = first_fetches(responses, irregular_forms, dictionary, output_mode="update").filter("status = 'indexed'")
    adds = F.expr("""
        if(term IS NULL,
           array(struct(source, string(null) AS doc_id, string(null) AS term, 1L AS n)),
           array(struct(string(null) AS source, string(null) AS doc_id, term, 1L AS n),
                 struct(string(null) AS source, doc_id, term, tf AS n)))
    """)
    return counted.select(F.inline(adds)).groupBy("source", "doc_id", "term").agg(F.sum("n").alias("n"))


def run_count_stream(responses: DataFrame, root: str, irregular_forms: DataFrame | None, dictionary: DataFrame | None):
    """Start the stream that publishes its counts under ``root``, where its
    checkpoint lies too; it processes what is available and stops."""
    spark = responses.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        segments.write_segment(spark, root, batch_id, batch)

    with keyed_state(spark):
        counts = running_counts(responses, irregular_forms, dictionary)
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )


def published_counts(spark: SparkSession, root: str) -> Index:
    """The counts as published by the last complete batch."""
    changed = segments.read_segments(spark, root, CHANGED)

    def latest(condition: str, *keys: str, count: str) -> DataFrame:
        return changed.filter(condition).groupBy(*keys).agg(F.max("n").alias(count))

    return Index(
        latest("term IS NULL", "source", count="d"),
        latest("term IS NOT NULL AND doc_id IS NULL", "term", count="df"),
        # A pair is counted once, with its document, and never changes.
        changed.filter("term IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "term", F.col("n").alias("tf")),
    )
