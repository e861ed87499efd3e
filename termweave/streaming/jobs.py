"""Streaming jobs over a folder of landed tables.

Each job reads its input folder as a stream, runs until everything landed so
far is processed (``availableNow``), and returns what its sink holds. The
checkpoint sits next to the sink in the job's work folder, so a rerun on the
same folders resumes instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import links
from termweave.operators.documents import accepted_documents, latest_reasons, rejects_of
from termweave.operators.scoring import answer_requests
from termweave.plans import common
from termweave.session import new_workspace
from termweave.sources import frontier_log, index_store, versioned
from termweave.sources.tables import read_table, stream_table
from termweave.streaming import counts, pending, refresh, segments
from termweave.streaming.fetcher import fetch_pages, offline_fetcher
from termweave.streaming.first_fetch import first_fetches, keyed_state
from termweave.streaming.indexer import index_batch, run_index_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------- links


def link_stream(posts_stream: DataFrame, phrases=links.DEFAULT_PHRASES) -> DataFrame:
    """Distinct ``(post_id, url)`` links of matching statuses, from a post stream.

    Redelivered posts and links repeated in a post are dropped by streaming
    deduplication on the pair, whose state lives in the checkpoint.
    """
    found = links.extract_links(links.track_keywords(posts_stream, phrases))
    return found.dropDuplicates(["post_id", "url"])


def start_link_log(posts_stream: DataFrame, log_path: str, checkpoint: str, phrases=links.DEFAULT_PHRASES):
    """Append the links of matching posts to a Parquet link log (exactly once)."""
    return (
        link_stream(posts_stream, phrases)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_links(spark: SparkSession, folder: str) -> DataFrame:
    """The link log after streaming every landed post."""
    workspace = new_workspace(spark, "links")
    _run(start_link_log(stream_table(spark, folder, "posts"), f"{workspace}/log", f"{workspace}/_checkpoint"))
    return spark.read.schema("post_id bigint, url string, seen_at timestamp").parquet(f"{workspace}/log")


def ingest_links(posts_stream: DataFrame, frontier_root: str, checkpoint: str, phrases=links.DEFAULT_PHRASES):
    """Append the links of matching posts to the change log of a frontier.

    A batch writes its own links only. Repeats are dropped per post, URL and
    time, not per post and URL: a post delivered again with a later time moves
    the date of its links.
    """
    found = links.extract_links(links.track_keywords(posts_stream, phrases)).dropDuplicates(["post_id", "url", "seen_at"])
    return (
        found.writeStream.format("parquet")
        .option("path", frontier_log.links_path(frontier_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_post_links(spark: SparkSession, folder: str) -> DataFrame:
    """The saved frontier after merging the links of every matching post."""
    workspace = new_workspace(spark, "ingest")
    root = f"{workspace}/frontier"
    frontier_log.start_frontier(spark, root, read_table(spark, folder, "frontier"))
    _run(ingest_links(stream_table(spark, folder, "posts"), root, f"{workspace}/_checkpoint"))
    versioned.write_version(spark, f"{workspace}/merged", frontier_log.read_frontier(spark, root))
    return versioned.read_version(spark, f"{workspace}/merged")


# -------------------------------------------------------------- pending URLs


def start_pending(frontier_stream: DataFrame, log_root: str, checkpoint: str, rate: int = 1):
    """Hand out the pending URLs of a frontier stream, at most ``rate`` at a
    time, into a log of ``url, seen_at, emitted``."""
    spark = frontier_stream.sparkSession
    with keyed_state(spark):
        return (
            pending.pending_urls(frontier_stream)
            .writeStream.foreachBatch(lambda batch, batch_id: pending.hand_out(spark, log_root, batch_id, batch, rate))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def stream_pending_urls(spark: SparkSession, folder: str, rate: int = 1) -> DataFrame:
    """Every pending frontier URL, each once, with the batch that emitted it."""
    workspace = new_workspace(spark, "pending")
    log_root = f"{workspace}/emitted"
    _run(start_pending(stream_table(spark, folder, "frontier", max_files_per_trigger=1), log_root, f"{workspace}/_checkpoint", rate))
    emitted = segments.read_segments(spark, log_root, "url string, seen_at timestamp, emitted bigint")
    return emitted.select("url", "seen_at", F.col("emitted").alias("batch_id"))


# ------------------------------------------------------------------- index


def build_stream_index(spark: SparkSession, responses_stream: DataFrame, folder: str, root: str) -> index_store.StoredIndex:
    """Run the incremental indexer over a stream of fetches into ``root``."""
    _run(run_index_stream(responses_stream, root, common.irregular_forms(spark, folder), common.dictionary(spark, folder)))
    return index_store.read_index(spark, root)


def stream_index(spark: SparkSession, folder: str) -> DataFrame:
    """The persisted index after streaming every landed fetch.

    What has landed so far is one batch: a document is indexed from its earliest
    fetch, and the files of a table need not be in the order of the fetches.
    """
    root = f"{new_workspace(spark, 'stream-index')}/index"
    stored = build_stream_index(spark, stream_table(spark, folder, "responses"), folder, root)
    return stored.index.rows()


def refresh_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the latest accepted text of every page, after streaming
    every landed fetch."""
    root = f"{new_workspace(spark, 'refresh')}/index"
    fetches = stream_table(spark, folder, "responses", max_files_per_trigger=1)
    _run(refresh.run_refresh_stream(fetches, root, common.irregular_forms(spark, folder), common.dictionary(spark, folder)))
    return refresh.read_refreshed(spark, root).rows()


def stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time D, DF and TF after every landed fetch, as published per batch."""
    root = f"{new_workspace(spark, 'stream-counts')}/counts"
    stored = build_stream_index(spark, stream_table(spark, folder, "responses"), folder, root)
    return stored.index.rows()


def stream_counts_state(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts, kept as running state of the stream instead of being
    added up over stored segments."""
    root = f"{new_workspace(spark, 'running-counts')}/counts"
    fetches = stream_table(spark, folder, "responses")
    _run(counts.run_count_stream(fetches, root, common.irregular_forms(spark, folder), common.dictionary(spark, folder)))
    return counts.published_counts(spark, root).rows()


def start_posting_log(responses: DataFrame, log_path: str, checkpoint: str, irregular_forms: DataFrame | None, dictionary: DataFrame | None):
    """Append each (document, term) pair to a log when it first appears. The
    pairs seen so far are state of the query."""
    spark = responses.sparkSession
    with keyed_state(spark):
        pairs = first_fetches(responses, irregular_forms, dictionary).filter("term IS NOT NULL").select("doc_id", "term")
        return (
            pairs.dropDuplicates(["doc_id", "term"])
            .writeStream.format("parquet")
            .option("path", log_path)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def stream_distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Each (document, term) pair once, written by the batch where it first
    appeared."""
    workspace = new_workspace(spark, "stream-postings")
    fetches = stream_table(spark, folder, "responses")
    _run(start_posting_log(fetches, f"{workspace}/log", f"{workspace}/_checkpoint", common.irregular_forms(spark, folder), common.dictionary(spark, folder)))
    return spark.read.schema("doc_id string, term string").parquet(f"{workspace}/log")


def compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact an index folder and return the index as read afterwards."""
    index_store.compact_index(spark, root)
    return index_store.read_index(spark, root).index.rows()


# ---------------------------------------------------------------- requests

ANSWER = "request_id bigint, doc_id string, term string, tfidf double, valid boolean"


def answer_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of requests; every batch reads one index snapshot.

    Malformed requests are answered ``valid = false`` and also written to a
    quarantine log.
    """
    workspace = new_workspace(spark, "answers")
    root = common.index_root(spark, folder)
    answers_root = f"{workspace}/answers"
    rejects_root = f"{workspace}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = index_store.read_index(spark, root).index
        answered = answer_requests(batch, snapshot).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            segments.write_segment(spark, answers_root, batch_id, answered)
            segments.write_segment(spark, rejects_root, batch_id, answered.filter(~F.col("valid")))
        finally:
            answered.unpersist()

    query = (
        stream_table(spark, folder, "score_requests")
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{workspace}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return segments.read_segments(spark, answers_root, ANSWER).drop("batch_id")


# ------------------------------------------------------- pending documents


@dataclass
class FetchedPages:
    """What the stored fetches give for any URL: its document, or why not."""

    documents: DataFrame
    reasons: DataFrame


def fetched_pages(spark: SparkSession, folder: str, workspace: str) -> FetchedPages:
    """Judge the stored fetches once; every batch of URLs joins the written tables."""
    common.judged(spark, folder).write.parquet(f"{workspace}/fetches")
    judged = spark.read.parquet(f"{workspace}/fetches")
    accepted_documents(judged).write.parquet(f"{workspace}/documents")
    latest_reasons(judged).write.parquet(f"{workspace}/latest_reasons")
    return FetchedPages(spark.read.parquet(f"{workspace}/documents"), spark.read.parquet(f"{workspace}/latest_reasons"))


def frontier_changes(spark: SparkSession, frontier_root: str) -> DataFrame:
    """The saved frontier and the links appended to it, as one stream."""
    saved = spark.readStream.schema(frontier_log.CHANGE).parquet(f"{frontier_root}/saved")
    posted = spark.readStream.schema("url string, seen_at timestamp").parquet(frontier_log.links_path(frontier_root))
    return saved.unionByName(posted.withColumn("processed", F.lit(False)))


def index_pending(spark: SparkSession, folder: str, frontier_root: str, workspace: str, follow: bool = False):
    """Start the query that indexes the pending URLs of a frontier.

    Each batch of URLs is joined to the documents of the stored fetches;
    matches are indexed into ``<workspace>/index``, the others get the reject
    reason of their latest fetch, and all are noted as processed. A URL is
    taken once. With ``follow`` the query keeps waiting for new links.
    """
    root = f"{workspace}/index"
    pages = fetched_pages(spark, folder, workspace)
    irregular, dictionary = common.irregular_forms(spark, folder), common.dictionary(spark, folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        urls = batch.select("url", F.lit(False).alias("processed")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            matched = pages.documents.join(urls.select(F.col("url").alias("doc_id")), "doc_id", "left_semi")
            refused = rejects_of(urls, pages.reasons, pages.documents).select(
                F.col("url").alias("doc_id"), F.lit(None).cast("bigint").alias("fetch_id"), F.col("reason").alias("status")
            )
            index_batch(spark, root, batch_id, matched, refused, irregular, dictionary)
            segments.write_segment(spark, frontier_log.processed_path(frontier_root), batch_id, urls.select("url"))
        finally:
            urls.unpersist()

    with keyed_state(spark):
        writer = pending.pending_urls(frontier_changes(spark, frontier_root)).writeStream.foreachBatch(on_batch)
        writer = writer.option("checkpointLocation", f"{workspace}/_index_checkpoint")
        return (writer if follow else writer.trigger(availableNow=True)).start()


def processed_urls(spark: SparkSession, frontier_root: str) -> DataFrame:
    return segments.read_segments(spark, frontier_log.processed_path(frontier_root), "url string").select("url")


def index_pending_documents(spark: SparkSession, folder: str) -> DataFrame:
    """TF rows of the pending frontier URLs indexed from their stored fetches."""
    workspace = new_workspace(spark, "pending-docs")
    frontier_root = f"{workspace}/frontier"
    frontier_log.start_frontier(spark, frontier_root, read_table(spark, folder, "frontier"))
    _run(index_pending(spark, folder, frontier_root, workspace))
    return index_store.read_index(spark, f"{workspace}/index").index.term_freq.select("doc_id", "term", "tf")


def index_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed to index in one run: links merged into the frontier, then the
    pending pages fetched from storage, analysed and counted."""
    workspace = new_workspace(spark, "linked")
    frontier_root = f"{workspace}/frontier"
    frontier_log.start_frontier(spark, frontier_root, read_table(spark, folder, "frontier"))
    _run(ingest_links(stream_table(spark, folder, "posts"), frontier_root, f"{workspace}/_links_checkpoint"))
    _run(index_pending(spark, folder, frontier_root, workspace))
    return index_store.read_index(spark, f"{workspace}/index").index.term_freq.select("doc_id", "term", "tf")


def run_side_by_side(spark: SparkSession, folder: str, posts: DataFrame, workspace: str) -> str:
    """Save links and index pages at the same time over one frontier, until
    all posts are read and no URL is pending. Both queries go on from their
    checkpoints under ``workspace``. Returns the frontier folder."""
    frontier_root = f"{workspace}/frontier"
    index = index_pending(spark, folder, frontier_root, workspace, follow=True)
    try:
        _run(ingest_links(posts, frontier_root, f"{workspace}/_links_checkpoint"))
        index.processAllAvailable()
    finally:
        index.stop()
    return frontier_root


def run_jobs_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every URL when the link job and the index job ran at the
    same time: ``outcome`` is ``indexed`` or the reject reason, null for URLs
    that were processed before."""
    workspace = new_workspace(spark, "side-by-side")
    frontier_log.start_frontier(spark, f"{workspace}/frontier", read_table(spark, folder, "frontier"))
    frontier_root = run_side_by_side(spark, folder, stream_table(spark, folder, "posts", max_files_per_trigger=1), workspace)
    merged = frontier_log.read_frontier(spark, frontier_root, processed_urls(spark, frontier_root))
    versioned.write_version(spark, f"{workspace}/merged", merged)
    stored = index_store.read_index(spark, f"{workspace}/index")
    outcomes = stored.status.select(F.col("doc_id").alias("url"), F.col("status").alias("outcome"))
    n_terms = stored.index.term_freq.groupBy(F.col("doc_id").alias("url")).agg(F.sum("tf").alias("n_terms"))
    found = versioned.read_version(spark, f"{workspace}/merged").join(outcomes, "url", "left").join(n_terms, "url", "left")
    indexed = F.when(F.col("outcome") == "indexed", F.coalesce("n_terms", F.lit(0)))
    return found.select("url", "seen_at", "outcome", indexed.cast("bigint").alias("n_terms"))


# ------------------------------------------------------------ live fetch


def fetch_live_pages(spark: SparkSession, folder: str, fetcher: Callable | None = None) -> DataFrame:
    """Fetch the pending frontier URLs with ``fetcher`` and store the
    responses before any analysis.

    Without a fetcher the offline one answers every URL with a transport
    error, which is what a cluster without network access would record.
    """
    pending = read_table(spark, folder, "frontier").filter(~F.col("processed")).select("url")
    fetched = fetch_pages(pending, fetcher or offline_fetcher)
    path = f"{new_workspace(spark, 'fetch')}/responses"
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

