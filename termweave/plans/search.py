"""Jobs that answer questions from the index: pair scores, term searches and
document profiles, with their ranking and JSON output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scoring import positive, rounded, tfidf
from termweave.functions.text import trim_controls
from termweave.operators import scoring
from termweave.operators.analysis import lemmatize_values
from termweave.operators.best_postings import read_best, search_best, write_best_first
from termweave.operators.documents import earliest_documents
from termweave.operators.history import count_until
from termweave.operators.links import processed_before as processed_before_op
from termweave.operators.ranking import rank_within
from termweave.plans import common
from termweave.session import new_workspace
from termweave.sources import index_store, storage
from termweave.sources.tables import read_table

# The cutoff of the polling monitor lies in the year 3891, so every
# processed document qualifies.
MONITOR_CUTOFF = "3891-02-01 00:00:00"
MONITOR_TERM = "have"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def _queries(spark: SparkSession, folder: str, route: str) -> DataFrame:
    return read_table(spark, folder, "web_queries").filter(F.col("route") == route)


def _alike(spark: SparkSession, queries: DataFrame, folder: str) -> DataFrame:
    """Which term searches ask for the same lemma."""
    lemmas = lemmatize_values(queries.select("query_id", "value"), common.irregular_forms(spark, folder))
    return _written_alike(spark, lemmas.select("query_id", F.col("lemma").alias("wanted")))


def _written_alike(spark: SparkSession, asked: DataFrame) -> DataFrame:
    path = new_workspace(spark, "searches")
    scoring.group_alike(asked).write.parquet(path)
    return spark.read.parquet(path)


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request split into document and term; malformed ones flagged
    invalid and written to a quarantine table in the work folder."""
    parsed = scoring.parse_requests(_requests(spark, folder))
    path = f"{new_workspace(spark, 'requests')}/parsed"
    parsed.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{path}_rejected")
    return stored


def lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    parsed = scoring.parse_requests(_requests(spark, folder))
    return scoring.lookup_counts(parsed, common.index(spark, folder))


def with_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    looked = lookup_counts(spark, folder)
    return scoring.with_tfidf(looked).select("request_id", "tf", "d", "df", "tfidf")


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_pairs(_requests(spark, folder), common.index(spark, folder))


def answered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request scored, rejects flagged ``valid = false``."""
    return scoring.answer_requests(_requests(spark, folder), common.index(spark, folder))


def replay_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request scored with the counts as they stood when it was
    asked: documents fetched later neither count nor hold a term yet."""
    path = new_workspace(spark, "replay")
    earliest_documents(common.judged(spark, folder)).select("doc_id", F.col("fetched_at").alias("at")).write.parquet(f"{path}/arrivals")
    arrivals = spark.read.parquet(f"{path}/arrivals")
    requests = scoring.parse_requests(_requests(spark, folder), keep=["asked_at"]).filter("valid")
    requests = requests.select("request_id", "doc_id", "term", F.col("asked_at").alias("at"))

    held = common.index(spark, folder).term_freq.select("doc_id", "term", "tf")
    held.join(requests.select("term").distinct(), "term", "left_semi").join(arrivals, "doc_id").write.parquet(f"{path}/held")
    held = spark.read.parquet(f"{path}/held")
    count_until(requests, held, ["term"], "df").write.parquet(f"{path}/counted")
    counted = count_until(spark.read.parquet(f"{path}/counted"), arrivals, [], "d")

    found = counted.join(held.withColumnRenamed("at", "since"), ["doc_id", "term"], "left")
    tf = F.when(F.col("since") <= F.col("at"), F.col("tf")).otherwise(0).cast("bigint")
    return scoring.with_tfidf(found.select("request_id", "doc_id", "term", tf.alias("tf"), "df", "d"))


def export_scores_json(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of valid requests as JSON objects ``{url, term, score}``,
    written as JSON lines to the work folder. NaN and infinities become null."""
    answered = answered_requests(spark, folder).filter(F.col("valid"))
    as_json = to_score_json(answered)
    path = f"{new_workspace(spark, 'export')}/scores_json"
    as_json.select("json").write.mode("overwrite").text(path)
    return as_json


def to_score_json(scores: DataFrame) -> DataFrame:
    """``request_id, json`` with JSON null in place of NaN and infinities."""
    score = F.when(F.isnan("tfidf") | F.col("tfidf").isin(float("inf"), float("-inf")), F.lit(None)).otherwise(
        F.col("tfidf")
    )
    obj = F.struct(F.col("doc_id").alias("url"), F.col("term").alias("term"), score.alias("score"))
    return scores.select("request_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def search_term(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding the lemma of each searched word, scored."""
    queries = _queries(spark, folder, "term")
    alike = _alike(spark, queries, folder)
    return scoring.for_each_query(_search_once(spark, folder, queries, alike), alike)


def _search_once(spark: SparkSession, folder: str, queries: DataFrame, alike: DataFrame) -> DataFrame:
    """The results of one query of each search."""
    return scoring.search_term(scoring.only_searches(queries, alike), common.index(spark, folder), common.irregular_forms(spark, folder))


def document_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every term of each requested document, scored."""
    return scoring.document_profile(_queries(spark, folder, "document"), common.index(spark, folder))


def rank_results(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder, "term")
    alike = _alike(spark, queries, folder)
    ranked = scoring.rank_results(_search_once(spark, folder, queries, alike))
    return scoring.for_each_query(ranked.select("query_id", "rank", "doc_id", "tfidf"), alike)


def count_results(spark: SparkSession, folder: str) -> DataFrame:
    queries = _queries(spark, folder, "term")
    alike = _alike(spark, queries, folder)
    ranked = scoring.rank_results(_search_once(spark, folder, queries, alike))
    searches = alike.select(F.col("search_id").alias("query_id")).distinct()
    counted = scoring.for_each_query(scoring.count_results(searches, ranked), alike)
    return queries.select("query_id").join(counted, "query_id", "left").select("query_id", F.coalesce("n_results", F.lit(0)).alias("n_results"))


def answer_web_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Both search routes against one index snapshot, ranked, positive scores only.

    The rows are also written as JSON lines (NaN as null) to the work folder.
    """
    idx = common.index(spark, folder)
    forms = common.irregular_forms(spark, folder)
    queries = read_table(spark, folder, "web_queries")
    lemmas = lemmatize_values(queries.filter(F.col("route") == "term"), forms).select("query_id", "route", F.col("lemma").alias("wanted"))
    pages = queries.filter(F.col("route") == "document").select("query_id", "route", trim_controls(F.col("value")).alias("wanted"))
    alike = _written_alike(spark, lemmas.unionByName(pages).select("query_id", F.struct("route", "wanted").alias("wanted")))

    searches = scoring.only_searches(queries, alike)
    by_term = scoring.search_term(searches.filter(F.col("route") == "term"), idx, forms)
    by_doc = scoring.document_profile(searches.filter(F.col("route") == "document"), idx)
    results = by_term.select("query_id", F.lit("term").alias("route"), F.col("doc_id").alias("result"), "tfidf").unionByName(
        by_doc.select("query_id", F.lit("document").alias("route"), F.col("term").alias("result"), "tfidf")
    )
    kept = results.filter(positive(F.col("tfidf")))
    ranked = rank_within(kept, ["query_id"], [rounded(F.col("tfidf")).desc(), F.col("result").asc()])
    ranked = ranked.select("query_id", "route", F.col("rank").cast("int").alias("rank"), "result", "tfidf")
    out = scoring.for_each_query(ranked, alike)
    path = f"{new_workspace(spark, 'answers')}/answers"
    out.write.mode("overwrite").json(path)
    return spark.read.schema(out.schema).json(path)


def documents_for_term(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier records of the documents holding each searched lemma."""
    idx = common.index(spark, folder)
    queries = _queries(spark, folder, "term")
    alike = _alike(spark, queries, folder)
    lemmas = lemmatize_values(scoring.only_searches(queries, alike).select("query_id", "value"), common.irregular_forms(spark, folder))
    postings = lemmas.join(idx.term_freq, F.col("lemma") == F.col("term")).select("query_id", F.col("doc_id").alias("url"))
    frontier = read_table(spark, folder, "frontier")
    return scoring.for_each_query(postings.join(frontier, "url").select("query_id", "url", "seen_at", "processed"), alike)


def terms_for_document(spark: SparkSession, folder: str) -> DataFrame:
    """Terms whose postings hold each requested document."""
    profile = scoring.document_profile(_queries(spark, folder, "document"), common.index(spark, folder))
    return profile.select("query_id", "term")


def score_term_across_corpus(
    spark: SparkSession, folder: str, term: str = MONITOR_TERM, cutoff: str = MONITOR_CUTOFF
) -> DataFrame:
    """One term, as given, scored in every processed frontier document before
    the cutoff, including documents that were never accepted."""
    frontier = read_table(spark, folder, "frontier")
    docs = processed_before_op(frontier, cutoff).select(F.col("url").alias("doc_id"))
    scored = scoring.score_term_in_documents(docs, term, common.index(spark, folder))
    return scored.select("doc_id", "term", "tf", "df", "d", "tfidf")


def search_written_index(spark: SparkSession, folder: str) -> DataFrame:
    """Term searches answered from a written index, reading only the storage
    buckets that can hold the searched lemmas."""
    stored = index_store.read_index(spark, common.index_root(spark, folder))
    queries = _queries(spark, folder, "term")
    alike = _alike(spark, queries, folder)
    found = search_stored(stored, scoring.only_searches(queries, alike), common.irregular_forms(spark, folder))
    return scoring.for_each_query(found, alike)


def search_stored(stored: index_store.StoredIndex, queries: DataFrame, irregular_forms: DataFrame | None) -> DataFrame:
    """Search a stored index. The lemma's bucket is a join key, so Spark's
    dynamic partition pruning skips buckets no lemma hashes to."""
    idx = stored.index
    lemmas = lemmatize_values(queries.select("query_id", "value"), irregular_forms).select("query_id", "lemma")
    lemmas = lemmas.withColumn("bucket", index_store.term_bucket(F.col("lemma"), stored.buckets))
    postings = lemmas.join(
        idx.term_freq,
        (lemmas["bucket"] == idx.term_freq["bucket"]) & (lemmas["lemma"] == idx.term_freq["term"]),
    ).select("query_id", "lemma", idx.term_freq["bucket"], "term", "doc_id", "tf")
    scored = postings.join(idx.doc_freq, ["bucket", "term"])
    return scored.select(
        "query_id", "lemma", "doc_id", "tf", "df", tfidf(F.col("tf"), idx.d(), F.col("df")).alias("tfidf")
    )


def best_first_postings(spark: SparkSession, folder: str) -> str:
    """Path of the index's postings, best first. They are written on the first
    search of a published index and found by later ones through a marker."""
    root = common.index_root(spark, folder)
    for name in storage.list_names(spark, f"{root}/_best_first"):
        return storage.read_marker(spark, f"{root}/_best_first/{name}")
    path = new_workspace(spark, "best-first")
    write_best_first(index_store.read_index(spark, root).index.scored(), path)
    storage.write_marker(spark, f"{root}/_best_first/{uuid.uuid4().hex}", path)
    return path


def search_best_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each searched word, as ``rank_results`` ranks
    them, without reading the postings of lower rank."""
    best = read_best(spark, best_first_postings(spark, folder), k)
    return search_best(_queries(spark, folder, "term"), best, common.irregular_forms(spark, folder))


# Reference SQL (DuckDB) for request parsing; the tests compare the job with it.
PARSE_REQUESTS_SQL = """
SELECT request_id,
       CASE WHEN coalesce(len(p), 0) = 2 THEN p[1] END AS doc_id,
       CASE WHEN coalesce(len(p), 0) = 2 THEN p[2] END AS term,
       CAST(coalesce(len(p), 0) AS INTEGER) AS n_pieces,
       coalesce(len(p), 0) = 2 AS valid
FROM (SELECT request_id, list_filter(string_split(args, ' '), lambda x: x <> '') AS p FROM score_requests)
"""
