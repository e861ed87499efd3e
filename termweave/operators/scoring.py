"""Scoring queries over an index.

All lookups are equi-joins on the index tables. D is a scalar subquery, so it
never joins; DF and TF joins shuffle by term or pair and rely on adaptive
execution to broadcast small sides by measured size and to split partitions
of very common terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.scoring import positive, rounded, tfidf
from termweave.functions.text import DEFAULT_SOURCE, trim_controls
from termweave.operators.analysis import lemmatize_values
from termweave.operators.counts import Index
from termweave.operators.joins import broadcast_if_small
from termweave.operators.ranking import rank_within, top_k_within


def parse_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split ``'<document> <term>'`` on the space character; exactly two
    non-empty pieces make a valid request. Nothing is lower-cased. Columns
    named in ``keep`` are passed on."""
    pieces = F.array_remove(F.split(F.col("args"), " "), "")
    n = F.coalesce(F.size(pieces), F.lit(0)).cast("int")
    parsed = requests.select("request_id", *keep, pieces.alias("_p"), n.alias("n_pieces"))
    valid = F.col("n_pieces") == 2
    return parsed.select(
        "request_id",
        F.when(valid, F.get(F.col("_p"), 0)).alias("doc_id"),
        F.when(valid, F.get(F.col("_p"), 1)).alias("term"),
        "n_pieces",
        valid.alias("valid"),
        *keep,
    )


def lookup_counts(parsed: DataFrame, index: Index, source: str = DEFAULT_SOURCE) -> DataFrame:
    """D, DF and TF of each valid request; a missing key counts 0."""
    valid = parsed.filter(F.col("valid")).select("request_id", "doc_id", "term")
    with_tf = valid.join(index.term_freq, ["doc_id", "term"], "left")
    with_df = with_tf.join(index.doc_freq, "term", "left")
    return with_df.select(
        "request_id",
        "doc_id",
        "term",
        index.d(source).alias("d"),
        F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"),
        F.coalesce(F.col("tf"), F.lit(0)).cast("bigint").alias("tf"),
    )


def with_tfidf(counts: DataFrame) -> DataFrame:
    """Add ``tfidf = tf * ln(d / df)``, with NaN and infinities as the formula gives."""
    return counts.withColumn("tfidf", tfidf(F.col("tf"), F.col("d"), F.col("df")))


def score_pairs(requests: DataFrame, index: Index, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One score per valid request; the term is used as written."""
    scored = with_tfidf(lookup_counts(parse_requests(requests), index, source))
    return scored.select("request_id", "doc_id", "term", "tfidf")


def answer_requests(requests: DataFrame, index: Index, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every request with its score, rejects flagged ``valid = false``."""
    parsed = parse_requests(requests)
    scored = with_tfidf(lookup_counts(parsed, index, source)).select("request_id", "tfidf")
    return parsed.join(scored, "request_id", "left").select("request_id", "doc_id", "term", "tfidf", "valid")


def search_term(queries: DataFrame, index: Index, irregular_forms: DataFrame | None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every document holding the lemma of each searched word, scored.

    ``queries`` has ``query_id, value``. Unordered; zero scores stay.
    """
    lemmas = lemmatize_values(queries.select("query_id", "value"), irregular_forms).select("query_id", "lemma")
    postings = lemmas.join(index.term_freq, F.col("lemma") == F.col("term"))
    scored = postings.join(index.doc_freq, "term")
    return scored.select(
        "query_id",
        "lemma",
        "doc_id",
        "tf",
        "df",
        tfidf(F.col("tf"), index.d(source), F.col("df")).alias("tfidf"),
    )


def group_alike(asked: DataFrame) -> DataFrame:
    """``query_id, search_id``: queries that ask for the same have one search,
    named by the first of them.

    ``asked`` has ``query_id`` and ``wanted``, what a query asks for. Results
    found once per search meet the queries last (``for_each_query``), so a word
    that many people search for is looked up, scored and ranked once.
    """
    wanted = asked.groupBy("query_id").agg(F.array_sort(F.collect_list("wanted")).alias("wanted"))
    first = wanted.groupBy("wanted").agg(F.min("query_id").alias("search_id"))
    return wanted.join(first, "wanted").select("query_id", "search_id")


def only_searches(queries: DataFrame, alike: DataFrame) -> DataFrame:
    """The queries that searches are named by."""
    return queries.join(alike.select("search_id").distinct(), F.col("query_id").eqNullSafe(F.col("search_id")), "left_semi")


def for_each_query(results: DataFrame, alike: DataFrame) -> DataFrame:
    """Give every query the rows of its search.

    The rows of a search are dealt over all tasks, as each may be repeated for
    many queries.
    """
    tasks = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in results.columns if c != "query_id"]
    found = results.withColumnRenamed("query_id", "search_id").repartition(tasks, *columns)
    members = broadcast_if_small(alike.withColumnRenamed("search_id", "_search"))
    return found.join(members, F.col("search_id").eqNullSafe(F.col("_search"))).select(*results.columns)


def document_profile(queries: DataFrame, index: Index, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every term of each requested document, scored. Unordered; zero scores stay."""
    wanted = queries.select("query_id", trim_controls(F.col("value")).alias("doc_id")).filter(
        F.col("doc_id").isNotNull() & (F.col("doc_id") != "")
    )
    terms = wanted.join(index.term_freq, "doc_id").join(index.doc_freq, "term")
    return terms.select(
        "query_id",
        "doc_id",
        "term",
        "tf",
        "df",
        tfidf(F.col("tf"), index.d(source), F.col("df")).alias("tfidf"),
    )


def rank_results(results: DataFrame, by: str = "query_id", key: str = "doc_id") -> DataFrame:
    """Drop NaN, null and non-positive scores, then rank each group's rows by
    score (equal to 6 decimals ties) and key. No limit."""
    kept = results.filter(positive(F.col("tfidf")))
    ranked = rank_within(kept, [by], [rounded(F.col("tfidf")).desc(), F.col(key).asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def count_results(queries: DataFrame, ranked: DataFrame) -> DataFrame:
    """Number of ranked results of every query, 0 included."""
    counts = ranked.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_results"))
    return queries.select("query_id").join(counts, "query_id", "left").select(
        "query_id", F.coalesce(F.col("n_results"), F.lit(0)).cast("bigint").alias("n_results")
    )


def top_documents_per_term(matrix: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every term (positive scores only)."""
    kept = matrix.filter(positive(F.col("tfidf")))
    top = top_k_within(kept, ["term"], [rounded(F.col("tfidf")).desc(), F.col("doc_id").asc()], k)
    return top.select("term", F.col("rank").cast("int").alias("rank"), "doc_id", "tfidf")


def top_terms_per_document(matrix: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic terms of every document (positive scores only)."""
    kept = matrix.filter(positive(F.col("tfidf")))
    top = top_k_within(kept, ["doc_id"], [rounded(F.col("tfidf")).desc(), F.col("term").asc()], k)
    return top.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def score_term_in_documents(documents: DataFrame, term: str, index: Index, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Score one term, as given, in each listed document (``doc_id``), zeros and NaN included."""
    pairs = documents.select("doc_id").withColumn("term", F.lit(term))
    with_tf = pairs.join(index.term_freq, ["doc_id", "term"], "left")
    df_of_term = index.doc_freq.filter(F.col("term") == term).select(
        F.coalesce(F.sum("df"), F.lit(0)).cast("bigint")
    ).scalar()
    rows = with_tf.select(
        "doc_id",
        "term",
        F.coalesce(F.col("tf"), F.lit(0)).cast("bigint").alias("tf"),
        df_of_term.alias("df"),
        index.d(source).alias("d"),
    )
    return with_tfidf(rows)


def score_word_in_texts(docs: DataFrame, word: str, tokens: F.Column, holding_path: str) -> DataFrame:
    """Score one word in every document from its tokens alone, with no index.

    ``tokens`` is an array column of already normalized tokens. TF is counted
    per row with no shuffle; the documents holding the word are written once
    to ``holding_path``, so D (a count of ``docs``) and DF (a count of the
    written rows) never re-read the texts.
    """
    spark = docs.sparkSession
    counted = docs.select("doc_id", F.size(F.filter(tokens, lambda t: t == F.lit(word))).cast("bigint").alias("tf"))
    counted.filter(F.col("tf") > 0).write.mode("overwrite").parquet(holding_path)
    holding = spark.read.parquet(holding_path)
    d = docs.select(F.count(F.lit(1))).scalar()
    df = holding.select(F.count(F.lit(1))).scalar()
    return holding.select("doc_id", "tf", df.alias("df"), d.alias("d")).withColumn(
        "tfidf", tfidf(F.col("tf"), F.col("d"), F.col("df"))
    )
