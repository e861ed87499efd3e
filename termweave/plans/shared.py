"""Jobs over plain document and page tables: prose documents with their own
sources, and raw crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scoring import positive, rounded, tfidf
from termweave.functions.text import MAX_TEXT_CHARS, STOP_WORDS, WORD_PATTERN, html_to_text, trim_controls, within_limit
from termweave.operators import counts, scoring
from termweave.operators.analysis import extract_terms
from termweave.operators.joins import broadcast_if_small
from termweave.operators.ranking import rank_within
from termweave.plans.common import written_index
from termweave.session import new_workspace
from termweave.sources.tables import read_table, spread

DEFAULT_WORD = "thing"


def search_shared_documents(spark: SparkSession, folder: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Rank the prose documents for one word with the minimal analysis:
    plain word tokens, stop words removed case-sensitively, lower-cased; all
    documents count as one source."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), 0)
    normalized = F.transform(F.filter(words, lambda t: ~t.isin(STOP_WORDS)), F.lower)
    workspace = new_workspace(spark, "word-search")
    scored = scoring.score_word_in_texts(docs, word.lower(), normalized, f"{workspace}/holding")
    scored = scored.filter(positive(F.col("tfidf")))
    ranked = rank_within(scored, [], [rounded(F.col("tfidf")).desc(), F.col("doc_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "doc_id", "tf", "df", "d", "tfidf")


def page_documents(pages: DataFrame, max_chars: int = MAX_TEXT_CHARS, source: str = "twitter") -> DataFrame:
    """Crawled pages as documents: id the trimmed URL, text from the HTML;
    null HTML and texts over the limit are dropped."""
    return pages.filter(F.col("html").isNotNull()).select(
        trim_controls(F.col("url")).alias("doc_id"),
        F.explode(within_limit(html_to_text(F.col("html")), max_chars)).alias("text"),
        F.lit(source).alias("source"),
    )


def index_shared_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Index of raw crawled pages from their HTML, without a dictionary."""
    workspace = new_workspace(spark, "pages")
    page_documents(spread(read_table(spark, folder, "pages"))).write.mode("overwrite").parquet(f"{workspace}/documents")
    docs = spark.read.parquet(f"{workspace}/documents")
    terms = extract_terms(docs, read_table(spark, folder, "irregular_forms"), None)
    return written_index(spark, docs, terms, f"{workspace}/index").rows()


def per_source_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and term scored with D and DF of the document's own
    source (a null source is a source of its own)."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    terms = extract_terms(docs, read_table(spark, folder, "irregular_forms"), None)
    path = f"{new_workspace(spark, 'per-source')}/term_freq"
    counts.term_frequency(terms, keys=("source", "doc_id")).write.mode("overwrite").parquet(path)
    return source_scoped_scores(docs, spark.read.parquet(path))


def source_scoped_scores(docs: DataFrame, tf: DataFrame) -> DataFrame:
    """TF-IDF with D and DF scoped to each source, from TF rows
    ``source, doc_id, term, tf``.

    DF and D are joined first (a table of sources by terms, with the small
    per-source D broadcast after a size check), then TF rows join that on
    source and term, so no join is keyed by the few sources alone.
    """
    df = counts.document_frequency(tf, keys=("source",))
    d = broadcast_if_small(counts.document_count(docs).withColumnRenamed("source", "_src"))
    df = df.withColumnRenamed("source", "_df_source").withColumnRenamed("term", "_df_term")
    df_d = df.join(d, F.col("_df_source").eqNullSafe(F.col("_src"))).drop("_src")
    on = F.col("source").eqNullSafe(F.col("_df_source")) & (F.col("term") == F.col("_df_term"))
    joined = tf.join(df_d, on).select("source", "doc_id", "term", "tf", "df", "d")
    return joined.withColumn("tfidf", tfidf(F.col("tf"), F.col("d"), F.col("df")))


# Reference SQL (DuckDB) for the one-word search over the prose documents.
SEARCH_SHARED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id,
           list_transform(
               list_filter(regexp_extract_all(text, '[\p{L}\p{N}]+'), lambda t: NOT list_contains(%s, t)),
               lambda t: lower(t)) AS ws
    FROM documents
),
holding AS (
    SELECT doc_id, CAST(len(list_filter(ws, lambda t: t = 'thing')) AS BIGINT) AS tf FROM words
    WHERE len(list_filter(ws, lambda t: t = 'thing')) > 0
),
counts AS (SELECT (SELECT count(*) FROM documents) AS d, (SELECT count(*) FROM holding) AS df)
SELECT CAST(row_number() OVER (ORDER BY round(tfidf, 6) DESC, doc_id) AS INTEGER) AS rank, doc_id, tf, df, d, tfidf
FROM (SELECT h.doc_id, h.tf, c.df, c.d, h.tf * ln(c.d / c.df) AS tfidf FROM holding h, counts c)
WHERE tfidf > 0
""" % ("[" + ", ".join("'%s'" % w for w in STOP_WORDS) + "]")
