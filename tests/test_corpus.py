"""The hand-computed corpus: four documents, one source, a four-word dictionary."""

import math

import pytest
from pyspark.sql import functions as F

from termweave.operators import scoring
from termweave.operators.analysis import extract_terms
from termweave.operators.counts import build_index, distinct_postings, inverted_index

DOCS = [
    ("u1", "word bicycle word"),
    ("u2", "word the bicycles bicycle bicycle 15"),
    ("u3", "word river http qzx"),
    ("u4", "the 15"),
]

EXPECTED = {
    ("u1", "bicycle"): (1, 2, 0.693147),
    ("u1", "word"): (2, 3, 0.575364),
    ("u2", "bicycle"): (3, 2, 2.079442),
    ("u2", "word"): (1, 3, 0.287682),
    ("u3", "river"): (1, 1, 1.386294),
    ("u3", "word"): (1, 3, 0.287682),
}


@pytest.fixture(scope="module")
def corpus(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, text string").withColumn("source", F.lit("twitter"))
    dictionary = spark.createDataFrame([("word",), ("bicycle",), ("river",), ("http",)], "word string")
    terms = extract_terms(docs, None, dictionary)
    return docs, terms, build_index(docs, terms)


def test_index_rows(corpus):
    _, _, idx = corpus
    rows = idx.scored().collect()
    assert {r["d"] for r in rows} == {4}
    got = {(r["doc_id"], r["term"]): (r["tf"], r["df"], round(r["tfidf"], 6)) for r in rows}
    assert got == EXPECTED


def test_document_without_terms_counts(corpus):
    _, _, idx = corpus
    assert [(r["source"], r["d"]) for r in idx.doc_counts.collect()] == [("twitter", 4)]


def test_laws(corpus):
    _, terms, idx = corpus
    tf = idx.term_freq
    assert tf.agg(F.sum("tf")).first()[0] == terms.count()
    assert distinct_postings(terms).count() == tf.count()
    lists = {r["term"]: r["doc_ids"] for r in inverted_index(tf).collect()}
    assert lists == {"bicycle": ["u1", "u2"], "river": ["u3"], "word": ["u1", "u2", "u3"]}


def search(spark, idx, word):
    queries = spark.createDataFrame([(1, word)], "query_id long, value string")
    ranked = scoring.rank_results(scoring.search_term(queries, idx, None))
    return [r["doc_id"] for r in ranked.orderBy("rank").collect()]


def test_term_search(spark, corpus):
    _, _, idx = corpus
    assert search(spark, idx, "bicycles") == ["u2", "u1"]
    assert search(spark, idx, "word") == ["u1", "u2", "u3"]
    assert search(spark, idx, "qzx") == []
    assert search(spark, idx, "  word\t") == ["u1", "u2", "u3"]


def test_pair_scores(spark, corpus):
    _, _, idx = corpus
    requests = spark.createDataFrame(
        [(1, "u3 bicycle"), (2, "u9 word"), (3, "u1 qzx"), (4, "u2 bicycles"), (5, "u1"), (6, "u1 word extra"), (7, None), (8, "  u1   word ")],
        "request_id long, args string",
    )
    answered = {r["request_id"]: r for r in scoring.answer_requests(requests, idx).collect()}
    assert answered[1]["tfidf"] == 0 and answered[2]["tfidf"] == 0
    assert math.isnan(answered[3]["tfidf"]) and math.isnan(answered[4]["tfidf"])
    for rid in (5, 6, 7):
        assert answered[rid]["valid"] is False and answered[rid]["tfidf"] is None
    assert answered[8]["tfidf"] == pytest.approx(0.575364, abs=1e-6)


def test_parse_requests_counts_pieces(spark):
    requests = spark.createDataFrame([(1, "a\tb c"), (2, ""), (3, None), (4, "a  b")], "request_id long, args string")
    got = {r["request_id"]: (r["n_pieces"], r["valid"], r["doc_id"], r["term"]) for r in scoring.parse_requests(requests).collect()}
    assert got == {1: (2, True, "a\tb", "c"), 2: (0, False, None, None), 3: (0, False, None, None), 4: (2, True, "a", "b")}


def test_document_profile(spark, corpus):
    _, _, idx = corpus
    queries = spark.createDataFrame([(1, "u4"), (2, "u9"), (3, " u1 "), (4, None)], "query_id long, value string")
    rows = scoring.document_profile(queries, idx).collect()
    assert sorted((r["query_id"], r["term"]) for r in rows) == [(3, "bicycle"), (3, "word")]


def test_term_across_corpus(spark, corpus):
    _, _, idx = corpus
    docs = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",)], "doc_id string")
    got = {r["doc_id"]: r["tfidf"] for r in scoring.score_term_in_documents(docs, "river", idx).collect()}
    assert got["u3"] == pytest.approx(1.386294, abs=1e-6)
    assert got["u1"] == got["u2"] == got["u4"] == 0


def test_rank_filters_nan_null_and_non_positive(spark):
    rows = [(1, "a", float("nan")), (1, "b", None), (1, "c", 0.0), (1, "d", -1.0), (1, "e", 2.0)]
    df = spark.createDataFrame(rows, "query_id long, doc_id string, tfidf double")
    assert [(r["doc_id"], r["rank"]) for r in scoring.rank_results(df).collect()] == [("e", 1)]


def test_distinct_postings_compares_exact_pairs(spark):
    # these two pairs collide under a 32-bit string hash code
    df = spark.createDataFrame([("u1", 0, "bet"), ("u5", 0, "bat")], "doc_id string, pos long, term string")
    assert distinct_postings(df).count() == 2


def test_top_k_per_group_breaks_ties_by_key(spark):
    rows = [(d, "t", 1.0 + (1e-9 if d == "z" else 0.0)) for d in "zyxwvutsrqpo"]
    matrix = spark.createDataFrame(rows, "doc_id string, term string, tfidf double")
    top = scoring.top_documents_per_term(matrix, k=3).orderBy("rank").collect()
    assert [r["doc_id"] for r in top] == ["o", "p", "q"]
