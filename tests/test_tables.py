"""Laws of the index over the stored tables, and agreement between jobs."""

import os

import pytest
from pyspark.sql import functions as F

from termweave.plans import analysis, frontier, index, search


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def built(spark, folder):
    return index.build_index(spark, folder).cache()


def test_index_laws(spark, folder, built):
    assert built.filter("tf < 1 or df < 1 or df > d").count() == 0
    assert built.select("d").distinct().count() == 1
    terms = analysis.extract_terms(spark, folder)
    assert built.agg(F.sum("tf")).first()[0] == terms.count()
    per_term = built.groupBy("term", "df").count().filter("count != df")
    assert per_term.count() == 0
    d = built.first()["d"]
    assert d == analysis.accept_documents(spark, folder).count()


def test_documents_are_earliest_accepted_fetches(spark, folder):
    docs = analysis.accept_documents(spark, folder)
    assert docs.groupBy("doc_id").count().filter("count > 1").count() == 0
    assert docs.filter(F.length("text") > 10485760).count() == 0


def test_search_routes_agree(spark, folder):
    ranked = search.rank_results(spark, folder)
    counted = search.count_results(spark, folder)
    per_query = {r["query_id"]: r["n"] for r in ranked.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    for r in counted.collect():
        assert r["n_results"] == per_query.get(r["query_id"], 0)
    written = search.search_written_index(spark, folder)
    direct = search.search_term(spark, folder)
    assert sorted(written.collect()) == sorted(direct.collect())


def test_rejects_and_documents_cover_the_frontier(spark, folder):
    rejects = frontier.fetch_rejects(spark, folder)
    fetched = frontier.fetch_documents(spark, folder)
    docs = analysis.accept_documents(spark, folder).select(F.col("doc_id").alias("url"))
    in_frontier = fetched.join(docs, "url", "left_semi").count()
    assert rejects.count() + in_frontier == fetched.count()
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_ranks_equal_a_window_numbering(spark, folder):
    from pyspark.sql import Window

    from termweave.functions.scoring import positive, rounded

    found = search.search_term(spark, folder).filter(positive(F.col("tfidf")))
    w = Window.partitionBy("query_id").orderBy(rounded(F.col("tfidf")).desc(), F.col("doc_id").asc())
    expected = found.select("query_id", "doc_id", F.row_number().over(w).alias("rank"))
    got = search.rank_results(spark, folder).select("query_id", "doc_id", "rank")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_stage_taps_count_each_stage(spark, folder, built):
    taps = {r["tag"]: r["n_rows"] for r in index.observe_stage(spark, folder).collect()}
    assert taps["responses"] == spark.read.parquet(os.path.join(folder, "responses.parquet")).count()
    assert taps["documents"] == analysis.accept_documents(spark, folder).count()
    assert taps["tokens"] == analysis.tokenize(spark, folder).count()
    assert taps["terms"] == analysis.extract_terms(spark, folder).count()
    assert taps["postings"] == built.count()


def test_score_json_has_null_for_nan(spark, folder):
    import json
    import math

    exported = {r["request_id"]: json.loads(r["json"]) for r in search.export_scores_json(spark, folder).collect()}
    scores = {r["request_id"]: r["tfidf"] for r in search.score_pairs(spark, folder).collect()}
    assert exported.keys() == scores.keys()
    for rid, obj in exported.items():
        assert set(obj) == {"url", "term", "score"}
        if math.isnan(scores[rid]) or math.isinf(scores[rid]):
            assert obj["score"] is None
        else:
            assert obj["score"] == pytest.approx(scores[rid], rel=1e-9)
