"""Searches that ask for the same are answered once and given to every query."""

import pytest

from termweave.operators import scoring
from termweave.plans import search


def test_queries_that_ask_for_the_same_share_a_search(spark):
    asked = [(1, "river"), (2, "word"), (3, "river"), (4, "word"), (4, "river"), (5, "word"), (5, "word")]
    alike = scoring.group_alike(spark.createDataFrame(asked, "query_id long, wanted string")).cache()
    assert sorted(map(tuple, alike.collect())) == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 5)]
    queries = spark.createDataFrame(asked, "query_id long, value string")
    assert {r["query_id"] for r in scoring.only_searches(queries, alike).collect()} == {1, 2, 4, 5}
    found = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, "c"), (5, "c")], "query_id long, doc_id string")
    given = sorted(map(tuple, scoring.for_each_query(found, alike).collect()))
    assert given == [(1, "a"), (1, "b"), (2, "c"), (3, "a"), (3, "b"), (5, "c"), (5, "c")]


@pytest.mark.parametrize("job", ["count_results", "rank_results", "search_term", "documents_for_term", "search_written_index", "answer_web_queries"])
def test_a_word_searched_often_is_looked_up_once(spark, data_dir, monkeypatch, job):
    looked_up, given = [], scoring.for_each_query

    def counted(results, alike):
        looked_up.append(results.count())
        return given(results, alike)

    monkeypatch.setattr(scoring, "for_each_query", counted)
    answers = getattr(search, job)(spark, f"{data_dir}/sf0.01")
    assert 0 < looked_up[0] < answers.count()
