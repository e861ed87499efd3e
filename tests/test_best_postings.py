"""The best documents of a word, read from postings stored best first."""

import os

import pytest
from pyspark.sql import functions as F

from termweave.operators.best_postings import read_best, write_best_first
from termweave.plans import search


@pytest.mark.parametrize("k", [1, 2, 3, 4, 7, 8, 100])
def test_every_term_keeps_its_best_in_order(spark, tmp_path, k):
    # Scores below 0.0000005 tie at six decimals, and then go by document.
    rows = [(f"d{i:02}", "common", float(i % 5)) for i in range(40)] + [("b", "faint", 4e-7), ("a", "faint", 1e-7), ("x", "rare", 1.0), ("x", "void", 0.0)]
    path = str(tmp_path / "best")
    write_best_first(spark.createDataFrame(rows, "doc_id string, term string, tfidf double"), path)
    want = set()
    for term in ("common", "faint", "rare"):
        held = sorted((-round(s, 6), d) for d, t, s in rows if t == term and s > 0)
        want |= {(term, rank, d) for rank, (_, d) in enumerate(held[:k], 1)}
    best = read_best(spark, path, k)
    got = [(r["term"], r["rank"], r["doc_id"]) for r in best.collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(int(name.split("=")[1]) for name in os.listdir(path) if "=" in name) == 5  # the last of 32 ranks


def test_search_equals_the_full_ranking(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    full = search.rank_results(spark, folder).filter(F.col("rank") <= 10)
    assert sorted(search.search_best_documents(spark, folder).collect()) == sorted(full.collect())


def test_lower_levels_are_not_listed_for_reading(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    path = search.best_first_postings(spark, folder)
    assert path == search.best_first_postings(spark, folder)  # written once
    plan = read_best(spark, path, 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in plan and "<= 1)" in plan
