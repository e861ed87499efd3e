"""Counts as they stood at a given time, against plain recounts."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from termweave.operators.documents import earliest_documents
from termweave.operators.history import count_until
from termweave.operators.related import best_documents
from termweave.plans import common, search
from termweave.sources.tables import read_table


def test_counts_up_to_a_time(spark):
    start = datetime(2024, 3, 1)
    events = [(key, start + timedelta(seconds=17 * i % 400)) for key in "aab" for i in range(60)]
    rows = [(i, key, start + timedelta(seconds=s)) for i, (key, s) in enumerate((k, s) for k in "abc" for s in (-90, 0, 17, 59, 60, 200, 999))]
    asked = spark.createDataFrame(rows, "id int, key string, at timestamp")
    happened = spark.createDataFrame(events, "key string, at timestamp")
    for by in (["key"], []):
        got = {r["id"]: r["n"] for r in count_until(asked, happened, by, "n").collect()}
        assert got == {i: sum(t <= at and (key == k or not by) for k, t in events) for i, key, at in rows}
        assert count_until(asked, happened.limit(0), by, "n").filter("n = 0").count() == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_requests(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    since = {r["doc_id"]: r["fetched_at"] for r in earliest_documents(common.judged(spark, folder)).collect()}
    tf, holders = {}, defaultdict(list)
    for r in common.index(spark, folder).term_freq.collect():
        tf[r["doc_id"], r["term"]] = r["tf"]
        holders[r["term"]].append(since[r["doc_id"]])
    want = {}
    for r in read_table(spark, folder, "score_requests").collect():
        pieces = [p for p in (r["args"] or "").split(" ") if p]
        if len(pieces) == 2:
            doc_id, term = pieces
            exists = doc_id in since and since[doc_id] <= r["asked_at"]
            df, d = sum(t <= r["asked_at"] for t in holders[term]), sum(t <= r["asked_at"] for t in since.values())
            n = tf.get((doc_id, term), 0) if exists else 0
            want[r["request_id"]] = (doc_id, term, n, df, d, pytest.approx(n * math.log(d / df) if df else math.nan, nan_ok=True))
    got = search.replay_score_requests(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block", [2, 1000])
def test_best_documents_in_blocks(spark, block):
    matrix = [(f"d{i}", f"t{(i * j) % 7}", float(1 + (i + j) % 3)) for i in range(1, 9) for j in range(1, 4)] + [("zero", "t1", 0.0)]
    matrix = list({(d, t): (d, t, s) for d, t, s in matrix}.values())
    scores = spark.createDataFrame(matrix, "doc_id string, term string, tfidf double")
    queries = {1: ["t1", "t2"], 2: ["t3"], 3: ["nowhere"], 4: [], 5: [f"t{i}" for i in range(7)]}
    want = {}
    for query, terms in queries.items():
        sums = defaultdict(float)
        for doc_id, term, score in matrix:
            sums[doc_id] += score * (term in terms)
        for rank, (doc_id, score) in enumerate(sorted((x for x in sums.items() if x[1] > 0), key=lambda x: (-x[1], x[0]))[:3], 1):
            want[query, rank] = (doc_id, score)
    asked = spark.createDataFrame(list(queries.items()), "query_id int, terms array<string>")
    got = best_documents(asked, scores, 3, block, block).collect()
    assert {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got} == want
    assert best_documents(asked.limit(0), scores).count() == best_documents(asked, scores.limit(0)).count() == 0
