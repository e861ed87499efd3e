"""The refreshed index: the latest accepted text of each page counts."""

import os

import pytest

from termweave.operators.analysis import extract_terms
from termweave.operators.counts import build_index
from termweave.operators.documents import judge_fetches, latest_documents
from termweave.plans import common
from termweave.streaming import jobs
from tests.test_streaming import fetch, rows

BATCHES = [
    [fetch(1, "u1", "word bicycle word", 0), fetch(2, "u2", "word river", 1), fetch(3, "u2", "river", 2)],
    # u1 loses "bicycle"; the refused fetch of u2 and the late old one of u1 change nothing
    [fetch(5, " u1", "river river word", 5), fetch(6, "u2", None, 6, 404), fetch(4, "u1", "bicycle", 3), fetch(7, "u3", "bicycle", 7)],
    [fetch(8, "u3", "the 15", 8), fetch(9, "u1", "bicycle", 4), fetch(10, "u4", "word", 8)],
]
EXPECTED = [("u1", "river", 2, 2, 4), ("u1", "word", 1, 2, 4), ("u2", "river", 1, 2, 4), ("u4", "word", 1, 2, 4)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_fetches(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    docs = latest_documents(judge_fetches(common.responses(spark, folder))).select("doc_id", "source", "text").persist()
    found = extract_terms(docs, common.irregular_forms(spark, folder), common.dictionary(spark, folder))
    got = sorted(tuple(r) for r in jobs.refresh_index(spark, folder).collect())
    assert got == rows(build_index(docs, found))
    docs.unpersist()
