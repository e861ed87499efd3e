"""Topics of documents whose groups are known."""

import os

from termweave.operators.topics import group_by_topic
from termweave.plans import index

MATRIX = "doc_id string, term string, tfidf double"


def test_documents_about_the_same_meet_in_a_topic(spark):
    about = {"sea": ["ship", "wave", "salt"], "farm": ["cow", "barn", "hay"], "law": ["court", "judge", "plea"]}
    rows = [(f"{group}-{i}", term, float(1 + (i + j) % 3) * 10 ** (i % 3)) for group, terms in about.items() for i in range(12) for j, term in enumerate(terms)]
    rows += [(d, "page", 0.1) for d in {r[0] for r in rows}] + [("silent", "page", 0.0), ("unknown", "ship", float("nan"))]
    found = group_by_topic(spark.createDataFrame(rows, MATRIX), topics=3, named_terms=3).collect()
    assert sorted(r["doc_id"] for r in found) == sorted({r[0] for r in rows} - {"silent", "unknown"})
    assert len({r["topic"] for r in found}) == 3
    for row in found:
        assert set(row["topic_terms"]) == set(about[row["doc_id"].split("-")[0]])


def test_few_and_no_documents(spark):
    one = group_by_topic(spark.createDataFrame([("a", "b", 1.0), ("a", "c", 2.0)], MATRIX)).collect()
    assert [tuple(r) for r in one] == [("a", 0, ["c", "b"])]
    assert group_by_topic(spark.createDataFrame([], MATRIX)).count() == 0


def test_stored_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = index.group_by_topic(spark, folder)
    scored = index.tfidf_matrix(spark, folder).filter("tfidf > 0").select("doc_id").distinct()
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(r["doc_id"] for r in scored.collect())
