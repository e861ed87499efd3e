"""Jobs against reference SQL at sf0.01, and the flagship's pinned numbers at sf0.001."""

import os

import pytest

from termweave.plans import frontier, search, shared

from .oracle import duck, duck_rows, spark_rows

CASES = [
    (frontier.processed_before, frontier.PROCESSED_BEFORE_SQL),
    (frontier.lookup_documents, frontier.LOOKUP_DOCUMENTS_SQL),
    (frontier.extract_links, frontier.EXTRACT_LINKS_SQL),
    (frontier.upsert_frontier, frontier.UPSERT_FRONTIER_SQL),
    (frontier.upsert_frontier_requeue, frontier.UPSERT_FRONTIER_REQUEUE_SQL),
    (frontier.claim_oldest, frontier.CLAIM_OLDEST_SQL),
    (frontier.drain_frontier_in_order, frontier.DRAIN_FRONTIER_IN_ORDER_SQL),
    (frontier.read_posts, frontier.READ_POSTS_SQL),
    (frontier.track_keywords, frontier.TRACK_KEYWORDS_SQL),
    (frontier.fetch_documents, frontier.FETCH_DOCUMENTS_SQL),
    (search.parse_requests, search.PARSE_REQUESTS_SQL),
    (shared.search_shared_documents, shared.SEARCH_SHARED_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    got = job(spark, folder)
    columns = got.columns
    assert spark_rows(got, columns) == duck_rows(duck(folder), sql, columns)


def test_flagship_numbers(spark, data_dir):
    rows = shared.search_shared_documents(spark, os.path.join(data_dir, "sf0.001")).orderBy("rank").collect()
    assert len(rows) == 34
    top = rows[0]
    assert (top["doc_id"], top["tf"], top["df"], top["d"]) == (130, 5, 34, 200)
    assert top["tfidf"] == pytest.approx(8.859784, abs=1e-6)
