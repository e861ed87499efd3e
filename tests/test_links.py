"""Posts, links and the frontier."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termweave.operators import links

UTC = dt.timezone.utc


def at(minute):
    return dt.datetime(2024, 1, 1, 10, minute, tzinfo=UTC)


def local(minute):
    """The time as collected from a UTC session: naive."""
    return dt.datetime(2024, 1, 1, 10, minute)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, "status", at(0), "Spark news", [" u1 ", "u2"]),
        (2, "status", at(1), "sparkling water", ["u3"]),
        (3, "status", at(2), "more spark", []),
        (4, "status", at(3), "#spark again", ["u1"]),
        (5, "delete", at(4), None, None),
    ]
    return spark.createDataFrame(rows, "post_id long, kind string, ts timestamp, text string, urls array<string>")


def test_keyword_tracking_and_links(spark, posts):
    tracked = links.track_keywords(posts, ["spark"])
    assert sorted(r["post_id"] for r in tracked.collect()) == [1, 3, 4]
    found = links.extract_links(tracked)
    assert sorted((r["post_id"], r["url"]) for r in found.collect()) == [(1, "u1"), (1, "u2"), (4, "u1")]


def test_phrases_match_whole_words_in_any_order(spark):
    rows = [(1, "status", at(0), t, []) for t in ["Reddit!", "on reddit.", "reddit's", "subreddit", "redditors", "re ddit", "rédit", None, ""]]
    posts = spark.createDataFrame(rows, "post_id long, kind string, ts timestamp, text string, urls array<string>")
    posts = posts.withColumn("post_id", F.monotonically_increasing_id())
    kept = [r["text"] for r in links.track_keywords(posts).collect()]
    assert sorted(kept) == sorted(["Reddit!", "on reddit.", "reddit's"])
    two = spark.createDataFrame([(1, "status", at(0), "b then A", [])], posts.schema)
    assert links.track_keywords(two, ["a b"]).count() == 1
    assert links.track_keywords(two, ["a c"]).count() == 0


def frontier_of(spark, rows):
    return spark.createDataFrame(rows, "url string, seen_at timestamp, processed boolean")


def test_merge_claim_and_cutoff(spark, posts):
    empty = frontier_of(spark, [])
    frontier = links.upsert_frontier(empty, links.links_of(posts, ["spark"]))
    assert sorted((r["url"], r["seen_at"], r["processed"]) for r in frontier.collect()) == [
        ("u1", local(3), False),
        ("u2", local(0), False),
    ]
    claimed = links.claim_oldest(frontier, 1)
    assert [r["url"] for r in claimed.filter("claimed").collect()] == ["u2"]
    after = claimed.drop("claimed")
    assert links.processed_before(after, "2024-01-01 10:00:00").count() == 0
    assert [r["url"] for r in links.processed_before(after, "2024-01-01 10:01:00").collect()] == ["u2"]


def test_merge_keeps_flags_and_requeue_resets_them(spark):
    old = frontier_of(spark, [("a", at(5), True), ("b", at(5), True), ("c", at(5), False)])
    new_links = spark.createDataFrame([("a", at(9)), ("b", at(5)), ("d", at(1))], "url string, seen_at timestamp")
    kept = {r["url"]: (r["seen_at"], r["processed"]) for r in links.upsert_frontier(old, new_links).collect()}
    assert kept == {"a": (local(9), True), "b": (local(5), True), "c": (local(5), False), "d": (local(1), False)}
    again = links.upsert_frontier(links.upsert_frontier(old, new_links), new_links)
    assert sorted(again.collect()) == sorted(links.upsert_frontier(old, new_links).collect())
    requeued = {r["url"]: (r["seen_at"], r["processed"]) for r in links.upsert_frontier_requeue(old, new_links).collect()}
    assert requeued == {"a": (local(9), False), "b": (local(5), False), "c": (local(5), False), "d": (local(1), False)}


def test_claim_order_is_oldest_first_ties_by_url(spark):
    frontier = frontier_of(spark, [("b", at(1), False), ("a", at(1), False), ("c", at(0), False), ("d", at(0), True)])
    order = [(r["claim_seq"], r["url"]) for r in links.claim_order(frontier).orderBy("claim_seq").collect()]
    assert order == [(1, "c"), (2, "a"), (3, "b")]


def test_read_posts_drops_notices_and_exact_repeats(spark):
    rows = [
        (1, "status", at(0), (7, "h", 3), "x", None),
        (1, "status", at(0), (7, "h", 3), "x", None),
        (1, "delete", at(1), None, None, None),
        (None, "limit", at(2), None, None, None),
    ]
    raw = spark.createDataFrame(rows, "post_id long, kind string, ts timestamp, author struct<user_id long, handle string, followers long>, text string, urls array<string>")
    got = links.read_posts(raw).collect()
    assert len(got) == 1 and got[0]["user_id"] == 7 and got[0]["urls"] == []
