"""Periodic runs against a brute-force search."""

import random

import numpy as np

from termweave.llm import periodic


def plain_runs(words):
    """Every run with its smallest period, by trying all periods and places."""
    ends = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                ends.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in ends.items())


def repetitive(rng):
    size, letters, words = rng.randint(0, 70), rng.choice([1, 2, 2, 3, 5]), []
    while len(words) < size:
        words += [rng.randrange(letters) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 5, 7])
    return [b"%d" % w for w in words]


def test_runs_of_many_texts_at_once():
    rng, found = random.Random(1), 0
    for _ in range(200):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 5))]
        got = periodic.text_runs(texts)
        for i, words in enumerate(texts):
            want = plain_runs(words)
            assert [tuple(r) for r in got.get(i, np.empty((0, 3))).tolist()] == want
            found += len(want)
    assert found > 500


def test_a_very_long_run():
    assert periodic.text_runs([[b"a", b"b", b"c"] * 200_000, [b"a"]])[0].tolist() == [[0, 600_000, 3]]


def test_documents(spark, docs):
    more = spark.createDataFrame([(900, "x " + "a b\t" * 5 + "y a a a a a a a"), (901, "b a " * 3)], "doc_id bigint, text string")
    table = docs.unionByName(more, allowMissingColumns=True)
    found = periodic.find_runs(table)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == table.count()
    assert [tuple(r) for r in rows[900]["runs"]] == [(1, 10, 2), (12, 7, 1)] and rows[900]["collapsed"] == "x a b y a"
    assert not rows[901]["runs"] and rows[901]["collapsed"] == "b a b a b a"
    for doc_id, text in table.select("doc_id", "text").collect():
        assert [tuple(r) for r in rows[doc_id]["runs"]] == plain_runs((text or "").encode().split())
    best = periodic.describe_runs(found).filter("doc_id = 900").first()
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (2, 12, 7, 1, 7000)
    assert periodic.find_runs(docs.limit(0)).count() == 0
