"""Jobs about the keyword posts, against a plain recount of the stored tables."""

import math
import os
import re
from datetime import timedelta

import pytest
from termweave.operators import links
from termweave.plans import common, index
from termweave.sources import index_store
from termweave.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture
def keyword_posts(spark, folder):
    tracked = links.track_keywords(read_table(spark, folder, "posts")).filter("post_id IS NOT NULL")
    return tracked.select("post_id", "received_at", "text", "urls", tracked.ts.cast("date").alias("day")).collect()


def test_searches_skip_storage_buckets(spark, folder):
    stored = index_store.read_index(spark, common.index_root(spark, folder))
    lemmas = spark.createDataFrame([("have",), ("thing",)], "lemma string")
    buckets = index_store.buckets_of(lemmas, stored.buckets)
    assert 1 <= len(buckets) <= 2
    part = index_store.only_buckets(stored.index, buckets).term_freq
    assert {r["bucket"] for r in part.select("bucket").distinct().collect()} <= set(buckets)
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", part._jdf.queryExecution().toString())


def trimmed(url):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", url or "")
