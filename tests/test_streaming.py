"""Streaming equals batch: over several micro-batches, a replayed batch and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termweave.operators.analysis import extract_terms
from termweave.operators.counts import build_index
from termweave.operators.documents import accept_documents
from termweave.sources.tables import FRONTIER, POSTS, RESPONSES
from termweave.streaming import jobs
from termweave.streaming.counts import published_counts, run_count_stream

UTC = dt.timezone.utc
DICTIONARY = [("word",), ("bicycle",), ("river",), ("http",)]


def fetch(fetch_id, url, text, minute, status=200, error=None):
    content = None if text is None else bytearray(text.encode("utf-8"))
    return (fetch_id, url, dt.datetime(2024, 1, 1, 10, minute, tzinfo=UTC), status, "text/plain", content, error)


BATCHES = [
    [fetch(1, "u1", "word bicycle word", 0), fetch(2, "u2", "word the bicycles bicycle bicycle 15", 1)],
    [fetch(3, " u1", "river river river", 2), fetch(4, "u3", "word river http qzx", 3), fetch(5, "u5", None, 4, 404)],
    [fetch(6, "u4", "the 15", 5), fetch(7, "u6", "%PDF-1.4 word", 6)],
]


def land(spark, folder, batch, name):
    spark.createDataFrame(batch, RESPONSES).coalesce(1).write.parquet(f"{folder}/{name}")


def rows(index):
    return sorted((r["doc_id"], r["term"], r["tf"], r["df"], r["d"]) for r in index.rows().collect())


@pytest.fixture()
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "word string")


def batch_rows(spark, dictionary, batches=BATCHES):
    everything = spark.createDataFrame([f for b in batches for f in b], RESPONSES)
    docs = accept_documents(everything)
    return rows(build_index(docs, extract_terms(docs, None, dictionary)))


def fetch_stream(spark, landing):
    return spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")


def forget_last_commit(checkpoint):
    """What a crash leaves between a batch's output and its commit; the next
    start of the query runs that batch again."""
    commits = checkpoint / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_running_counts_equal_the_batch_index_after_every_batch(spark, tmp_path, dictionary):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "counts")
    for i, batch in enumerate(BATCHES):
        land(spark, landing, batch, f"p{i}")
        for _ in range(2):  # the second run replays the batch
            run_count_stream(fetch_stream(spark, landing), root, None, dictionary).awaitTermination()
            assert rows(published_counts(spark, root)) == batch_rows(spark, dictionary, BATCHES[: i + 1])
            forget_last_commit(tmp_path / "counts" / "_checkpoint")


def test_posting_log_holds_each_pair_once_from_its_first_batch(spark, tmp_path, dictionary):
    landing, log, checkpoint = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "checkpoint")
    seen = []
    for i, batch in enumerate([*BATCHES, BATCHES[0]]):
        land(spark, landing, batch, f"p{i}")
        jobs.start_posting_log(fetch_stream(spark, landing), log, checkpoint, None, dictionary).awaitTermination()
        pairs = sorted(tuple(r) for r in spark.read.parquet(log).collect())
        assert pairs == [r[:2] for r in batch_rows(spark, dictionary, BATCHES[: i + 1])]
        seen.append(len(pairs))
    assert seen[0] > 0 and seen[-1] == seen[-2]


def test_link_log_is_exactly_once_over_batches_and_restart(spark, tmp_path):
    posts_dir, log, ck = str(tmp_path / "posts"), str(tmp_path / "log"), str(tmp_path / "ck")
    schema = "post_id long, kind string, ts timestamp, text string, urls array<string>"
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    first = [(1, "status", t, "reddit now", [" a ", "a", "b"]), (2, "status", t, "nothing", ["c"])]
    second = [(1, "status", t, "reddit now", [" a ", "a", "b"]), (3, "status", t, "#Reddit", ["\td"])]
    spark.createDataFrame(first, schema).write.parquet(f"{posts_dir}/p0")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{posts_dir}/*")
        jobs.start_link_log(stream, log, ck).awaitTermination()

    run()
    spark.createDataFrame(second, schema).write.parquet(f"{posts_dir}/p1")
    run()
    got = sorted((r["post_id"], r["url"]) for r in spark.read.parquet(log).collect())
    assert got == [(1, "a"), (1, "b"), (3, "d")]


def test_pending_urls_respect_the_rate_and_never_repeat(spark, tmp_path):
    landing, log, checkpoint = str(tmp_path / "landing"), str(tmp_path / "emitted"), tmp_path / "checkpoint"
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def run(name=None, changes=()):
        if name:
            spark.createDataFrame(changes, FRONTIER).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(FRONTIER).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        jobs.start_pending(stream, log, str(checkpoint), rate=2).awaitTermination()

    run("p0", [(u, t + dt.timedelta(minutes=m), False) for u, m in [("c", 2), ("a", 1), ("b", 1)]] + [("z", t, True)])
    run("p1", [("a", t, False), ("d", t, False), ("z", t, False)])
    forget_last_commit(checkpoint)
    run()  # the last batch again
    emitted = spark.read.parquet(log).select("url", "emitted").collect()
    assert sorted((r["url"], r["emitted"]) for r in emitted) == [("a", 0), ("b", 0), ("c", 1), ("d", 2)]


def test_link_and_index_jobs_share_a_frontier(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {r["url"]: r for r in jobs.run_jobs_side_by_side(spark, folder).collect()}
    one_after_the_other = {r["url"]: r["seen_at"] for r in jobs.ingest_post_links(spark, folder).collect()}
    assert {u: r["seen_at"] for u, r in found.items()} == one_after_the_other
    terms = jobs.index_linked_pages(spark, folder).groupBy("doc_id").agg(F.sum("tf").alias("n")).collect()
    assert {u: r["n_terms"] for u, r in found.items() if r["n_terms"]} == {r["doc_id"]: r["n"] for r in terms}
    before = {r["url"] for r in spark.read.parquet(f"{folder}/frontier.parquet").filter("processed").collect()}
    assert {u for u, r in found.items() if r["outcome"] is None} == before


@pytest.fixture()
def folder_of_files(spark, tmp_path, dictionary):
    """A table folder whose fetches lie in several files of one table."""
    for batch in BATCHES:
        spark.createDataFrame(batch, RESPONSES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/responses.parquet")
    dictionary.write.parquet(f"{tmp_path}/dictionary.parquet")
    spark.createDataFrame([], "form string, lemma string").write.parquet(f"{tmp_path}/irregular_forms.parquet")
    return str(tmp_path)


def test_streamed_counts_read_every_file_of_a_table(spark, folder_of_files, dictionary):
    assert sorted(map(tuple, jobs.stream_counts(spark, folder_of_files).collect())) == batch_rows(spark, dictionary)


def test_streamed_index_reads_every_file_of_a_table(spark, folder_of_files, dictionary):
    assert sorted(map(tuple, jobs.stream_index(spark, folder_of_files).collect())) == batch_rows(spark, dictionary)


def test_link_log_reads_every_file_of_a_table(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Posts made up for this test.
    for post_id, text in ((1, "on reddit"), (2, "Reddit again"), (3, "elsewhere")):
        post = (post_id, "status", at, at, None, text, [f"u{post_id}", " u0"], "en", None)
        spark.createDataFrame([post], POSTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts.parquet")
    links = {(r["post_id"], r["url"]) for r in jobs.stream_links(spark, str(tmp_path)).collect()}
    assert links == {(1, "u1"), (1, "u0"), (2, "u2"), (2, "u0")}


def test_streamed_index_takes_the_earliest_fetch_whatever_the_order_of_files(spark, tmp_path, dictionary):
    for i, batch in enumerate([[fetch(2, "u1", "river", 9)], [fetch(1, "u1", "word bicycle", 0)]]):
        land(spark, str(tmp_path / "landing"), batch, f"p{i}")
    fetches = spark.read.schema(RESPONSES).parquet(str(tmp_path / "landing" / "*"))
    fetches.repartitionByRange(2, F.col("fetch_id").desc()).write.parquet(str(tmp_path / "responses.parquet"))
    dictionary.write.parquet(str(tmp_path / "dictionary.parquet"))
    spark.createDataFrame([], "form string, lemma string").write.parquet(str(tmp_path / "irregular_forms.parquet"))
    found = sorted(r["term"] for r in jobs.stream_index(spark, str(tmp_path)).collect())
    assert found == ["bicycle", "word"]
