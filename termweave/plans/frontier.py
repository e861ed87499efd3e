"""Jobs over the feed and the link frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import documents as docs_ops
from termweave.operators import links
from termweave.plans import common
from termweave.session import new_workspace
from termweave.sources import versioned
from termweave.sources.tables import read_table

# Cutoff used by the checks of processed_before.
DEFAULT_CUTOFF = "2024-03-15 00:00:00"


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def _frontier(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frontier")


def publish_frontier(spark: SparkSession, frontier: DataFrame, name: str) -> DataFrame:
    """Write a frontier as a published version in the work folder; return it read back."""
    root = f"{new_workspace(spark, name)}/frontier"
    versioned.write_version(spark, root, frontier)
    return versioned.read_version(spark, root)


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct statuses of the landed feed, read with the declared schema."""
    return links.read_posts(_posts(spark, folder))


def track_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses that mention the tracked keyword."""
    return links.track_keywords(_posts(spark, folder)).select("post_id", "ts", "text", "urls")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every status, trimmed and dated."""
    return links.extract_links(links.statuses(_posts(spark, folder)))


def upsert_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """The frontier after merging the links of all statuses."""
    merged = links.upsert_frontier(_frontier(spark, folder), links.links_of(_posts(spark, folder), None))
    return publish_frontier(spark, merged, "upsert")


def upsert_frontier_requeue(spark: SparkSession, folder: str) -> DataFrame:
    """The frontier after a merge that re-queues URLs posted again."""
    merged = links.upsert_frontier_requeue(_frontier(spark, folder), links.links_of(_posts(spark, folder), None))
    return publish_frontier(spark, merged, "requeue")


def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    queries = read_table(spark, folder, "web_queries").filter(F.col("route") == "document")
    return links.lookup_documents(_frontier(spark, folder), queries)


def processed_before(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return links.processed_before(_frontier(spark, folder), cutoff)


def claim_oldest(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The frontier after claiming the ``n`` oldest pending URLs; the updated
    frontier is written to the work folder."""
    claimed = links.claim_oldest(_frontier(spark, folder), n)
    root = f"{new_workspace(spark, 'claim')}/frontier"
    versioned.write_version(spark, root, claimed)
    return versioned.read_version(spark, root)


def drain_frontier_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending URL in claim order; the frontier with all of them
    processed is written to the work folder."""
    frontier = _frontier(spark, folder)
    root = f"{new_workspace(spark, 'drain')}"
    order = links.claim_order(frontier)
    order.write.mode("overwrite").parquet(f"{root}/claims")
    claims = spark.read.parquet(f"{root}/claims")
    versioned.write_version(spark, f"{root}/frontier", links.mark_processed(frontier, claims))
    return claims


def fetch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each frontier URL with its latest stored fetch."""
    return docs_ops.latest_fetches(_frontier(spark, folder), common.responses(spark, folder))


def fetch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier URLs without an accepted document, with the reason; written
    to a quarantine table in the work folder."""
    workspace = new_workspace(spark, "rejects")
    common.judged(spark, folder).write.mode("overwrite").parquet(f"{workspace}/fetches")
    judged = spark.read.parquet(f"{workspace}/fetches")
    rejects = docs_ops.fetch_rejects(_frontier(spark, folder), judged, docs_ops.accepted_documents(judged))
    rejects.write.mode("overwrite").parquet(f"{workspace}/quarantine")
    return spark.read.parquet(f"{workspace}/quarantine")


# Reference SQL (DuckDB, tables as views under their names) that states what
# some of these jobs return; the tests compare the jobs with it.

TRIM_CONTROLS_SQL = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

PROCESSED_BEFORE_SQL = """
SELECT url, seen_at, processed
FROM frontier
WHERE processed AND seen_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""

LOOKUP_DOCUMENTS_SQL = f"""
SELECT q.query_id, f.url, f.seen_at, f.processed
FROM web_queries q
JOIN frontier f ON f.url = {TRIM_CONTROLS_SQL.format("q.value")}
WHERE q.route = 'document'
"""

STATUS_LINKS_SQL = f"""
SELECT post_id, url, seen_at
FROM (
    SELECT post_id, ts AS seen_at, {TRIM_CONTROLS_SQL.format("raw")} AS url
    FROM (SELECT post_id, ts, unnest(urls) AS raw FROM posts WHERE kind = 'status')
)
WHERE url <> ''
"""

EXTRACT_LINKS_SQL = STATUS_LINKS_SQL

UPSERT_FRONTIER_SQL = f"""
WITH links AS (SELECT url, max(seen_at) AS link_ts FROM ({STATUS_LINKS_SQL}) GROUP BY url)
SELECT coalesce(f.url, l.url) AS url,
       CASE WHEN f.seen_at IS NULL THEN l.link_ts
            WHEN l.link_ts IS NULL THEN f.seen_at
            ELSE greatest(f.seen_at, l.link_ts) END AS seen_at,
       coalesce(f.processed, false) AS processed
FROM frontier f FULL OUTER JOIN links l ON f.url = l.url
"""

UPSERT_FRONTIER_REQUEUE_SQL = f"""
WITH links AS (SELECT url, max(seen_at) AS link_ts FROM ({STATUS_LINKS_SQL}) GROUP BY url),
merged AS (
    SELECT coalesce(f.url, l.url) AS url, f.seen_at, f.processed, l.link_ts,
           l.link_ts IS NOT NULL AND (f.seen_at IS NULL OR l.link_ts >= f.seen_at) AS link_wins
    FROM frontier f FULL OUTER JOIN links l ON f.url = l.url
)
SELECT url,
       CASE WHEN link_wins THEN link_ts ELSE seen_at END AS seen_at,
       CASE WHEN link_wins THEN false ELSE processed END AS processed
FROM merged
"""

CLAIM_OLDEST_SQL = """
WITH chosen AS (SELECT url FROM frontier WHERE NOT processed ORDER BY seen_at, url LIMIT 1)
SELECT f.url, f.seen_at, f.processed OR c.url IS NOT NULL AS processed, c.url IS NOT NULL AS claimed
FROM frontier f LEFT JOIN chosen c ON f.url = c.url
"""

DRAIN_FRONTIER_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY seen_at, url) AS claim_seq, url, seen_at
FROM frontier
WHERE NOT processed
"""

READ_POSTS_SQL = """
SELECT post_id, ts, author.user_id AS user_id, text, coalesce(urls, []::VARCHAR[]) AS urls
FROM (SELECT DISTINCT * FROM posts WHERE kind = 'status')
"""

TRACK_KEYWORDS_SQL = r"""
SELECT post_id, ts, text, urls
FROM posts
WHERE kind = 'status'
  AND coalesce(list_contains(list_transform(regexp_extract_all(text, '[\p{L}\p{N}]+'), lambda w: lower(w)), 'reddit'), false)
"""

FETCH_DOCUMENTS_SQL = """
WITH latest AS (
    SELECT url, arg_max(struct_pack(fetch_id, status, content, error), struct_pack(fetched_at, fetch_id)) AS r
    FROM responses GROUP BY url
)
SELECT f.url, l.r.fetch_id AS fetch_id, l.r.status AS status, l.r.content AS content,
       CASE WHEN l.r IS NULL THEN 'not fetched' ELSE l.r.error END AS error,
       (l.r IS NOT NULL AND l.r.error IS NULL AND coalesce(l.r.status = 200, false) AND l.r.content IS NOT NULL) AS ok
FROM frontier f LEFT JOIN latest l ON f.url = l.url
"""
