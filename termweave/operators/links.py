"""The feed and the link frontier.

Posts are filtered by tracked phrases and turned into time-stamped links;
links are merged into the frontier keyed by URL. Merges aggregate the links
per URL first (combined before the shuffle, so a link posted millions of
times is one row per task) and then full-outer-join on the unique URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import trim_controls, words_of
from termweave.operators.joins import BROADCAST_MAX_ROWS
from termweave.operators.ranking import rank_within

DEFAULT_PHRASES = ("reddit",)


def statuses(posts: DataFrame) -> DataFrame:
    """Status rows of the raw feed; deletion and limit notices are ignored."""
    return posts.filter(F.col("kind") == "status")


def read_posts(posts: DataFrame) -> DataFrame:
    """Distinct status rows as ``post_id, ts, user_id, text, urls``.

    An exact redelivery of a raw row counts once; a null link list becomes
    an empty one. A deletion does not remove the status it names.
    """
    distinct = statuses(posts).dropDuplicates()
    return distinct.select(
        "post_id",
        "ts",
        F.col("author.user_id").alias("user_id"),
        "text",
        F.coalesce(F.col("urls"), F.array().cast("array<string>")).alias("urls"),
    )


def matches_phrases(text: F.Column, phrases: Iterable[str] = DEFAULT_PHRASES) -> F.Column:
    """True when, for some phrase, every word of the phrase is a word of the
    text; words are lower-cased runs of letters and digits, in any order."""
    phrase_words = F.transform(F.array(*[F.lit(p) for p in phrases]), words_of)
    text_words = words_of(text)
    return F.coalesce(
        F.exists(
            phrase_words,
            lambda pw: (F.size(pw) > 0) & F.forall(pw, lambda w: F.array_contains(text_words, w)),
        ),
        F.lit(False),
    )


def track_keywords(posts: DataFrame, phrases: Iterable[str] = DEFAULT_PHRASES) -> DataFrame:
    """Status rows whose text matches a tracked phrase; repeats stay."""
    return statuses(posts).filter(matches_phrases(F.col("text"), list(phrases)))


def extract_links(posts: DataFrame) -> DataFrame:
    """One row per link of each post: ``post_id, url, seen_at``.

    Links are trimmed of surrounding controls and spaces; empty ones are
    dropped; case and repeats are kept.
    """
    exploded = posts.select("post_id", F.col("ts").alias("seen_at"), F.explode("urls").alias("_raw"))
    links = exploded.select("post_id", trim_controls(F.col("_raw")).alias("url"), "seen_at")
    return links.filter(F.col("url").isNotNull() & (F.col("url") != ""))


def _latest_links(links: DataFrame) -> DataFrame:
    return links.groupBy("url").agg(F.max("seen_at").alias("_link_ts"))


def upsert_frontier(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Merge links into the frontier by URL, keeping processed flags.

    A new URL is unprocessed and dated by its latest link; a known URL keeps
    its flag and takes the later of its date and its latest link.
    """
    merged = frontier.select("url", "seen_at", "processed").join(_latest_links(links), "url", "full_outer")
    return merged.select(
        "url",
        F.greatest(F.col("seen_at"), F.col("_link_ts")).alias("seen_at"),
        F.coalesce(F.col("processed"), F.lit(False)).alias("processed"),
    )


def upsert_frontier_requeue(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Merge links so that a URL posted again at or after its last save
    returns to the queue: the latest of the old row and the links wins, a
    link winning a tie."""
    merged = frontier.select("url", "seen_at", "processed").join(_latest_links(links), "url", "full_outer")
    link_wins = F.col("_link_ts").isNotNull() & (F.col("seen_at").isNull() | (F.col("_link_ts") >= F.col("seen_at")))
    return merged.select(
        "url",
        F.when(link_wins, F.col("_link_ts")).otherwise(F.col("seen_at")).alias("seen_at"),
        F.when(link_wins, F.lit(False)).otherwise(F.col("processed")).alias("processed"),
    )


def lookup_documents(frontier: DataFrame, queries: DataFrame) -> DataFrame:
    """Frontier records of the URLs asked for (``query_id, value``)."""
    wanted = queries.select("query_id", trim_controls(F.col("value")).alias("url")).filter(
        F.col("url").isNotNull() & (F.col("url") != "")
    )
    return wanted.join(frontier, "url").select("query_id", "url", "seen_at", "processed")


def processed_before(frontier: DataFrame, cutoff) -> DataFrame:
    """Processed documents dated strictly before the cutoff."""
    return frontier.filter(F.col("processed") & (F.col("seen_at") < F.lit(cutoff).cast("timestamp")))


def claim_oldest(frontier: DataFrame, n: int = 1) -> DataFrame:
    """The frontier after claiming the ``n`` oldest unprocessed URLs (ties by
    URL): claimed rows become processed and are flagged ``claimed``.

    Picking the ``n`` oldest is a top-n that keeps ``n`` rows per task.
    """
    pending = frontier.filter(~F.col("processed"))
    chosen = pending.orderBy(F.col("seen_at").asc(), F.col("url").asc()).limit(n).select(
        "url", F.lit(True).alias("_claimed")
    )
    if n <= BROADCAST_MAX_ROWS:
        chosen = F.broadcast(chosen)
    joined = frontier.join(chosen, "url", "left")
    claimed = F.coalesce(F.col("_claimed"), F.lit(False))
    return joined.select("url", "seen_at", (F.col("processed") | claimed).alias("processed"), claimed.alias("claimed"))


def claim_order(frontier: DataFrame) -> DataFrame:
    """Every unprocessed URL numbered 1, 2, ... oldest first (ties by URL),
    as a claim loop would hand them out until the queue is empty."""
    pending = frontier.filter(~F.col("processed")).select("url", "seen_at")
    ranked = rank_within(pending, [], [F.col("seen_at").asc(), F.col("url").asc()], rank_col="claim_seq")
    return ranked.select("claim_seq", "url", "seen_at")


def mark_processed(frontier: DataFrame, urls: DataFrame) -> DataFrame:
    """The frontier with every URL of ``urls`` marked processed."""
    done = urls.select("url").distinct().withColumn("_done", F.lit(True))
    joined = frontier.join(done, "url", "left")
    return joined.select(
        "url", "seen_at", (F.col("processed") | F.coalesce(F.col("_done"), F.lit(False))).alias("processed")
    )


def links_of(posts: DataFrame, phrases: Sequence[str] | None = DEFAULT_PHRASES) -> DataFrame:
    """Links of the status rows matching ``phrases`` (all statuses for None)."""
    chosen = statuses(posts) if phrases is None else track_keywords(posts, phrases)
    return extract_links(chosen)
