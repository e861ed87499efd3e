"""From stored fetch results to accepted text documents.

Each fetch is judged on its own (a narrow, per-row step), and one
aggregation per document picks the earliest accepted fetch. The aggregation
combines partially before the shuffle, so a URL fetched many times costs one
row per task, not one task for all its fetches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import (
    ALLOWED_TYPES,
    DEFAULT_SOURCE,
    MAX_TEXT_CHARS,
    base_type,
    detect_type,
    html_to_text,
    trim_controls,
    utf8_text,
    within_limit,
)

# Reject reasons, in the order they are judged.
NOT_FETCHED = "not fetched"
TRANSPORT = "transport"
HTTP_STATUS = "http status"
MIME = "mime"
TOO_LONG = "too long"


def filter_mime(responses: DataFrame, allowed: Iterable[str] = ALLOWED_TYPES) -> DataFrame:
    """Keep responses whose type, detected from the bytes alone, is allowed.

    The server's claimed type is never used. Adds ``detected``.
    """
    allowed = list(allowed)
    typed = responses.withColumn("detected", detect_type(F.col("content")))
    return typed.filter(base_type(F.col("detected")).isin(allowed))


def tag_source(responses: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Give each fetch its document id, the trimmed URL (case kept), and a
    constant source label."""
    return responses.withColumn("doc_id", trim_controls(F.col("url"))).withColumn("source", F.lit(source))


def body_text(content: F.Column, detected: F.Column) -> F.Column:
    """Text of the bytes: HTML reduced to its body text, plain text as is."""
    decoded = utf8_text(content)
    return F.when(detected == "text/html", html_to_text(decoded)).otherwise(decoded)


def extract_text(typed: DataFrame, max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    """Body text of rows kept by ``filter_mime``; texts over the limit are dropped, not cut."""
    keep = [c for c in typed.columns if c != "text"]
    texts = within_limit(body_text(F.col("content"), F.col("detected")), max_chars)
    return typed.select(*keep, F.explode(texts).alias("text"))


def judge_fetches(
    responses: DataFrame,
    allowed: Iterable[str] = ALLOWED_TYPES,
    max_chars: int = MAX_TEXT_CHARS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Every fetch with its detected type, its text when it passes the cheap
    checks, and ``reason`` (null when the fetch is accepted).

    The cheap checks (transport error, HTTP status, type) run first, so text
    is only extracted from fetches that can still be accepted.
    """
    allowed = list(allowed)
    detected = detect_type(F.col("content"))
    early = (
        F.when(F.col("error").isNotNull(), F.lit(TRANSPORT))
        .when(F.col("status").isNull() | (F.col("status") != 200) | F.col("content").isNull(), F.lit(HTTP_STATUS))
        .when(~F.coalesce(base_type(F.col("detected")).isin(allowed), F.lit(False)), F.lit(MIME))
    )
    judged = (
        responses.select("fetch_id", "url", "fetched_at", "status", "content", "error")
        .withColumn("doc_id", trim_controls(F.col("url")))
        .withColumn("detected", detected)
        .withColumn("_early", early)
        .withColumn("text", F.when(F.col("_early").isNull(), body_text(F.col("content"), F.col("detected"))))
    )
    reason = F.coalesce(F.col("_early"), F.when(F.length("text") > max_chars, F.lit(TOO_LONG)))
    return (
        judged.withColumn("reason", reason)
        .withColumn("text", F.when(F.col("reason").isNull(), F.col("text")))
        .withColumn("source", F.lit(source))
        .drop("_early", "content")
    )


def accepted_documents(judged: DataFrame) -> DataFrame:
    """One row per document id: the text of its earliest accepted fetch
    (smallest ``fetched_at``, then ``fetch_id``); later fetches are ignored.

    Refused fetches take part with a null ordering, which ``min_by`` skips,
    and documents without an accepted fetch are dropped after the
    aggregation. A filter on ``reason`` before it would be pushed into the
    scan together with a second copy of the text extraction.
    """
    return earliest_documents(judged).drop("fetched_at")


def earliest_documents(judged: DataFrame) -> DataFrame:
    """The rows of ``accepted_documents`` with the ``fetched_at`` of the fetch
    that supplies the text, from when on the document exists."""
    return _pick_accepted(judged, F.min_by)


def latest_documents(judged: DataFrame) -> DataFrame:
    """One row per document id: the text of its latest accepted fetch, with
    its ``fetched_at``. A later refused fetch changes nothing."""
    return _pick_accepted(judged, F.max_by)


def _pick_accepted(judged: DataFrame, pick: Callable[[Column, Column], Column]) -> DataFrame:
    accepted = F.col("reason").isNull()
    picked = pick(
        F.when(accepted, F.struct("fetched_at", "fetch_id", "text", "source")),
        F.when(accepted, F.struct("fetched_at", "fetch_id")),
    )
    docs = judged.groupBy("doc_id").agg(picked.alias("_w")).filter(F.col("_w").isNotNull())
    return docs.select("doc_id", "_w.fetched_at", "_w.fetch_id", "_w.text", "_w.source")


def accept_documents(
    responses: DataFrame,
    allowed: Iterable[str] = ALLOWED_TYPES,
    max_chars: int = MAX_TEXT_CHARS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Accepted text documents of stored fetches: ``doc_id, fetch_id, text, source``."""
    return accepted_documents(judge_fetches(responses, allowed, max_chars, source))


def latest_reasons(judged: DataFrame) -> DataFrame:
    """``url, reason`` of each URL's latest fetch (greatest ``fetched_at``,
    then ``fetch_id``); ``reason`` is null when that fetch was accepted."""
    latest = judged.groupBy("url").agg(
        F.max_by(F.struct("reason"), F.struct("fetched_at", "fetch_id")).alias("_latest"),
    )
    return latest.select("url", F.col("_latest.reason").alias("reason"))


def rejects_of(frontier: DataFrame, reasons: DataFrame, documents: DataFrame) -> DataFrame:
    """Frontier URLs without an accepted document, with the reason of their
    latest fetch from ``latest_reasons``, or 'not fetched'."""
    missing = frontier.join(documents.select(F.col("doc_id").alias("url")), "url", "left_anti")
    found = reasons.withColumn("_fetched", F.lit(True))
    return missing.join(found, "url", "left").select(
        "url",
        F.when(F.col("_fetched").isNull(), F.lit(NOT_FETCHED)).otherwise(F.col("reason")).alias("reason"),
        "processed",
    )


def fetch_rejects(frontier: DataFrame, judged: DataFrame, documents: DataFrame) -> DataFrame:
    """Frontier URLs without an accepted document, with the reason of their
    latest fetch or 'not fetched'."""
    return rejects_of(frontier, latest_reasons(judged), documents)


def latest_fetches(frontier: DataFrame, responses: DataFrame) -> DataFrame:
    """Each frontier URL with its latest stored fetch, or 'not fetched'.

    ``ok`` is true when the fetch got a 200 response with content and no
    transport error. Responses for URLs outside the frontier are ignored.
    """
    order = F.struct("fetched_at", "fetch_id")
    latest = responses.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "status", "content", "error"), order).alias("_r"),
    )
    joined = frontier.select("url").join(latest, "url", "left")
    matched = F.col("_r").isNotNull()
    return joined.select(
        "url",
        F.col("_r.fetch_id").alias("fetch_id"),
        F.col("_r.status").alias("status"),
        F.col("_r.content").alias("content"),
        F.when(matched, F.col("_r.error")).otherwise(F.lit(NOT_FETCHED)).alias("error"),
        (
            matched
            & F.col("_r.error").isNull()
            & F.coalesce(F.col("_r.status") == 200, F.lit(False))
            & F.col("_r.content").isNotNull()
        ).alias("ok"),
    )
