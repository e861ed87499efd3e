"""The operators of this package applied to the tables of a folder.

Each function takes the session and a folder of Parquet tables and returns the
operator's result over the whole table, with production parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (
    exact_dedup,
    fill_middle,
    mixing,
    packing,
    passages,
    private_data,
    quality,
    shards,
    simhash,
    suffix_tree,
    toxicity,
    url_filter,
)

SHARDS = 40
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Verdict, then host and path; the longest rule that fits an address decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to allow or block, judged by their addresses."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality.apply_rules(_documents(spark, folder).select("doc_id", "text", "source"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "words_left",
    )


def interleaved_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; every shard has the mixture of
    the whole, and shard sizes differ by one row at most. Adding a shard moves
    rows between all shards, so ``grown_shard`` is null."""
    placed = shards.interleave(_documents(spark, folder), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the equal one that stays, and the size of its group."""
    return exact_dedup.mark_copies(_documents(spark, folder).select("doc_id", "text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents replicated so that small sources gain weight, shuffled."""
    return mixing.replicate(_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    return simhash.mark_near_copies(_documents(spark, folder).select("doc_id", "text"), SHINGLE_WORDS, MAX_BIT_DISTANCE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; the
    token ids themselves are left out and stand as a checksum."""
    return packing.pack(_documents(spark, folder).select("doc_id", "text"), with_ids=False)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus, and a
    checksum of what is left of it."""
    cut = passages.remove_passages(_documents(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out of learning."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(_documents(spark, folder), labels, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a suffix tree and under word
    frequencies alone; a fifth of the ids is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = suffix_tree.score_texts(_documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was turned around for learning to fill in its middle,
    with checksums of the output and of the text restored from it."""
    return fill_middle.checked_digests(_documents(spark, folder).select("doc_id", "text"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and a checksum of the
    spans in strict formats, and all spans, those of the model included."""
    found = private_data.find_private_data(_documents(spark, folder), with_text=False)
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
