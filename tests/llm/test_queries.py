"""The jobs over a table folder: which rows they hold out, and their columns."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from termweave.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r for r in rows}


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_word_frequencies_come_from_the_learning_rows(spark, folder, texts):
    counts = Counter(t for i, text in texts.items() if remainder(i, 5) != 1 for t in tokens_of(text))
    total = counts.total()
    for doc_id, row in by_id(queries.suffix_tree_scores(spark, folder), texts).items():
        tokens = tokens_of(texts[doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert row["held_out"] == (remainder(doc_id, 5) == 1)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_toxicity_verdicts_follow_the_scores(spark, folder, texts):
    for doc_id, row in by_id(queries.toxicity_scores(spark, folder), texts).items():
        assert row["held_out"] == (remainder(doc_id, 3) == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_exact_copies_keep_the_longest(spark, folder, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(doc_id)
    found = by_id(queries.exact_copies(spark, folder), texts)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), i == keep)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_shards_describe_each_text(spark, folder, texts):
    found = by_id(queries.interleaved_shards(spark, folder), texts)
    for doc_id, row in found.items():
        data = texts[doc_id].encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
    sizes = Counter(r["shard"] for r in found.values())
    assert set(sizes) <= set(range(queries.SHARDS)) and max(sizes.values()) - min(sizes.values()) <= 1
