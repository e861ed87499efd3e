"""Packing, toxicity and the suffix tree."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from termweave.llm import packing, suffix_tree, toxicity


def test_packing_is_a_round_trip(docs):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((d, *vocabulary.encode(t or "", add_special_tokens=False).ids, 1) for d, t in docs.select("doc_id", "text").collect())
    pieces, sequences, whole = packing.pack(docs, capacity=256).collect(), defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["start"], ids))
    for spans in sequences.values():
        ends = [0, *(a + b for a, b in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 256
    for doc_id, *ids in want:
        # A repeated row has each of its pieces twice.
        assert [x for start, part in sorted(whole[doc_id])[:: want[(doc_id, *ids)]] for x in part] == ids
    assert sum(r["length"] for r in pieces) > 0.97 * 256 * len(sequences)


def test_token_ids_stay_in_spark_while_pieces_are_placed(docs, capsys):
    packing.pack(docs, capacity=256).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_remembered_words_make_room_for_new_ones(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    words = packing.WordIds(os.environ["TOKENIZER_DIR"])
    text = "a one two three four five one"
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(words.of(text), "<u4").tolist() == vocabulary.encode(text).ids
    assert len(words) <= 3 and "five" in words


def test_added_tokens_have_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary, words = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.encoder(folder)
    for text in ("one <|endoftext|> two words", "<|endoftext|><|endoftext|>", "a<|endoftext|>\n\n b", "<|endoftext|", ""):
        assert np.frombuffer(words.of(text), "<u4").tolist() == vocabulary.encode(text, add_special_tokens=False).ids


def test_window_filling_finds_the_least_slack():
    assert packing.fill_window({5: 3, 4: 1, 9: 2}, 19) == {9: 1, 5: 2}
    assert packing.fill_window({7: 2}, 20) == {7: 2}
    assert packing.fill_window({}, 3) == {}


def test_disguised_words_are_restored_and_scored(spark):
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("aeiou") + list("nrstl"), 5)) for _ in range(200)]
    rows = [(i, " ".join([*rng.choice(plain, 40), *(["grumbold"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(400)]
    # Made-up insults, as the labelled rows have them and in disguise.
    rows += [(1000, f"{plain[0]} gr0mb", None), (1001, f"{plain[0]} gr.u.m.b.0.l.d", None), (1002, f"{plain[1]} g r u m b o l d", None)]
    rows += [(1003, "grumbolding", None), (1004, "GRUUUMBOLD!", None), (1005, None, None), (1006, "", None), (1007, plain[3], None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    scored = toxicity.score_toxicity(table, table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1)
    got = {r["doc_id"]: r for r in scored.collect()}
    assert all(got[i]["predicted"] == toxic for i, _, toxic in rows if toxic is not None)
    assert [got[i]["predicted"] for i in range(1001, 1008)] == [1, 1, 1, 1, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_light_disguises_are_restored(spark):
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("aeiou") + list("nrstl"), 5)) for _ in range(200)]
    insults = ["grumbold", "bozegat", "izorgam"]
    rows = [(i, " ".join([*rng.choice(plain, 40), *(insults if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(400)]
    # The made-up insults with one doubled letter, in signs only, or with a sign first or last.
    written = [f"{w[:k]}{w[k - 1:]}" for w in insults for k in range(1, len(w) + 1)]
    written += ["8023647", "802364+!", "!zorgam", "!zorgam!", "grummbold!", "(grumbold)"]
    rows += [(1000 + i, f"{plain[0]} {w}", None) for i, w in enumerate(written)]
    rows += [(2000 + i, f"{plain[0]} {w}", None) for i, w in enumerate(["2024", "(17)", "!", "--", f"{plain[1]}!"])]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    scored = toxicity.score_toxicity(table, table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1)
    got = {r["doc_id"]: r["predicted"] for r in scored.filter("doc_id >= 1000").collect()}
    assert [w for i, w in enumerate(written) if not got[1000 + i]] == []
    assert [got[i] for i in range(2000, 2005)] == [0] * 5


def test_suffix_tree_scores(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    tokens = [(d, re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None]) for d, t in rows]
    counts = Counter(w for d, t in tokens if d % 4 for w in t)
    total = sum(counts.values())
    base = {d: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t) for d, t in tokens}
    got = suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(got) == len(rows)
    known = dict(tokens)
    for r in got:
        words = known[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base[r["doc_id"]]) and r["score"] < 0


def test_context_helps_where_text_is_predictable(spark):
    rng = np.random.default_rng(1)
    follow = {"a": "b", "b": "c", "c": "a"}
    texts = []
    for _ in range(300):
        words = ["a"]
        while len(words) < 60:
            words.append(follow[words[-1]] if rng.random() < 0.9 else str(rng.choice(["a", "b", "c"])))
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    sums = suffix_tree.score_texts(table, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.6 * sums[1]
    # Texts that differ in their last word only.
    ends = spark.createDataFrame([(i, f"a b {w}".strip()) for i, w in enumerate(["a", "b", "c", "unseen"])] + [(9, "a b")], "doc_id int, text string")
    both = table.withColumn("learn", F.lit(True)).unionByName(ends.withColumn("doc_id", F.col("doc_id") + 1000).withColumn("learn", F.lit(False)))
    scores = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(both, F.col("learn")).filter("doc_id >= 1000").collect()}
    assert all(s < 0 for s in scores.values()) and scores[1002] > scores[1000] and scores[1002] > scores[1003]


def test_empty_tables(spark, no_docs):
    assert packing.pack(no_docs).count() == 0
    assert suffix_tree.score_texts(no_docs, F.lit(True)).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(no_docs, labels, F.lit(True)).count() == 0


def test_pipeline(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    stage = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, stage, folder).columns == docs.columns


def test_long_contexts_are_used(spark):
    # The next word follows from the third last one together with the two after it.
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(300):
        bits = list(rng.integers(0, 2, 3))
        while len(bits) < 80:
            bits.append(sum(bits[-3:]) % 2 if rng.random() < 0.95 else rng.integers(0, 2))
        texts.append(" ".join("ab"[b] for b in bits))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    sums = suffix_tree.score_texts(table, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.5 * sums[1]
