"""Toxicity of documents, after undoing disguised spelling.

Words may be disguised by look-alike signs (``1d10t``), spacing (``i d i o t``)
or repeated letters. The disguise is treated as a noisy channel: each written
sign could stand for a few letters, or for nothing where it repeats a letter or
separates letters, each at a cost. Viterbi decoding finds the reading that a
character trigram model of the whole corpus finds likeliest. Only words that
could be disguised are decoded, and each distinct word once per worker.

Restored words are then scored by evidence learned from labelled documents:
the log odds of a word, or of its first letters, in toxic against clean
documents. Invented or inflected forms share their first letters with known
ones. A document is as toxic as its most telling word, so length does not
count. Documents without words get the score of no evidence.

Labels are learned from at most ``TRAINING_DOCUMENTS`` labelled documents,
chosen by a hash of their ids; near copies with one label count once.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 10_000
PREFIXES = (4, 5)
LEAST_DOCUMENTS = 3  # toxic documents that must hold a piece of evidence
LEAST_SIGNIFICANCE = 18.0  # likelihood ratio; chance reaches it once in 50,000 pieces
TOXIC_SCORE = 0.7
REMEMBERED_WORDS = 1_000_000  # per Python worker

# What a written sign may stand for besides itself.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = " .-_*~'"
EDGES = ".,;:?!\"'()[]{}|<>*_-~#%&"

COST_LOOK_ALIKE, COST_DROP, COST_KEEP = 1.0, 1.0, 4.0

# The model's signs: a to z, everything between words, any other letter.
BETWEEN, OTHER, SIGNS = 26, 27, 28
_SIGN_OF_BYTE = np.full(256, BETWEEN, np.int64)
_SIGN_OF_BYTE[97:123] = _SIGN_OF_BYTE[65:91] = np.arange(26)
_SIGN_OF_BYTE[128:] = OTHER

_LETTER = re.compile(r"[^\W\d_]")
_DISGUISED = re.compile(r"(.)\1|[\W\d_]")  # a doubled letter, or anything but letters
_SPACED = re.compile(r"(?<!\S)(?:\S[ ]+){2,}\S(?!\S)")


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each sign after two others, from the ``text`` of
    all rows; a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIGNS**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                signs = _SIGN_OF_BYTE[np.frombuffer(text.as_buffer(), np.uint8)] if text.is_valid else ()
                if len(signs) > 2:
                    total += np.bincount((signs[:-2] * SIGNS + signs[1:-1]) * SIGNS + signs[2:], minlength=SIGNS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = np.full(SIGNS**3, 0.1)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts[found["triple"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(SIGNS, SIGNS, SIGNS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _sign(letter: str) -> int:
    return ord(letter) - 97 if "a" <= letter <= "z" else BETWEEN if letter == " " else OTHER


def restore(written: str, model: list) -> str:
    """The likeliest reading of a disguised word or group of spaced letters.
    ``model`` is the letter model as nested lists."""
    paths = {(BETWEEN, BETWEEN): (0.0, "")}
    for i, sign in enumerate(written):
        letters = [(sign, 0.0)] if _LETTER.match(sign) else [(a, COST_LOOK_ALIKE) for a in LOOK_ALIKES.get(sign, "")]
        if sign in SEPARATORS or not letters:
            letters = [("", 0.0), (" ", COST_KEEP)]
        elif i and written[i - 1] == sign:
            letters = [*letters, ("", COST_DROP)]
        following: dict = {}
        for (a, b), (cost, text) in paths.items():
            for letter, extra in letters:
                state, total = ((a, b), cost + extra) if not letter else ((b, _sign(letter)), cost + extra - model[a][b][_sign(letter)])
                if state not in following or total < following[state][0]:
                    following[state] = (total, (text, letter) if letter else text)
        paths = following
    ends = [(cost - model[a][b][BETWEEN], text) for (a, b), (cost, text) in paths.items()]
    _, text = min(ends, key=lambda end: end[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def readings(word: str, model: list) -> list[str]:
    """The plain words that a written word may stand for. Signs at its edges
    may be punctuation or letters (``!diot``), so it is read both ways."""
    plain = word.strip(EDGES)
    found = [plain] if _LETTER.search(plain) else []
    for written in {plain, word.strip(".,;:?\"'")}:
        if _DISGUISED.search(written):
            found += restore(written, model).split()
    return found


def evidence(word: str) -> list[str]:
    """What a plain word is known by: itself and its first letters."""
    return [f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def _words(text: str) -> set[str]:
    """Distinct written words, and each run of single letters as one word."""
    lower = text.lower()
    return {*lower.split(), *(m.group() for m in _SPACED.finditer(lower))}


def learn_evidence(labelled: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Log odds of toxicity by piece of evidence, and without any, from rows
    of ``text`` and ``toxic``. The rows are bounded by the caller."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known, seen = model.tolist(), {}, defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {""}
                for word in _words(text):
                    if word not in known:
                        known[word] = [e for plain in readings(word, letters) for e in evidence(plain)]
                    found.update(known[word])
                for e in found:
                    seen[e][toxic] += 1
        clean, toxic = zip(*seen.values(), strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["evidence", "clean", "toxic"])

    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "evidence string, clean bigint, toxic bigint")
    counts = counts.groupBy("evidence").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = {r["evidence"]: (r["clean"], r["toxic"]) for r in counts.filter((F.col("toxic") >= LEAST_DOCUMENTS) | (F.col("evidence") == "")).collect()}
    all_clean, all_toxic = found.pop("", (0, 0))
    prior, weights = math.log((all_toxic + 0.5) / (all_clean + 0.5)), {}
    explained: dict[str, tuple[int, int]] = {}  # by first letters: the strongest longer evidence
    for name in sorted(found, key=len, reverse=True):
        clean, toxic = found[name]
        share = (clean + toxic) / (all_clean + all_toxic)
        surprise = 2 * (toxic * math.log(toxic / (share * all_toxic)) + (clean and clean * math.log(clean / (share * all_clean))))
        weight = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
        # First letters must not be telling only because of one word that has them.
        toxic_word, clean_word = explained.get(name, (0, 0))
        others_clean = (clean - clean_word) * all_toxic > (toxic - toxic_word) * all_clean
        if weight > 0 and surprise >= LEAST_SIGNIFICANCE and not others_clean:
            weights[name] = weight
            for letters in {name[:n] for n in PREFIXES} - {name}:
                explained[letters] = max(explained.get(letters, (0, 0)), (toxic, clean))
    return weights, prior


class WordWeights(dict):
    """The strongest evidence in a written word, remembered by word."""

    def __init__(self, weights: dict[str, float], model: np.ndarray):
        self._weights, self._model = weights, model.tolist()

    def __missing__(self, word: str) -> float:
        found = max((self._weights.get(e, 0.0) for plain in readings(word, self._model) for e in evidence(plain)), default=0.0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


def _least_triple(words: Column) -> Column:
    """The smallest hash among the word triples of a text, which its near
    copies mostly share; a shorter text counts as one triple."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null); ``learn_from`` is
    a condition on ``doc_id`` that says which labels may be used.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = letter_model(texts)
    usable = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(learn_from)
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labelled = texts.join(F.broadcast(chosen), "doc_id").withColumn("words", F.split("text", r"\s+"))
    labelled = labelled.groupBy("toxic", _least_triple(F.col("words"))).agg(F.min("text").alias("text")).select("text", "toxic")
    weights, prior = learn_evidence(labelled, model)
    shared = docs.sparkSession.sparkContext.broadcast((weights, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(*shared.value)
        for batch in batches:
            strongest = [max(map(words.__getitem__, _words(text.as_py())), default=0.0) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([1 / (1 + math.exp(-prior - x)) for x in strongest], pa.float64())], ["doc_id", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
