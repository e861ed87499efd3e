"""Language-model scores from a probabilistic suffix tree over words.

The next word depends on the longest retained suffix of the words before it.
Each context keeps a distribution of next words, smoothed towards that of its
own suffix; at the root stand word frequencies over the whole vocabulary. A
context is retained where its next words diverge from what its suffix
predicts by more than its number of estimates can explain, so the tree is deep
where the text is predictable and shallow elsewhere.

Contexts and transitions are tested from a least count on that grows with the
square root of the corpus. A larger corpus therefore gives a larger tree, which
also grows with the square root at most and goes to every task. The vocabulary
has no bound and stays a table: a text's frequent words are scored in the scan,
and its other words meet the vocabulary in a join. Those words are rare by
definition, so the join has no hot key.

Words are runs of anything but ASCII white space, A to Z lower-cased, and are
compared by 64-bit hashes. A text ends with an end token; a null or empty text
is just that. The end token also stands before each text's first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.stretches import span_hashes
from termweave.session import new_workspace

END = 0  # the end token's hash
TREE_GROWTH = 2.0**-8  # larger: a smaller tree, for corpora whose tree would not fit a task
DISCOUNT = 0.5  # taken from each transition count for words not seen there
LONGEST_CONTEXT = 4
GROUP_BYTES = 1 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, worked out a block at a time."""
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + GROUP_BYTES, len(data))
        while high < len(data) and not _IS_SPACE[data[high]]:
            high += 1
        block = np.frombuffer(data, np.uint8, high - low, low)
        edges = np.flatnonzero(np.diff(_IS_SPACE[block], prepend=True, append=True))
        starts.append(edges[::2] + low)
        hashes.append(span_hashes(block, edges[::2], edges[1::2]).view(np.int64))
        low = high
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.empty(0, np.int64),) * 2


def token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Texts in groups: first-column values, tokens of all texts in a row
    (after one leading end token), and where each text's end token is."""
    for batch in batches:
        low, texts = 0, batch.column(1)
        while low < len(batch):
            high, size, held = low, 0, []
            while high < len(batch) and size < GROUP_BYTES:
                held.append(texts[high].as_buffer().to_pybytes())
                size += len(held[-1]) + 1
                high += 1
            starts, hashes = word_hashes(b"\n".join(held).translate(_LOWER))
            ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in held]))
            yield batch.column(0).slice(low, high - low), np.concatenate(([END], np.insert(hashes, ends, END))), ends + np.arange(len(held)) + 1
            low = high


class Lookup:
    """Row numbers of 64-bit keys in an open-addressing table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.int64)
        self.mask = (1 << max(2 * len(keys), 2).bit_length()) - 1
        self.rows = np.full(self.mask + 1, -1, np.int64)
        waiting, slot = np.arange(len(keys)), self._slot(self.keys)
        while len(waiting):
            free = self.rows[slot] < 0
            self.rows[slot[free]] = waiting[free]
            lost = self.rows[slot] != waiting
            waiting, slot = waiting[lost], (slot[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(24)).astype(np.int64) & self.mask

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        found = np.full(len(keys), -1, np.int64)
        if not len(self.keys):
            return found
        at, slot = np.arange(len(keys)), self._slot(keys)
        while len(at):
            row = self.rows[slot]
            hit = (row >= 0) & (self.keys[row] == keys[at])
            found[at[hit]] = row[hit]
            more = (row >= 0) & ~hit
            at, slot = at[more], (slot[more] + 1) & self.mask
        return found


@dataclass
class Level:
    """Contexts of one length. ``transitions`` finds (context, word) pairs as
    ``context * words + word``; ``prob`` is their smoothed probability, and
    ``rest`` the weight that a context leaves to its suffix (1: not retained).
    ``suffix`` is the number of that suffix among the contexts one shorter."""

    transitions: Lookup
    prob: np.ndarray
    rest: np.ndarray
    suffix: np.ndarray


@dataclass
class Tree:
    words: Lookup  # frequent words by hash, the most frequent first
    word_prob: np.ndarray
    tested: int  # so many of them can be in contexts and transitions
    levels: list[Level]

    def contexts(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """For each length from 1 to one more than the levels: the number of
        the context before each token (the first excepted), or -1 where it was
        not tested. Contexts of one word have its number, longer ones that of
        the transition which they end in."""
        word = np.where((ids >= 0) & (ids < self.tested), ids, -1)[:-1]
        # No context reaches over the start of a text.
        inside = (word >= 0) & (word != self.words(np.array([END]))[0])
        found = word
        yield found
        for level in self.levels:
            at = np.flatnonzero((found[:-1] >= 0) & inside[1:]) + 1
            longer = np.full(len(word), -1, np.int64)
            longer[at] = level.transitions(found[at - 1] * self.tested + word[at])
            found = longer
            yield found

    def keys(self, ids: np.ndarray) -> np.ndarray:
        """Keys of the transitions that may be tested at the next level."""
        *_, context = self.contexts(ids)
        word = ids[1:]
        ok = (context >= 0) & (word >= 0) & (word < self.tested)
        return context[ok] * self.tested + word[ok]

    def predict(self, length: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Probability of each word after a context of ``length`` words."""
        if not length:
            return self.word_prob[word]
        level = self.levels[length - 1]
        below = self.predict(length - 1, level.suffix[context], word)
        row, rest = level.transitions(context * self.tested + word), level.rest[context]
        return np.where((row >= 0) & (rest < 1), level.prob[row], rest * below)

    def log_probs(self, ids: np.ndarray) -> np.ndarray:
        """log10 probability of each token but the first; of a word that is
        not frequent, only the weight that its contexts leave to the root."""
        word = ids[1:]
        prob = np.where(word >= 0, self.word_prob[word], 1.0) if len(self.word_prob) else np.ones(len(word))
        for level, context in zip(self.levels, self.contexts(ids), strict=False):
            at = np.flatnonzero(context >= 0)
            at = at[level.rest[context[at]] < 1]
            inside = (word[at] >= 0) & (word[at] < self.tested)
            row = np.full(len(at), -1, np.int64)
            row[inside] = level.transitions(context[at][inside] * self.tested + word[at][inside])
            prob[at] = np.where(row >= 0, level.prob[row], prob[at] * level.rest[context[at]])
        return np.log10(prob)


def _counted(rows: DataFrame, keys_of) -> DataFrame:
    """Sum up the 64-bit keys that ``keys_of`` finds in each token group."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, tokens, _ in token_groups(batches):
            held.append(keys_of(tokens))
            size += len(held[-1])
            if size > 4_000_000:
                yield _unique(held)
                held, size = [], 0
        if held:
            yield _unique(held)

    return rows.mapInArrow(scan, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _unique(held: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])


def _level(keys: np.ndarray, n: np.ndarray, totals: np.ndarray, suffix: np.ndarray, tested: int, below: np.ndarray) -> Level:
    """Smooth the transitions of one length of context and retain the contexts
    that diverge. ``below``: what each context's suffix predicts for the word."""
    context = keys // tested
    size = len(totals)
    share = n / totals[context]
    seen, expected = np.bincount(context, share, size), np.bincount(context, below, size)
    rest, rest_below = np.clip(1 - seen, 1e-12, 1), np.clip(1 - expected, 1e-12, 1)
    divergence = np.bincount(context, share * np.log(share / below), size) + rest * np.log(rest / rest_below)
    estimates = np.bincount(context, minlength=size)
    retained = (estimates > 0) & (2 * totals * divergence > estimates * np.log(np.maximum(totals, 2)))
    kept = (n - DISCOUNT) / totals[context]
    left = np.where(retained, 1 - np.bincount(context, kept, size), 1.0)
    return Level(Lookup(keys), kept + left[context] * below, left, suffix)


def least_count(tokens: int) -> float:
    """From how many occurrences on a transition is tested for the tree."""
    return max(2.0, TREE_GROWTH * tokens**0.5)


def learn_tree(texts: DataFrame, vocabulary: DataFrame, tokens: int, distinct: int) -> Tree:
    """Grow the tree from ``texts`` (any column, then the text as binary) and
    their ``vocabulary`` (``key``, ``n``)."""
    context = texts.sparkSession.sparkContext
    least = least_count(tokens)
    frequent = vocabulary.filter(F.col("n") >= max(2.0, least / 4)).orderBy(F.desc("n"), "key").toArrow()
    n = frequent["n"].to_numpy()
    tree = Tree(Lookup(frequent["key"].to_numpy()), (n + 0.5) / (tokens + 0.5 * (distinct + 1)), int((n >= least).sum()), [])

    totals, suffix = n[: tree.tested].astype(float), np.zeros(tree.tested, np.int64)
    for length in range(1, LONGEST_CONTEXT + 1):
        shared = context.broadcast(tree)
        counts = _counted(texts, lambda t, shared=shared: shared.value.keys(shared.value.words(t)))
        found = counts.filter(F.col("n") >= least).orderBy("key").toArrow()  # at most tokens / least rows
        if not len(found):
            break
        keys, n = found["key"].to_numpy(), found["n"].to_numpy().astype(float)
        before, word = np.divmod(keys, tree.tested)
        below = tree.predict(length - 1, suffix[before], word)
        tree.levels.append(_level(keys, n, totals, suffix, tree.tested, below))
        # These transitions are the next contexts. Without its first word, each
        # is a transition one level up, at least as frequent and so present.
        suffix = tree.levels[-2].transitions(suffix[before] * tree.tested + word) if length > 1 else word
        totals = n
    return tree


def score_texts(docs: DataFrame, learn_from: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (log10 probability by word frequencies)
    and ``score`` (by the tree). Learns from the rows that satisfy
    ``learn_from``, a condition on the columns of ``docs``."""
    spark = docs.sparkSession
    columns = F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    learning, texts = docs.filter(learn_from).select(*columns), docs.select(*columns)

    path = new_workspace(spark, "vocabulary")
    _counted(learning, lambda tokens: tokens[1:]).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    totals = vocabulary.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = totals["tokens"] or 0, totals["distinct"]
    shared = spark.sparkContext.broadcast(learn_tree(learning, vocabulary, tokens, distinct))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["row", "word", "doc_id", "n_tokens", "n_known", "base_score", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, row = shared.value, TaskContext.get().partitionId() << 40
        for ids, words, ends in token_groups(batches):
            known = tree.words(words)
            starts = np.concatenate(([1], ends[:-1] + 1))
            frequent = known[1:] >= 0
            base = np.where(frequent, np.log10(tree.word_prob[known[1:]]), 0.0) if len(tree.word_prob) else np.zeros(len(words) - 1)
            sums = [np.add.reduceat(x, starts - 1) for x in (frequent.astype(np.int64), base, tree.log_probs(known))]
            rows = row + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.nulls(len(rows), pa.int64()), ids, *map(pa.array, [ends - starts + 1, *sums])], names)
            rare = np.flatnonzero(~frequent)
            owner = rows[np.searchsorted(ends, rare + 1)]
            empty = [pa.nulls(len(rare), t) for t in (ids.type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(words[rare + 1]), *empty], names)
            row += len(ends)

    scanned = texts.mapInArrow(scan, f"row bigint, word bigint, doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    # Rows without a word would all meet in one task of the join: give each a key of its own.
    keyed = scanned.withColumn("key", F.coalesce("word", F.xxhash64("row")))
    joined = keyed.join(vocabulary, "key", "left").withColumn("n", F.when(F.col("word").isNotNull(), F.coalesce("n", F.lit(0))))
    rare = F.log10((F.col("n") + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    sums = {c: F.sum(F.coalesce(c, rare)).alias(c) for c in ("base_score", "score")}
    known = F.sum(F.coalesce("n_known", (F.col("n") > 0).cast("long"))).alias("n_known")
    scored = joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), known, *sums.values())
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
