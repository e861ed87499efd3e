"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a stretch of at least ``max(6, 4 * q)`` words in which words ``q``
apart are equal, ``q`` being its smallest period, and which no neighbouring
word extends. For every period a grid of positions one period apart is laid
over the text: a run covers four grid points in a row, which must hold equal
words. Each such place is extended to its exact ends with the grammar of the
text (see ``grammar``). All periods together have about ``n * log(n)`` grid
points, so texts of any length are searched whole.

Texts are handled where they are read, many at a time; nothing is shuffled. A
null text has no words. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from termweave.llm.grammar import Grammar

SHORTEST, PERIODS = 6, 4
GROUP_WORDS = 400_000


def grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, last position and period of every row of grid points
    that may lie in a run; ``longest`` is the length of the longest text."""
    first, last, periods = [], [], []
    for period in range(1, longest // PERIODS + 1):
        grid = words[::period]
        equal = grid[1:] == grid[:-1]
        if len(equal) < PERIODS - 1 or not equal.any():
            continue
        inside = np.concatenate(([False], equal[:-2] & equal[1:-1] & equal[2:], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            first.append(edges[::2] * period)
            last.append((edges[1::2] - 1) * period)
            periods.append(np.full(len(edges) // 2, period))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (first, last, periods))


def runs_in(words: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of the runs at the candidates."""
    grammar, found = Grammar(words), []
    while len(first):
        start = first - grammar.agree(first, first + period, backward=True)
        end = first + period + grammar.agree(first, first + period)
        long_enough = end - start >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([start, end - start, period], axis=1)[long_enough])
        # Words one period apart first differ at end - period; go on behind it.
        first = first + -(-(end - period - first) // period) * period
        more = first <= last
        first, last, period = first[more], last[more], period[more]
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A run is found again at the multiples of its period, with the same ends.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs


def text_runs(texts: list[list[bytes]]) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by start and period."""
    names: dict[bytes, int] = {}
    numbered = [np.array([names.setdefault(w, len(names)) for w in words], np.int64) for words in texts]

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The texts in a row, each closed by a number of its own."""
        sizes = np.array([len(numbered[i]) + 1 for i in chosen])
        return np.concatenate([np.append(numbered[i], -1 - i) for i in chosen]), np.cumsum(sizes) - sizes

    everything, starts = joined(list(range(len(texts))))
    first, last, period = grid_candidates(everything, max(map(len, texts)))
    if not len(first):
        return {}
    # The grid runs on from one text to the next, and so may a row of equal
    # words: all texts that a row touches stay together.
    owner, until = (np.searchsorted(starts, at, side="right") - 1 for at in (first, last + (PERIODS - 1) * period))
    touched = np.zeros(len(texts) + 1, np.int64)
    np.add.at(touched, owner, 1)
    np.add.at(touched, until + 1, -1)
    chosen = np.flatnonzero(np.cumsum(touched[:-1]))
    some, new_starts = joined(chosen.tolist())
    moved = new_starts[np.searchsorted(chosen, owner)] - starts[owner]
    runs = runs_in(some, first + moved, last + moved, period)
    owner = np.searchsorted(new_starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= new_starts[owner]
    return {int(chosen[i]): runs[owner == i] for i in np.unique(owner)}


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: all after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period, in words from 0) and
    ``collapsed``, the words that are left, joined by single spaces."""
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def settled(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = text_runs(texts)
        runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found[i].tolist()] if i in found else [] for i in range(len(texts))]
        left = [b" ".join(collapse(words, found[i]) if i in found else words) for i, words in enumerate(texts)]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(runs, pa.list_(run)), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py().split())  # bytes split at ASCII white space
                size += len(texts[-1])
                if size > GROUP_WORDS:
                    yield settled(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield settled(ids, texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """``doc_id``, ``n_runs``, the run that repeats most often (ties: the first,
    then the shortest period) and checksums of the runs and the collapsed text."""
    best = F.expr("""
        aggregate(runs, CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>),
                  (b, r) -> if(b IS NULL OR r.length * b.period > b.length * r.period, r, b))
    """)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
