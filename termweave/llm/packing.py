"""Pack tokenized documents into training sequences with little padding.

Minimum bin slack: a window takes the longest piece that is left, and a
subset-sum search over the remaining lengths finds what fills the rest of the
window closest to its capacity. The search is dynamic programming on bitsets
(bit ``n`` set: ``n`` tokens can be reached) and walks back to the number of
pieces of each length.

Documents longer than a sequence are cut into full windows and a rest. Only
the number of pieces per length matters to the search, and there are no more
lengths than tokens in a sequence, so it runs on a histogram of fixed size. A
filling found once is repeated while enough pieces are left. Pieces then find
their places in parallel from their rank among the pieces of their length.

Every document ends with an end token, so a null or empty text is one piece of
one token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.session import new_workspace

VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = "byte_bpe_50k.json"  # the same vocabulary, with its added tokens
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = 1
SEQUENCE = 2048
REMEMBERED_WORDS = 200_000  # per Python worker, which keeps them while later steps need the memory

_OTHER_SPACES = re.compile(r"\s | \s")


class WordIds(dict):
    """Token ids (32-bit, as bytes) of words that follow a space.

    The vocabulary's split pattern starts a new piece at any single space, so
    a text's ids are those of its words in a row. Frequent words are looked up
    instead of being encoded again. The vocabulary's added tokens, such as
    ``<|endoftext|>``, have one id each wherever they stand in a text.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        with open(os.path.join(folder, ADDED_TOKENS), encoding="utf-8") as file:
            self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(file)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._markers = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(" " + word)).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()  # frequent words are soon back, rare ones are not
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        parts = self._markers.split(text)  # every second one is an added token
        return b"".join(self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if _OTHER_SPACES.search(text):
            return array("I", self._encode(text)).tobytes()
        first, *words = text.split(" ")
        return array("I", self._encode(first)).tobytes() + b"".join(map(self.__getitem__, words))


_ENCODERS: dict[str, WordIds] = {}


def encoder(folder: str) -> WordIds:
    """The vocabulary in ``folder``, read once per Python worker."""
    if folder not in _ENCODERS:
        _ENCODERS[folder] = WordIds(folder)
    return _ENCODERS[folder]


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths from ``counts`` whose sum is closest to
    ``room`` without exceeding it, as length to number of pieces."""
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= (reached << (length * times)) & mask
            left, times = left - times, times * 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings that use up all pieces: (number of windows, pieces of each
    length in a window)."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = fill_window(left, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        windows = min(left[n] // c for n, c in filling.items())
        plan.append((windows, filling))
        for n, c in filling.items():
            left[n] -= windows * c
            if not left[n]:
                del left[n]
    return plan


def token_pieces(docs: DataFrame, capacity: int, folder: str, text_col: str, id_col: str, with_ids: bool) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens. ``part`` and
    ``nth`` number the pieces of one length within a task."""
    id_type = docs.schema[id_col].dataType
    fields = [T.StructField("doc_id", id_type), T.StructField("part", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "nth")]
    fields += [T.StructField("ids", T.BinaryType())] if with_ids else []
    end = array("I", [END_TOKEN]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = encoder(folder), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            # A few texts at a time: token ids take more room than text.
            for low in range(0, len(texts), 256):
                rows, made = [], {f.name: [] for f in fields[2:]}
                for row, text in enumerate(texts.slice(low, 256).to_pylist(), low):
                    ids = words.of(text) + end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        length = len(piece) // 4
                        rows.append(row)
                        values = (at // 4, length, zlib.crc32(piece), len(ids) // 4, seen[length], piece)
                        for column, value in zip(made.values(), values, strict=False):
                            column.append(value)
                        seen[length] += 1
                columns = [names.take(pa.array(rows, pa.int64())), pa.array([part] * len(rows), pa.int32())]
                columns += [pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in made.items()]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, T.StructType(fields))


def pack(
    docs: DataFrame,
    capacity: int = SEQUENCE,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    id_col: str = "doc_id",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, with ``with_ids``, the token ids as
    little-endian 32-bit numbers. ``tokenizer_dir`` defaults to the
    environment variable ``TOKENIZER_DIR``."""
    spark = docs.sparkSession
    path = new_workspace(spark, "token-pieces")
    token_pieces(docs, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"], text_col, id_col, with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    first_rank, total = {}, 0
    for length in sorted(counts):
        first_rank[length], total = total, total + counts[length]

    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for windows, filling in plan_windows(counts, capacity):
        offset = 0
        for length, times in sorted(filling.items(), reverse=True):
            slots.append((first_rank[length] + used[length], times, length, offset, sequence))
            used[length] += windows * times
            offset += length * times
        sequence += windows
    slot_of = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    starts = per_part.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    ranked = pieces.join(starts, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    lengths = np.array(sorted(first_rank), dtype=np.int64)
    firsts = np.array([first_rank[n] for n in sorted(first_rank)], dtype=np.int64)

    # Only the numbers that decide a place go to Python; the token ids, nearly all of the data, stay in Spark.
    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        rank = rank + firsts[np.searchsorted(lengths, length)]
        slot = slot_of[np.searchsorted(slot_of[:, 0], rank, side="right") - 1]
        window, nth = np.divmod(rank - slot[:, 0], slot[:, 1])
        return pa.StructArray.from_arrays([pa.array(slot[:, 4] + window), pa.array(slot[:, 3] + nth * length)], ["sequence_id", "offset"])

    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    return ranked.select(*out, place("length", "rank").alias("place")).select(*out, "place.sequence_id", "place.offset")
