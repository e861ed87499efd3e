"""Turn documents around so that a model learns to fill in their middle.

A document is cut into prefix, middle and suffix at two places drawn from its
id. The pieces are put out with the middle last, each behind its marker:
``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain``
documents stay as they are. Texts that hold a marker themselves are plain, so
that every output can be turned back.

Texts travel in chunks keyed by document and output position. One shuffle brings
a document's chunks together, a sort inside each partition puts them in output
order, and a reader takes them one at a time, so no task ever holds a whole
document. Sorting the same partitions by where each chunk belongs in the
original gives the restored text.

Lengths are counted in code points. A null text is empty, and an empty text is
plain. Repeated rows are transformed alike, each on its own; a null id draws
like an id without digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
CHUNK = 1 << 13  # code points

PIECES = "row bigint, doc_id {id}, n bigint, form string, prefix_chars bigint, middle_chars bigint, place int, origin int, chunk int, data binary"

DESCRIBED = ("row", "doc_id", "n", "form", "prefix_chars", "middle_chars")


def plan(text: str, doc_id: object, seed: int = 1) -> tuple[str, int, int]:
    """Form of a document, and the ends of its prefix and its middle."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", first, last
    return ("spm" if order % 100 < SPM_PERCENT else "psm"), first, last


def cut(text: str, form: str, first: int, last: int) -> list[tuple[int, str, int, int]]:
    """Parts in output order: place in the original, marker, start and end."""
    parts = {"p": (0, PREFIX, 0, first), "m": (1, MIDDLE, first, last), "s": (2, SUFFIX, last, len(text))}
    return [(0, "", 0, len(text))] if form == "plain" else [parts[name] for name in form]


def output_pieces(docs: DataFrame, seed: int = 1, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The output texts in chunks: ``place`` and ``chunk`` order them within a
    ``row``; ``origin`` is the place of their part in the original."""
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    types = [pa.int64(), id_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                row, doc_id, text = row.as_py(), doc_id.as_py(), text.as_py()
                form, first, last = plan(text, doc_id, seed)
                known = (None, None) if form == "plain" else (first, last - first)
                for place, (origin, marker, start, end) in enumerate(cut(text, form, first, last)):
                    for chunk, at in enumerate(range(start, max(end, start + 1), CHUNK)):
                        data = ("" if chunk else marker) + text[at : min(at + CHUNK, end)]
                        out.append((row, doc_id, len(text), form, *known, place, origin, chunk, data.encode()))
                        size += len(data)
                        if size > 8_000_000:
                            yield _batch(out, names, types)
                            out, size = [], 0
            if out:
                yield _batch(out, names, types)

    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text).mapInArrow(scan, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _streamed(batches: Iterator[pa.RecordBatch], restore: bool) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Each document of sorted pieces: what describes it, and its bytes one
    chunk after the other. ``restore`` takes the markers off again."""

    def chunks() -> Iterator[tuple[int, pa.RecordBatch, int]]:
        for batch in batches:
            for i, row in enumerate(batch.column("row").to_pylist()):
                yield row, batch, i

    held = chunks()
    current = next(held, None)

    def rest(row: int) -> Iterator[bytes]:
        nonlocal current
        while current is not None and current[0] == row:
            _, batch, i = current
            data = batch.column("data")[i].as_buffer()
            marked = restore and batch.column("chunk")[i].as_py() == 0 and batch.column("form")[i].as_py() != "plain"
            yield data[len(PREFIX) :] if marked else data
            current = next(held, None)

    while current is not None:
        row, batch, i = current
        yield tuple(batch.column(c)[i].as_py() for c in DESCRIBED), rest(row)


def _digest(parts: Iterator[bytes]) -> str:
    total = hashlib.sha256()
    for part in parts:
        total.update(part)
    return total.hexdigest()


def _assembled(pieces: DataFrame, restore: bool, finish: Callable[[Iterator[bytes]], str]) -> DataFrame:
    """A row for each document with the ``value`` that ``finish`` makes of its
    chunks. Both orders sort the partitions of one and the same shuffle."""
    kinds = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in DESCRIBED) + ", value string"
    types = [pa.int64(), to_arrow_type(pieces.schema["doc_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for described, parts in _streamed(batches, restore):
            rows.append((*described, finish(parts)))
            size += len(rows[-1][-1])
            if size > 8_000_000:
                yield _batch(rows, [*DESCRIBED, "value"], types)
                rows, size = [], 0
        if rows:
            yield _batch(rows, [*DESCRIBED, "value"], types)

    order = ("row", "origin", "chunk") if restore else ("row", "place", "chunk")
    return pieces.repartition("row").sortWithinPartitions(*order).mapInArrow(read, schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``, the transformed text."""
    pieces = output_pieces(docs, seed, text_col, id_col)
    texts = _assembled(pieces, False, lambda parts: b"".join(parts).decode())
    return texts.drop("row").withColumnRenamed("value", "output")


def checked_digests(docs: DataFrame, seed: int = 1, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The same with ``output_sha256`` and ``restored_sha256`` in place of the
    text, for documents of any length: checksums of the output, and of the
    original as put together from the output."""
    pieces = output_pieces(docs, seed, text_col, id_col)
    output = _assembled(pieces, False, _digest).withColumnRenamed("value", "output_sha256")
    restored = _assembled(pieces, True, _digest).select("row", F.col("value").alias("restored_sha256"))
    return output.join(restored, "row").drop("row")
