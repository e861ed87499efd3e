"""Terms of each document's first accepted fetch, from a stream of fetches.

Every accepted fetch is analysed as it arrives; keyed state remembers which
documents have been counted. Of the fetches that one micro-batch brings for a
new document the earliest wins, and whatever comes later, in this batch or any
other, is a duplicate. The state is part of the query's checkpoint, so a
replayed batch decides as it did before, and no batch looks at earlier output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from termweave.functions.text import DEFAULT_SOURCE
from termweave.operators.analysis import terms_and_documents
from termweave.operators.documents import judge_fetches

INDEXED = "indexed"
DUPLICATE = "duplicate"

COUNTED = "doc_id string, fetch_id bigint, source string, status string, term string, tf bigint"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which stateful
    processors need; the session's own setting is put back afterwards."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


class FirstFetch(StatefulProcessor):
    """Counts the terms of a document's first accepted fetch, and gives every
    fetch its status. Holds the rows of one fetch at a time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getValueState("counted", "fetch_id bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = self.counted.exists()
        fetches, first, terms = [], None, {}
        for part in rows:
            columns = [part[c].tolist() for c in ("fetched_at", "fetch_id", "source", "reason", "pos", "term")]
            for at, fetch_id, source, reason, pos, term in zip(*columns, strict=True):
                if not pos:
                    fetches.append((at, fetch_id, source, reason))
                if seen or reason is not None:
                    continue
                if first is None or (at, fetch_id) < first:
                    first, terms = (at, fetch_id), {}
                if (at, fetch_id) == first:
                    terms[pos] = term  # a fetch delivered twice has its terms once
        out = []
        for at, fetch_id, source, reason in fetches:
            status = reason or DUPLICATE
            if reason is None and (at, fetch_id) == first:
                status, first = INDEXED, None
                self.counted.update((fetch_id,))
                terms.pop(0, None)
                out += [(key[0], fetch_id, source, status, term, n) for term, n in Counter(terms.values()).items()]
            out.append((key[0], fetch_id, source, status, None, 0))
        yield pd.DataFrame(out, columns=["doc_id", "fetch_id", "source", "status", "term", "tf"])

    def close(self) -> None:
        pass


def first_fetches(
    responses: DataFrame,
    irregular_forms: DataFrame | None,
    dictionary: DataFrame | None,
    source: str = DEFAULT_SOURCE,
    output_mode: str = "append",
) -> DataFrame:
    """``doc_id, fetch_id, source, status, term, tf`` from a stream of fetches.

    Every fetch gives one row without a term that tells its status:
    ``indexed`` for the one that a document is counted by, ``duplicate``, or
    the reason why it was refused. Each indexed document also gives a row per
    term, once in the whole stream.
    """
    # A file of a micro-batch may be a single task; analysis is worth a shuffle.
    spread = responses.repartition(int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    judged = judge_fetches(spread, source=source).withColumn("fetched_at", F.unix_micros("fetched_at"))
    judged = judged.select("doc_id", "source", "fetch_id", "fetched_at", "reason", "text")
    terms = terms_and_documents(judged, irregular_forms, dictionary)
    return terms.groupBy("doc_id").transformWithStateInPandas(FirstFetch(), COUNTED, output_mode, "None")
