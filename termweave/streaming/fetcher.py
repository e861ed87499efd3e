"""Live fetching of pending URLs with a supplied fetcher.

The network step is the one place Python runs per URL: the fetcher is called
inside ``mapInPandas`` on Arrow batches. URLs are spread by host so that one
busy host does not hold every task, and the responses are stored before any
analysis, because a retried task would repeat its requests.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.tables import RESPONSES

# A fetcher maps a URL to (status, mime, content, error).
Fetcher = Callable[[str], tuple]


def offline_fetcher(url: str) -> tuple:
    """A fetcher for clusters without network access: every URL fails."""
    return (None, None, None, "no network")


def fetch_pages(urls: DataFrame, fetcher: Fetcher, partitions: int | None = None) -> DataFrame:
    """One response row per URL, shaped like the stored responses table.

    ``fetch_id`` is a unique id from the URL's partition and position.
    """
    # Ship this module's functions with the task, so executors need not
    # have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = urls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    spread = urls.select("url").repartition(n, host, F.col("url"))
    with_ids = spread.withColumn("fetch_id", F.monotonically_increasing_id())

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fetch_id, url in zip(batch["fetch_id"], batch["url"]):
                try:
                    status, mime, content, error = fetcher(url)
                except Exception as exc:  # a failed fetch is recorded, not raised
                    status, mime, content, error = None, None, None, f"{type(exc).__name__}: {exc}"
                rows.append((int(fetch_id), url, datetime.now(timezone.utc), status, mime, content, error))
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSES.fields])

    return with_ids.mapInPandas(fetch_all, RESPONSES)
