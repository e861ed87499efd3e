"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    Beyond the bound the plain DataFrame comes back, and the join shuffles
    both sides by key (adaptive execution may still pick a broadcast from
    measured sizes, and splits skewed partitions).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
