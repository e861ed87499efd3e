"""Counts as they stood at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_until(rows: DataFrame, events: DataFrame, by: Sequence[str], out: str, at: str = "at", slot: str = "minute") -> DataFrame:
    """Add to each row, as ``out``, how many ``events`` with the same ``by``
    happened up to its time ``at``, equal times included.

    A running count needs the events of a key in order, and one key may hold
    most of them. Time is therefore cut into slots: rows are counted against
    the events of their own slot, and the totals of all earlier slots, one
    small row each, are added. Both inputs are read twice, so derived ones
    should be written first.
    """
    marked = rows.withColumn("_events", F.lit(0)).withColumn("_asked", F.lit(True))
    happened = events.groupBy(*by, at).agg(F.count(F.lit(1)).alias("_events"))
    both = marked.unionByName(happened, allowMissingColumns=True).withColumn("_slot", F.date_trunc(slot, at))

    so_far = Window.partitionBy(*by, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_within", F.sum("_events").over(so_far)).filter("_asked")
    earlier = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    totals = both.groupBy(*by, "_slot").agg(F.sum("_events").alias("_total"))
    totals = totals.select(*by, "_slot", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    counted = within.join(totals, [*by, "_slot"])
    return counted.select(*rows.columns, (F.col("_within") + F.col("_before")).cast("bigint").alias(out))
