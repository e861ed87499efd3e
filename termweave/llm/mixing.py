"""Mix sources to target weights by Poisson replication.

A source with ``n`` documents and target weight ``w`` in an output of ``m``
documents needs a mean repetition of ``w * m / n``. Every document draws its
own number of copies from the Poisson distribution with that mean, by
inverting the distribution at a uniform number hashed from its id and the
seed: no counter or order is shared between tasks, and a repeated run draws
the same copies. The copies are then put in one random order over the whole
output.

A mean above 64 is drawn as a sum of independent draws with equal smaller
means, which has the same distribution and keeps each inversion table short.
A document may draw no copy; that is the sampling, not an error. Null sources
form a source of their own. Rows repeated in the input draw alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import broadcast_if_small

MAX_MEAN = 64.0
TEMPERATURE = 0.7

# Cumulative probabilities of 0, 1, 2, ... copies; the tail left out is below
# the resolution of a double.
_CUMULATIVE = """
aggregate(
  sequence(1, int(ceil(mean + 12 * sqrt(mean) + 24))),
  named_struct('p', exp(-mean), 'sums', array(exp(-mean))),
  (s, k) -> named_struct('p', s.p * mean / k, 'sums', concat(s.sums, array(element_at(s.sums, -1) + s.p * mean / k))),
  s -> s.sums)
"""


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    repetition: float = 1.0,
    temperature: float = TEMPERATURE,
    source_col: str = "source",
) -> DataFrame:
    """Per source: ``source``, ``documents``, ``weight`` and ``rate``.

    ``weights`` gives target shares by source name (scaled to sum to 1 over
    the sources present; a source without one is left out). Without it the
    weight of a source is its document count to the power ``temperature``,
    which lifts small sources. ``repetition`` is the output's size as a
    multiple of the input's.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        raw = F.pow(F.col("documents"), F.lit(temperature))
    else:
        raw = F.coalesce(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])[F.col("source")], F.lit(0.0))
    counts = counts.withColumn("raw", raw.cast("double"))
    totals = counts.agg(F.sum("raw").alias("raw"), F.sum("documents").alias("documents")).first()
    weight = F.col("raw") / F.lit(float(totals["raw"] or 1.0))
    rate = F.col("weight") * F.lit(float(repetition) * float(totals["documents"] or 0)) / F.col("documents")
    return counts.withColumn("weight", weight).withColumn("rate", rate).drop("raw")


def replicate(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    repetition: float = 1.0,
    temperature: float = TEMPERATURE,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """The columns of ``docs`` for every drawn copy, in one random order, with
    ``copy`` (a number of its own within a document) and ``rate`` added."""
    rates = repetition_rates(docs, weights, repetition, temperature, source_col)
    rates = rates.withColumn("parts", F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)))
    rates = rates.withColumn("mean", F.col("rate") / F.col("parts")).withColumn("sums", F.expr(_CUMULATIVE))
    side = broadcast_if_small(rates.select(F.col("source").alias("mixed"), "rate", "parts", "sums"), 10_000)

    rows = docs.select(F.struct("*").alias("row"))
    drawn = rows.join(side, F.col(f"row.{source_col}").eqNullSafe(F.col("mixed")))
    drawn = drawn.withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), F.col("parts"))))
    uniform = F.shiftrightunsigned(F.xxhash64(F.col(f"row.{id_col}"), F.col("part"), F.lit(seed)), 11) / float(1 << 53)
    drawn = drawn.withColumn("uniform", uniform).withColumn("copies", F.expr("size(filter(sums, s -> s <= uniform))"))
    # The part number makes copy numbers unique: no part draws more than its table holds.
    copies = drawn.filter("copies > 0").withColumn("step", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    copies = copies.withColumn("copy", (F.col("part") - 1) * F.size("sums") + F.col("step"))
    shuffled = copies.orderBy(F.xxhash64(F.lit(seed + 1), F.col(f"row.{id_col}"), F.col("copy")), F.col("copy"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("copy", "rate")]
    return shuffled.select(*kept, "copy", "rate")
