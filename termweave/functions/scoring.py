"""The TF-IDF score as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
NEG_INF = float("-inf")


def tfidf(tf: Column, d: Column, df: Column) -> Column:
    """``tf * ln(d / df)`` in doubles, with no smoothing.

    An unknown term (``df = 0``) scores NaN. With no documents but a known
    term (``d = 0 < df``) the logarithm is minus infinity, so the score is
    ``tf * -inf``: minus infinity, or NaN when ``tf`` is also 0. Spark would
    raise on the division and return NULL for ``ln(0)``, so both cases are
    handled before the formula.
    """
    tfd = tf.cast("double")
    return (
        F.when(df == 0, F.lit(NAN))
        .when(d == 0, F.when(tf == 0, F.lit(NAN)).otherwise(tfd * F.lit(NEG_INF)))
        .otherwise(tfd * F.ln(d.cast("double") / df.cast("double")))
    )


def rounded(score: Column, digits: int = 6) -> Column:
    """Score rounded for ranking, so that values equal to 6 decimals tie."""
    return F.round(score, digits)


def positive(score: Column) -> Column:
    """True for a score that is a number greater than zero (not NaN, not null)."""
    return score.isNotNull() & ~F.isnan(score) & (score > 0)
