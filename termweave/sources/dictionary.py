"""The allowed-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import trim_controls


def load_dictionary(raw: DataFrame, min_length: int = 3, col: str = "word") -> DataFrame:
    """Clean one-raw-line-per-row word list into distinct words.

    Lines are trimmed of surrounding controls and spaces (tabs, CR); lines
    shorter than ``min_length`` after trimming are dropped; case is kept.
    """
    words = raw.select(trim_controls(F.col(col)).alias("word"))
    return words.filter(F.length("word") >= min_length).distinct()


def require_words(words: DataFrame) -> DataFrame:
    """Fail when no word remains; otherwise return the words unchanged."""
    if words.isEmpty():
        raise ValueError("the dictionary holds no word")
    return words


def read_word_list(spark, path: str) -> DataFrame:
    """A plain-text word list, one word per line."""
    return load_dictionary(spark.read.text(path).withColumnRenamed("value", "word"))
