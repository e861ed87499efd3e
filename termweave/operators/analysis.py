"""The analysis chain: text to terms.

tokenize -> remove_stop_words -> lemmatize -> clean_terms -> filter_terms ->
keep_dictionary_terms. Each step is a narrow transformation (no shuffle);
the two lookup tables, irregular forms and the dictionary, are small fixed
tables joined by a size-checked broadcast. The same functions serve batch
and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import (
    DEFAULT_BLOCKLIST,
    STOP_WORDS,
    TOKEN_PATTERN,
    clean_term,
    keep_term,
    suffix_lemma,
    tokens_of,
    trim_controls,
)
from termweave.operators.joins import broadcast_if_small
from termweave.sources.dictionary import require_words


def tokenize(docs: DataFrame, text_col: str = "text", pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per token, with ``pos`` its 0-based place among the document's tokens.

    Every other column of ``docs`` is carried along; the text is dropped.
    Numbers, repeats and case are kept. Null text gives no rows.
    """
    keep = [c for c in docs.columns if c != text_col]
    exploded = docs.select(*keep, F.posexplode(tokens_of(F.col(text_col), pattern)).alias("pos", "token"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


def remove_stop_words(
    tokens: DataFrame,
    words: Iterable[str] = STOP_WORDS,
    case_sensitive: bool = True,
    col: str = "token",
) -> DataFrame:
    """Drop stop words. By default ``The`` stays and only ``the`` goes."""
    words = list(words)
    c = F.col(col) if case_sensitive else F.lower(F.col(col))
    return tokens.filter(~c.isin(words))


def lemma_table(irregular_forms: DataFrame) -> DataFrame:
    """Irregular form to lemma, both trimmed and lower-cased; one lemma per form
    (the smallest, when the table gives several)."""
    cleaned = irregular_forms.select(
        F.lower(trim_controls(F.col("form"))).alias("form"),
        F.lower(trim_controls(F.col("lemma"))).alias("lemma"),
    )
    return cleaned.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize(
    tokens: DataFrame,
    irregular_forms: DataFrame | None,
    col: str = "token",
    out: str = "lemma",
) -> DataFrame:
    """Reduce each token to a base word: lower-case it, look it up among the
    irregular forms, else apply the suffix rules. The input column is replaced
    by ``out``."""
    lowered = tokens.withColumn("_lc", F.lower(F.col(col)))
    if irregular_forms is None:
        result = lowered.withColumn("_lemma", suffix_lemma(F.col("_lc")))
    else:
        forms = broadcast_if_small(
            lemma_table(irregular_forms).withColumnRenamed("form", "_lc").withColumnRenamed("lemma", "_irregular")
        )
        joined = lowered.join(forms, "_lc", "left")
        result = joined.withColumn("_lemma", F.coalesce(F.col("_irregular"), suffix_lemma(F.col("_lc"))))
        result = result.drop("_irregular")
    return result.drop("_lc", col).withColumnRenamed("_lemma", out)


def clean_terms(lemmas: DataFrame, col: str = "lemma", out: str = "term") -> DataFrame:
    """Remove CR and LF from each lemma and strip surrounding controls and spaces."""
    cleaned = lemmas.withColumn("_term", clean_term(F.col(col))).drop(col)
    return cleaned.withColumnRenamed("_term", out)


def filter_terms(terms: DataFrame, blocklist: Iterable[str] = DEFAULT_BLOCKLIST, col: str = "term") -> DataFrame:
    """Drop null, empty, block-listed and numeric terms.

    The test runs inside a generator over a one-element array rather than as
    a filter: a filter would be pushed below the projections that derive the
    term and inline the whole lemma expression once per reference.
    """
    blocklist = list(blocklist)
    others = [c for c in terms.columns if c != col]
    kept = F.filter(F.array(F.col(col)), lambda t: keep_term(t, blocklist))
    return terms.select(*others, F.explode(kept).alias(col))


def keep_dictionary_terms(terms: DataFrame, dictionary: DataFrame | None, col: str = "term") -> DataFrame:
    """Keep terms that are words of the dictionary, by exact membership.

    ``None`` keeps every term; an empty dictionary is an error.
    """
    if dictionary is None:
        return terms
    words = dictionary.select(F.col("word").alias("_word"))
    n = words.count()
    if n == 0:
        raise ValueError("the dictionary holds no word")
    words = F.broadcast(words) if n <= 2_000_000 else words
    return terms.join(words, F.col(col) == F.col("_word"), "left_semi")


def extract_terms(
    docs: DataFrame,
    irregular_forms: DataFrame | None,
    dictionary: DataFrame | None,
    text_col: str = "text",
    pattern: str = TOKEN_PATTERN,
    stop_words: Iterable[str] = STOP_WORDS,
    blocklist: Iterable[str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """The whole chain, one row per surviving token occurrence.

    Output columns: the document's columns except the text, ``pos`` and
    ``term``. A document with no surviving token gives no row here but still
    counts as a document.
    """
    tokens = tokenize(docs, text_col, pattern)
    kept = remove_stop_words(tokens, stop_words)
    lemmas = lemmatize(kept, irregular_forms)
    terms = filter_terms(clean_terms(lemmas), blocklist)
    return keep_dictionary_terms(terms, dictionary)


def terms_and_documents(
    docs: DataFrame,
    irregular_forms: DataFrame | None,
    dictionary: DataFrame | None,
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``extract_terms`` and, for every document, one row whose
    ``term`` is null and whose ``pos`` is 0. Both come from a single pass, so a
    stream can count documents without terms too. ``pos`` tells the terms of a
    document apart; it is not their place among the tokens."""
    keep = [c for c in docs.columns if c != text_col]
    tokens = F.filter(tokens_of(F.col(text_col)), lambda t: ~t.isin(STOP_WORDS))
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tokens, F.array().cast("array<string>")))
    terms = clean_terms(lemmatize(docs.select(*keep, F.posexplode(marked).alias("pos", "token")), irregular_forms))
    others = [c for c in terms.columns if c != "term"]
    terms = terms.select(*others, F.explode(F.filter(F.array("term"), lambda t: t.isNull() | keep_term(t))).alias("term"))
    if dictionary is None:
        return terms
    words = require_words(dictionary).select("word").unionByName(docs.sparkSession.createDataFrame([(None,)], "word string"))
    return terms.join(broadcast_if_small(words), F.col("term").eqNullSafe(F.col("word")), "left_semi")


def lemmatize_values(values: DataFrame, irregular_forms: DataFrame | None, col: str = "value") -> DataFrame:
    """Lemma of a typed search word, the way documents are lemmatized.

    The value is trimmed of surrounding controls and spaces; no other analysis
    is applied, so a value with inner spaces stays one string. Null and empty
    values are dropped. Adds a ``lemma`` column and keeps ``col``.
    """
    trimmed = values.withColumn("_value", trim_controls(F.col(col))).filter(
        F.col("_value").isNotNull() & (F.col("_value") != "")
    )
    return lemmatize(trimmed, irregular_forms, col="_value", out="lemma")
