"""Quality rules: repetition inside a document, and lines that fill a host.

Each document gets counts of words, symbols, repeated lines and repeated word
triples; too few words or too much repetition fail it. Then lines are compared
across documents: a line found in a large share of a host's documents is
boilerplate. It is removed from the texts, and a document that consists mostly
of such lines is rejected.

Copies of a document must not turn its own lines into boilerplate, nor hide that
of others, so lines and hosts both count distinct documents: each is known by a
hash of all its lines. Pages that
share a template and differ in a single line therefore count one by one.

Lines are compared by a hash of their trimmed, lower-cased text. Null texts have no
words and fail. Null hosts form a host of their own. A host has at most
``1 / share`` times its mean lines per document as boilerplate, so each host's
list is one short array that joins to the documents without moving any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import broadcast_if_small
from termweave.session import new_workspace

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5  # share of words in repeated triples
LINE_SHARE = 0.05  # of a host's documents
LINE_DOCUMENTS = 10  # and at least so many
MIN_WORDS_LEFT = 0.3  # share of words outside boilerplate


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _with_word(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


# Words covered by triples whose hash occurs again: positions of such triples
# in order, each adding the words that the one before did not cover.
_REPEATED_WORDS = """
aggregate(
  sort_array(transform(
    filter(ranked, (x, k) -> x.h = get(ranked, k + 1).h OR x.h = get(ranked, k - 1).h),
    x -> x.i)),
  named_struct('n', 0L, 'end', 0),
  (s, i) -> named_struct('n', s.n + i + 3 - greatest(i, s.end), 'end', i + 3),
  s -> s.n)
"""


def with_profile(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of ``text`` to the columns of ``docs``."""
    columns = list(docs.columns)
    rows = docs.withColumns({"words": _words(text), "lines": F.transform(_with_word(_lines(text)), lambda line: F.xxhash64(line)), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    rows = rows.withColumn("triples", F.expr("if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"))
    rows = rows.withColumn("ranked", F.expr("if(size(array_distinct(triples)) = size(triples), null, sort_array(transform(triples, (h, i) -> struct(h, i))))"))
    return rows.select(
        *columns,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(ranked IS NULL, 0L, {_REPEATED_WORDS})").alias("n_repeat_words"),
    )


def boilerplate_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source", share: float = LINE_SHARE, at_least: int = LINE_DOCUMENTS) -> DataFrame:
    """Per host, the hashes of lines in more than ``share`` of its documents:
    ``host`` and ``frequent``; hosts without any are left out."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.array_sort(F.array_distinct(F.transform(_with_word(_lines(text)), _line_hash)))
    rows = docs.select(F.col(host_col).alias("host"), hashes.alias("hashes"))
    # A null line stands for the document itself, so that the same distinct
    # documents are counted for a line and for its host.
    marked = F.concat(F.array(F.lit(None).cast("bigint")), "hashes")
    lines = rows.select("host", F.xxhash64("hashes").alias("document"), F.explode(marked).alias("line"))
    counted = lines.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    path = new_workspace(docs.sparkSession, "line-counts")
    counted.filter(F.col("line").isNull() | (F.col("n") >= at_least)).write.parquet(path)
    counted = docs.sparkSession.read.schema("host string, line bigint, n bigint").parquet(path)
    sizes = counted.filter("line IS NULL").select(F.col("host").alias("of"), F.col("n").alias("documents"))
    common = counted.filter("line IS NOT NULL").join(sizes, F.col("host").eqNullSafe(F.col("of")))
    return common.filter(F.col("n") > share * F.col("documents")).groupBy("host").agg(F.collect_list("line").alias("frequent"))


def apply_rules(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    share: float = LINE_SHARE,
    at_least: int = LINE_DOCUMENTS,
) -> DataFrame:
    """One row per document: ``row`` (its own columns as a struct),
    ``cleaned`` (the text without boilerplate lines), the profile,
    ``base_failed``, ``words_left`` and ``kept``."""
    spark = docs.sparkSession
    path = new_workspace(spark, "boilerplate")
    boilerplate_lines(docs, text_col, host_col, share, at_least).write.parquet(path)
    frequent = broadcast_if_small(spark.read.schema("host string, frequent array<bigint>").parquet(path), 10_000)

    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(frequent, F.col(f"row.{host_col}").eqNullSafe(F.col("host")), "left")
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    removed = F.filter(_lines(text), lambda line: F.array_contains(F.col("frequent"), _line_hash(line)))
    removed = F.when(F.col("frequent").isNotNull(), removed)
    rows = with_profile(joined.select("row", "frequent", removed.alias("removed")), text)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))
    lost = F.when(F.size("removed") > 0, F.size(_words(F.array_join("removed", " ")))).otherwise(0)
    rest = F.filter(_lines(text), lambda line: ~F.array_contains(F.col("frequent"), _line_hash(line)))
    cleaned = F.when(F.size("removed") > 0, F.array_join(rest, "\n")).otherwise(text)
    rows = rows.withColumns({"base_failed": failed, "words_left": F.col("n_words") - lost, "cleaned": cleaned})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= MIN_WORDS_LEFT * F.col("n_words"))).drop("frequent", "removed")


def keep_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", share: float = LINE_SHARE, at_least: int = LINE_DOCUMENTS) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines and
    otherwise unchanged."""
    judged = apply_rules(docs, text_col, host_col, share, at_least)
    # A generator instead of a filter: the optimizer would push a filter on
    # the verdict down and compute the whole profile twice.
    kept = judged.select(F.explode(F.when(F.col("kept"), F.array(F.struct("row", "cleaned")))).alias("kept"))
    return kept.select(*[F.col("kept.cleaned" if c == text_col else f"kept.row.`{c}`").alias(c) for c in docs.columns])
