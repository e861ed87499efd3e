"""Column functions: tokens, scores, terms, HTML and media types."""

import math
import random

import pytest
from pyspark.sql import functions as F

from termweave.functions import detect_type, html_to_text, keep_term, normalize_space, suffix_lemma, tfidf, tokens_of
from termweave.functions.text import TOKEN_ALTERNATIVES, decode_entities
from termweave.operators.analysis import clean_terms, lemmatize, remove_stop_words, tokenize

MAX = 9223372036854775807


def tokens(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(tokens_of(F.col("t")).alias("x")).first()["x"]


def chain(spark, text):
    """Tokenize, drop stop words, lemmatize and clean, as the analyzer does."""
    docs = spark.createDataFrame([("d", text)], "doc_id string, text string")
    rows = clean_terms(lemmatize(remove_stop_words(tokenize(docs)), None)).orderBy("pos").collect()
    return [r["term"] for r in rows]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("word", ["word"]),
        ("word bicycle word", ["word", "bicycle", "word"]),
        ("word the word the", ["word", "word"]),
        ("word 15", ["word", "15"]),
    ],
)
def test_analyzer_cases(spark, text, expected):
    assert chain(spark, text) == expected


def test_token_grammar_keeps_compound_tokens(spark):
    got = tokens(spark, "AT&T U.S.A. don't a@b.com x-15 wi-fi café")
    assert got == ["AT&T", "U.S.A.", "don't", "a@b.com", "x-15", "wi", "fi", "café"]


def test_plain_words_do_not_change_the_token_grammar(spark):
    letters = random.Random(5)
    texts = spark.createDataFrame([("".join(letters.choices("aB1é٣.-_/,&@' ", k=40)),) for _ in range(3000)], "t string")
    alternatives = F.regexp_extract_all("t", F.lit("|".join(TOKEN_ALTERNATIVES)), 0)
    assert texts.filter(tokens_of(F.col("t")) != alternatives).count() == 0


def test_entity_decoding_works_out_its_text_once(spark):
    assert str(decode_entities(F.col("page_text"))).count("page_text") == 1


@pytest.mark.parametrize("joint", list(",./'-_&@"))
def test_very_long_joined_runs(spark, joint):
    runs = spark.createDataFrame([(joint.join([part] * 100_000) + " end",) for part in ("12", "ab", "a1")], "text string")
    found = [r["tokens"] for r in runs.select(tokens_of(F.col("text")).alias("tokens")).collect()]
    assert [tokens[-1] for tokens in found] == ["end"] * 3
    # Every run is either one token, too long to keep, or falls into its parts.
    assert {len(tokens) for tokens in found} <= {1, 50_001, 100_001}


def test_long_tokens_are_skipped_not_cut(spark):
    assert tokens(spark, "a" * 256 + " ok " + "b" * 255) == ["ok", "b" * 255]


def score(spark, tf, d, df):
    row = spark.createDataFrame([(tf, d, df)], "tf long, d long, df long")
    return row.select(tfidf(F.col("tf"), F.col("d"), F.col("df")).alias("s")).first()["s"]


def test_score_without_documents_is_nan(spark):
    assert math.isnan(score(spark, 0, 0, 0))


@pytest.mark.parametrize("tf, d, df", [(0, 1, 1), (0, MAX, 1), (100, 200, 200), (MAX, 200, 200), (MAX, MAX, MAX)])
def test_zero_scores(spark, tf, d, df):
    assert score(spark, tf, d, df) == pytest.approx(0.0, abs=0.01)


def test_score_is_linear_in_tf(spark):
    one, hundred = score(spark, 1, MAX, MAX // 2), score(spark, 100, MAX, MAX // 2)
    assert one == pytest.approx(0.693147, abs=1e-6)
    assert hundred == pytest.approx(100 * one, abs=0.01)


def test_score_falls_as_df_grows(spark):
    assert score(spark, 1, MAX, 1) > score(spark, 1, MAX, MAX)
    assert score(spark, 1, MAX, 1) == pytest.approx(43.668272, abs=1e-6)


def test_score_edge_cases(spark):
    assert score(spark, 1, 0, 1) == float("-inf")
    assert math.isnan(score(spark, 0, 0, 1))
    assert score(spark, 1, 1, 2) == pytest.approx(-0.693147, abs=1e-6)


def test_term_filter(spark):
    values = [None, "", "http", "15", "3.14", "1e5", "3d", "+42", "https", "nan", "infinity", "1,000", "0x1F", "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    kept = [r["t"] for r in df.filter(keep_term(F.col("t"))).collect()]
    assert sorted(kept) == sorted(["https", "nan", "infinity", "1,000", "0x1F"])


def test_stop_words_are_case_sensitive_by_default(spark):
    df = spark.createDataFrame([("d", 0, "The"), ("d", 1, "the"), ("d", 2, "AND")], "doc_id string, pos long, token string")
    assert [r["token"] for r in remove_stop_words(df).orderBy("pos").collect()] == ["The", "AND"]
    assert remove_stop_words(df, case_sensitive=False).count() == 0


@pytest.mark.parametrize(
    "word, lemma",
    [
        ("bicycles", "bicycle"),
        ("thing", "thing"),
        ("the", "the"),
        ("parties", "party"),
        ("ties", "tie"),
        ("classes", "class"),
        ("boxes", "box"),
        ("glass", "glass"),
        ("bus", "bus"),
        ("this", "this"),
        ("cats", "cat"),
        ("gas", "gas"),
        ("walking", "walk"),
        ("sing", "sing"),
        ("jumped", "jump"),
        ("bed", "bed"),
        ("ppped", "ppped"),
    ],
)
def test_suffix_rules(spark, word, lemma):
    got = spark.createDataFrame([(word,)], "t string").select(suffix_lemma(F.col("t")).alias("x")).first()["x"]
    assert got == lemma


def test_irregular_forms_win_and_take_the_smallest_lemma(spark):
    tokens_df = spark.createDataFrame([("d", 0, "Went"), ("d", 1, "Mice"), ("d", 2, "cats")], "doc_id string, pos long, token string")
    # made-up irregular table with a padded form and a form with two lemmas
    forms = spark.createDataFrame([(" went ", "go"), ("mice", "mouse"), ("MICE", "amouse")], "form string, lemma string")
    got = [r["lemma"] for r in lemmatize(tokens_df, forms).orderBy("pos").collect()]
    assert got == ["go", "amouse", "cat"]


def text_of(spark, html):
    row = spark.createDataFrame([(html,)], "h string").select(html_to_text(F.col("h")).alias("t"))
    return row.select(normalize_space(F.col("t")).alias("t")).first()["t"]


def test_html_text(spark):
    assert text_of(spark, '<script>t="</p>"</script><p>a &amp;lt; b') == "a &lt; b"
    assert text_of(spark, "<HTML><HEAD><title>x</title></HEAD><body>w<b>o</b>rd <!-- c --> &#65;&#x42; &copy;") == "word AB ©"
    assert text_of(spark, "<style>p{}</style>a&nbsp;b &unknown; &#38;amp;") == "a b &unknown; &amp;"


def test_type_detection(spark):
    rows = [
        (bytearray(b"<!DOCTYPE HTML><p>x"),),
        (bytearray(b"just text\r\n"),),
        (bytearray(b"%PDF-1.4 <html>"),),
        (bytearray(b"\x89PNG\r\n"),),
        (bytearray(b"bin\x00ary"),),
        (bytearray(b""),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "c binary")
    got = [r["t"] for r in df.select(detect_type(F.col("c")).alias("t")).collect()]
    assert got == ["text/html", "text/plain", "application/pdf", "image/png", "application/octet-stream", None, None]
