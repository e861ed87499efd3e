"""Column expressions: text analysis, media types and scores."""

from termweave.functions.scoring import positive, rounded, tfidf
from termweave.functions.text import (
    ALLOWED_TYPES,
    DEFAULT_BLOCKLIST,
    DEFAULT_SOURCE,
    MAX_TEXT_CHARS,
    NUMBER_PATTERN,
    STOP_WORDS,
    TOKEN_PATTERN,
    WORD_PATTERN,
    base_type,
    clean_term,
    decode_entities,
    detect_type,
    html_to_text,
    keep_term,
    normalize_space,
    suffix_lemma,
    tokens_of,
    trim_controls,
    utf8_text,
    words_of,
)

__all__ = [
    "ALLOWED_TYPES",
    "DEFAULT_BLOCKLIST",
    "DEFAULT_SOURCE",
    "MAX_TEXT_CHARS",
    "NUMBER_PATTERN",
    "STOP_WORDS",
    "TOKEN_PATTERN",
    "WORD_PATTERN",
    "base_type",
    "clean_term",
    "decode_entities",
    "detect_type",
    "html_to_text",
    "keep_term",
    "normalize_space",
    "positive",
    "rounded",
    "suffix_lemma",
    "tfidf",
    "tokens_of",
    "trim_controls",
    "utf8_text",
    "words_of",
]
