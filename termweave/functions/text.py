"""Column expressions for text analysis.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside the JVM and whole-stage code generation. Nothing collects
data or calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing code points U+0000 to U+0020 (space, tab, CR, LF and the
# other C0 controls). Spark's ``trim`` removes only the space character.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"

# The 33 English stop words of the classic analyzer, in alphabetical order.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or "
    "such that the their then there these they this to was will with"
).split()

# A term that Java would parse as an int or a double: signs, decimals,
# exponents, a float/double suffix, and the words NaN and Infinity.
NUMBER_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)$"

# Terms dropped however often they occur.
DEFAULT_BLOCKLIST = ("http",)

# Longest token kept; longer matches are skipped, not cut.
MAX_TOKEN_LENGTH = 255

# Token grammar. Building blocks: L is a letter, A a run of letters and
# digits, H such a run holding a digit, P a joining punctuation mark.
_L = r"\p{L}"
_A = r"[\p{L}\p{N}]+"
_H = r"\p{L}*\p{N}[\p{L}\p{N}]*"
_P = r"[-_/.,]"
# Alternatives, tried in this order at each position: e-mail address,
# acronym, number or code with a digit in the second part, number or code
# with a digit in the first part, host name, company name, word with an
# apostrophe, plain word. Repeated groups never give back what they matched
# ("*+", "++"): nothing after them could use it, and the regex engine then
# loops over a long joined run, where it would otherwise recurse once per part
# and overflow the stack.
TOKEN_ALTERNATIVES = (
    rf"{_A}(?:[-._]{_A})*+@{_A}(?:[-.]{_A})++",
    rf"{_L}\.(?:{_L}\.)++",
    rf"{_A}{_P}{_H}(?:{_P}{_A}{_P}{_H})*+(?:{_P}{_A})?",
    rf"{_H}{_P}{_A}(?:{_P}{_H}{_P}{_A})*+(?:{_P}{_H})?",
    rf"{_A}(?:\.{_A})++",
    rf"{_L}+[&@]{_L}+",
    rf"{_L}+(?:'{_L}+)++",
    _A,
)
# Most tokens are plain words that nothing joins to a next part. They are told
# at once by what follows them; only the others try the alternatives, each of
# which would read the word again.
_UNJOINED = rf"[a-zA-Z0-9\p{{L}}\p{{N}}]++(?![-_/.,&@'][\p{{L}}\p{{N}}])"
TOKEN_PATTERN = "|".join((_UNJOINED, *TOKEN_ALTERNATIVES))
# The same grammar for texts without an "@", which hold no e-mail address. At
# every part of a long run such as "a-b-c-..." the first alternative would
# search the rest of the run for one.
_WITHOUT_ADDRESSES = "|".join((_UNJOINED, *TOKEN_ALTERNATIVES[1:]))

# Plain word tokens: maximal runs of letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Elements removed whole from HTML, each replaced by a space: the head,
# scripts, styles and comments, case-insensitively and across lines. The "<"
# stands before the alternatives, so that other characters are passed over fast.
HTML_BLOCKS = r"(?is)<(?:head\b.*?</head>|script\b.*?</script>|style\b.*?</style>|!--.*?-->)"
HTML_TAG = r"<[^>]*>"

# Named character references that are decoded, with their characters.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\u00a0",
    "copy": "©",
    "middot": "·",
}

ALLOWED_TYPES = ("text/html", "text/plain")
MAX_TEXT_CHARS = 10 * 1024 * 1024
DEFAULT_SOURCE = "twitter"


def trim_controls(c: Column) -> Column:
    """Strip leading and trailing code points U+0000 to U+0020."""
    return F.regexp_replace(c, _EDGE_CONTROLS, "")


def tokens_of(text: Column, pattern: str = TOKEN_PATTERN, max_length: int = MAX_TOKEN_LENGTH) -> Column:
    """Array of the successive leftmost matches of ``pattern``, long ones skipped."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    if pattern == TOKEN_PATTERN:
        found = F.when(text.contains("@"), found).otherwise(F.regexp_extract_all(text, F.lit(_WITHOUT_ADDRESSES), 0))
    if max_length is None:
        return found
    return F.filter(found, lambda t: F.length(t) <= max_length)


def words_of(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def _has_vowel(c: Column) -> Column:
    return c.rlike("[aeiouy]")


def suffix_lemma(t: Column) -> Column:
    """Base word of a lower-cased token by the regular English suffix rules.

    The first rule that applies wins: ``-ies`` to ``-y``; ``-es`` dropped after
    sibilants; a plain ``-s`` dropped; ``-ing`` and ``-ed`` dropped when the
    rest keeps three letters and a vowel (so ``thing`` stays ``thing``).
    """
    n = F.length(t)
    rest_ing = F.substring(t, F.lit(1), n - F.lit(3))
    rest_ed = F.substring(t, F.lit(1), n - F.lit(2))
    return (
        F.when(t.endswith("ies") & (n >= 5), F.concat(F.substring(t, F.lit(1), n - F.lit(3)), F.lit("y")))
        .when(
            t.endswith("sses") | t.endswith("shes") | t.endswith("ches") | t.endswith("xes") | t.endswith("zes"),
            rest_ed,
        )
        .when(
            t.endswith("s") & ~t.endswith("ss") & ~t.endswith("us") & ~t.endswith("is") & (n >= 4),
            F.substring(t, F.lit(1), n - F.lit(1)),
        )
        .when(t.endswith("ing") & (F.length(rest_ing) >= 3) & _has_vowel(rest_ing), rest_ing)
        .when(t.endswith("ed") & (F.length(rest_ed) >= 3) & _has_vowel(rest_ed), rest_ed)
        .otherwise(t)
    )


def clean_term(c: Column) -> Column:
    """Remove every CR and LF, then strip surrounding control and space characters."""
    return F.when(c.rlike(r"[\x00-\x20]"), trim_controls(F.regexp_replace(c, r"[\r\n]", ""))).otherwise(c)


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def keep_term(c: Column, blocklist: Iterable[str] = DEFAULT_BLOCKLIST) -> Column:
    """True for a term that is not null, not empty, not blocked and not a number."""
    blocked = list(blocklist)
    cond = c.isNotNull() & (c != "") & ~is_number(c)
    if blocked:
        cond = cond & ~c.isin(blocked)
    return cond


def _code_point_char(cp: Column) -> Column:
    """The character of a code point; U+FFFD for invalid or out-of-range ones."""
    valid = cp.isNotNull() & (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(F.lit("\ufffd"))


def _decode_piece(p: Column) -> Column:
    """Decode the reference that starts a piece of text that followed an ``&``."""
    names = "|".join(NAMED_ENTITIES)
    named = F.regexp_extract(p, rf"^({names});", 1)
    name_map = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])
    dec = F.regexp_extract(p, r"^#([0-9]+);", 1)
    hexa = F.regexp_extract(p, r"^#[xX]([0-9a-fA-F]+);", 1)
    dec_cp = F.when(F.length(dec) <= 8, dec.try_cast("bigint"))
    hex_cp = F.when(F.length(hexa) <= 8, F.conv(hexa, 16, 10).try_cast("bigint"))
    return (
        F.when(named != "", F.concat(F.element_at(name_map, named), F.regexp_replace(p, rf"^({names});", "")))
        .when(dec != "", F.concat(_code_point_char(dec_cp), F.regexp_replace(p, r"^#[0-9]+;", "")))
        .when(hexa != "", F.concat(_code_point_char(hex_cp), F.regexp_replace(p, r"^#[xX][0-9a-fA-F]+;", "")))
        .otherwise(F.concat(F.lit("&"), p))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references in one pass.

    The text is split at each ``&``; every piece after the first is decoded
    on its own, so a decoded ``&`` never starts a second reference
    (``&amp;lt;`` gives ``&lt;``). ``text`` stands in the expression once, as
    Spark would work it out again for each further mention.
    """
    decoded = F.transform(F.split(text, "&"), lambda p, i: F.when(i == 0, p).otherwise(_decode_piece(p)))
    return F.array_join(decoded, "")


def html_to_text(html: Column) -> Column:
    """Body text of an HTML page: head, script, style and comments removed,
    remaining tags removed without a space, references decoded once."""
    no_blocks = F.regexp_replace(html, HTML_BLOCKS, " ")
    return decode_entities(F.regexp_replace(no_blocks, HTML_TAG, ""))


def utf8_text(content: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def detect_type(content: Column) -> Column:
    """Media type judged from the leading bytes alone."""
    head = F.lower(F.decode(F.substring(content, 1, 1024), "ISO-8859-1"))
    html = head.contains("<html") | head.contains("<!doctype html") | head.contains("<head") | head.contains("<body")
    return (
        F.when(content.isNull() | (F.length(content) == 0), F.lit(None).cast("string"))
        .when(F.hex(F.substring(content, 1, 5)) == "255044462D", F.lit("application/pdf"))
        .when(F.hex(F.substring(content, 1, 4)) == "89504E47", F.lit("image/png"))
        .when(html, F.lit("text/html"))
        .when(F.instr(head, "\u0000") == 0, F.lit("text/plain"))
        .otherwise(F.lit("application/octet-stream"))
    )


def base_type(mime: Column) -> Column:
    """The part of a media type before any parameters."""
    return F.trim(F.substring_index(mime, ";", 1))


def normalize_space(text: Column) -> Column:
    """Trim and collapse every white space run (U+00A0 included) to one space."""
    return F.trim(F.regexp_replace(text, "[\\s\u00a0]+", " "))


def within_limit(text: Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """A one-element array holding the text when it has at most ``max_chars``
    characters, else an empty array; explode it to drop long texts.

    Keeping the length test inside the expression (instead of a filter on the
    text column) stops the optimizer from pushing a copy of the expensive
    text extraction down into the scan.
    """
    return F.filter(F.array(text), lambda t: F.length(t) <= max_chars)
