"""Headline text measures as Spark column expressions.

All measures are built from ``length`` and ``regexp_count`` with explicit
character classes, so they run inside whole-stage codegen with no Python.

Definitions:
  * whitespace is the Unicode White_Space set;
  * a word is a maximal run of non-whitespace;
  * Flesch reading ease is ``206.835 - 1.015 * W / S - 84.6 * Y / W`` where W
    counts words holding a letter or digit, S the pieces between runs of
    ``.!?`` that hold one (at least 1), and Y the syllables: per word, its
    groups of the vowels ``aeiouy`` less a silent final ``e`` (at least 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, as a character-class body.
WS = r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_ALNUM = r"\p{L}\p{Nd}"
_VOWELS = "aeiouyAEIOUY"

# The same characters, to be replaced by plain spaces: patterns with the whole set take
# many times as long.  The patterns below are for text after ``spaced``; no part of them gives
# characters back that it could never use, so a long word costs no more than its length.
_WS_CHARS = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
SPACED_WORD_RE = "[^ ]++"
_TOKEN_START = "(?<![^ ])"
_TOKEN_END = "(?![^ ])"

# A word with at least one letter or digit.
_COUNTED_WORD_RE = f"[^ {_ALNUM}]*+[{_ALNUM}][^ ]*+"
# A sentence piece (between runs of . ! ?) with at least one letter or digit.
_SENTENCE_RE = f"[^.!?{_ALNUM}]*+[{_ALNUM}][^.!?]*+"
_VOWEL_GROUP_RE = f"[{_VOWELS}]++"
# A counted word with no vowel group: it still has one syllable.
_NO_VOWEL_WORD_RE = f"{_TOKEN_START}[^ {_ALNUM}]*+[{_ALNUM}&&[^{_VOWELS}]][^ {_VOWELS}]*+{_TOKEN_END}"
# A word whose last letter is e, and such a word without another vowel group: in
# all others the final e is silent.
_FINAL_E_RE = f"[eE][^\\p{{L}} ]*+{_TOKEN_END}"
_ONLY_FINAL_E_WORD_RE = f"{_TOKEN_START}[^ {_VOWELS}]*+[{_VOWELS}]++(?<=[eE])[^\\p{{L}} ]*+{_TOKEN_END}"
# Whole runs of letters, digits and underscore made only of A-Z, length >= 2.
_CAPS_WORD_RE = r"(?<![\p{L}\p{N}_])[A-Z]{2,}(?![\p{L}\p{N}_])"


def _rx(col: Column, pattern: str) -> Column:
    return F.regexp_count(col, F.lit(pattern))


def blank_to_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def spaced(col: Column) -> Column:
    """The text with a plain space for every whitespace character; null reads as empty."""
    return F.translate(blank_to_empty(col), _WS_CHARS, " " * len(_WS_CHARS))


def char_length(col: Column) -> Column:
    """Characters (code points), spaces included; null reads as empty."""
    return F.length(blank_to_empty(col)).cast("int")


def word_count(col: Column) -> Column:
    """Maximal runs of non-whitespace; null reads as empty."""
    return _rx(spaced(col), SPACED_WORD_RE).cast("int")


def reading_ease(col: Column) -> Column:
    """Flesch reading ease; 0 for null, empty or wordless text; not clipped."""
    text = spaced(col)
    words = _rx(text, _COUNTED_WORD_RE).cast("double")
    sentences = F.greatest(_rx(text, _SENTENCE_RE), F.lit(1)).cast("double")
    syllables = (
        _rx(text, _VOWEL_GROUP_RE) + _rx(text, _NO_VOWEL_WORD_RE) - (_rx(text, _FINAL_E_RE) - _rx(text, _ONLY_FINAL_E_WORD_RE))
    ).cast("double")
    score = F.lit(206.835) - F.lit(1.015) * words / sentences - F.lit(84.6) * syllables / words
    return F.when(words > 0, score).otherwise(F.lit(0.0))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond.cast("int"), F.lit(0))


def has_question(col: Column) -> Column:
    return _flag(col.contains("?"))


def has_exclamation(col: Column) -> Column:
    return _flag(col.contains("!"))


def has_number(col: Column) -> Column:
    """Any Unicode decimal digit, Arabic-Indic digits included."""
    return _flag(col.rlike(r"\p{Nd}"))


def has_colon(col: Column) -> Column:
    return _flag(col.contains(":"))


def has_quotes(col: Column) -> Column:
    """Straight double quote or straight apostrophe; curly quotes do not count."""
    return _flag(col.rlike("[\"']"))


def has_dash(col: Column) -> Column:
    """Hyphen-minus, en dash or em dash."""
    return _flag(col.rlike("[-–—]"))


def upper_ratio(col: Column) -> Column:
    """Upper-case letters over all characters, spaces included; 0 when empty."""
    text = blank_to_empty(col)
    n = F.length(text)
    return F.when(n > 0, _rx(text, r"\p{Lu}") / n).otherwise(F.lit(0.0))


def caps_words(col: Column) -> Column:
    """Runs of letters, digits and underscore that are only A-Z, 2+ long."""
    return _rx(blank_to_empty(col), _CAPS_WORD_RE).cast("int")


def avg_word_length(col: Column) -> Column:
    """Mean characters per word, punctuation included; 0 without words.

    Words are the non-whitespace runs, so their total length is the count of
    non-whitespace characters.
    """
    text = spaced(col)
    words = _rx(text, SPACED_WORD_RE)
    letters = F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(words > 0, letters / words).otherwise(F.lit(0.0))


def lower_word_set(col: Column) -> Column:
    """Distinct lower-cased words, for set overlap measures."""
    return F.array_distinct(F.regexp_extract_all(F.lower(blank_to_empty(col)), F.lit(f"([^{WS}]+)"), 1))


def first_words(col: Column, n: int) -> Column:
    """The first n words joined by single spaces."""
    words = F.regexp_extract_all(blank_to_empty(col), F.lit(f"([^{WS}]+)"), 1)
    return F.array_join(F.slice(words, 1, n), " ")


def trim_ws(col: Column) -> Column:
    """Trim Unicode whitespace at both ends."""
    return F.regexp_replace(col, F.lit(f"^[{WS}]+|[{WS}]+$"), F.lit(""))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two word sets; null when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)
