"""Text normalisation expressions shared by the headline and comment jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space (the Unicode White_Space property plus
# the ASCII separators 0x1c-0x1f). Java's \s and Spark's trim() only know ASCII, so this class
# is spelled out for use inside Java regular expressions.
WS_CLASS = (
    r"\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Characters that survive headline cleaning: ASCII letters, digits, space and . , ! ?
CLEAN_KEEP_CLASS = r"A-Za-z0-9 .,!?"

# Python's string.punctuation, stripped from both ends of a token before a lexicon lookup.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip()`` semantics)."""
    return F.regexp_replace(_col(c), f"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def clean_text(c: Column | str) -> Column:
    """Headline cleaning: null -> ''; delete 'http' plus the following run of non-white-space
    characters (case-sensitive, also inside words); delete every character outside
    ``A-Za-z0-9 .,!?`` without inserting a space; trim surrounding spaces. Inner spaces stay."""
    s = F.coalesce(_col(c), F.lit(""))
    s = F.regexp_replace(s, f"http[^{WS_CLASS}]+", "")
    s = F.regexp_replace(s, f"[^{CLEAN_KEEP_CLASS}]+", "")
    return F.trim(s)


def keywords(c: Column | str, min_length: int = 3) -> Column:
    """Lower-case with full Unicode rules, then every maximal run of ASCII letters a-z that is at
    least ``min_length`` long. Digits, apostrophes, hyphens and accented letters split words."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(f"[a-z]{{{min_length},}}"), 0)


def json_string(c: Column | str) -> Column:
    """A string column rendered as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(_col(c)))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def json_scalar(c: Column | str) -> Column:
    """A number (or other scalar) rendered as JSON text."""
    arr = F.to_json(F.array(_col(c)))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def utf8_text(binary: Column | str) -> Column:
    """Read bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
