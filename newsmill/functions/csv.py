"""Line-oriented CSV field splitting as JVM expressions.

A comment export is read one physical line at a time. Each line is split the way Python's
``csv`` reader splits a single line: fields are separated by ``,``; a field that starts with
``"`` is quoted and runs to the next lone ``"`` (``""`` inside reads as ``"``); characters after
the closing quote up to the next ``,`` are appended; an unclosed quote runs to the end of the
line; a ``"`` anywhere else is an ordinary character.

The split is one ``regexp_extract_all`` over ``"," + line`` followed by an un-quoting
``transform``, so it runs inside the JVM on every executor and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.text import strip_ws

# One field, preceded by its separating comma. The quoted branch uses possessive quantifiers so
# long quoted comments never backtrack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*|[^,]*)'

# A quoted field: group 1 is the quoted body, group 2 the text after the closing quote.
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?([^,]*)$'

# A usable rating: optional minus sign and ASCII digits whose value is -1, 0 or 1.
RATING_PATTERN = r"^-?0*[01]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_cr(line: Column | str) -> Column:
    """Delete every carriage return, so files with CRLF endings parse like LF files."""
    return F.regexp_replace(_col(line), "\r", "")


# The first field of a line, without the separating comma.
FIRST_FIELD_PATTERN = "^" + FIELD_PATTERN[1:]


def unquote(raw: Column) -> Column:
    """The value of one raw field: a quoted field loses its quotes, ``""`` reads as ``"``, and the
    text after the closing quote is appended; other fields are returned as they are."""
    body = F.regexp_extract(raw, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(raw, QUOTED_PATTERN, 2)
    return F.when(raw.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(raw)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields (``array<string>``); an empty line gives one empty
    field, like a line holding only ``""``. Callers treat the empty line separately."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def first_field(line: Column | str) -> Column:
    """Field 0 alone, without splitting the rest of the line: cheap enough for filters."""
    return unquote(F.regexp_extract(_col(line), FIRST_FIELD_PATTERN, 1))


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based); null when the line has fewer fields."""
    return F.get(_col(fields), F.lit(index))


def last_field(fields: Column | str) -> Column:
    return F.try_element_at(_col(fields), F.lit(-1))


def title_of(raw_title: Column | str) -> Column:
    """A trailer title: the raw field with Unicode white space trimmed from both ends."""
    return strip_ws(raw_title)


def rating_of(raw_rating: Column | str) -> Column:
    """Integer rating in {-1, 0, 1} from a raw last field, or null when unusable. White space is
    trimmed; ``01``, ``-0`` and `` 1`` pass; ``+1``, ``1.0``, ``--1``, ``2`` and ``n/a`` fail."""
    r = strip_ws(raw_rating)
    return F.when(r.rlike(RATING_PATTERN), r.cast("int"))
