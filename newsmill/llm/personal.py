"""Pseudonyms for personal data that keep their format.

Card and account numbers, telephone and social security numbers, network and mail addresses, dates and
access tokens are found by pattern and validated (check digits, ranges, the calendar). A keyed **Feistel
permutation** then maps each value to another valid value of the same format. The mapping is one-to-one and
needs no table: equal values get equal pseudonyms in every document, and only the key leads back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import shake_256
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz0123456789"
# The characters of a token are permuted within the first of these that holds them all.
TOKEN_LETTERS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LETTERS, LETTERS.upper(), LETTERS + LETTERS[:26].upper())
PIECE = 512


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``0..size-1``: a Feistel network over the next product of two equal
    factors, walked on until the result lies in the range."""
    side = isqrt(size - 1) + 1 if size > 1 else 1
    width = side.bit_length() // 8 + 8
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            digest = shake_256(key + f"|{tweak}|{size:x}|{turn}|{right:x}".encode()).digest(width)
            left, right = right, (left + int.from_bytes(digest)) % side
        value = left * side + right
        if value < size:
            return value


def permute_text(text: str, alphabet: str, key: bytes, tweak: str) -> str:
    """Permutes the characters of ``text`` that are in ``alphabet``, as one number; others stay. A long text is
    permuted in pieces, each depending on those before it, so that the work grows with the length alone."""
    if len(text) > PIECE:
        pieces, before = [], ""
        for at in range(0, len(text), PIECE):
            piece = text[at : at + PIECE]
            pieces.append(permute_text(piece, alphabet, key, tweak + before))
            before = shake_256((before + piece).encode()).hexdigest(16)
        return "".join(pieces)
    base, number, n = len(alphabet), 0, 0
    for c in text:
        if c in alphabet:
            number, n = number * base + alphabet.index(c), n + 1
    if not n:
        return text
    number, out = permute(number, base**n, key, f"{tweak}{n}"), []
    for c in reversed(text):
        if c in alphabet:
            number, at = divmod(number, base)
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def permute_within(text: str, permuted: Callable[[str], str], kind: Callable[[str], object]) -> str:
    """Walks along a permutation to the next text of the same ``kind``; within a kind that is one-to-one too."""
    new = permuted(text)
    while kind(new) != kind(text):
        new = permuted(new)
    return new


def luhn_sum(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) or not digits.strip("0"):
        return None
    body = permute_text(digits[:-1], DIGITS, key, "card")
    new = iter(body + str(-luhn_sum(body + "0") % 10))
    return re.sub(r"\d", lambda _: next(new), text)


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_remainder(plain) != 1:
        return None
    account = permute_text(plain[4:], DIGITS, key, "iban" + plain[:2])
    new = iter(f"{plain[:2]}{98 - iban_remainder(plain[:2] + '00' + account):02d}{account}")
    return re.sub(r"\S", lambda _: next(new), text)


def _phone(text: str, key: bytes) -> str | None:
    if not 8 <= len(re.sub(r"\D", "", text)) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d\d|0|", text)[0]  # or the zero before an area code

    def permuted(number: str) -> str:
        return permute_text(number, DIGITS, key, "phone" + country)

    if country:
        return country + permuted(text[len(country) :])
    return permute_within(text, permuted, lambda number: number[0] == "0")


def _social(text: str, key: bytes) -> str | None:
    def valid(t: str) -> bool:
        return t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"

    if not valid(text):
        return None
    return permute_within(text, lambda t: permute_text(t, DIGITS, key, "social"), valid)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(parts), 1 << 32, key, "address")
    return ".".join(map(str, number.to_bytes(4)))


def _mail(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    return permute_text(name.lower(), LETTERS, key, "mail" + host.lower()) + "@" + host


def _token(text: str, key: bytes) -> str | None:
    name = _NAMED.match(text)[0]
    value = text[len(name) :]

    def kind(t: str) -> tuple[str, bool]:
        used = set(t) & set(TOKEN_LETTERS[-1])
        return next(letters for letters in TOKEN_LETTERS if used <= set(letters)), not used.isdisjoint(DIGITS)

    letters, has_digit = kind(value)
    shortest = 8 if re.match("(?i)pass|pwd", name) else 16
    # Without a digit, only an assigned run of letters is no prose or path.
    if len(value) < shortest or not has_digit and (len(value) < 16 or "=" not in name or re.search(r"[^\w-]", value)):
        return None
    return name + permute_within(value, lambda t: permute_text(t, letters, key, "token"), kind)


def _date(text: str, key: bytes) -> str | None:
    numbers = re.findall(r"\d+", text)
    # With slashes the month comes first, unless the first number can only be a day.
    late = "/" in text and 12 < int(numbers[0]) < 32
    order = (0, 1, 2) if len(numbers[0]) == 4 else (2, 0, 1) if "/" in text and not late else (2, 1, 0)
    try:
        day = date(*(int(numbers[i]) for i in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = date.fromordinal(FIRST_DAY + permute(day, DAYS, key, "date"))
    while late and new.day <= 12:
        new = date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, DAYS, key, "date"))
    fields = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")))
    parts = iter(fields[i] for i in range(3))
    return re.sub(r"\d+", lambda _: next(parts), text)


# What stands before a token: its name and an equals sign or colon, or the word of an authorization header.
_NAME = r"(?i:(?:token|secret|password|passwd|pwd|key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?|\bbearer\s{1,3})"
_NAMED = re.compile(_NAME)

# Tried in this order at every place of a text.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "token": (_NAME + r"[A-Za-z0-9_.~+/=!@#$%^*-]{7,}[A-Za-z0-9_+/=-]", _token),
    "iban": (r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\d|[./-]\d)", _date),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social),
    "phone": (
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
        r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
        r"|(?<![\w+.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
        r"|(?<![\w+./,-])(?<!\d )0\d{2,4}[ /-]\d{3,4}[ -]?\d{2,5}(?:[ -]\d{2,4})?(?!\d)",
        _phone,
    ),
    "card": (r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?!\d|[.-]\d)", _card),
}
_ANY = re.compile("|".join(pattern for pattern, _ in KINDS.values()))
_EACH = [(re.compile(pattern), new_value) for pattern, new_value in KINDS.values()]
_GAP = re.compile(r"[ .-]")
_GROUPED = 64  # no value written in groups is longer
_HINT = re.compile(rf"[0-9@]|{_NAME}")


def _replaced_at(text: str, start: int, key: bytes) -> tuple[int, str] | None:
    """The end and the pseudonym of the valid value that starts here. Groups that follow a value can look
    like a part of it, so a match that is not valid is tried again without its last groups."""
    for pattern, new_value in _EACH:
        if match := pattern.match(text, start):
            grouped = match.end() - start <= _GROUPED
            gaps = [gap.start() for gap in _GAP.finditer(text, start, match.end())] if grouped else []
            for end in (match.end(), *reversed(gaps)):
                if end == match.end() or pattern.fullmatch(text, start, end):
                    new = new_value(text[start:end], key)
                    if new is not None:
                        return end, new
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with every valid value replaced, and how many there were."""
    if not _HINT.search(text):
        return text, 0
    out, done, at, n = [], 0, 0, 0
    while match := _ANY.search(text, at):
        found = _replaced_at(text, match.start(), key)
        if found is None:
            at = match.start() + 1  # a valid value may begin inside
            continue
        out += text[done : match.start()], found[1]
        done = at = found[0]
        n += 1
    return "".join(out) + text[done:], n


def pseudonymise_documents(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and ``n_replaced``, their number per row; an
    existing column of that name is replaced. Whoever knows ``key`` can undo the mapping.
    Null stays null with 0 replaced. Rows are independent: repeats stay, and an empty table gives an empty
    result."""

    @F.pandas_udf("text string, n long")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([(None, 0) if t is None else pseudonymise(t, key) for t in part], columns=["text", "n"])

    found: Column = udf(F.col(text_col))
    return (
        docs.withColumn("n_replaced", found)
        .withColumn(text_col, F.col("n_replaced.text"))
        .withColumn("n_replaced", F.col("n_replaced.n"))
    )
