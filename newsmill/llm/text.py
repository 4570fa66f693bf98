"""Small text helpers that run inside Python tasks. Texts travel as UTF-8 bytes, so ASCII rules
(lower-casing A-Z, splitting at space and \\t..\\r) are exact ``bytes`` methods."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut only at white space, so that a very long
    text never has all its words in memory at once."""
    start = 0
    while len(data) - start > size:
        cut = _SPACE.search(data, start + size)
        if cut is None:
            break
        yield data[start : cut.start()]
        start = cut.end()
    yield data[start:] if start else data
