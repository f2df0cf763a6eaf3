"""Terms of texts as byte strings: runs of letters, and optionally digits, with only A-Z lower-cased.

Every character beyond ASCII belongs to a term. All bytes of such characters are 128 or more in UTF-8, so texts are
split as bytes, without decoding them.
"""

from __future__ import annotations

import string


def splitter(letters: str) -> bytes:
    """A translation table that keeps ``letters`` and all characters beyond ASCII, and makes the rest spaces."""
    kept = {*letters.encode(), *range(128, 256)}
    return bytes(c if c in kept else 32 for c in range(256)).translate(_LOWER)


def terms(text: bytes | None, table: bytes) -> list[bytes]:
    return (text or b"").translate(table).split()


_LOWER = bytes(range(256)).lower()
LETTERS = splitter(string.ascii_letters)
LETTERS_AND_DIGITS = splitter(string.ascii_letters + string.digits)
