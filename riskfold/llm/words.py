"""Words of a text as UTF-8 bytes.

A word is a run of ASCII letters, digits and any non-ASCII characters; A-Z
count as a-z. One table lookup per byte keeps every offset, so a word's place
in the normal form is also its place in the original.
"""

from __future__ import annotations

import re

NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(rb"[^ ]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def word_offsets(text: bytes) -> list[tuple[int, int]]:
    """Start and end byte of each word in the original text."""
    return [m.span() for m in WORD.finditer(text.translate(NORMAL))]
