"""Words of texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator

LETTERS = re.compile(r"[^\W\d_]+")
SPACE = re.compile(r"\s")
# Texts are read in blocks of about this many characters.
BLOCK_CHARS = 1 << 20


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters that end at white space."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + size)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def distinct_words(text: str) -> set[str]:
    """All different lower-case words of letters in the whole text."""
    found: set[str] = set()
    for block in blocks(text):
        found.update(LETTERS.findall(block.lower()))
    return found
