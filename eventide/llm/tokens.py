"""Token ids of texts of any length, with a public tokenizer's own vocabulary file."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

# Tokens never reach over ASCII white space, which the tokenizer drops, nor from a word to the point or comma after it.
CHUNK = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \t-\r.,;:!?]|$)|[^ \t-\r]+")
# Chunks whose ids a Python worker remembers at most, over all its tasks.
KNOWN_CHUNKS = 1_000_000


def vocabulary(path: str) -> str:
    """The tokenizer file's content, read once so that executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def token_reader(content: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, each as four little-endian bytes.

    For tokenizers that drop white space. Every different run of other
    characters is looked up once and remembered, as most occur again.
    """
    tokenizer = Tokenizer.from_str(content)
    known: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        chunks = CHUNK.findall(text)
        if len(known) > KNOWN_CHUNKS:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = _little_endian(tokenizer.encode(chunk, add_special_tokens=False).ids)
        return b"".join(map(known.__getitem__, chunks))

    return ids


def _little_endian(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)
