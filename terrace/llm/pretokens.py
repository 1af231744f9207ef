"""Tokenise texts word by word, each distinct word once per Python worker.

Pre-tokenisers of byte-level vocabularies attach a single space to the word after it and
never join across it. A text cut at single spaces can therefore be encoded piece by piece,
and natural text repeats most of its pieces. Where a cut would touch other white space, the
text is encoded as a whole instead, so the result is always that of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

KEPT_WORDS = 600_000
LONGEST_KEPT = 64


class _Irregular(Exception):
    """White space other than single spaces between words."""


class WordCache(dict):
    """``word -> encode(" " + word)``, for an ``encode`` from text to bytes."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.whole = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        ids = self.whole(" " + word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        head, space, tail = text.partition(" ")
        if space and head and not head[-1].isspace():
            try:
                return self.whole(head) + b"".join(map(self.__getitem__, tail.split(" ")))
            except _Irregular:
                pass
        return self.whole(text)
