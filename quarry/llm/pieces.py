"""Cutting texts into chunks that every supported tokenizer treats apart, and remembering their results.

A single space between two characters that are not white space always starts a new token in
byte-level BPE patterns and in word-piece vocabularies without inner spaces.  So a text's
tokens are the tokens of its chunks in a row, and a chunk seen before need not be encoded
again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# White space other than the space and the line feed, as str.isspace has it.
OTHER_SPACE = tuple(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
BORDER = re.compile(r"(?<=\S) (?=\S)")
# Characters handled at a time, and remembered chunks: they bound a worker's memory.
SLICE_CHARS = 1_000_000
REMEMBERED = 250_000


def chunks(text: str) -> list[str]:
    """The text cut before each single space that has no other white space beside it."""
    plain = "  " not in text and " \n" not in text and "\n " not in text
    if plain and not (any(c in text for c in OTHER_SPACE)):
        parts = text.split(" ")
    else:
        parts = BORDER.split(text)
    return parts[:1] + [" " + p for p in parts[1:]]


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts, null as empty, in runs of about ``SLICE_CHARS`` characters; one text is never cut."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


class Remembered:
    """Results per chunk, computed for many new chunks at once.

    Once ``REMEMBERED`` are held, those not met again while as many more come in are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], list]):
        self.compute, self.known, self.older = compute, {}, {}

    def of(self, texts: list[str]) -> Iterator[list]:
        """For each text, its chunks' results in order."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        cut = [chunks(t) for t in texts]
        found = [list(map(self.known.get, parts)) for parts in cut]
        missing = {c for parts, results in zip(cut, found, strict=True) for c, r in zip(parts, results, strict=True) if r is None}
        self.known.update((c, self.older[c]) for c in missing & self.older.keys())
        new = list(missing - self.older.keys())
        self.known.update(zip(new, self.compute(new), strict=True))
        for parts, results in zip(cut, found, strict=True):
            yield [self.known[c] if r is None else r for c, r in zip(parts, results, strict=True)]
