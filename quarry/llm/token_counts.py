"""Token counts under a sentencepiece BPE model, by merging ragged arrays of symbols in step.

The new chunks of a batch are laid out as one numpy array of symbols.  In every round each
chunk's best-ranked pair is merged, at all its places at once, until no chunk has a pair
left; what survives is counted.  A chunk's merges do not depend on other chunks, so one
round advances thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.pieces import Remembered, slices

SPACE = "▁"  # how the vocabulary writes a space


class PieceCounter:
    """Counts tokens as sentencepiece does for a BPE model with byte fallback and a leading space."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        merging = [i for i in range(vocabulary.get_piece_size())
                   if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        merging.sort(key=lambda i: (-vocabulary.get_score(i), i))
        # Pieces are numbered by rank: what merges first has the smaller number.
        ids = {vocabulary.id_to_piece(i): rank for rank, i in enumerate(merging)}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the vocabulary has pieces with inner spaces, so texts can't be counted in chunks")
        # base - 1 stands for any character outside the vocabulary.
        self.base = max(ids.values()) + 2
        self.first = np.full(0x110000, self.base - 1, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        pairs = {ids[p[:cut]] * self.base + ids[p[cut:]]: i for p, i in ids.items()
                 for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        # Most looked-up pairs are in no piece: a table of the low bits of mixed keys rules them out.
        self.maybe = np.zeros(1 << 24, dtype=bool)
        self.maybe[self._mixed(self.pairs)] = True
        self.known = Remembered(self.count_new)

    @staticmethod
    def _mixed(key: np.ndarray) -> np.ndarray:
        return (key ^ (key >> 13)) & ((1 << 24) - 1)

    def count_new(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk."""
        if not chunks:
            return []
        joined = "".join(chunks).replace(" ", SPACE)
        code = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        # A character outside the vocabulary never merges and becomes one token per UTF-8 byte.
        symbol, owner = self.first[code], np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        lone = np.flatnonzero(symbol == self.base - 1)
        wide = 1 + (code[lone] >= 0x80) + (code[lone] >= 0x800) + (code[lone] >= 0x10000)
        counts = np.bincount(owner[lone], weights=wide - 1, minlength=len(chunks)).astype(np.int64)
        rank = self.ranks(symbol, owner, np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(first, append=len(owner))
            best = np.minimum.reduceat(rank, first)
            going = best < self.base
            counts[owner[first[~going]]] += length[~going]  # no pair left
            merge = np.flatnonzero(rank == np.repeat(np.where(going, best, -1), length))
            # Of places that overlap, as in a run of one letter, every second one is merged.
            run = np.maximum.accumulate(np.where(np.diff(merge, prepend=-2) > 1, np.arange(len(merge)), 0))
            merge = merge[(np.arange(len(merge)) - run) % 2 == 0]
            symbol[merge] = rank[merge]
            keep = np.repeat(going, length)
            keep[merge + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[merge] = True
            symbol, owner, rank, changed = symbol[keep], owner[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            changed = np.flatnonzero(changed)
            rank[changed] = self.ranks(symbol, owner, changed)
        return counts.tolist()

    def ranks(self, symbol: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place, the piece that its symbol and the next one merge into, or ``base`` if they don't."""
        after = np.minimum(places + 1, len(symbol) - 1)
        key = symbol[places] * self.base + symbol[after]
        found = np.full(len(places), self.base)
        open_ = np.flatnonzero(self.maybe[self._mixed(key)] & (owner[places] == owner[after]) & (after > places))
        at = np.minimum(np.searchsorted(self.pairs, key[open_]), len(self.pairs) - 1)
        found[open_] = np.where(self.pairs[at] == key[open_], self.merged[at], self.base)
        return found

    def count(self, texts: pd.Series) -> list[int]:
        """Tokens of each whole text; none for a null or empty one."""
        found = []
        for run in slices(texts):
            # The model puts a space before every text that isn't empty.
            found += map(sum, self.known.of([" " + t if t else "" for t in run]))
        return found


def token_counts(text: Column, model: bytes) -> Column:
    """Number of tokens of each whole text under the serialized ``model``, without begin, end or special tokens."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pd.Series(counter.count(texts), dtype="int64")

    return count(text)
