"""Licence notices in whole texts, found through a positional index of rare notice words.

The index lists each notice's rarest words (by inverse document frequency over all notices)
with their places.  A file's words are looked up in it; every hit proposes one alignment of
the notice with the file, where all words of the notice are compared by relative position.
A notice counts where enough of its words agree and its key phrase stands word for word.
All of it runs inside the row that holds the text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words


@dataclass(frozen=True)
class Notice:
    label: str
    text: str  # lower-case words
    key: str  # consecutive words of the text that must stand unchanged


# Bare phrases, matched whole.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
# Common licence notices and their usual short names.
NOTICES = PHRASES + (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "dedicated to the public domain under cc0", "public domain under cc0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "permission to use copy modify"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
# Share of a notice's words that must agree, and how many of its rarest words are looked up.
MIN_SHARE = 0.6
ANCHORS = 2


def _anchors(notices: tuple[Notice, ...], count: int) -> list[tuple[str, int, int]]:
    """``(word, notice, place)`` of each key phrase's ``count`` rarest words; a key phrase must hold them."""
    held = Counter(w for n in notices for w in set(n.text.split()))
    idf = {w: math.log(len(notices) / c) for w, c in held.items()}
    found = []
    for number, notice in enumerate(notices):
        words, key = notice.text.split(), notice.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        places = sorted(range(at, at + len(key)), key=lambda i: (-idf[words[i]], i))
        found += [(words[i], number, i) for i in places[:count]]
    return found


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: tuple[Notice, ...] = NOTICES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(id, n_words, places)`` per row: all licence notices of each whole text.

    ``places`` holds ``(label, notice, start, share)`` structs: the notice's number in
    ``notices``, the word (from 0) where it starts, which is negative if its first words are cut
    off, and the share of its words that agree.  A null or empty text has no words and no
    places.  Rows stay as they are, repeated ones included; other columns are not read.
    """
    anchors = _anchors(notices, ANCHORS)
    rare = sorted({w for w, _, _ in anchors})
    templates = F.array(*[F.struct(
        F.lit(n.label).alias("label"), _strings(n.text.split()).alias("words"), _strings(n.key.split()).alias("key"),
        F.lit(next(i for i in range(len(n.text.split())) if n.text.split()[i:i + len(n.key.split())] == n.key.split())).alias("key_at"),
    ) for n in notices])
    postings = F.create_map(*[part for w in rare for part in (
        F.lit(w), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for x, n, p in anchors if x == w]))])
    # lower() keeps words and their borders; notices are plain ASCII.
    words = docs.select(F.col(id_col).alias("id"), split_words(F.lower(text_col)).alias("words"))

    hits = F.filter(F.transform("words", lambda w, at: F.when(w.isin(rare), F.struct(w.alias("word"), at.alias("at")))),
                    lambda h: h.isNotNull())
    aligned = F.array_distinct(F.flatten(F.transform(F.col("hits"), lambda h: F.transform(
        F.element_at(postings, h.word), lambda p: F.struct(p.notice.alias("notice"), (h.at - p.place).alias("start"))))))

    def compare(a: Column) -> Column:
        notice = F.get(templates, a.notice)
        agree = F.size(F.filter(F.transform(notice.words, lambda w, i: (a.start + i >= 0) & w.eqNullSafe(
            F.get("words", a.start + i))), lambda same: same))
        key_at = a.start + notice.key_at
        whole = (key_at >= 0) & (F.slice("words", F.greatest(key_at, F.lit(0)) + 1, F.size(notice.key)) == notice.key)
        return F.struct(notice.label.alias("label"), a.notice.alias("notice"), a.start.alias("start"),
                        (agree / F.size(notice.words)).alias("share"), whole.alias("whole"))

    nothing = F.array().cast("array<struct<label:string,notice:int,start:int,share:double>>")
    places = F.transform(F.filter(F.transform(aligned, compare), lambda p: p.whole & (p.share >= min_share)),
                         lambda p: F.struct(p.label.alias("label"), p.notice.alias("notice"), p.start.alias("start"), p.share.alias("share")))
    # Most files hold no rare word at all; only the others are searched.
    found = words.select("*", F.when(F.arrays_overlap("words", _strings(rare)), hits).alias("hits"))
    return found.select("id", F.size("words").cast("long").alias("n_words"),
                        F.when(F.col("hits").isNotNull(), places).otherwise(nothing).alias("places"))
