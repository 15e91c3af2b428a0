"""Benchmark contamination: which words of a document repeat long spans of test items.

Winnowing keeps, of every window of consecutive word ``K``-grams, the one with the least
hash.  Windows span exactly ``SPAN`` words, so any ``SPAN`` consecutive words that a document
shares with an item leave the same fingerprint on both sides.  An equality join on
fingerprints finds the places, and each hit is extended along its alignment to all shared
spans.  Items shorter than ``SPAN`` words are matched whole, by the hash of all their words.

Items are joined as a broadcast of bounded size: larger item sets are cut into blocks that
are joined one after another, so the corpus is never shuffled and a fingerprint that a third
of all documents hold is no hot key.  Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import ascii_lower, split_words

# Arrays are exploded in the outer form throughout: for the inner one the optimizer adds a filter on the
# array's size below, which computes all nested array expressions again, once per element.

SPAN = 13
K = 6
# Most fingerprints of items in one broadcast (each carries its item's word hashes).
BLOCK = 200_000


def _gram(hashes: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(hashes, start + F.lit(i)) for i in range(length)])


def _each(count: Column, value) -> Column:
    """``value(i)`` for ``i`` from 0 up to ``count``; empty when the count is not positive."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), value)).otherwise(F.array().cast("array<bigint>"))


def _winnowed(texts: DataFrame, span: int) -> DataFrame:
    """Adds ``least``: for each window of ``span`` words its least ``K``-gram, with the gram's place modulo 16 in the low bits."""
    grams = _each(F.col("n_words") - (K - 1),
                  lambda i: _gram(F.col("words"), i, K).bitwiseAND(F.lit(-16)).bitwiseOR(i.bitwiseAND(F.lit(15))))
    return texts.withColumn("grams", grams).withColumn("least", _each(
        F.col("n_words") - (span - 1), lambda i: F.least(*[F.get("grams", i + F.lit(j)) for j in range(span - K + 1)])))


def _near(at: Column, before: int, length: int) -> Column:
    """A struct of a place in ``words`` and the words from ``before`` words ahead of it to ``length`` words on."""
    first = F.greatest(at - before, F.lit(0))
    return F.struct(at.alias("at"), first.alias("first"), F.slice("words", first + 1, at - first + length).alias("near"))


def _text_fingerprints(texts: DataFrame, span: int) -> DataFrame:
    """One row per kept gram of each text with the words around it, and one row without a key per text.

    Any window that holds the gram lies within those words, so no row carries a whole text.
    """
    def pick(gram: Column, i: Column) -> Column:
        place = (i + (gram - i).bitwiseAND(F.lit(15))).cast("int")
        # Windows next to each other mostly keep the same gram; it is taken once.
        return F.when((i == 0) | (gram != F.get("least", i - 1)),
                      F.struct(gram.bitwiseAND(F.lit(-16)).alias("key"), place.alias("at")))

    picked = _winnowed(texts, span).withColumn("picked", F.filter(F.transform("least", pick), lambda p: p.isNotNull()))
    kept = F.transform("picked", lambda p: F.struct(p.key.alias("key"), _near(p.at, span - K, span).alias("place")))
    rows = picked.select("id", "digest", "n_words", F.explode_outer(F.array_prepend(kept, F.lit(None))).alias("f"))
    return rows.select("id", "digest", "n_words", "f.key", "f.place")


def _item_fingerprints(items: DataFrame, span: int) -> DataFrame:
    """``(key, at)`` per kept gram of each item; where grams tie for a window's minimum, all of them."""
    windows = _winnowed(items, span).select("item", "words", "n_words", "grams", F.posexplode_outer("least").alias("start", "gram"))
    tied = windows.select("item", "words", "n_words", "grams", F.col("gram").bitwiseAND(F.lit(-16)).alias("key"),
                          F.explode_outer(F.sequence("start", F.col("start") + span - K)).alias("at"))
    return tied.where(F.get("grams", F.col("at")).bitwiseAND(F.lit(-16)) == F.col("key")).select(
        "item", "words", "n_words", "key", "at").distinct()


def _whole_runs(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for every run of as many words as a short item has."""

    def runs(n: int) -> Column:
        keys = _each(F.col("n_words") - (n - 1), lambda i: _gram(F.col("words"), i, n))
        return F.transform(keys, lambda key, at: F.struct(key.alias("key"), _near(at, 0, n).alias("place")))

    return texts.select("id", "digest", "n_words", F.inline_outer(F.concat(*map(runs, lengths)))).where(F.col("key").isNotNull())


def _hashed(frame: DataFrame, text: str, *keep: Column) -> DataFrame:
    split = frame.select(*keep, split_words(ascii_lower(F.col(text))).alias("words"))
    return split.select("*", F.size("words").alias("n_words")).withColumn(
        "words", F.transform("words", lambda w: F.xxhash64(w)))


def _shared_spans(span: int) -> Column:
    """Starts, in the document, of the item windows around a joined fingerprint that it repeats."""
    width = F.least(F.lit(span), F.col("item_n"))
    shift = F.col("place.at") - F.col("item_at")

    def same(at: Column) -> Column:
        skip = at + shift - F.col("place.first")
        return (skip >= 0) & (F.slice("place.near", F.greatest(skip, F.lit(0)) + 1, width) == F.slice("item_words", at + 1, width))

    windows = F.sequence(F.greatest(F.lit(0), F.col("item_at") - (span - K)), F.least("item_at", F.col("item_n") - width))
    return F.transform(F.filter(windows, same), lambda at: at + shift)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", span: int = SPAN) -> DataFrame:
    """``(id, n_words, n_hit, items)`` per document: words inside shared spans, and the items that share them.

    A span is ``span`` consecutive item words, or a whole shorter item.  A null text has no
    words and an item without words matches nothing.  Rows that are equal in id and text are
    one document; an item without an id counts towards ``n_hit`` but is not listed.  Other
    columns are not read.  ``items`` holds distinct item ids in no order.
    """
    if not K <= span <= K + 15:
        raise ValueError(f"span must be between {K} and {K + 15} words")
    tests = _hashed(items, item_text_col, F.col(item_col).alias("item")).where("n_words > 0").distinct()
    lengths = sorted(r[0] for r in tests.where(F.col("n_words") < span).select("n_words").distinct().collect())
    parts = [_item_fingerprints(tests.where(F.col("n_words") >= span), span)] + [
        tests.where(F.col("n_words") == n).select("item", "words", "n_words", _gram(F.col("words"), F.lit(0), n).alias("key"),
                                                  F.lit(0).alias("at")) for n in lengths]
    index = reduce(DataFrame.union, parts).select(
        "key", "item", F.col("words").alias("item_words"), F.col("n_words").alias("item_n"), F.col("at").alias("item_at"))
    blocks = max(1, math.ceil(index.count() / BLOCK))
    texts = _hashed(docs, text_col, F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    prints = _text_fingerprints(texts, span)
    if lengths:
        prints = prints.union(_whole_runs(texts, lengths))
    hit = F.when(F.col("item_n").isNotNull(), F.struct(
        "item", F.least(F.lit(span), "item_n").alias("width"), _shared_spans(span).alias("starts")))
    found = []
    for block in range(blocks):
        part = F.broadcast(index.where(F.pmod(F.xxhash64("item_words", "item_at"), F.lit(blocks)) == block))
        # The rows without a key keep documents that share nothing; the first block carries them.
        hits = prints.join(part, "key", "left").where(
            F.col("item_n").isNotNull() | (F.col("key").isNull() & F.lit(block == 0)))
        found.append(hits.select("id", "digest", "n_words", hit.alias("hit")))
    per_doc = reduce(DataFrame.union, found).groupBy("id", "digest", "n_words").agg(
        F.collect_set(F.when(F.size("hit.starts") > 0, F.col("hit"))).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda h: F.flatten(
        F.transform(h.starts, lambda s: F.sequence(s, s + h.width - 1)))))
    return per_doc.select(
        "id", F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_distinct(F.filter(F.transform("hits", lambda h: h.item), lambda i: i.isNotNull())).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when shared spans make at least a twentieth of its words."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
