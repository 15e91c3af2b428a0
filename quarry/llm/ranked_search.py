"""Ranked lexical search of many query texts over whole documents, term at a time with few accumulators.

Documents are read once into a forward index: how often each holds the queries' terms.  A
task then inverts one block of documents at a time and scores every query on it, its rarest
terms first.  Each document met gets an accumulator.  As soon as the terms left can't lift a
document without one to the k-th best score, no more are opened; those that can still reach
it are updated exactly until the terms end.  The k-th best score carries over from block to
block, so later blocks open few accumulators or none.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

# Bytes of query text that are sent to every task at a time; larger query sets take several passes.
QUERY_BYTES = 4 << 20
# Term places of a block of documents that are inverted together.
BLOCK_ENTRIES = 4_000_000
# Words are runs of ASCII letters and digits and all other characters beyond ASCII; A to Z are lower-cased.
AS_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(AS_WORDS).split()


def term_weight(n_docs: int, df: int) -> int:
    """How much a term held by ``df`` of ``n_docs`` documents counts."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _forward_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(id, named, n, terms, counts)`` per document: its length in words and the known terms it holds."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lengths, held, counts = [], [], []
            for text in rows["text"]:
                words = words_of(text)
                known = np.fromiter((t for t in map(terms.get, words) if t is not None), dtype=np.int32)
                found, times = np.unique(known, return_counts=True)
                lengths.append(len(words))
                held.append(found)
                counts.append(times)
            yield pd.DataFrame({"id": rows["id"], "named": rows["named"], "n": lengths, "terms": held, "counts": counts})

    # A null would turn all ids of its batch into doubles.
    named = docs.select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNotNull().alias("named"), "text")
    return named.mapInPandas(read, "id bigint, named boolean, n bigint, terms array<int>, counts array<bigint>")


class Block:
    """Documents of one block, inverted: for each term its documents and what it adds to each."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, n_docs: int, n_words: int):
        self.ids = rows["id"].to_numpy()
        term = np.concatenate(rows["terms"].to_numpy())
        times = np.concatenate(rows["counts"].to_numpy()).astype(np.int64)
        doc = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
        length = 25 + 75 * rows["n"].to_numpy(dtype=np.int64) * n_docs // n_words
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.start))
        self.most = np.zeros(len(weights), dtype=np.int64)
        self.most[held] = np.maximum.reduceat(self.gain, self.start[held])

    def leaders(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the ``k`` best; ``floor`` is the k-th best score so far.

        ``terms`` come rarest first.
        """
        bounds = self.most[terms] * repeats
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        score = np.zeros(len(self.ids), dtype=np.int64)
        at, highest = 0, 0
        while at < len(terms) and left[at] >= floor:
            own = slice(self.start[terms[at]], self.start[terms[at] + 1])
            if own.start < own.stop:
                score[self.doc[own]] += repeats[at] * self.gain[own]
                highest = max(highest, int(score[self.doc[own]].max()))
            at += 1
            if left[at] < highest and len(score) >= k:
                floor = max(floor, int(np.partition(score, -k)[-k]))
        kept = np.flatnonzero(score > max(0, floor - left[at] - 1))
        for i in range(at, len(terms)):
            first, last = self.start[terms[i]], self.start[terms[i] + 1]
            if first == last or not len(kept):
                continue
            place = np.minimum(first + np.searchsorted(self.doc[first:last], kept), last - 1)
            score[kept] += np.where(self.doc[place] == kept, repeats[i] * self.gain[place], 0)
            kept = kept[score[kept] + left[i + 1] >= floor]
        return kept, score[kept]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, entries = [], 0
    for rows in batches:
        held.append(rows)
        entries += int(rows["terms"].map(len).sum())
        if entries >= BLOCK_ENTRIES:
            yield pd.concat(held, ignore_index=True)
            held, entries = [], 0
    if entries:
        yield pd.concat(held, ignore_index=True)


def _ranked(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ranking for queries few enough to be sent to every task."""
    spark = docs.sparkSession
    rows = [r for r in asked.select("item", "text").collect() if words_of(r.text)]
    counts = [Counter(words_of(r.text)) for r in rows]
    terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    index = stored(_forward_index(docs, terms), "forward-index")
    n_docs, n_words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of these queries.
    df = np.zeros(len(terms), dtype=np.int64)
    for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = held
    weights = np.array([term_weight(n_docs, int(d)) for d in df], dtype=np.int64)
    queries = []
    for c in counts:
        own = np.array([terms[t] for t in c])
        order = np.argsort(df[own], kind="stable")
        queries.append((own[order], np.array(list(c.values()), dtype=np.int64)[order]))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)
        for block in map(lambda rows: Block(rows, weights, n_docs, n_words), _blocks(batches)):
            for number, (own, repeats) in enumerate(queries):
                ids, scores = best[number]
                floor = int(scores[k - 1]) if len(scores) >= k else 0
                places, more = block.leaders(own, repeats, k, floor)
                if len(places):
                    ids, scores = np.append(ids, block.ids[places]), np.append(scores, more)
                    order = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[order], scores[order]
        numbers = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        if len(numbers):
            yield pd.DataFrame({"number": numbers, "id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    leaders = index.where("named and size(terms) > 0").mapInPandas(rank, "number int, id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"number int, item {asked.schema['item'].dataType.simpleString()}")
    top = leaders.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(F.broadcast(names), "number").select("item", "rank", "id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents that score highest for each item's text, ties to the smaller id.

    Scores are whole numbers: a term's rarity times its saturated, length-normalized
    frequency, summed over the item's words, repeats included.  Documents that score 0 aren't
    ranked, so an item may have fewer rows than ``k``, or none if its text is null or has no
    word.  Null texts have no words.  Documents without an id count in the statistics but are
    not ranked; a repeated row is a document of its own.  An item repeated as a whole is
    ranked once; items that share an id but not their text are ranked each by itself.  Ids of
    documents are whole numbers.  Other columns are not read.
    """
    asked = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).distinct(), "items")
    passes = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    block = F.pmod(F.xxhash64("text"), F.lit(passes))
    return reduce(DataFrame.union, [_ranked(rows, asked.where(block == number), k) for number in range(passes)])
