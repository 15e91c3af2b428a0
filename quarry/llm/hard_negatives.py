"""Hard negatives: the best-scoring vectors of other labels within a window of each positive's score.

Candidates get one more coordinate that makes all norms equal.  It leaves inner products with
a query as they are and turns them into distances, so the vectors below a node of a cover
tree score within ``length of the query x covering radius`` of the node's own score.  Each
task builds the tree of one block of vectors of one label.  A search goes down the tree best
bound first, skips nodes that lie outside its window, verifies leaves exactly and ends when
no node left can improve its results.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

# Vectors of a tree, and queries that search it in one task.
TREE_SIZE, QUERY_BLOCK = 8192, 4096
# Nodes with at most so many vectors are leaves.
LEAF = 128


class CoverTree:
    """A cover tree over whole-number vectors with labels; equal rows are one entry with their smallest ids."""

    def __init__(self, rows: pd.DataFrame, keep: int):
        groups: dict[tuple, list[int]] = {}
        for key, label, values in zip(*(rows.sort_values("id")[c] for c in ("id", "label", "values")), strict=True):
            same = groups.setdefault((label, np.asarray(values).tobytes()), [])
            if len(same) < keep:
                same.append(key)
        self.ids = list(groups.values())
        self.labels = np.array([label for label, _ in groups])
        self.vectors = np.array([np.frombuffer(v, dtype=np.int64) for _, v in groups], dtype=float)
        squares = (self.vectors**2).sum(axis=1)
        self.points = np.column_stack([self.vectors, np.sqrt(squares.max() - squares)])
        # Per node: the entry at its centre, its covering radius, and its children or, in a leaf, its entries.
        self.centres, self.radii, self.children, self.entries = [], [], [], []
        self.grow(np.arange(len(self.ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def away(self, members: np.ndarray) -> np.ndarray:
        """Distances of the members to the first of them, which is their centre."""
        return np.linalg.norm(self.points[members] - self.points[members[0]], axis=1)

    def grow(self, members: np.ndarray) -> int:
        """Adds the node over the members and everything below it; returns its number."""
        node, away = len(self.centres), self.away(members)
        self.centres.append(members[0])
        self.radii.append(away.max())
        self.children.append([])
        self.entries.append(members)
        if len(members) <= LEAF or away.max() == 0:
            return node
        # Each child covers what lies within the next level's reach of its centre, and half of what is left at least.
        reach = np.median(away)
        while len(members):
            near = away <= max(reach, np.median(away))
            if len(members) <= LEAF or near.all() and self.children[node]:
                near = np.ones(len(members), dtype=bool)
            elif near.all():
                near = away < away.max()
            self.children[node].append(self.grow(members[near]))
            members = members[~near]
            away = self.away(members) if len(members) else away
        return node

    def search(self, query: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], k: int, own_id: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, low to high, the ``k`` best ``(score, -id)`` of the same or of other labels."""
        centre = self.vectors[self.centres] @ query
        # Slightly wider for the rounding of lengths.
        spread = self.radii * math.sqrt(query @ query) * (1 + 1e-9) + 1e-6
        high, low = (centre + spread).tolist(), (centre - spread).tolist()
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def leaf(node: int) -> tuple[np.ndarray, np.ndarray]:
            if node not in seen:
                members = self.entries[node]
                members = members[(self.labels[members] == label) == same]
                seen[node] = members, self.vectors[members] @ query
            return seen[node]

        found = []
        for least, most in windows:
            best: list[tuple[int, int]] = []
            work = [(-min(high[0], most), 0)]
            while work:
                bound, node = heapq.heappop(work)
                if len(best) == k and -bound < best[0][0]:
                    break
                for child in self.children[node]:
                    if high[child] >= least and low[child] <= most:
                        heapq.heappush(work, (-min(high[child], most), child))
                if not self.children[node]:
                    members, scores = leaf(node)
                    inside = np.flatnonzero((scores >= (best[0][0] if len(best) == k else least)) & (scores <= most))
                    if len(inside):
                        met = [(int(scores[m]), -i) for m in inside for i in self.ids[members[m]] if i != own_id]
                        best = heapq.nlargest(k, best + met)[::-1]
            found.append(best)
        return found


def _searched(asked: DataFrame, rows: DataFrame, same: bool, k: int) -> DataFrame:
    """Each block's best rows for the queries sent to it: ``(anchor, window, id, score)``.

    ``asked`` holds ``anchor``, ``of`` (its label), ``query``, ``windows`` (name, least and most score), and the
    ``block`` to search.
    """
    queries = max(1, math.ceil(asked.select("anchor").distinct().count() / QUERY_BLOCK))
    sent = asked.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(queries)).cast("int"))
    kept = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(queries - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            tree = CoverTree(right, k + 1)
            for q in left.itertuples(index=False):
                windows = [(w["least"], w["most"]) for w in q.windows]
                hits = tree.search(np.asarray(q.query, dtype=float), q.of, same, windows, k, q.anchor)
                found += [(q.anchor, w["name"], -i, s) for w, best in zip(q.windows, hits, strict=True) for s, i in best]
        return pd.DataFrame(found, columns=["anchor", "window", "id", "score"])

    return sent.groupBy("block", "part").cogroup(kept.groupBy("block", "part")).applyInPandas(search, "anchor bigint, window bigint, id bigint, score bigint")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "values") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` rows of its label with the highest inner
    products, itself left out.  For each, the negatives are the ``negatives`` best rows of
    other labels that score from ``low`` to ``high`` percent of it.  Ties go to the smaller id.
    ``is_anchor`` is a condition on the columns of ``vectors``.

    Ids, labels and vector values are whole numbers.  Rows with a null id, label or vector, with a
    null in it, or of another length than most take no part; of rows that share an id, the one
    with the least label and vector does.  Too few rows, or none in a window, give fewer rows.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    chosen = F.struct(F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<bigint>").alias("values"), F.coalesce(is_anchor, F.lit(False)).alias("asked"))
    every = vectors.where(usable).select(F.col(id_col).cast("bigint").alias("id"), chosen.alias("row"), F.size(vector_col).alias("size"))
    common = every.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    single = every.where(F.col("size") == (common["size"] if common else 0)).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    rows = stored(single, "vectors")
    blocks = max(1, math.ceil(rows.count() / TREE_SIZE))
    # A label has as many parts as fill a tree, and small ones share trees.
    parts = rows.groupBy("label").agg(F.ceil(F.count("*") / TREE_SIZE).alias("parts"))

    def block(label: str, part: Column) -> Column:
        return F.pmod(F.xxhash64(label, part.cast("bigint")), F.lit(blocks)).cast("int").alias("block")

    placed = stored(rows.join(parts, "label").select("id", "label", "values", "asked", "parts", block("label", F.pmod(F.xxhash64("id"), F.col("parts")))), "placed-vectors")
    trees, anchors = placed.select("id", "label", "values", "block"), placed.where("asked").select(F.col("id").alias("anchor"), F.col("label").alias("of"), F.col("values").alias("query"), "parts")

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("name"), F.lit(-(1 << 62)).alias("least"), F.lit(1 << 62).alias("most")))
    own = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    liked = _searched(own.select("anchor", "of", "query", whole.alias("windows"), block("of", F.col("part"))).distinct(), trees, True, positives)
    pairs = stored(_best(liked, ["anchor"], positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")

    # Whole scores from low to high percent; a negative positive score has none.
    score = F.col("positive_score")
    window = F.struct(F.col("positive").alias("name"), F.ceil(score * low / 100).alias("least"), F.floor(score * high / 100).alias("most"))
    windows = pairs.where(score >= 0).groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    everywhere = anchors.join(windows, "anchor").select(
        "anchor", "of", "query", "windows", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = _searched(everywhere, trees, False, negatives).withColumnRenamed("window", "positive")
    return _best(found, ["anchor", "positive"], negatives).join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
