"""Exact highest inner products by a three-phase uniform threshold over segments of the vectors.

Each vector is cut into ``SEGMENTS`` parts.  Both tables are packed into stored blocks once, and
tasks read the pairs of blocks from there.

1. For every segment, a block of vectors lists its best partial scores; the vectors listed are
   scored in full, and the k-th best of them is a cutoff that no true result falls below.
2. A result reaches an even share of the cutoff in some segment, so only entries that do are collected.
3. The entries collected are scored in full, and those that reach the cutoff are ranked.

The parts of a vector lie together, so entries are summed up where they arise: what is shuffled
are a task's ``k`` best of each query, however many entries were collected.  Equal vectors are
scored once; each stands for its smallest ids, of which a query can need no more than ``k + 1``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

SEGMENTS = 2
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
# Queries of a block that are scored at a time, which bounds a task's memory.
QUERY_SLICE = 128


def _blocks(frame: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """About ``size`` rows of the frame in an array ``name``, stored since each block meets all of the other side."""
    count = max(1, math.ceil(frame.count() / size))
    number = F.pmod(F.xxhash64(key), F.lit(count)).alias("number")
    rows = frame.select(number, F.struct(*frame.columns).alias("row")).repartition(count, "number")
    return stored(rows.groupBy("number").agg(F.collect_list("row").alias(name)).select(name), f"top-{name}")


def _scored(queries: DataFrame, vectors: DataFrame, size: int, choose) -> DataFrame:
    """``(query_id, vec_id, score)`` of the entries that ``choose(partial scores by segment, cutoffs)`` marks."""
    width = max(1, math.ceil(size / SEGMENTS))

    def sites(batches):
        import pyarrow as pa

        def matrix(block):
            # Doubles hold the integer sums exactly.
            return block.field("values").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(block), size)

        for batch in batches:
            for asked, held in zip(batch.column("queries"), batch.column("vectors")):
                asked, held = asked.values, held.values
                told, those = matrix(asked), matrix(held)
                cutoffs = asked.field("cutoff").to_numpy(zero_copy_only=False).astype(float)[:, None]
                for at in range(0, len(asked), QUERY_SLICE):
                    here = slice(at, at + QUERY_SLICE)
                    partial = [told[here, s: s + width] @ those[:, s: s + width].T for s in range(0, max(size, 1), width)]
                    row, column = np.nonzero(choose(partial, cutoffs[here]))
                    yield pa.RecordBatch.from_arrays(
                        [asked.field("query_id").take(pa.array(row + at)), held.field("ids").take(pa.array(column)),
                         pa.array(sum(p[row, column] for p in partial).astype(np.int64))], names=["query_id", "ids", "score"])

    found = queries.crossJoin(vectors).mapInArrow(sites, "query_id long, ids array<long>, score long")
    return found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; Spark cuts every task's rows to them before it shuffles."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "values") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors but itself, ties to the smaller id.

    Both tables hold ids and arrays of whole numbers.  Rows with a null id or array, with a
    null in it, or of another length than most vectors take no part.  A repeated id counts as
    often as it has different vectors.  Fewer than ``k`` others give fewer rows.
    """
    def usable(frame: DataFrame, name: str) -> DataFrame:
        rows = frame.select(F.col(id_col).alias(name), F.col(vector_col).alias("values")).distinct()
        return rows.where(F.col(name).isNotNull() & F.col("values").isNotNull() & ~F.exists("values", lambda x: x.isNull()))

    every = usable(vectors, "vec_id")
    sizes = every.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    first = Window.partitionBy("values").orderBy("vec_id")
    distinct = stored(every.where(F.size("values") == size).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                      .groupBy("values").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                      .select("ids", "values"), "top-distinct")
    asked = stored(usable(queries, "query_id").where(F.size("values") == size), "top-asked")
    blocks = _blocks(distinct, "values", VECTOR_BLOCK, "vectors")

    def best(partial: list[np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
        chosen = np.zeros(partial[0].shape, dtype=bool)
        for scores in partial:
            top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, : k + 1]
            np.put_along_axis(chosen, top, True, axis=1)
        return chosen

    def sufficient(partial: list[np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
        # A cutoff is not a number where there are fewer than k others: nothing is below it.
        collected = np.logical_or.reduce([~(scores * len(partial) < cutoffs) for scores in partial])
        return collected & ~(sum(partial) < cutoffs)

    untold = _blocks(asked.withColumn("cutoff", F.lit(None).cast("long")), "query_id", QUERY_BLOCK, "queries")
    cutoffs = _ranked(_scored(untold, blocks, size, best), k).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    told = _blocks(stored(asked.join(cutoffs, "query_id", "left"), "top-cutoffs"), "query_id", QUERY_BLOCK, "queries")
    return _ranked(_scored(told, blocks, size, sufficient), k).select("query_id", "rank", "vec_id", "score")
