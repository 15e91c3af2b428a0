"""Cutting a corpus into shards of near equal size without parting equal texts.

Equal texts have equal hashes, so a hash cell is an atomic group (or a few).  The cells, in
hash order, are cut into contiguous runs: a binary search finds the smallest capacity for
which greedy packing needs no more shards than asked for, and a second one the smallest fill
at which a shard may be closed early, which spreads what a very large group leaves over.

Only cell sums (at most ``CELLS`` numbers whatever the corpus size) meet in one place.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

CELLS = 1 << 16
# Rows of one shard are numbered in so many parts at once.
PARTS = 4096
# Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def _packed(sizes: list[int], capacity: int, enough: int) -> list[int]:
    """Positions where greedy packing opens a shard.

    A shard is closed before it would exceed ``capacity``, or once it holds ``enough``.
    """
    ends = list(accumulate(sizes))
    starts, at, before = [], 0, 0
    while at < len(sizes):
        starts.append(at)
        at = min(bisect_right(ends, before + capacity), bisect_left(ends, before + enough) + 1)
        before = ends[at - 1] if at <= len(ends) else ends[-1]
    return starts


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """First position of each of at most ``shards`` contiguous runs whose largest sum is as small as can be."""
    if not sizes:
        return []

    def smallest(low: int, high: int, fits: Callable[[int], bool]) -> int:
        return low + bisect_left(range(low, high), True, key=fits)

    even = -(-sum(sizes) // shards)
    capacity = smallest(max(max(sizes), even), even + max(sizes), lambda c: len(_packed(sizes, c, c)) <= shards)
    enough = smallest(1, capacity, lambda e: len(_packed(sizes, capacity, e)) <= shards)
    return _packed(sizes, capacity, enough)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` per row: shards of near equal bytes, equal texts together.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has none, no checksum,
    and goes with the other null texts.  ``slot`` numbers a shard's rows from 0 without gaps.
    With few distinct texts some shards stay empty.  Repeated rows are stored as often; other
    columns are not read.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col(text_col).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text_col), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(PARTS)).cast("int").alias("part")), "shard-rows")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes")).collect()  # never more than CELLS rows
    cells.sort()
    starts = [cells[i].cell for i in smallest_capacity_cuts([c.bytes for c in cells], shards)]
    shard = F.size(F.filter(F.array(*map(F.lit, starts[1:])).cast("array<int>"), lambda s: s <= F.col("cell")))
    placed = rows.select("id", "size", "text_crc32", "part", shard.cast("int").alias("shard"))
    # A running count over the parts of a shard, then a number within each part.
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("id", "size", "text_crc32")
    return placed.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"))
