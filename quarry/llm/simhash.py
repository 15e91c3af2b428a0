"""Near-duplicate classes from 64-bit SimHash fingerprints within a few differing bits.

A fingerprint has a bit set when more than half of the document's word-shingle hashes have
it.  Two fingerprints with at most four differing bits, cut into three segments, agree in
one segment up to a single bit.  So each fingerprint is indexed under every segment with one
bit position left open (and under every whole segment), fingerprints meet by an equality
join on those keys, and the full distance is verified.  Nothing is sampled or capped.

Equal texts share a fingerprint, so links are searched between distinct fingerprints only,
and a class is one connected component of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.components import component_labels
from quarry.llm.storage import stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# (first bit, width): three segments of the 64 bits; four differing bits leave one segment with at most one.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of one text; 0 for a null text or one without words.

    ASCII letters are lower-cased and words are runs of anything but ASCII white space.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                         dtype=np.uint64, count=len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at: at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprints of a column of whole texts."""
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _segment_keys(bits: Column, side: int) -> Column:
    """Index keys of a fingerprint, as ints that hold the open position and the remaining bits.

    A key with position ``i`` leaves bit ``i`` open; fingerprints that differ in it meet
    because side 0 lists the keys of its clear bits and side 1 those of its set bits.  Whole
    segments (positions 64 and up) are listed on both sides.
    """
    keys = []
    for number, (first, width) in enumerate(SEGMENTS):
        segment = F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))
        keys.append(F.array((segment + F.lit((64 + number) << 22)).cast("int")))
        keys.append(F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.getbit(segment, i) == F.lit(side)),
            lambda i: (segment - F.lit(side) * F.call_function("shiftleft", F.lit(1), i)
                       + (i + F.lit(first)) * F.lit(1 << 22)).cast("int"),
        ))
    return reduce(F.concat, keys)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(u, v)`` node pairs of ``prints(node, bits)`` whose distinct fingerprints differ in at most ``max_bits``."""
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError(f"{len(SEGMENTS)} segments find at most {2 * len(SEGMENTS) - 1} differing bits")
    sides = [prints.select(F.col("node").alias(n), F.col("bits").alias(b), F.explode(_segment_keys(F.col("bits"), side)).alias("key"))
             for side, n, b in ((0, "u", "a"), (1, "v", "b"))]
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Whole-segment keys stand on both sides, so each such pair is taken once, by its order.
    once = (F.col("key") < F.lit(64 << 22)) | (F.col("a") < F.col("b"))
    # Either side has some 35 keys per fingerprint, which size estimates leave out: never send one to all tasks.
    return sides[0].join(sides[1].hint("merge"), "key").where(close & once).select("u", "v")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, bits, component)`` per row of ``docs``: its SimHash and the least id it is linked to.

    Links join fingerprints with at most ``max_bits`` differing bits, and hold across chains
    of documents.  Null, empty and blank texts share fingerprint 0 and are linked like any
    others.  Rows that repeat come back as often; a null id stays and is never a component
    unless all its copies have none.  Other columns are not read.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("bits")), "simhash")
    nodes = stored(prints.groupBy("bits").agg(F.min("id").alias("node")), "simhash-nodes")
    labels = component_labels(near_links(nodes.where("node is not null"), max_bits))
    classes = nodes.join(labels, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return prints.join(classes, "bits").select("id", "bits", "component")
