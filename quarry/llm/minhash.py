"""Near-duplicate classes by the word shingles that documents share, with MinHash candidates.

Documents whose signatures agree in a whole band are candidates.  A candidate pair's
signatures are compared a batch at a time: as soon as the agreement so far leaves the wanted
similarity less likely than ``MISS``, the pair is dropped, and what survives all batches is
verified on the full shingle sets.

A band that thousands of near copies share is not expanded into all its pairs.  Its members
are first compared with one pivot each; what that links is one class, and only members that
are still outside their band's main class are compared with all the others.
"""

from __future__ import annotations

from functools import reduce
from math import exp, lgamma, log
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from quarry.llm.components import component_labels
from quarry.llm.storage import stored

SHINGLE, PERCENT = 2, 80
# A pair at exactly 80 % shares no band in 6 of 100,000 cases, one at 90 % in 3 of 100 billion.
BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
# Hashes compared at a time, and the probability of dropping a pair that is similar enough.
BATCH, MISS = 32, 1e-4
# Relative width of the size classes in which the rest of a band is compared.
SIZE_STEP = 0.02

# One bit each of more hashes, in words of 64, for the members of large bands; words compared at a time.
FINE_WORDS, FINE_BATCH = 48, 8
# Up to so many keys are sent to every task (16 bytes each, and up to three times that as texts).
BROADCAST_ROWS = 2_000_000

_random = np.random.default_rng(20)
FLIPS = _random.integers(0, 1 << 32, max(HASHES, FINE_WORDS * 64), dtype=np.uint32)[:, None]
FACTORS = _random.integers(0, 1 << 32, len(FLIPS), dtype=np.uint32)[:, None] | np.uint32(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; A to Z are lower-cased.

    Words are runs of anything but ASCII white space.  A text with fewer words than a shingle
    is one shingle, and one without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    size = min(shingle, len(words))
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for offset in range(size):
        joined = _mixed(joined) + hashes[offset: offset + len(joined)]
    return np.unique(_mixed(joined))


def signature(shingles: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The least value of each hash function over the set, as uint32."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(hashes, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(least, ((values[at: at + 256] ^ FLIPS[:hashes]) * FACTORS[:hashes]).min(axis=1), out=least)
    return least


@F.pandas_udf(ArrayType(LongType()))
def fine_signature(sets: pd.Series) -> pd.Series:
    """A bit of every hash function's least value, packed into longs."""
    bits = [signature(np.asarray(s).view(np.uint64), FINE_WORDS * 64) >> np.uint32(8) & np.uint32(1) for s in sets]
    return pd.Series([np.packbits(b.astype(np.uint8)).view(np.int64) for b in bits])


def fine_likely(left: str, right: str, percent: int) -> Column:
    """Whether two fine signatures leave the wanted similarity likely enough, batch by batch."""
    sizes = range(FINE_BATCH * 64, FINE_WORDS * 64 + 1, FINE_BATCH * 64)
    # Sets of similarity s agree in a share s of the bits and in half of the others.
    needed = least_agreement(sizes, (1 + percent / 100) / 2)
    different = [F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(FINE_WORDS)]
    return reduce(Column.__and__, [reduce(add, different[: n // 64]) <= n - m for n, m in zip(sizes, needed, strict=True)])


def least_agreement(sizes: range, rate: float, miss: float = MISS) -> list[int]:
    """For each number of hashes compared: the fewest equal ones with which a pair stays.

    ``rate`` is that of equal hashes at the wanted similarity.  With every rate equally likely
    beforehand, a pair with ``m`` of ``n`` equal has at least that rate with the probability
    that ``n + 1`` draws at it hit at most ``m``.
    """
    needed = []
    for n in sizes:
        likely, m = 0.0, -1
        while likely < miss:
            m += 1
            likely += exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m) + m * log(rate) + (n + 1 - m) * log(1 - rate))
        needed.append(m)
    return needed


def _still_likely(percent: int):
    needed = least_agreement(range(BATCH, HASHES + 1, BATCH), percent / 100)

    @F.pandas_udf(BooleanType())
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), dtype="<u4").reshape(-1, HASHES) for s in (left, right))
        going, equal = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
        for number, least in enumerate(needed):
            batch = slice(number * BATCH, (number + 1) * BATCH)
            equal[going] += (a[going, batch] == b[going, batch]).sum(axis=1)
            going = going[equal[going] >= least]
        kept = np.zeros(len(a), dtype=bool)
        kept[going] = True
        return pd.Series(kept)

    return likely


def _few(keys: DataFrame) -> DataFrame:
    """Keys of a stored table, sent to all tasks if they are few enough and shuffled if not."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # Ids pass through pandas as text: as numbers, large ones are rounded where another row has none.
    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("of_text"))


def _sketches(rows: DataFrame, shingle: int) -> DataFrame:
    """A row per document: the size and 128-bit digest of its shingle set, and the set's signature."""

    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in batch["text"]]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), dtype="<i8").reshape(-1, 2)
            yield batch[["id", "node", "of_text"]].assign(
                n=[len(s) for s in sets], d1=digests[:, 0], d2=digests[:, 1], signature=[signature(s).tobytes() for s in sets])

    return rows.withColumn("node", F.monotonically_increasing_id()).mapInPandas(
        sketch, "id string, node bigint, of_text bigint, n bigint, d1 bigint, d2 bigint, signature binary")


def _sets(rows: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """``(node, n, signature, shingles)`` of the given nodes, whose texts are read again."""
    wanted = stored(sketches.join(_few(nodes), "node", "left_semi").select("id", "node", "of_text", "n", "signature"), "minhash-wanted")
    keys = wanted.select(F.col("id").alias("wanted_id"), "node", F.col("of_text").alias("wanted_text"))
    found = rows.join(_few(keys), (F.col("of_text") == F.col("wanted_text")) & F.col("id").eqNullSafe(F.col("wanted_id")))

    @F.pandas_udf(ArrayType(LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle).view(np.int64) for t in texts])

    # A row that repeats as a whole is found as often.
    single = found.select("node", "text").dropDuplicates(["node"]).select("node", shingles("text").alias("shingles"))
    return wanted.select("node", "n", "signature").join(single, "node")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The node pairs ``(u, v)`` whose sets are similar enough."""
    likely = _still_likely(percent)
    sides = [sets.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("signature").alias(f"s_{s}")) for s in "uv"]
    sized = pairs.join(sides[0], "u").join(sides[1], "v").where(100 * F.least("n_u", "n_v") >= percent * F.greatest("n_u", "n_v"))
    survivors = stored(sized.where(likely("s_u", "s_v")).select("u", "v"), "minhash-survivors")
    full = [sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "uv"]
    shared = F.size(F.array_intersect("set_u", "set_v"))
    union = F.size("set_u") + F.size("set_v") - shared
    return survivors.join(full[0], "u").join(full[1], "v").where(100 * shared >= percent * union).select("u", "v")


def _profiles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node: its set's size, how many of its shingles no other of these nodes has, and the fine signature."""
    own_sets = sets.join(_few(nodes), "node", "left_semi").select("node", "n", "shingles")
    held = own_sets.select("node", F.explode("shingles").alias("shingle"))
    single = held.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("node").alias("node")).where("nodes = 1")
    counts = single.groupBy("node").agg(F.count("*").alias("own"))
    signed = own_sets.select("node", "n", fine_signature("shingles").alias("fine"))
    return signed.join(counts, "node", "left").fillna(0, "own")


def _members(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(pivot, node)``: every node that shares a band, with that band's pivot."""
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * 4 * ROWS + 1, 4 * ROWS)) for i in range(BANDS)]
    keyed = sketches.join(_few(nodes), "node", "left_semi").select("node", F.explode(F.array(*bands)).alias("band"))
    # Pivots are the first in one order of all nodes, so most bands of a class name the same one.
    first = F.min(F.struct(F.xxhash64("node").alias("at"), "node")).alias("pivot")
    shared = keyed.groupBy("band").agg(F.count("*").alias("size"), first).where("size > 1")
    return keyed.join(shared, "band").select(F.col("pivot.node").alias("pivot"), "node").distinct()


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that give the same classes as all pairs of members that are similar enough."""
    pairs = members.where("pivot <> node").select(F.least("pivot", "node").alias("u"), F.greatest("pivot", "node").alias("v")).distinct()
    links = stored(_verified(pairs, sets, percent), "minhash-links")

    labels = component_labels(links)
    labelled = members.join(labels, "node", "left").select("pivot", "node", F.coalesce("component", "node").alias("label"))
    sizes = labelled.groupBy("pivot", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("pivot").agg(F.max(F.struct("size", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    groups = stored(labelled.join(main.select("pivot", F.col("main.label").alias("main")), "pivot"), "minhash-groups")
    profiles = stored(_profiles(stored(groups.select("node").distinct(), "minhash-open"), sets), "minhash-profiles")
    return links.union(_verified(_outside_pairs(groups.join(profiles, "node"), percent), sets, percent))


def _outside_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of members that may be similar enough, one of them outside its group's main class.

    Two sets share at most the shingles that aren't one's own, so each fits only partners up
    to a size; members meet by classes of size.  A pair that shares several groups is taken in
    the first of them.
    """
    shared_by = groups.groupBy("node").agg(F.collect_list("pivot").alias("pivots"))  # one per band at most
    groups = groups.join(shared_by, "node").withColumn("outside", F.col("label") != F.col("main"))
    step, open_ = F.log(F.lit(1 + SIZE_STEP)), F.col("n") - F.col("own")
    smallest, largest = F.col("n") * percent / 100, open_ * ((100 + percent) / percent) - F.col("n")
    classes = F.when(largest >= smallest, F.sequence(F.floor(F.log(smallest) / step), F.floor(F.log(largest) / step)))
    columns = ("pivot", "node", "label", "n", "fine", "pivots", "outside")
    sides = [rows.select(at.alias(f"class_{s}"), open_.alias(f"open_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in columns))
             for s, at, rows in (("a", F.explode(classes), groups.where("outside")), ("b", F.floor(F.log("n") / step), groups))]
    shared = F.least("open_a", "open_b")
    fits = (F.col("label_a") != F.col("label_b")) & (100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
    once = (~F.col("outside_b") | (F.col("node_a") < F.col("node_b"))) & (F.col("pivot_a") == F.array_min(F.array_intersect("pivots_a", "pivots_b")))
    met = (F.col("pivot_a") == F.col("pivot_b")) & (F.col("class_a") == F.col("class_b"))
    return sides[0].join(sides[1], met & fits & fine_likely("fine_a", "fine_b", percent) & once).select(
        F.least("node_a", "node_b").alias("u"), F.greatest("node_a", "node_b").alias("v")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component)`` per row: the size of its shingle set and the least id it is linked to.

    Two sets are linked if their intersection is at least ``percent`` of their union; links
    hold across chains of documents.  Equal sets are always linked, but a null, empty or blank
    text has no shingles and is linked with nothing.  Repeated rows come back as often; a null
    id stays and is a component only where no linked row has an id.  Other columns are not read.
    """
    rows = _named(docs, id_col, text_col)
    sketches = stored(_sketches(rows, shingle), "minhash-sketches")
    ids = F.min(F.col("id").cast(docs.schema[id_col].dataType))
    nodes = stored(sketches.where("n > 0").groupBy("d1", "d2").agg(F.min("node").alias("node"), ids.alias("first")), "minhash-nodes")
    members = stored(_members(sketches, nodes.select("node")), "minhash-members")
    sets = stored(_sets(rows, sketches, stored(members.select("node").distinct(), "minhash-shared"), shingle), "minhash-sets")
    labelled = nodes.join(component_labels(_links(members, sets, percent)), "node", "left").select(
        "d1", "d2", "first", F.coalesce("component", "node").alias("label"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component"))
    classes = labelled.join(least, "label").select("d1", "d2", "component")
    own = F.col("id").cast(docs.schema[id_col].dataType)
    return sketches.select("id", "n", "d1", "d2").join(classes, ["d1", "d2"], "left").select(
        own.alias("id"), F.col("n").alias("n_shingles"), F.coalesce("component", own).alias("component"))
