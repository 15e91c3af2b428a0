"""A stored token corpus: packs of separately compressed documents under one shared dictionary.

A pack is one row of a Parquet table: the frames of consecutive documents, an index of where
each frame ends, and the hash of the zstandard dictionary they need.  A short document is
read by decompressing its own frame only.  The dictionary lies in a table beside the packs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.pieces import Remembered, slices

# Documents and characters of each that the dictionary is trained on, and its size in bytes.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 4000, 65536
LEVEL = 1
# Compressed bytes after which a pack is closed.
PACK_BYTES = 1 << 18


class LibraryEncoder:
    """Token ids of whole texts as the tokenizers library gives them, each packed as little-endian uint32."""

    def __init__(self, definition: str):
        # Spark runs a worker per core already; the library's own threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Bytes that each id stands for: a character each in the byte-level vocabulary, added tokens as written.
        self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size() + 1)])
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.width[i] = len(token.content.encode("utf-8"))
        self.known = Remembered(self.encode_new)

    def packed(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def encode_new(self, chunks: list[str]) -> list[bytes]:
        """Ids per chunk; chunks that start with their one space go through the library in long runs."""
        joining = [len(c) > 1 and c[0] == " " and not c[1].isspace() and not c[-1].isspace() for c in chunks]
        alone = iter(self.packed([c for c, j in zip(chunks, joining, strict=True) if not j]))
        inner = [c for c, j in zip(chunks, joining, strict=True) if j]
        runs = [inner[at: at + 500] for at in range(0, len(inner), 500)]
        joined = []
        for run, ids in zip(runs, self.packed(["".join(r) for r in runs]), strict=True):
            ends = np.cumsum([len(c.encode("utf-8")) for c in run])
            cuts = (np.searchsorted(np.cumsum(self.width[ids]), ends, side="right") * 4).tolist()
            packed = ids.tobytes()
            joined += [packed[a:b] for a, b in zip([0] + cuts, cuts)]
        rest = iter(joined)
        return [next(rest) if j else next(alone).tobytes() for j in joining]

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        for run in slices(texts):
            yield from map(b"".join, self.known.of(run))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized id arrays; few or tiny samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def write_token_packs(docs: DataFrame, path: str, definition: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending id order below ``path``.

    ``definition`` is a tokenizer's JSON.  A null or empty text is stored as its end id.  Null
    ids come first; repeated rows are stored as often; other columns are not read.
    """
    spark, end = docs.sparkSession, np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The rows with the smallest hashes, so that no source at the front shapes the dictionary alone.
    drawn = rows.select("text", F.xxhash64("id", "text").alias("drawn")).orderBy("drawn").limit(SAMPLE_DOCS)
    start = (F.pmod("drawn", F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1).cast("int")
    sample = drawn.select(F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).toPandas()["text"]
    dictionary = train_dictionary([ids + end for ids in LibraryEncoder(definition).encode(sample)])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = LibraryEncoder(definition)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, frames = [], [], []

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "before": [before], "tokens": [sum(counts)], "ids": [ids], "counts": [counts],
                                 "ends": [np.cumsum([len(f) for f in frames])], "frames": [b"".join(frames)], "dictionary_hash": [digest]})

        size = 0
        for batch in batches:
            for key, packed in zip(batch["id"].astype(object), encoder.encode(batch["text"]), strict=True):
                frames.append(compress(packed + end))
                ids.append(None if pd.isna(key) else int(key))
                counts.append(len(packed) // 4 + 1)
                size += len(frames[-1])
                if size >= PACK_BYTES:
                    yield closed()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield closed()

    schema = ("part int, before bigint, tokens bigint, ids array<bigint>, counts array<bigint>, ends array<bigint>, "
              "frames binary, dictionary_hash string")
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(pack, schema).write.parquet(f"{path}/packs")


def read_token_packs(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, tokens)`` per stored document: its ids as packed little-endian uint32.

    ``start`` counts the ids of all documents before it.
    """
    packs = spark.read.parquet(f"{path}/packs")
    stored = {r.dictionary_hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row per written partition, so the running total is over few rows.
    parts = packs.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    starts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for h, d in stored.items()}
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends, counts, frames = np.asarray(row.ends), np.asarray(row.counts), memoryview(row.frames)
                read = readers[row.dictionary_hash].decompress
                yield pd.DataFrame({
                    "id": pd.array(np.asarray(row.ids, dtype=object), dtype="Int64") if None in list(row.ids) else np.asarray(row.ids),
                    "start": row.start + np.cumsum(counts) - counts,
                    "n_tokens": counts,
                    "tokens": [read(frames[a:b]) for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)],
                })

    placed = packs.join(starts, "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "ids", "counts", "ends", "frames", "dictionary_hash")
    return placed.mapInPandas(unpack, "id bigint, start bigint, n_tokens bigint, tokens binary")
