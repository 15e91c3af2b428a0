"""Byte-level BPE from a rank table, run by a sentencepiece model that is built from it.

Every byte is written as one character, a token's score is its negative rank and nothing is
normalized, so sentencepiece merges exactly as the ranks say.  Texts are split into
pre-tokens first, each is encoded by itself, and token ids are the ranks; decoding maps ids
back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import Remembered, slices

# The published split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character FIRST + b: none of them is white space or a control character.
FIRST = 0x100
AS_CHARACTERS = {b: FIRST + b for b in range(256)}


def read_ranks(table: bytes) -> list[bytes]:
    """Tokens in rank order from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, table.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _written(token: bytes) -> str:
    return token.decode("latin-1").translate(AS_CHARACTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """The serialized sentencepiece BPE model of a rank table; one unused id follows the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_written(token), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class ByteEncoder:
    """Encodes whole texts; ``encode`` gives one int32 array per text."""

    def __init__(self, tokens: list[bytes], model: bytes, own: dict[str, bytes] | None = None, pattern: str = PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.unused = len(tokens)
        self.own = self.unmerged(tokens) if own is None else own
        self.known = Remembered(self.encode_new)

    def unmerged(self, tokens: list[bytes]) -> dict[str, bytes]:
        """Tokens whose bytes merge into something else: as a whole pre-token each still has its own id."""
        written = [_written(t) for t in tokens]
        ids = [np.array([rank], dtype="<i4").tobytes() for rank in range(len(tokens))]
        return {t: own for t, own, packed in zip(written, ids, self.packed(written), strict=True) if own != packed}

    def packed(self, written: list[str]) -> list[bytes]:
        """The ids of each pre-token as packed int32.

        Many go through one call, parted by a character that no token holds: it becomes the unused id.
        """
        found = []
        for at in range(0, len(written), 2000):
            ids = np.array(self.processor.encode("\n".join(written[at: at + 2000]) + "\n", num_threads=1), dtype="<i4")
            ends, joined = (np.flatnonzero(ids == self.unused) * 4).tolist(), ids.tobytes()
            found += [joined[a:b] for a, b in zip([0] + [e + 4 for e in ends], ends)]
        return found

    def encode_new(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as packed int32."""
        cut = [self.split(c) for c in chunks]
        distinct = list({p for parts in cut for p in parts})
        written = [_written(p.encode("utf-8")) for p in distinct]
        ids = {p: self.own.get(w, packed) for p, w, packed in zip(distinct, written, self.packed(written), strict=True)}
        return [b"".join([ids[p] for p in parts]) for parts in cut]

    def encode(self, texts: pd.Series) -> Iterator[list[np.ndarray]]:
        """The texts' ids, a slice of them at a time."""
        for run in slices(texts):
            yield [np.frombuffer(b"".join(parts), dtype="<i4") for parts in self.known.of(run)]


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``(id, ids)`` per row: token ids of each whole text under the rank table, without special tokens.

    With ``decoded``, the bytes that the ids stand for follow, from the same pass: a second one
    would keep another Python worker with its own tables beside each task.  A null or empty
    text has no ids.  Rows stay as they are, repeated ones included; other
    columns are not read.
    """
    tokens = read_ranks(ranks)
    model = piece_model(tokens)
    own = ByteEncoder(tokens, model).own

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(tokens, model, own)
        for rows in batches:
            at = 0
            for ids in encoder.encode(rows["text"]):
                part = pd.DataFrame({"id": rows["id"].iloc[at: at + len(ids)].array, "ids": ids})
                yield part.assign(decoded=decoded_bytes(ids, tokens)) if decoded else part
                at += len(ids)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decoded)


def decoded_bytes(ids: Iterable[np.ndarray | None], tokens: list[bytes]) -> list[bytes]:
    """The bytes that each array of ids stands for."""
    return [b"".join(map(tokens.__getitem__, [] if i is None else np.asarray(i).tolist())) for i in ids]


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for; null ids give no bytes."""
    tokens = read_ranks(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["decoded"] = decoded_bytes(rows["ids"], tokens)
            yield rows

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInPandas(run, f"id {kind}, ids array<int>, decoded binary")
