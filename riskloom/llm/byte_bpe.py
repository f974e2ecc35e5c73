"""Byte-level BPE encoding and decoding with a model built straight from a rank file.

A rank file lists byte strings with their merge ranks.  Each becomes a piece of a
sentencepiece BPE model: its bytes map one to one to characters, its score is the
negative rank, so the best-scored merge is the one with the lowest rank, and the
normaliser changes nothing.  Texts are cut by the vocabulary's split pattern, each
match is encoded on its own, and ids turn back into bytes by the inverse mapping.

Decoding gives back the exact UTF-8 bytes of the text.  A null text is an empty one.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.token_ids import PieceCache, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where a text is cut before encoding: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_OUT = 500

#: Byte b stands as the character with code FIRST_CHAR + b, a letter that no normaliser touches.
FIRST_CHAR = 0x100
TO_CHARS = {b: FIRST_CHAR + b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a file with a base64 string and a rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a small whole number or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size, tail = (len(value), value) if isinstance(value, bytes) else (value, b"")
    out = bytearray([number << 3 | (2 if isinstance(value, bytes) else 0)])
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    return bytes(out) + bytes([size]) + tail


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is tokens[i]; one unknown piece follows."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, t.decode("latin-1").translate(TO_CHARS).encode()) + _field(2, float(-i)) + _field(3, normal))
        for i, t in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, no trimming, no escapes
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    def __init__(self, ranks: dict[bytes, int]):
        from sentencepiece import SentencePieceProcessor

        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.get)
        self.model = SentencePieceProcessor(model_proto=model_bytes(self.tokens))
        self.rank_of = np.array([ranks[t] for t in self.tokens], dtype="<u4")
        self.bytes_of = {r: t for t, r in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.cache = PieceCache(self._encode)

    def _encode(self, pieces: list[str]) -> Iterator[list[int]]:
        raw = [p.encode() for p in pieces]
        mapped = [b.decode("latin-1").translate(TO_CHARS) for b in raw]
        for b, ids in zip(raw, self.model.encode(mapped, out_type=int, num_threads=1)):
            rank = self.ranks.get(b)  # a piece that is a token itself stays whole, even where no merges lead to it
            yield self.rank_of[ids] if rank is None else [rank]

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned little-endian 32-bit numbers."""
        return self.cache.ids(self.split(text or ""))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(read_ranks(path))


def encoded(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every document; `ranks` is a rank file that every worker can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks or tokenizer_file(RANKS)).encode
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_OUT):
                b = whole.slice(at, ROWS_OUT)
                found = [encode(t.as_py()) for t in b["text"]]
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
                yield pa.record_batch({"doc_id": b["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), values)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decoded(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds `bytes`, the UTF-8 text that the ids stand for, to doc_id and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(ranks or tokenizer_file(RANKS)).decode
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_OUT):
                b = whole.slice(at, ROWS_OUT)
                found = pa.array([decode(ids or []) for ids in b["ids"].to_pylist()], pa.binary())
                yield pa.record_batch({"doc_id": b["doc_id"], "ids": b["ids"], "bytes": found})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, bytes binary")


def round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and a checksum of the text they decode to."""
    back = decoded(encoded(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )
