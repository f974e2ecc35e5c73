"""Online packing of documents into token sequences by the sum-of-squares rule.

A document is its token ids and one end token.  Whole windows of a long document
become sequences of their own; what is left of it is placed at once, never moved:
it goes to the fill level that makes the sum over levels of (number of open windows
at that level) squared smallest.  The rule keeps levels evenly used, so fitting
windows stay at hand.  An array of window counts per level is all it looks at.

Windows still open at the end of a partition, or when more than `OPEN_WINDOWS` are
open, are laid end to end and cut at window length; the last remainder is cut into
sequences whose lengths are powers of two.  So no sequence needs padding, few
documents are cut, and memory stays bounded.

A null text has only the end token.  Repeated rows are packed each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.token_ids import tokenizer_file, word_encoder

LENGTH = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Open windows that one task holds at most.
OPEN_WINDOWS = 2048
ROWS_OUT = 2000

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

#: A piece of a document: doc_id, start, ids (4 bytes each), ids of the whole document.
Piece = tuple[int, int, bytes, int]


class SumOfSquares:
    """Places pieces online; `done` gathers finished sequences, each a list of pieces."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels = np.zeros(length + 1, dtype=np.int64)  # open windows by fill
        self.windows: dict[int, list[list[Piece]]] = {}
        self.open = 0
        self.done: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) whose use keeps the sum of squares smallest; ties go to the fullest."""
        fits = np.flatnonzero(self.levels[: self.length - size + 1])
        fits = np.concatenate(([0], fits))
        after = self.levels[fits + size]
        change = np.where(fits + size < self.length, 2 * after + 1, 0) - np.where(fits > 0, 2 * self.levels[fits] - 1, 0)
        return int(fits[len(fits) - 1 - np.argmin(change[::-1])])

    def add(self, doc_id: int, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        while n - start >= self.length:
            self.done.append([(doc_id, start, ids[4 * start : 4 * (start + self.length)], n)])
            start += self.length
        if start < n:
            self._place((doc_id, start, ids[4 * start :], n))
        if self.open > OPEN_WINDOWS:
            self.close()

    def _place(self, piece: Piece) -> None:
        size = len(piece[2]) // 4
        level = self.level_for(size)
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + size == self.length:
            self.done.append(window)
            return
        self.windows.setdefault(level + size, []).append(window)
        self.levels[level + size] += 1
        self.open += 1

    def close(self) -> None:
        """Finish all open windows without padding."""
        pieces = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        self.windows, self.open = {}, 0
        self.levels[:] = 0
        left = sum(len(p[2]) for p in pieces) // 4
        pieces.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc_id, start, ids, n = pieces.pop()
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, ids[4 * room :], n))
                    ids = ids[: 4 * room]
                sequence.append((doc_id, start, ids, n))
                room -= len(ids) // 4
            self.done.append(sequence)


def packed(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece: its ids (as bytes) and its place in a sequence; see SCHEMA.

    `tokenizer` is the path of a tokenizer file that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer or tokenizer_file(TOKENIZER))
        packer = SumOfSquares(length)
        next_id = TaskContext.get().partitionId() << 32
        end = np.array([END_ID], dtype="<u4").tobytes()
        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                packer.add(doc_id, encode(text.as_py()) + end)
                if len(packer.done) >= ROWS_OUT:
                    yield rows(packer, next_id)
                    next_id += len(packer.done)
                    packer.done = []
        packer.close()
        if packer.done:
            yield rows(packer, next_id)

    def rows(packer: SumOfSquares, first: int) -> pa.RecordBatch:
        out = []
        for k, sequence in enumerate(packer.done):
            offset = 0
            for doc_id, start, ids, n in sequence:
                out.append((doc_id, start, len(ids) // 4, ids, n, first + k, offset))
                offset += len(ids) // 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document of a folder of tables lies, with a checksum of its ids."""
    pieces = packed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
