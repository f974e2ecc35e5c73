"""Best-fit-decreasing packing of documents into a matrix of token ids.

A task gathers documents up to `BLOCK_TOKENS` tokens and packs them as one block.
Documents over the row length are first cut into pieces, so every token is kept.
Pieces are placed from the longest to the shortest, each in the row with the least
free space that still holds it; a segment tree over free space finds that row in
logarithmic time.  Rows of a block that stay partly empty are padded.

Each row carries its ids, the cumulative lengths of its segments and the positions
of its tokens, which start at zero with every segment, as attention over packed
rows needs them.  `write_matrices` stores ids and positions as raw binary files.

A null text has only the end token.  Repeated rows are packed each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.online_packing import END_ID, LENGTH, TOKENIZER
from riskloom.llm.token_ids import tokenizer_file, word_encoder
from riskloom.plans.storage import RunTables

BLOCK_TOKENS = 1 << 22
PAD_ID = 0
ROWS_OUT = 500

SCHEMA = (
    "sequence_id bigint, n_tokens int, doc_ids array<bigint>, starts array<bigint>, "
    "cu_seqlens array<int>, ids binary, positions binary"
)


class FreeSpace:
    """Rows by free space; a segment tree knows which amounts of space have a row."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._count(space, 1)

    def take(self, space: int) -> int:
        self._count(space, -1)
        return self.rows[space].pop()

    def _count(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += by
            node >>= 1

    def least(self, size: int) -> int | None:
        """The smallest free space of at least `size` that some row has."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child has nothing more to its right under the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of positions in `sizes`, packed from the largest size to the smallest."""
    space, rows = FreeSpace(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free = space.least(sizes[i])
        if free is None:
            free, row = length, len(rows)
            rows.append([])
        else:
            row = space.take(free)
        rows[row].append(i)
        if free > sizes[i]:
            space.put(free - sizes[i], row)
    return rows


def _matrix(pieces: list[tuple[int, int, bytes]], length: int, first: int) -> Iterator[pa.RecordBatch]:
    """Rows for the pieces (doc_id, start, ids) of one block."""
    placed = best_fit([len(p[2]) // 4 for p in pieces], length)
    for at in range(0, len(placed), ROWS_OUT):
        out = []
        for k, row in enumerate(placed[at : at + ROWS_OUT]):
            part = [pieces[i] for i in row]
            lengths = [len(p[2]) // 4 for p in part]
            ends = np.cumsum([0, *lengths])
            positions = np.zeros(length, dtype="<u4")
            positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
            ids = b"".join(p[2] for p in part)
            pad = np.full(length - ends[-1], PAD_ID, dtype="<u4").tobytes()
            out.append((first + at + k, int(ends[-1]), [p[0] for p in part], [p[1] for p in part], ends.tolist(), ids + pad, positions.tobytes()))
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        names = ["sequence_id", "n_tokens", "doc_ids", "starts", "cu_seqlens", "ids", "positions"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def packed_matrix(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row of the packed matrix per DataFrame row; see SCHEMA.

    `ids` and `positions` hold `length` unsigned little-endian 32-bit numbers; segment k of a row
    spans cu_seqlens[k] to cu_seqlens[k + 1] and comes from doc_ids[k], from its token starts[k] on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer or tokenizer_file(TOKENIZER))
        end = np.array([END_ID], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32
        pieces: list[tuple[int, int, bytes]] = []
        held = 0
        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids = encode(text.as_py()) + end
                for start in range(0, len(ids) // 4, length):
                    pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)]))
                held += len(ids) // 4
                if held >= block_tokens:
                    for out in _matrix(pieces, length, next_id):
                        yield out
                        next_id += out.num_rows
                    pieces, held = [], 0
        yield from _matrix(pieces, length, next_id)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def write_matrices(matrix: DataFrame, folder: str) -> None:
    """Writes ids and positions as raw files: per row of the matrix its ids, then its positions.

    Every part file under `folder` is an array of little-endian 32-bit numbers with shape
    (rows, 2, length).  Numbers stay below 2**24, so each row's last byte is zero: it is left
    to the text writer, which ends every line with it.
    """
    line = F.concat("ids", "positions")
    line = F.substring(line, 1, F.octet_length(line) - 1)
    matrix.select(line.cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


def pack_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the packed matrix of all documents of a folder of tables, with segment lengths and positions; returns it read back."""
    return RunTables(spark, "packed_matrix").keep(packed_matrix(spark.read.parquet(f"{sf_dir}/documents.parquet")))
