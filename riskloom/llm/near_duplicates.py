"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits, linked transitively.

A fingerprint bit is 1 where more than half of the hashes of a text's 4-word
shingles have it (ASCII letters lower-cased, repeated shingles counted).  Texts
whose fingerprints differ in at most RADIUS bits are linked; a component is all
that links reach.

Search.  Equal fingerprints collapse to one row first.  The 64 bits are cut into
RADIUS + 2 bands; fingerprints within the radius agree on at least two of them, so
each row goes to one group per pair of bands and no link is missed.  Groups are
compared in blocks held as bit planes: word k of a plane has one bit of 64
fingerprints, carry-save adders count differing planes for all of them at once, and
a row of a block is abandoned as soon as every distance in it exceeds the radius.
A block reports only links that join its parts, never all pairs.  Groups over
`GROUP_ROWS` rows are cut into chunks, and pairs of chunks become tasks of their own.

A null text is an empty one, with fingerprint zero.  Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.components import connected_components
from riskloom.plans.storage import RunTables

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Rows of one group that a single task compares with each other.
GROUP_ROWS = 65_536
#: Least rows in a block of bit planes; small groups share a block.
BLOCK_ROWS = 512
TILE_ROWS = 1024


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(width, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed bigint) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((simhash(t.as_py(), width) for t in b["text"]), dtype=np.uint64, count=b.num_rows)
            yield pa.record_batch({"doc_id": b["doc_id"].cast(pa.int64()), "fingerprint": pa.array(found.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def bands(radius: int) -> list[int]:
    """Bit masks of all pairs of radius + 2 bands."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    single = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(single, 2)]


def _planes(prints: np.ndarray) -> np.ndarray:
    """64 bit planes of n fingerprints: row b holds bit b of all of them, 64 to a word."""
    bits = np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(prints) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: sum and carry bits of three words."""
    u = a ^ b
    return u ^ c, (a & b) | (u & c)


def _over(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count exceeds `radius`: they left the counter's range, or compare greater bit by bit."""
    greater, equal = over, ~over
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            greater, equal = greater | (equal & counter[k]), equal & ~counter[k]
    return greater


def close_pairs(rows: np.ndarray, lanes: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i in rows, j in lanes) of fingerprints within the radius; for `same`, only i < j."""
    planes, n = _planes(lanes), len(lanes)
    at = np.arange(len(rows))
    ignore = np.arange(planes.shape[1] * 64) >= n
    ignore = np.repeat(ignore[None, :], len(rows), axis=0)
    if same:
        ignore |= np.arange(ignore.shape[1])[None, :] <= at[:, None]
    over = np.packbits(ignore, axis=1, bitorder="little").view(np.uint64)
    size = radius.bit_length()
    counter = [np.zeros_like(over) for _ in range(size)]
    full = ~np.uint64(0)
    for bit in range(0, 64, 2):
        a, b = ((planes[k][None, :] ^ (full * ((rows[at] >> np.uint64(k)) & np.uint64(1)))[:, None]) for k in (bit, bit + 1))
        counter[0], carry = _add(counter[0], a, b)
        for k in range(1, size):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over = over | carry
        if bit % 8 == 6:
            alive = (_over(counter, over, radius) != full).any(axis=1)
            if not alive.all():
                at, over, counter = at[alive], over[alive], [c[alive] for c in counter]
            if not len(at):
                return at, at
    near = np.unpackbits(np.ascontiguousarray(~_over(counter, over, radius)).view(np.uint8), axis=1, bitorder="little")
    i, j = np.nonzero(near)
    return at[i], j


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of n positions over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _block_links(prints: np.ndarray, left: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the parts of one block.  With `left`, only rows on different sides are compared."""
    sides = [np.arange(len(prints))] * 2 if left is None else [np.flatnonzero(left), np.flatnonzero(~left)]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i in range(0, len(sides[0]), TILE_ROWS):
        for j in range(i if left is None else 0, len(sides[1]), TILE_ROWS):
            x, y = sides[0][i : i + TILE_ROWS], sides[1][j : j + TILE_ROWS]
            a, b = close_pairs(prints[x], prints[y], radius, left is None and i == j)
            if len(a):  # keep a spanning set of the tile's links
                ends, at = np.unique(np.concatenate((x[a], y[b])), return_inverse=True)
                label = joined(len(ends), at[: len(a)], at[len(a) :])
                found.append((ends[label != np.arange(len(ends))], ends[label[label != np.arange(len(ends))]]))
    a, b = (np.concatenate(z) for z in zip(*found))
    label = joined(len(prints), a, b)
    far = np.flatnonzero(label != np.arange(len(prints)))
    return far, label[far]


def _links(radius: int):
    """Reads rows sorted by group, gathers whole groups into blocks and reports their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            if sum(x.num_rows for x in held) >= BLOCK_ROWS:
                rest = yield from blocks(held, False)
                held = [rest]
        if held:
            yield from blocks(held, True)

    def blocks(held: list[pa.RecordBatch], last: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        group, side, prints, doc = (table[c].to_numpy() for c in ("group", "side", "fingerprint", "doc_id"))
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        ends = np.append(cuts, len(group)) if last else cuts
        start, out = 0, []
        for end in ends:
            # Pairs of chunks share no block with whole groups, whose rows are all compared with each other.
            if end - start >= BLOCK_ROWS or end == len(group) or (side[end] < 0) != (side[end - 1] < 0):
                part = slice(start, end)
                left = side[part] == 0 if side[start] >= 0 else None
                a, b = _block_links(prints[part].view(np.uint64), left, radius)
                out.append((doc[part][a], doc[part][b]))
                start = end
        if out:
            a, b = (np.concatenate(z) for z in zip(*out))
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})
        return table.slice(start).to_batches()[0] if start < len(group) else held[0].slice(0, 0)

    return run


def links(unique: DataFrame, tables: RunTables, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(a, b) links between the doc_ids of distinct fingerprints; together they connect all within the radius."""
    masks = bands(radius)
    keyed = unique.select(
        "doc_id", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("pair", "bits"),
    ).select("doc_id", "fingerprint", F.xxhash64("pair", "bits").alias("group"))
    sizes = keyed.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    large = tables.keep(sizes.where(F.col("n") > group_rows).select("group", F.ceil(F.col("n") * 2 / group_rows).cast("int").alias("chunks")))
    normal = keyed.join(large, "group", "left_anti").withColumn("side", F.lit(-1).cast("byte"))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    split = keyed.join(large, "group").withColumn("chunk", chunk).withColumn("other", other).select(
        "doc_id", "fingerprint",
        F.xxhash64("group", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("group"),
        F.when(F.col("chunk") == F.col("other"), -1).when(F.col("chunk") < F.col("other"), 0).otherwise(1).cast("byte").alias("side"),
    )
    rows = normal.select("doc_id", "fingerprint", "group", "side").unionByName(split)
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(_links(radius), "a bigint, b bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id linked directly or not.

    A null doc_id never becomes a component's id while the component has another.
    """
    tables = RunTables(docs.sparkSession, "near_duplicates")
    prints = tables.keep(fingerprints(docs, width))
    unique = tables.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    found = connected_components(links(unique.where("doc_id IS NOT NULL"), tables, radius), tables)
    classes = tables.keep(
        unique.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document of a folder of tables."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their component, with all their columns.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    tables = RunTables(docs.sparkSession, "without_near_duplicates")
    copies = tables.keep(near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
