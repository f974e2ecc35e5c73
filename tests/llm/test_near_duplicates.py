"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm import near_duplicates as nd
from riskloom.plans.storage import RunTables

SCHEMA = "doc_id long, text string, component_id string"  # component_id: an extra column with a clashing name


def plain_simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    parts = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=4):
    label = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and label[j] < label[i]:
                    label[i], moved = label[j], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(60)] + ["AB", "x\x1fy"]
    texts = []
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 150]))]
        for _ in range(4):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \n\t", "one", "one two three", "long " * 70_000, texts[0]]
    rows = [(i * 3, t, "mine") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints)


def test_empty_table_and_repeated_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d e", None), (5, "a b c d e", None), (None, "a b c d e", None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 3 and {r["component_id"] for r in got} == {5}


@pytest.mark.parametrize("radius", [1, 3, 4, 6])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 9))) % 2**64 for _ in range(150)], dtype=np.uint64)
    prints = base[rng.integers(0, 40, 150)] ^ flips
    i, j = nd.close_pairs(prints, prints, radius, True)
    want = {(a, b) for a in range(150) for b in range(a + 1, 150) if int(prints[a] ^ prints[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == want


def test_large_groups_split_without_losing_links(spark):
    rng = random.Random(8)
    center = rng.getrandbits(63)
    prints = {center ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(20)) for _ in range(120)}
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    unique = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    tables = RunTables(spark, "test")
    label = {i: i for i, _ in rows}
    edges = [(r["a"], r["b"]) for r in nd.links(unique, tables, group_rows=16).collect()]
    for _ in rows:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(dict(rows))


def test_split_groups_leave_small_groups_whole(spark):
    """Each pair differs in four bands, so its two fingerprints meet in one small group only."""
    rng = random.Random(9)
    prints = [rng.getrandbits(42) for _ in range(60)]  # all share the two highest bands: one group that is split
    for _ in range(200):
        one = rng.getrandbits(63)
        prints += [one, one ^ sum(1 << start + rng.randrange(10) for start in rng.sample([0, 11, 21, 32, 43, 53], 4))]
    unique = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    found = nd.links(unique, RunTables(spark, "test"), group_rows=16).collect()
    a, b = (np.array([r[end] for r in found], dtype=np.int64) for end in ("a", "b"))
    assert dict(enumerate(nd.joined(len(prints), a, b).tolist())) == plain_components(dict(enumerate(prints)))
