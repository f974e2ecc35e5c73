"""The manifest against a plain-Python tree, with rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm.merkle_manifest import FIELDS, leaf, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)])


def fold(nodes):
    """The root of some nodes, and for each the (before, after) siblings on its way there."""
    groups, steps = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for k, members in enumerate(groups[i : i + 2]):
                for m in members:
                    steps[m].append(("".join(pair[:k]), "".join(pair[k + 1 :])))
            above.append(H(*pair))
            merged.append(sum(groups[i : i + 2], []))
        nodes, groups = above, merged
    return nodes[0], steps


def expected(rows):
    leaves = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], plain_leaf(r))):
        leaves.setdefault(r["lang"], []).append((r["doc_id"], plain_leaf(r)))
    langs = sorted(leaves, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: fold([d for _, d in leaves[v]]) for v in langs}
    root, top = fold([trees[v][0] for v in langs])
    out = []
    for v, above in zip(langs, top):
        for (doc_id, node), steps in zip(leaves[v], trees[v][1]):
            out.append((doc_id, node, trees[v][0], root, H(*[b + a for b, a in steps + above])))
    return sorted(out)


def rows_of(counts):
    # Texts made up for the test.
    out, doc_id = [], 0
    for lang, n in counts.items():
        for i in range(n):
            doc_id += 3
            out.append((doc_id % 101, None if i % 5 == 1 else f"s{i % 3}", lang, None if i % 7 == 2 else i, ["é ß", "", None, "x" * 3000][i % 4], "t", i))
    return out


@pytest.mark.parametrize("counts", [
    {"en": 13, None: 1, "": 2, "de": 8, "zh-é": 3}, {"en": 1}, {None: 2}, {"a": 5, "b": 1, "c": 1}, {"a": 65, "A": 64},
])
def test_equals_plain_tree(spark, counts):
    data = rows_of(counts)
    got = manifest(spark.createDataFrame(data, SCHEMA).repartition(7)).collect()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    want = expected([dict(zip(names, r)) for r in data])
    assert sorted(tuple(r)[:5] for r in got) == want
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_tampering_shows(spark):
    docs = spark.createDataFrame(rows_of({"en": 9, "de": 4}), SCHEMA)
    found = F.when(F.col("doc_id") == 6, leaf({"text": F.lit("other")})).otherwise(leaf())
    assert {r["doc_id"] for r in manifest(docs, found).where("NOT verified").collect()} == {6}


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
