"""Both packers keep every token once and in order; sizes and rules against plain restatements."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm.best_fit_packing import best_fit, packed_matrix, write_matrices
from riskloom.llm.online_packing import SumOfSquares, pack_documents, packed
from riskloom.llm.token_ids import tokenizer_file

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = [None, "", "  \n", "It's <|endoftext|> x\x1fy z\t\r\n é ΑΣ ΑΣ.", "word " * 9000, "naïve" * 3000]
    return odd + [" ".join(rng.choice(["tea", "Ünit", "x1", "don't", "a,b"]) for _ in range(rng.randrange(900))) for _ in range(60)] + ["", "tea"]


def whole_ids(text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    t.encode_special_tokens = True
    return [*t.encode(text or "", add_special_tokens=False).ids, 1]


def test_online_packing_is_lossless_and_needs_no_padding(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(2)
    rows = packed(docs, length=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        by_doc[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = [x for _, part, _ in sorted(by_doc[i]) for x in part]
        assert ids == whole_ids(t) and {n for _, _, n in by_doc[i]} == {len(ids)}
    for parts in by_sequence.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end == 512 or (end < 512 and end & (end - 1) == 0)


def test_level_minimises_the_sum_of_squares():
    rng = random.Random(2)
    packer = SumOfSquares(32)
    for i in range(400):
        size = rng.randrange(1, 32)
        before = packer.levels.copy()

        def squares(level):
            n = before.copy()
            if level:
                n[level] -= 1
            if level + size < 32:
                n[level + size] += 1
            return int((n**2).sum())

        choices = [h for h in range(33 - size) if h == 0 or before[h]]
        assert squares(packer.level_for(size)) == min(map(squares, choices))
        packer.add(i, bytes(4 * size))


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(4)
    sizes = [rng.randrange(1, 101) for _ in range(500)]
    rows: list[list[int]] = []
    for i in sorted(range(500), key=lambda i: (-sizes[i], i)):
        fits = [(100 - sum(sizes[j] for j in r), k) for k, r in enumerate(rows) if sum(sizes[j] for j in r) + sizes[i] <= 100]
        if fits:
            rows[min(fits)[1]].append(i)
        else:
            rows.append([i])
    got = best_fit(sizes, 100)
    assert sorted(i for r in got for i in r) == list(range(500)) and max(sum(sizes[i] for i in r) for r in got) <= 100
    assert len(got) == len(rows)


def test_matrix_is_lossless_and_files_hold_it(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    matrix = packed_matrix(docs, length=256, block_tokens=20_000).cache()
    rows = matrix.collect()
    found = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u4")
        ends = r["cu_seqlens"]
        assert len(ids) == len(positions) == 256 and ends[-1] == r["n_tokens"] and not ids[ends[-1] :].any()
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], ends, ends[1:]):
            found[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    for i, t in enumerate(texts):
        assert [x for start in sorted(found[i]) for x in found[i][start]] == whole_ids(t)
    out = str(tmp_path / "matrix")
    write_matrices(matrix, out)
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    stored = np.frombuffer(raw, "<u4").reshape(-1, 2, 256)
    assert stored[:, 0].tobytes() == b"".join(r["ids"] for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packed(docs).count() == 0 and packed_matrix(docs).count() == 0


def test_query_covers_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    rows = pack_documents(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert rows.where("start = 0").count() == docs.count()


def test_token_cache_equals_whole_texts(data_root):
    import pyarrow.parquet as pq

    from riskloom.llm.token_ids import word_encoder

    encode = word_encoder(tokenizer_file("word_bpe_49k.json"))
    for text in pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist():
        assert np.frombuffer(encode(text), "<u4").tolist() + [1] == whole_ids(text)
