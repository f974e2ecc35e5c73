"""Quality measures against a plain restatement, and the verdict on noise."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm.quality import judged, kept_documents

DOCS, LABELS = "doc_id long, text string, kept string, score string", "doc_id long, quality int, toxic int, text string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def corpus():
    rng = random.Random(4)
    common = [f"word{i}" for i in range(50)]

    def prose(n, words=common):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n"]) for _ in range(n))

    noise = [f"w{i}##" for i in range(40)] + ["|", "<b>"]
    texts = [prose(rng.randrange(15, 200)) for _ in range(60)] + [prose(80, noise) for _ in range(20)]
    part = prose(12)
    odd = [None, "", "  \n\t", "a b c d e f g h " * 30, part + "x " * 3 + part + prose(90), "same line\n" * 5 + "\n \n" + prose(40), "é🙂\x1f " * 25, "lang " * 60_000]
    return [(i, t, "x", "y") for i, t in enumerate(texts + odd)]


def test_measures_and_verdict(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, 0, "t") for i in range(30)] + [(60, 0, 0, None), (None, 1, 0, None), (61, None, None, None)], LABELS)
    got = {r["doc_id"]: r for r in judged(docs, labels).collect()}
    for i, text, *_ in rows:
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain(text), i
    long_enough = [i for i in range(80) if not got[i]["base_failed"]]
    assert [i for i in long_enough if got[i]["kept"] != (i < 60)] == []
    kept = kept_documents(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_without_labels_or_documents(spark):
    rows = corpus()
    none = spark.createDataFrame([], LABELS)
    got = judged(spark.createDataFrame(rows + rows[:1], DOCS), none).collect()
    assert len(got) == len(rows) + 1 and all(r["kept"] != r["base_failed"] and r["score"] == 0 for r in got)
    assert judged(spark.createDataFrame([], DOCS), none).count() == 0
