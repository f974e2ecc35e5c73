"""Source divergence against plain Python, and the skyband against a full ranking."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd

from riskloom.llm.source_divergence import MIN_DOCS, divergence, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    rows = [tuple(v or "" for v in r) for r in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        docs, counts = Counter(), {s: Counter() for la, s, _ in rows if la == lang}
        for la, source, text in rows:
            if la == lang:
                found = TERM.findall(text.translate(UPPER))
                docs.update(set(found))
                counts[source].update(found)
        kept = sorted((t for t, n in docs.items() if n >= MIN_DOCS), key=str.encode)
        every = sum(counts.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = shares(every), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in counts if o != s]
            items = [(t, p[s][t] - q[t]) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", items, 50)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(found[:most], start=1)}
    return out


def test_equals_plain_python(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "xyzéßÄ" for b in ("a", "B", "kk", "𝒳", "ж", "Q")] + ["rare", "E-mail", "don't", "42nd"]
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "s3", None])
        own = words[len(source or "") :: 2] if i % 3 else words
        rows.append((lang, source, " ".join(rng.choices(own, k=rng.randint(0, 12))) if i % 50 else None))
    rows += [("la", f"s{i}", "veni vidi") for i in range(3)]  # too few documents to keep a term
    rows += [("fr", "one", "Le LE le")] * 31
    docs = spark.createDataFrame([(i, t, la, s, 1, "z") for i, (la, s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, n long, term string")
    got = divergence(docs.repartition(5)).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(expected(rows))
    assert divergence(docs.where("false")).collect() == []


def test_merged_skybands_hold_the_top():
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        n = int(rng.paretovariate(0.8)) % 500 + 1
        rows.append(("en", "s", f"t{rng.random():.6f}", n, n + int(rng.paretovariate(0.7)) % 900))
    table = pd.DataFrame(rows, columns=["lang", "source", "term", "n", "lang_n"])
    narrow = skyband(20)
    merged = pd.concat(narrow(pd.concat(narrow(iter([table[i::7], table[i + 3 :: 7]]))) for i in range(7)))
    assert len(merged) < len(table) / 4
    for total, lang_total in ((50_000, 400_000), (9_000_000, 10_000_000), (1, 10**9)):
        def value(r):
            return 10**9 * (r.n + 5) // (total + 30_000) - 10**9 * (r.lang_n + 5) // (lang_total + 30_000)

        def best(frame):
            return sorted({(-value(r), r.term) for r in frame.itertuples()})[:20]

        assert best(merged) == best(table)
