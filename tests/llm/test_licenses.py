"""License rules: fixed phrases against a plain search, and which of several detections stays."""

from __future__ import annotations

import random
import re

from riskloom.llm.license_wordings import WORDINGS
from riskloom.llm.licenses import PHRASES, gate, licenses, rules, scan, scan_licenses


def labels(text):
    return sorted({f.label for f in scan(text)[1]})


def test_phrases_equal_plain_search():
    rng = random.Random(2)
    parts = ["under", "the", "MIT", "License", "apache", "LICENSE,", "version", "2", "2.0", "cc", "BY-NC", "by", "nc", "é", "x\x1fy", "É", "\n", "under the mit license"]
    for _ in range(3000):
        text = rng.choice([" ", "-", ". "]).join(rng.choice(parts) for _ in range(rng.randrange(14)))
        lower = "".join(c.lower() if c < "\x80" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        n, found = scan(text)
        assert n == len(words) and sorted((f.first_word, f.label) for f in found if f.phrase) == want, text


def test_rules_and_suppression():
    assert len(rules()) > 200
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Released under CC BY-SA 4.0": ["cc-by-sa"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "see https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
        "distributed under the terms of the Mozilla Public License v2.0; fonts: SIL Open Font License": ["mpl-2", "ofl"],
        "We submit a licence plate.": [],
        "A general public holiday in the bsd town of Mit": [],
    }
    assert {t: labels(t) for t in cases} == cases


def test_licenses_are_known_by_their_wording():
    cases = {
        "Redistribution and use in source and binary forms, with or without\n modification, are permitted. All rights reserved.": ["all-rights-reserved", "bsd"],
        "Permission to use, copy, modify, and/or distribute this software for any\n# purpose": ["isc"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": ["mit"],
        "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License": ["gpl-3"],
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": ["zlib"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "The software is free of charge; ask for permission to use it.": [],
    }
    assert {t: labels(t) for t in cases} == cases
    assert sum(map(len, WORDINGS.values())) > 200 and {r.label for r in rules()} >= set(WORDINGS)


def sample(pattern, rng):
    """A random text that a rule's pattern matches."""
    text = re.sub(r"\.\{[^}]*\}", "some name", pattern.removeprefix("(?<= )").removesuffix("(?= )"))
    while m := re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|([^()\]])\?", text):
        group, maybe, chars, maybe_char, char = m.groups()
        one = rng.choice(group.split("|")) if group is not None else rng.choice(chars.replace("-", "")) if chars else char
        drop = (maybe or maybe_char or char) and rng.random() < 0.5
        text = text[: m.start()] + ("" if drop else one) + text[m.end() :]
    return f" {text} ".encode()


def test_no_rule_is_kept_from_its_own_texts():
    assert labels("Released under MPL2.0") == ["mpl-2"] and labels("Expat License") == ["mit"]
    rng = random.Random(4)
    for rule in rules():
        for _ in range(40):
            text = sample(rule.pattern.pattern.decode(), rng)
            assert rule.pattern.search(text), (rule, text)
            assert any(k in text for k in rule.keywords) and any(part in text for part in gate()), (rule, text)


def test_tables(spark, data_root):
    schema = "doc_id long, text string, found string"
    long_text = "licensed under the mit license. " * 20_000
    got = licenses(spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, long_text, "x"), (3, long_text, "x")], schema)).collect()
    assert [r["n_words"] for r in got] == [0, 0, 100_000, 100_000]
    assert [sum(f["phrase"] for f in r["found"]) for r in got] == [0, 0, 20_000, 20_000]
    assert licenses(spark.createDataFrame([], schema)).count() == 0
    rows = scan_licenses(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 200 and all((r["n_base"] == 0) == (r["first_word"] is None) for r in rows)
