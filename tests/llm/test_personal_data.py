"""Anchor expansion against plain searches with the same forms.  All personal data here is made up."""

from __future__ import annotations

import random
import re

from riskloom.llm.personal_data import CARD, IP, PHONE, find_personal_data, luhn, personal_data, redact, redacted, spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def digits(text):
    return re.sub("[^0-9]", "", text)


def plain(text):
    text = text or ""
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def test_base_kinds_equal_plain_search():
    rng = random.Random(9)
    parts = ["a@b.com", "@", ".", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111", "+", "+1 (555) 010-7788", "x", " ", "-", "9", "25", "é",
             "_", "%", "://u:p@", "0.0.0.256", "+49", "c-d.e", "\n", "token = ", "٣"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        got = [s for s in spans(text) if s[0] in ("email", "ip", "card", "phone")]
        assert got == plain(text), repr(text)


def test_further_kinds():
    cases = {
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
        "IBAN: DE89 3704 0044 0532 0130 00.": ("iban", "DE89 3704 0044 0532 0130 00"),
        "see ftp://anna:hunter2@host/x": ("login", "anna:hunter2"),
        "SSN 078-05-1120": ("ssn", "078-05-1120"),
        "no 9807915762804491 here": ("account", "9807915762804491"),
    }
    for text, (kind, value) in cases.items():
        assert (kind, value) in [(k, text[a:b]) for k, a, b in spans(text)], text
        assert value not in redacted(text)
    assert redacted("write to a@b.com or +1 (555) 010-7788 now") == "write to <EMAIL> or <PHONE> now"
    assert spans("a token of thanks; version 1.2, 300 pages") == []


def test_tables(spark, data_root):
    schema = "doc_id long, text string, spans string"
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.com " * 30_000, "x"), (3, "a@b.com " * 30_000, "x")]
    got = personal_data(spark.createDataFrame(rows, schema)).collect()
    assert [len(r["spans"]) for r in got] == [0, 0, 30_000, 30_000]
    clean = redact(spark.createDataFrame(rows, schema)).collect()
    assert [r["text"] for r in clean] == [None, "", "<EMAIL> " * 30_000, "<EMAIL> " * 30_000] and clean[0]["spans"] == "x"
    assert personal_data(spark.createDataFrame([], schema)).count() == 0
    texts = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()
    rows = find_personal_data(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(texts)
    for k in ("email", "ip", "card", "phone"):
        assert sum(r[f"n_{k}"] for r in rows) == sum(s[0] == k for t in texts for s in plain(t["text"]))
