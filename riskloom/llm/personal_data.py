"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton runs over the text once and stops at anchors: at-signs,
digits, plus signs, scheme marks and words such as `token` or `IBAN`.  At each anchor a small
parser reads outwards, fixes the boundaries and validates what it read.

Kinds, in the order of BASE_KINDS and MORE_KINDS:
email, ip and phone by their form; card by form, 16 to 19 digits and the Luhn check;
account: 12 to 19 digits in card form that fail it; iban by its check digits; ssn after
a word that announces one; login: user and password inside an address; secret: the
value given to a token, key or password.  Spans of the later kinds inside an
earlier span are left out.

Spans count code points, end exclusive.  A null text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("account", "iban", "ssn", "login", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
IBAN = re.compile(r"[\s:#=]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SSN = re.compile(r"[\s:#=]*([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
SECRET = re.compile(r"""["']?\s*[:=]\s*["']?([A-Za-z0-9+/_.=-]{12,})""")

#: Words that announce a value, and the parser that reads it.
CUES = {"iban": IBAN, "ssn": SSN, "social security number": SSN}
CUES |= dict.fromkeys(["token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key", "private_key"], SECRET)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for c in "0123456789":
        found.add_word(c, ("digit", 1))
    found.add_word("@", ("@", 1))
    found.add_word("+", ("+", 1))
    found.add_word("://", ("://", 3))
    for cue in CUES:
        for written in {cue, cue.capitalize(), cue.upper(), cue.title()}:
            found.add_word(written, (cue, len(written)))
    found.make_automaton()
    return found


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind and start."""
    text = text or ""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in BASE_KINDS + MORE_KINDS}
    email_end = ip_end = card_end = phone_end = 0
    for last, (anchor, size) in anchors().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= ip_end and (at == ip_end or not "0" <= text[at - 1] <= "9") and (m := IP.match(text, at)):
                ip_end = m.end()
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                    found["ip"].append(m.span())
            if at >= card_end and (m := CARD.match(text, at)):
                card_end = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
                elif 12 <= len(digits) <= 19:
                    found["account"].append(m.span())
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                found["email"].append((start, email_end))
        elif anchor == "+":
            if at >= phone_end and (m := PHONE.match(text, at)):
                phone_end = m.end()
                if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "://":
            if m := LOGIN.match(text, last + 1):
                found["login"].append(m.span())
        elif m := CUES[anchor].match(text, last + 1):
            kind = {IBAN: "iban", SSN: "ssn", SECRET: "secret"}[CUES[anchor]]
            if kind != "iban" or iban_valid(m[1]):
                found[kind].append(m.span(1))
    return _outermost(found)


def _outermost(found: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int]]:
    """All base spans, and of the others those that no span of an earlier kind holds."""
    out = [(k, *s) for k in BASE_KINDS for s in found[k]]
    for kind in MORE_KINDS:
        if found[kind]:
            held, furthest = sorted((a, b) for _, a, b in out), -1
            ahead = 0
            for start, end in sorted(set(found[kind])):
                while ahead < len(held) and held[ahead][0] <= start:
                    furthest, ahead = max(furthest, held[ahead][1]), ahead + 1
                if furthest < end:
                    out.append((kind, start, end))
    return out


def redacted(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans(text)):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for b in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(t.as_py())] for t in b["text"]]
            yield pa.record_batch({"doc_id": b["doc_id"], "spans": pa.array(found, pa.list_(kind))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """The same rows and columns with personal data in `column` replaced by its kind."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(column, clean(column))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of a folder of tables."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
