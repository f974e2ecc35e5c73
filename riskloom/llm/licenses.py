"""License scans: ordered signature rules over the words of a text.

A text is reduced to its words, ASCII letters lower-cased, one space apart, so a
rule need not care for punctuation or line breaks.  Every license has a name
pattern, and `TEMPLATES` turn it into rules: identifiers, grants, addresses and plain mentions, from
the most to the least certain.  `WORDINGS` adds rules for what the licenses themselves say, so
a text that carries a license without naming it is found too; they rank above plain mentions.  A rule runs only where one of its keywords occurs, literal
parts that are taken from its pattern.

Where detections overlap, priority decides: one that lies inside a detection of a
higher priority, or inside a longer one of the same, is dropped.  Phrases that a caller
fixes always stay, and count at each of their places.

A null text has no words.  Repeated rows are scanned each for itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.license_wordings import WORDINGS

#: Phrases that always count, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label: pattern of the license's name in normalised words.
LICENSES = {
    "mit": "(?:mit licen[cs]e|expat licen[cs]e)",
    "mit-0": "mit (?:no attribution|0)",
    "apache-1.1": "apache (?:software )?licen[cs]e (?:version |v)?1 1",
    "apache-2": "apache (?:software )?(?:licen[cs]e )?(?:version |v)?2(?: 0)?",
    "bsd-2-clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?",
    "bsd-3-clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?",
    "bsd-4-clause": "(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?",
    "gpl-1": "(?:gnu )?(?:general public licen[cs]e|gpl)(?: version| v)? ?1(?: 0)?",
    "gpl-2": "(?:gnu )?(?:general public licen[cs]e|gpl)(?: version| v)? ?2(?: 0)?",
    "gpl-3": "(?:gnu )?(?:general public licen[cs]e|gpl)(?: version| v)? ?3(?: 0)?",
    "gpl": "(?:gnu general public licen[cs]e|gnu gpl|gpl)",
    "lgpl-2.1": "(?:gnu )?(?:lesser general public licen[cs]e|lgpl)(?: version| v)? ?2 1",
    "lgpl-3": "(?:gnu )?(?:lesser general public licen[cs]e|lgpl)(?: version| v)? ?3(?: 0)?",
    "lgpl": "(?:gnu lesser general public licen[cs]e|gnu library general public licen[cs]e|lgpl)",
    "agpl-3": "(?:gnu )?(?:affero general public licen[cs]e|agpl)(?: version| v)? ?3(?: 0)?",
    "agpl": "(?:gnu affero general public licen[cs]e|agpl)",
    "gfdl": "gnu free documentation licen[cs]e",
    "mpl-1.1": "(?:mozilla public licen[cs]e|mpl)(?: version| v)? ?1 1",
    "mpl-2": "(?:mozilla public licen[cs]e|mpl)(?: version| v)? ?2(?: 0)?",
    "epl-1": "(?:eclipse public licen[cs]e|epl)(?: version| v)? ?1(?: 0)?",
    "epl-2": "(?:eclipse public licen[cs]e|epl)(?: version| v)? ?2(?: 0)?",
    "eupl": "(?:european union public licen[cs]e|eupl)(?:(?: version| v)? ?1 [12])?",
    "cddl": "(?:common development and distribution licen[cs]e|cddl)(?:(?: version| v)? ?1 [01])?",
    "cpl": "common public licen[cs]e",
    "isc": "isc licen[cs]e",
    "zlib": "(?:zlib licen[cs]e|zlib libpng licen[cs]e)",
    "libpng": "libpng licen[cs]e",
    "boost": "boost software licen[cs]e",
    "artistic-1": "artistic licen[cs]e(?: version| v)? ?1(?: 0)?",
    "artistic-2": "artistic licen[cs]e(?: version| v)? ?2(?: 0)?",
    "python": "python software foundation licen[cs]e",
    "php": "php licen[cs]e",
    "ruby": "ruby licen[cs]e",
    "openssl": "openssl licen[cs]e",
    "postgresql": "postgresql licen[cs]e",
    "unlicense": "(?:the )?unlicense",
    "wtfpl": "wtfpl",
    "ofl": "(?:sil )?open font licen[cs]e",
    "odbl": "(?:open database licen[cs]e|odbl)",
    "odc-by": "open data commons attribution licen[cs]e",
    "ms-pl": "microsoft public licen[cs]e",
    "ms-rl": "microsoft reciprocal licen[cs]e",
    "busl": "business source licen[cs]e",
    "sspl": "server side public licen[cs]e",
    "elastic": "elastic licen[cs]e",
    "openrail": "(?:bigscience |creativeml )?(?:openrail|open rail)(?: m)?(?: licen[cs]e)?",
    "cc0": "(?:cc0|cc zero|creative commons zero)(?: 1 0)?",
    "cc-by": "(?:cc by|creative commons attribution)(?: [1-4] [05])?",
    "cc-by-sa": "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?",
    "cc-by-nd": "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?",
    "cc-by-nc": "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?",
    "cc-by-nc-sa": "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?",
    "cc-by-nc-nd": "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?",
    "public-domain": "(?:the )?public domain",
    "all-rights-reserved": "all rights reserved",
}

#: Priority, certainty and pattern of the rules made for every license; NAME is its name pattern.
TEMPLATES = (
    (5, 1.0, "spdx licen[cs]e identifier NAME"),
    (4, 0.95, "(?:licen[cs]ed|released|distributed|available|provided|published|covered|redistribute it) "
              "(?:under|by|in accordance with) (?:the |a |an )?(?:terms of )?(?:the )?NAME"),
    (4, 0.95, "(?:licen[cs]e|copying permission)(?: is| type)? (?:the )?NAME"),
    (4, 0.95, "dedicated to NAME|placed (?:in|into) NAME"),
    (2, 0.7, "NAME"),
)

#: Addresses of license texts in normalised words.
ADDRESSES = {
    "mit": "opensource org licenses? mit",
    "apache-2": "apache org licenses license 2 0",
    "gpl-2": "gnu org licenses (?:old licenses )?gpl 2 0",
    "gpl-3": "gnu org licenses gpl 3 0",
    "mpl-2": "mozilla org (?:en us )?mpl 2 0",
    "cc0": "creativecommons org publicdomain zero 1 0",
    "cc-by": "creativecommons org licenses by [1-4] [05]",
    "cc-by-sa": "creativecommons org licenses by sa [1-4] [05]",
    "cc-by-nc": "creativecommons org licenses by nc [1-4] [05]",
    "cc-by-nc-sa": "creativecommons org licenses by nc sa [1-4] [05]",
    "cc-by-nc-nd": "creativecommons org licenses by nc nd [1-4] [05]",
}

#: Parts that many keywords share.  A text without any of them, nor a keyword that has none, holds no rule's match.
STEMS = ("licen", "gpl", "creative", "cc by", " bsd", "software", "copyright", "permi", "distribut", "public domain")

#: Byte -> lower-cased byte of a word, or space: ASCII digits and letters and all of other scripts are word characters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Rule(NamedTuple):
    label: str
    keywords: frozenset[bytes]
    priority: int
    score: float
    pattern: re.Pattern


class Found(NamedTuple):
    label: str
    first_word: int
    n_words: int
    score: float
    phrase: bool


def keywords(pattern: str) -> frozenset[bytes]:
    """Literal parts of a pattern, of which each of its matches holds at least one.

    Groups hold alternatives; only optional groups may hold other groups.  Matches begin after a space.
    """
    gap, before = "\0", ""
    while before != pattern:
        before, pattern = pattern, re.sub(r"\(\?:[^()]*\)\?|\[[^]]*\]\??|\.\{[^}]*\}|[^()\]]\?", gap, pattern)
    pattern = re.sub(r"\A\(\?:[^()]*", lambda m: m[0].replace("(?:", "(?: ").replace("|", "| "), pattern)
    pattern = pattern if pattern[0] in f"({gap}" else f" {pattern}"
    parts = [p.removeprefix("(?:").split("|") for p in re.split(r"(\(\?:[^()]*)\)", pattern)]
    choices = [{max(form.split(gap), key=len) for form in part} for part in parts]
    return frozenset(k.encode() for k in max(choices, key=lambda c: min(map(len, c))))


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    forms = [
        (label, keywords(name), priority, score, form.replace("NAME", f"(?:{name})"))
        for label, name in LICENSES.items() for priority, score, form in TEMPLATES
    ]
    forms += [(label, keywords(form), 4, 0.9, form) for label, form in ADDRESSES.items()]
    forms += [(label, keywords(form), 3, 0.9, form) for label, wordings in WORDINGS.items() for form in wordings]
    out = [Rule(*head, re.compile(f"(?<= )(?:{form})(?= )".encode())) for *head, form in forms]
    return sorted(out, key=lambda r: -r.priority)


@lru_cache(maxsize=1)
def gate() -> list[bytes]:
    """Parts of which every text that holds a keyword has one."""
    stems = [s.encode() for s in STEMS]
    return stems + sorted(k for k in _all_keywords() if not any(s in k for s in stems))


@lru_cache(maxsize=1)
def _all_keywords() -> frozenset[bytes]:
    return frozenset().union(*(r.keywords for r in rules()))


def _kept(matches: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Of (-priority, start, -end, rule), those inside no earlier priority's match and no longer one of their own."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    ends: list[int] = []
    level, furthest = None, -1
    for rank, start, end, rule in sorted(matches, key=lambda m: m[:3]):
        if rank != level:
            above = sorted((a, b) for a, b, _ in kept)
            starts, ends = [a for a, _ in above], list(accumulate((b for _, b in above), max))
            level, furthest = rank, -1
        at = bisect_right(starts, start)
        if -end > furthest and not (at and ends[at - 1] >= -end):
            kept.append((start, -end, rule))
            furthest = -end
    return kept


def scan(text: str | None, phrases: dict[str, str] = PHRASES) -> tuple[int, list[Found]]:
    """Number of words of a text, and its licenses by place."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted, at = f" {phrase} ".encode(), -1
        while (at := line.find(wanted, at + 1)) >= 0:
            places.append((at + 1, at + len(wanted) - 1, label, 1.0, True))
    if any(part in line for part in gate()):
        present = {k for k in _all_keywords() if k in line}
        matches = [(-r.priority, *_span(m), r) for r in rules() if not present.isdisjoint(r.keywords) for m in r.pattern.finditer(line)]
        places += [(a, b, r.label, r.score, False) for a, b, r in _kept(matches)]
    out, word, last = [], 0, 1
    for start, end, label, score, phrase in sorted(places):
        word, last = word + line.count(b" ", last, start), start
        out.append(Found(label, word, line.count(b" ", start, end) + 1, score, phrase))
    return len(words), out


def _span(m: re.Match) -> tuple[int, int]:
    return m.start(), -m.end()


def licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words and found (label, first_word, n_words, score, phrase) of every document."""
    fields = [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scanned = [scan(t.as_py(), phrases) for t in b["text"]]
            found = pa.array([[x._asdict() for x in f] for _, f in scanned], pa.list_(pa.struct(fields)))
            yield pa.record_batch({"doc_id": b["doc_id"], "n_words": pa.array([n for n, _ in scanned], pa.int64()), "found": found})

    schema = "doc_id bigint, n_words bigint, found array<struct<label:string,first_word:bigint,n_words:bigint,score:double,phrase:boolean>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document of a folder of tables; the fixed phrases also on their own."""
    found = licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn("base", F.filter("found", lambda x: x.phrase))
    labels = {c: F.array_join(F.array_sort(F.array_distinct(F.col(f"{c}.label"))), ",") for c in ("base", "found")}
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        labels["base"].alias("base_labels"), labels["found"].alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )
