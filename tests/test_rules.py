"""Edge cases of the normalizers, the feed stop rule, dedup and scoring, on rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import numbers, text
from riskloom.operators import dedup, scoring, validation
from riskloom.sources import feed
from tests import brute_force as bf

RAW_SCHEMA = ", ".join(["src_kind string", "src_origin string", "src_page bigint", "src_pos bigint"]
                       + [f"{f} string" for f in bf.FIELDS])


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(df["v"])).collect()]


def test_title_case_matches_python(spark):
    names = ["o'neil-smith 3m co", "ÉCH", "acme ,", "hello   wORLD", "x- y", "ǆemal", "straße", "ıi", "mcdonald's",
             "a1b2 c3", "ÀÉÎ-õü", "3m", ""]
    assert _one(spark, text.title_case, names) == [n.title() for n in names]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé'-3 ,\t xYß")), max_size=12), min_size=1, max_size=8))
def test_company_name_matches_python(spark, names):
    assert _one(spark, validation.company_name, names) == [bf.company(n) for n in names]


def test_severity_and_confidence(spark):
    sev = ["4", "4.0", " 4 ", "4.7", "4.9", "5.9", "0.9", "7", "0", "high", "nan", "inf", "", None, "true", "1e0",
           ".5e1", "+3", "-0.5", "4d", "0x1p2", "1_0", "٣"]
    assert _one(spark, numbers.severity, sev) == [bf.severity(v) for v in sev]
    conf = ["0.85", ".85", " 0.85", "0.850", "0", "1", "1.4", "-0.2", "n/a", "", None, "nan", "0.05", "true"]
    assert _one(spark, numbers.confidence, conf) == [bf.confidence(v) for v in conf]


def test_published_at_formats(spark):
    vals = ["2026-07-20T10:30:00Z", "2026-07-20 10:30:00", "2026/07/20 10:30", "20-07-2026", "July 20, 2026",
            "20 Jul 2026", "2026-7-2 3:4:5", "  july  20,   2026 ", "20 JUL 2026", "31-02-2026", "2026-07-20",
            "2026-07-20T10:30:00+00:00", "2026-07-20T10:30:00.5Z", "not-a-date", "", None, "03 Jul 2026",
            "2026-07-20 24:00:00", "2026-07-20 10:60:00", "2026-07-20 10:30:60", "Jul 20, 2026", "20 July 2026"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    from riskloom.functions.timestamps import with_iso_published_at

    got = [r[0] for r in with_iso_published_at(df, "p", "iso").select("iso").collect()]
    assert got == [bf.published(v) for v in vals]
    assert got[0] == "2026-07-20T10:30:00Z" and got[16] == "2026-07-03T00:00:00Z"


def _raw(spark, rows):
    full = [("csv", "f.csv", i + 1, 0, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _aliases(spark):
    cats = spark.createDataFrame([("finance", "financial"), ("financial", "financial"), ("cyber", "cybersecurity"),
                                  ("cybersecurity", "cybersecurity")], "alias string, category string")
    ctys = spark.createDataFrame([("usa", "United States"), ("united states", "United States")],
                                 "alias string, country string")
    return cats, ctys


def test_validation_reasons(spark):
    # Rows made up for the test.
    rows = [
        ("E1", "\tnordhafen  reederei, ", "cyber", " 2.9", ".6", "March 5, 2026", "Usa ", "wire", None),
        ("E2", None, "esg", "none", "2", "soon", "", None, None),
        ("E3", "b", "esg", "4", "0.5", "20-07-2026", None, "s", "d"),
        ("E4", "b", "cyber", "7", "0.5", "20-07-2026", None, "s", "d"),
        ("E5", "b", "cyber", "4", "1.4", "20-07-2026", None, "s", "d"),
        ("E6", "b", "cyber", "4", "0.4", "31-02-2026", None, "s", "d"),
        ("E7", ",,,", "cyber", "4", "0.4", "01-02-2026", "united  states", "s", "d"),
        ("E8", "c", "Cyber ", "3", ".5", "03 Jul 2026", " côte d'ivoire ", "s", "d"),
    ]
    cats, ctys = _aliases(spark)
    norm = validation.normalize(_raw(spark, rows), cats, ctys)
    reasons = {r["event_id"]: r["reason"] for r in validation.rejected_from_normalized(norm).collect()}
    assert reasons == {"E2": "missing company name", "E3": "invalid category", "E4": "invalid severity",
                       "E5": "invalid confidence", "E6": "invalid published date", "E7": "missing company name"}
    valid = {r["event_id"]: r for r in validation.valid_from_normalized(norm).collect()}
    assert valid["E1"]["company_name"] == "Nordhafen Reederei" and valid["E1"]["category"] == "cybersecurity"
    assert (valid["E1"]["severity"], valid["E1"]["confidence"]) == (2, 0.6)
    assert valid["E1"]["country"] == "United States" and valid["E1"]["published_at"] == "2026-03-05T00:00:00Z"
    assert valid["E8"]["country"] == "Côte D'Ivoire" and valid["E8"]["confidence"] == 0.5


def _valid(spark, rows):
    schema = ("src_kind string, src_origin string, src_page bigint, src_pos bigint, event_id string, "
              "company_name string, category string, severity int, confidence double, published_at string, "
              "country string, source string, description string")
    return spark.createDataFrame(rows, schema)


def test_dedup_first_in_input_order(spark):
    t = "2026-07-20T00:00:00Z"
    rows = [
        ("feed", "h", 1, 0, "A", "Acme", "financial", 5, 0.5, t, None, "s", "Fire"),
        ("csv", "b.csv", 2, 0, "B", "Acme", "financial", 3, 0.5, t, None, "s", " fire "),
        ("csv", "a.csv", 9, 0, "C", "Acme", "financial", 4, 0.5, t, None, "s", "FIRE"),
        ("csv", "a.csv", 10, 0, "D", "Acme", "financial", 4, 0.5, t, None, "s", "two  words"),
        ("csv", "a.csv", 11, 0, "E", "Acme", "financial", 4, 0.5, t, None, "s", "two words"),
        ("csv", "a.csv", 12, 0, "F", "Acme", "financial", 4, 0.5, t, None, "s", None),
        ("csv", "a.csv", 13, 0, "G", "Acme", "financial", 4, 0.5, t, None, "s", "  "),
    ]
    v = _valid(spark, rows)
    unique = {r["event_id"] for r in dedup.unique_events(v).collect()}
    assert unique == {"C", "D", "E", "F"}
    dups = {r["event_id"]: (r["first_src_origin"], r["first_src_page"]) for r in dedup.duplicate_events(v).collect()}
    assert dups == {"A": ("a.csv", 9), "B": ("a.csv", 9), "G": ("a.csv", 12)}
    again = {r["event_id"] for r in dedup.unique_events(dedup.unique_events(v)).collect()}
    assert again == unique


def test_scoring_example(spark):
    as_of = dt.date(2026, 7, 25)
    # Severity, confidence and age in days: both sides of each age limit, and one event more than counts.
    cases = [(4, 0.36, 0), (1, 0.875, 7), (5, 0.62, 8), (3, 0.95, 30), (2, 0.15, 31), (5, 1.0, 200)]
    rows = [("csv", "f", i, 0, None, "A", "financial", s, c, (as_of - dt.timedelta(days=d)).isoformat() + "T12:00:00Z",
             None, None, None) for i, (s, c, d) in enumerate(cases)]
    rows.append(("csv", "f", 99, 0, None, "B", "financial", 2, 0.55,
                 (as_of - dt.timedelta(days=12)).isoformat() + "T00:00:00Z", None, None, None))
    scores = scoring.event_scores(_valid(spark, rows), as_of)
    got = sorted(r["event_risk_score"] for r in scores.where("company_name = 'A'").collect())
    assert got == sorted([28.8, 17.5, 49.6, 45.6, 3.6, 60.0])
    comp = {r["company_name"]: (r["company_risk_score"], r["risk_level"]) for r in scoring.company_scores(scores).collect()}
    assert comp == {"A": (40.3, "MEDIUM"), "B": (17.6, "LOW")}


def test_mean_score_by_level_example(spark):
    # Scores made up for the test: two LOW ones, none MEDIUM, and rows that no level takes.
    df = spark.createDataFrame([("Quill Bay", 12.5, "low"), ("Norrland Ferries", 31.0, "LOW"), ("Ada & Sons", 91.25, "High"),
                                ("Tern", 64.0, ""), ("Osk", None, "MEDIUM"), ("Brix", 55.0, None)],
                               "company_name string, company_risk_score double, risk_level string")
    got = [(r[0], r[1], r[2]) for r in scoring.mean_score_by_level(spark, df).collect()]
    assert got == [("LOW", 2, 21.75), ("MEDIUM", 0, 0.0), ("HIGH", 1, 91.25)]
    empty = scoring.mean_score_by_level(spark, df.where("false")).collect()
    assert [(r[0], r[1], r[2]) for r in empty] == [("LOW", 0, 0.0), ("MEDIUM", 0, 0.0), ("HIGH", 0, 0.0)]


def _page(p, has_more=True, items=2, extra=None):
    doc = {"page": p, "results": [{"event_id": f"E{p}-{i}", "company_name": "x", "severity": 3} for i in range(items)]}
    if has_more is not None:
        doc["has_more"] = has_more
    if extra:
        doc.update(extra)
    return json.dumps(doc)


def test_feed_stop_rule(spark):
    # Fetch attempts made up for the test.
    rows = [
        (1, "f1", 1, 50, 1, 200, _page(1)),
        (2, "f1", 2, 50, 1, 503, '{"detail": "x"}'),
        (3, "f1", 2, 50, 2, 200, _page(2)),
        (4, "f1", 3, 50, 1, 200, _page(3, has_more=None)),
        (5, "f1", 4, 50, 1, 200, _page(4)),
        (6, "f2", 1, 50, 1, 200, _page(1)),
        (7, "f2", 2, 50, 1, 200, '{"page": 2, "results": [{"a"'),
        (8, "f2", 3, 50, 1, 200, _page(3)),
        (9, "f3", 1, 50, 1, 200, _page(1)),
        (10, "f3", 3, 50, 1, 200, _page(3)),
        (11, "f4", 1, 50, 1, 200, '"maintenance"'),
        (12, "f5", 1, 50, 1, 200, json.dumps({"has_more": "true", "results": [None, "n/a", 42, {"event_id": "k"}]})),
        (13, "f5", 2, 50, 1, 200, _page(2)),
        (14, "f6", 2, 50, 1, 200, _page(2)),
        (15, "f7", 1, 50, 1, None, None),
    ]
    fp = spark.createDataFrame(
        [(a, b, c, d, e, dt.datetime(2026, 1, 1), f, g) for a, b, c, d, e, f, g in rows],
        "fetch_id long, feed string, page int, page_size int, attempt int, fetched_at timestamp, http_status int, "
        "body string",
    )
    got = {(r["feed"], r["page"]): (r["outcome"], r["has_more"], r["items"], r["kept"], r["attempts"])
           for r in feed.scan_pages(fp).collect()}
    assert got[("f1", 1)] == ("ok", True, 2, True, 1)
    assert got[("f1", 2)] == ("ok", True, 2, True, 2)
    assert got[("f1", 3)] == ("ok", None, 2, True, 1)
    assert got[("f1", 4)][3] is False
    assert got[("f2", 2)][0] == "failed" and not got[("f2", 2)][3] and got[("f2", 1)][3]
    assert got[("f3", 1)][3] and not got[("f3", 3)][3]
    assert got[("f4", 1)] == ("not_object", None, 0, False, 1)
    assert got[("f5", 1)] == ("ok", None, 1, True, 1) and not got[("f5", 2)][3]
    assert not got[("f6", 2)][3]
    assert got[("f7", 1)][0] == "failed"
    items = feed.feed_events(fp).collect()
    assert {(r["src_origin"], r["src_page"], r["src_pos"]) for r in items if r["src_origin"] == "f5"} == {("f5", 1, 3)}
    assert len(items) == 6 + 2 + 2 + 1
    assert {r["severity"] for r in items if r["src_origin"] == "f1"} == {"3"}


def test_feed_bodies_as_written(spark):
    # Bodies made up for the test.
    bodies = [
        '{"results": [{"event_id": 12345678901234567890123, "severity": 1e2, "confidence": 0.610, "description": "a \\"3\\" -4 b"}], "has_more": true}',
        '{"results": [{"event_id": "E", "severity": -3, "country": null, "tags": [1, 2]}, "{\\"event_id\\": 1}", 7], "has_more": true, "total": 1, "total": 2}',
        '{"results": [{"event_id": "E"}]} and more',
        '{"results": [{"event_id": "E"}]}, {}',
        '{"results": "none", "has_more": "true"}',
    ]
    rows = [(i, f"g{i}", 1, 50, 1, dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    fp = spark.createDataFrame(rows, "fetch_id long, feed string, page int, page_size int, attempt int, fetched_at timestamp, http_status int, body string")
    got = {r["feed"]: (r["outcome"], r["has_more"]) for r in feed.scan_pages(fp).collect()}
    assert got == {"g0": ("ok", True), "g1": ("ok", True), "g2": ("failed", None), "g3": ("failed", None), "g4": ("ok", None)}
    items = {(r["src_origin"], r["src_pos"]): r for r in feed.feed_events(fp).collect()}
    r = items[("g0", 0)]
    assert (r["event_id"], r["severity"], r["confidence"], r["description"]) == ("12345678901234567890123", "1e2", "0.610", 'a "3" -4 b')
    assert (items[("g1", 0)]["severity"], items[("g1", 0)]["country"]) == ("-3", None)


@pytest.mark.parametrize("text_in,expected", [("Acme Ltd.", "Acme"), ("Acme, Ltd", "Acme"), ("Acme Pvt Ltd", "Acme"),
                                              ("Acme pvt. LTD.", "Acme"), ("Ltd Holdings", "Ltd Holdings"),
                                              ("Acmeltd", "Acmeltd"), ("Acme Ltd Ltd.", "Acme"),
                                              ("Acme,Ltd", "Acme")])
def test_legal_suffix(spark, text_in, expected):
    df = _valid(spark, [("csv", "f", 1, 0, None, text_in, "financial", 1, 0.5, "2026-01-01T00:00:00Z", None, None,
                         None)])
    assert dedup.fold_legal_suffix(df).first()["company_name"] == expected
