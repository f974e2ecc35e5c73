"""Score history and reports against plain Python over the collected events."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from riskloom.plans import exports, reports
from riskloom.plans.workload import Workload
from riskloom.settings import SRC_COLS

AS_OF = dt.date(2026, 7, 25)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def work(spark, folder):
    return Workload(spark, folder).keep("normalized", "valid", "unique")


@pytest.fixture(scope="module")
def events(work):
    """Collected normalized, unique and duplicate events."""
    return work.normalized.collect(), work.unique.collect(), work.duplicates.collect()


def _key(r):
    return tuple(r[c] for c in SRC_COLS)


def test_reject_reasons(spark, folder, events):
    norm = events[0]
    total = Counter(r["src_kind"] for r in norm)
    want = Counter((r["src_kind"], r["reason"]) for r in norm if r["reason"])
    got = {(r["src_kind"], r["reason"]): (r["rejected"], r["share"]) for r in reports.reject_reason_counts(spark, folder).collect()}
    assert got == {k: (n, pytest.approx(n / total[k[0]])) for k, n in want.items()}


def test_quality_by_file(spark, folder, work, events):
    norm, unique, duplicates = events
    want = defaultdict(lambda: [0, 0, 0, 0])
    for rows, at in (([r for r in norm if r["reason"]], 1), (duplicates, 2), (unique, 3)):
        for r in rows:
            if r["src_kind"] == "csv":
                want[r["src_origin"]][at] += 1
    for r in norm:
        if r["src_kind"] == "csv":
            want[r["src_origin"]][0] += 1
    got = {r["file_name"]: [r["lines"], r["rejected"], r["duplicates"], r["unique_kept"]] for r in reports.quality_by_file(spark, folder).collect()}
    assert got == dict(want)


def test_name_variants(spark, folder, events):
    names = defaultdict(Counter)
    for r in events[0]:
        if not r["reason"]:
            names[r["n_company"]][r["company_name"]] += 1
    got = {r["company_name"]: (r["events"], r["variants"], r["top_variant"], r["top_variant_events"])
           for r in reports.company_name_variants(spark, folder).collect()}
    want = {}
    for name, c in names.items():
        top = min(c, key=lambda v: (-c[v], v is None, (v or "").encode()))
        want[name] = (sum(c.values()), len(c), top, c[top])
    assert got == want


def test_cross_source_duplicates(spark, folder, events):
    _, unique, duplicates = events
    ids = {_key(r): (r["event_id"] or "").strip() for r in unique}
    want = defaultdict(lambda: [0, 0])
    for r in duplicates:
        own = (r["event_id"] or "").strip()
        same = own != "" and own == ids[tuple(r[f"first_{c}"] for c in SRC_COLS)]
        want[(r["first_src_kind"], r["src_kind"])][0 if same else 1] += 1
    got = {(r["first_src_kind"], r["src_kind"]): [r["same_event_id"], r["new_event_id"]]
           for r in reports.cross_source_duplicates(spark, folder).collect()}
    assert got == dict(want)


def test_profiles_count_country_and_categories(work, events):
    unique = sorted(events[1], key=_key)
    by_company = defaultdict(list)
    for r in unique:
        by_company[r["company_name"].strip()].append(r)
    for p in work.profiles(AS_OF).collect():
        own = by_company[p["company_name"]]
        seen = Counter(r["category"] for r in own)  # keeps the order of first sight
        best = sorted(seen, key=lambda c: -seen[c])[:3]
        country = next((r["country"] for r in own if r["country"] is not None), None)
        assert (p["event_count"], p["country"]) == (len(own), country)
        assert [(c["category"], c["count"]) for c in p["top_categories"]] == [(c, seen[c]) for c in best]


def test_exported_scores_read_back(spark, folder, work):
    got = exports.export_scores_csv(spark, folder, as_of=AS_OF)
    assert got.count() == work.company_scores(AS_OF).count()
