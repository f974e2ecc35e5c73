"""Jobs that look at past days, against a plain-Python run over what had arrived on each of them."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from functools import lru_cache

import pandas as pd
import pytest

from riskloom.plans import core, exports, hindsight
from riskloom.sources import feed
from riskloom.sources.tables import FEED_PAGES, read_table
from tests import brute_force as bf


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def events_by(small):
    """Unique events from the input that had arrived by the end of a day; None means all."""
    load = bf.load

    @lru_cache(maxsize=None)
    def unique(day, tables=small):
        def arrived(tables_dir, name):
            rows = load(tables_dir, name)
            for column in ("landed_at", "fetched_at"):
                if day is not None and column in rows:
                    rows = rows[rows[column].dt.date <= day]
            return rows

        bf.load = arrived
        try:
            return bf.dedup(bf.validate(bf.raw_events(tables), tables)[0])[0]
        finally:
            bf.load = load

    return unique


def test_overturned_answers(spark, small, events_by):
    @lru_cache(maxsize=None)
    def answers(arrived, as_of):
        found = {}
        for name, score in sorted(bf.company_scores(events_by(arrived), as_of).items()):
            if name.strip():
                found.setdefault(name.strip().lower(), score)
        return found

    want = {}
    for r in bf.load(small, "lookup_requests").itertuples():
        if r.route == "/companies/{name}" and r.company_name:
            as_of = r.requested_at.date() - dt.timedelta(days=1)
            served, corrected = (answers(day, as_of).get(r.company_name.lower(), (None, None)) for day in (as_of, None))
            want[r.request_id] = (as_of, *served, *corrected, served[1] != corrected[1])
    got = {r["request_id"]: tuple(r)[1:] for r in hindsight.audit_served_scores(spark, small).collect()}
    assert got == want and any(v[1] is not None for v in want.values())


def test_backtest(spark, small, events_by):
    severe = defaultdict(list)
    for r in events_by(None):
        if r["severity"] >= 4:
            severe[r["company_name"]].append(dt.date.fromisoformat(r["published_at"][:10]))
    want = {}
    for n in range(17):
        day = dt.date(2026, 3, 1) + dt.timedelta(days=7 * n)
        for name, (_, level) in bf.company_scores(events_by(day), day).items():
            followed = sum(1 <= (d - day).days <= 30 for d in severe[name])
            row = want.setdefault((day, level), [0, 0, 0])
            row[0], row[1], row[2] = row[0] + 1, row[1] + (followed > 0), row[2] + followed
    got = {(r["day"], r["risk_level"]): [r["companies"], r["hit"], r["severe_events"]] for r in hindsight.backtest_risk_levels(spark, small).collect()}
    assert got == want


def test_event_pages_read_back(spark, small, tmp_path):
    pages = exports.publish_event_pages(spark, small, str(tmp_path / "pages"), page_size=7).collect()
    assert [p["page"] for p in sorted(pages)] == list(range(1, len(pages) + 1)) and {p["total_pages"] for p in pages} == {len(pages)}
    lines = [line for f in (tmp_path / "pages").glob("part-*") for line in f.read_text().splitlines()]
    rows = [(json.loads(line)["page"], "f", json.loads(line)["page"], 7, 1, dt.datetime(2026, 8, 1), 200, line) for line in lines]
    log = spark.createDataFrame(rows, read_table(spark, small, FEED_PAGES).select("fetch_id", "feed", "page", "page_size", "attempt", "fetched_at", "http_status", "body").schema)
    back = sorted(feed.feed_events(log).collect(), key=lambda r: (r["src_page"], r["src_pos"]))
    want = sorted(core.unique_events(spark, small).collect(), key=bf.order)
    assert [[r[f] for f in bf.FIELDS] for r in back] == [[None if r[f] is None else str(r[f]) for f in bf.FIELDS] for r in want]
    with pytest.raises(ValueError):
        exports.publish_event_pages(spark, small, page_size=0)


def test_profile_changes_lead_from_old_to_new(spark, small, tmp_path, events_by):
    days = dt.date(2026, 4, 1), dt.date(2026, 5, 1)
    got = exports.export_profile_changes(spark, small, str(tmp_path / "changes"), *days)
    scores = [{(n.strip(), s, level) for n, (s, level) in bf.company_scores(events_by(d), d).items() if n.strip()} for d in days]
    moved = {c: {(r["company_name"], r["company_risk_score"], r["risk_level"]) for r in got.where(got["change"] == c).collect()} for c in ("added", "removed")}
    assert (scores[0] - moved["removed"]) | moved["added"] == scores[1] and moved["removed"] <= scores[0]
    assert got.dropDuplicates().count() == got.count() > 0


def test_written_tables(spark, small, tmp_path):
    for job in (core.rejected_events, core.unique_events, core.duplicate_events, core.company_scores, core.company_profiles):
        returned = job(spark, small, output_dir=str(tmp_path / job.__name__))
        written = spark.read.parquet(str(tmp_path / job.__name__))
        assert written.columns == returned.columns and sorted(map(str, written.collect())) == sorted(map(str, returned.collect())) != []
