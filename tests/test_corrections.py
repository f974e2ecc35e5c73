"""Corrected outputs equal those of a refresh over corrected input."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.functions.timestamps import utc_date
from riskloom.operators.page_versions import page_versions
from riskloom.plans import corrections
from riskloom.plans.refresh import OUTPUTS, refresh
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
def before(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("before"))
    refresh(Workload(spark, folder), out, AS_OF)
    return out


def rows(df):
    return Counter(map(str, df.collect()))


def places(spark, out):
    return {tuple(r[c] for c in SRC_COLS): t for t in ("unique", "duplicate", "rejected")
            for r in spark.read.parquet(f"{out}/{t}_events").collect()}


def assert_same(spark, got, want):
    for name in OUTPUTS:
        expected = want[name]
        assert rows(spark.read.parquet(f"{got}/{name}").select(*expected.columns)) == rows(expected), name


def test_reprocessed_quarantine(spark, folder, before, tmp_path):
    w = Workload(spark, folder)
    new = spark.createDataFrame([("esg", "legal_regulatory"), ("fraud-reputation", "fraud_reputation")], "alias string, category string")
    aliases = w.category_aliases.select("alias", "category").unionByName(new)
    moved = corrections.reprocess_quarantine(spark, before, str(tmp_path / "a"), aliases, w.country_aliases, AS_OF).collect()
    want = refresh(Workload(spark, folder, category_aliases=aliases), str(tmp_path / "w"), AS_OF)
    assert_same(spark, str(tmp_path / "a"), want)
    now = places(spark, str(tmp_path / "w"))
    assert {tuple(r[c] for c in SRC_COLS): r["outcome"] for r in moved} == {k: now[k] for k, t in places(spark, before).items() if t == "rejected"}
    assert {r["old_reason"] for r in moved if r["outcome"] != "rejected"} <= {"invalid category"}


def test_withdrawn_landing_day(spark, folder, before, tmp_path):
    w = Workload(spark, folder)
    moved = corrections.withdraw_landing_day(spark, before, str(tmp_path / "a"), w.csv_rows, AS_OF).collect()
    day = w.csv_rows.agg(F.min(utc_date("landed_at"))).first()[0]
    want = refresh(Workload(spark, folder, csv_rows=w.csv_rows.where(utc_date("landed_at") != F.lit(day))), str(tmp_path / "w"), AS_OF)
    assert_same(spark, str(tmp_path / "a"), want)
    was, now = places(spark, before), places(spark, str(tmp_path / "w"))
    assert {tuple(r[c] for c in SRC_COLS): (r["was"], r["now"]) for r in moved} == {
        k: (t, now.get(k, "withdrawn")) for k, t in was.items() if now.get(k) != t
    }


def test_page_versions(spark):
    # Responses made up for the test.
    def body(*ids, more=True, **extra):
        return json.dumps({**extra, "has_more": more, "results": [{"event_id": i, "severity": 2} for i in ids]})

    bodies = [(1, body("a", "a", "b")), (2, body("a", "a", "b", total=9)), (3, None), (4, "oops"), (5, body("a", "c", "b")),
              (6, body("b", "c", "a")), (7, body("a", "a", "b")), (7, body("ignored"))]
    data = [(n, "f", 1, 50, attempt, dt.datetime(2026, 1, 1), 200, b) for n, (attempt, b) in enumerate(bodies)]
    df = spark.createDataFrame(data, "fetch_id long, feed string, page int, page_size int, attempt int, fetched_at timestamp, http_status int, body string")
    got = [tuple(r)[2:] for r in page_versions(df).orderBy("version").collect()]
    assert got == [
        (1, 1, 2, "ok", True, 3, 3, 0, False, False),
        (2, 3, 4, "failed", None, 0, 0, 3, False, True),
        (3, 5, 5, "ok", True, 3, 3, 0, False, True),
        (4, 6, 6, "ok", True, 3, 0, 0, False, True),
        (5, 7, 7, "ok", True, 3, 1, 1, True, True),
    ]
