"""Whole jobs on the small tables, checked against brute force or against each other."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import audits, dedup
from riskloom.operators.classify import category_from_description
from riskloom.operators.clusters import incident_clusters
from riskloom.plans.workload import Workload

AS_OF = dt.date(2026, 7, 25)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def work(spark, small):
    return Workload(spark, small)


def _src(r, p=""):
    return (r[f"{p}src_kind"], r[f"{p}src_origin"], r[f"{p}src_page"], r[f"{p}src_pos"])


def test_incident_clusters_match_union_find(spark, work):
    keyed = work.keyed.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in keyed:
        node = _src(r)
        find(node)
        parent[find(node)] = find(("key", r["key_company"], r["key_category"], r["key_description"]))
        eid = (r["event_id"] or "").strip()
        if eid:
            parent[find(("key", r["key_company"], r["key_category"], r["key_description"]))] = find(("id", eid))
    groups = {}
    for r in keyed:
        groups.setdefault(find(_src(r)), []).append(_src(r))
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {_src(r): ((r["cluster_kind"], r["cluster_origin"], r["cluster_page"], r["cluster_pos"]), r["cluster_size"])
           for r in incident_clusters(work.keyed).collect()}
    assert got == want


def test_category_model_accuracy(spark, work):
    pred = category_from_description(dedup.with_keys(work.unique), work.rejected)
    described = pred.where(F.col("category").isNotNull() & F.col("predicted_category").isNotNull())
    total = described.count()
    right = described.where(F.col("category") == F.col("predicted_category")).count()
    assert total > 0 and right >= 0.9 * total
    assert pred.count() == work.unique.count() + work.rejected.where(F.col("reason") == "invalid category").count()


def test_arrival_lag_percentiles_exact(spark, work):
    stats = {r["src_kind"]: r for r in audits.arrival_lag_stats(work.valid, work.csv_rows, work.scanned_pages).collect()}
    landed = {r["file_name"]: r["landed_at"] for r in work.csv_rows.select("file_name", "landed_at").collect()}
    fetched = {(r["feed"], r["page"]): r["fetched_at"] for r in work.scanned_pages.collect()}
    lags = {"csv": [], "feed": []}
    for r in work.valid.collect():
        arrival = landed[r["src_origin"]] if r["src_kind"] == "csv" else fetched[(r["src_origin"], r["src_page"])]
        pub = dt.datetime.fromisoformat(r["published_at"].replace("Z", ""))
        lags[r["src_kind"]].append((arrival - pub).total_seconds() / 3600)
    for kind, values in lags.items():
        values.sort()
        for q, col in ((0.5, "p50_lag"), (0.95, "p95_lag")):
            import math

            assert stats[kind][col] == pytest.approx(values[max(1, math.ceil(q * len(values))) - 1])
