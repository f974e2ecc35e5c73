"""Counts and summaries over events, scores and profiles, against plain Python on the small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators import audits, bursts, company_names, cube, dedup, policies, profiles, scoring, sketches, summaries
from riskloom.plans.workload import Workload
from tests import brute_force as bf

AS_OF = dt.date(2026, 7, 25)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, data_root):
    """The same events as Spark tables and as plain rows."""
    tables = os.path.join(data_root, request.param)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables at {tables}")
    raw = bf.raw_events(tables)
    valid, rejected = bf.validate(raw, tables)
    unique, duplicates = bf.dedup(valid)
    work = Workload(spark, tables).keep("normalized", "valid", "unique")
    return work, dict(raw=raw, valid=valid, rejected=rejected, unique=sorted(unique, key=bf.order), duplicates=duplicates)


def table(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(k(r) if callable(k) else r[k] for k in keys)].append(r)
    return out


def close(got, want):
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k] == pytest.approx(row), k


def stripped(r):
    return r["company_name"].strip()


def day(r):
    return dt.date.fromisoformat(r["published_at"][:10])


def week(r):
    return day(r) - dt.timedelta(days=day(r).weekday())


def test_company_profile_parts(both):
    work, plain = both
    named = {k[0]: v for k, v in grouped(plain["unique"], stripped).items() if k[0]}
    assert table(profiles.company_event_counts(work.unique), "company_name") == {(n,): (len(v),) for n, v in named.items()}
    first = {(n,): (next((r["country"] for r in v if r["country"] is not None), None),) for n, v in named.items()}
    assert table(profiles.company_country(work.unique), "company_name") == first
    # most_common keeps the order of first appearance among equal counts.
    top = {(n, i): c for n, v in named.items() for i, c in enumerate(Counter(r["category"] for r in v).most_common(3), start=1)}
    assert table(profiles.company_top_categories(work.unique), "company_name", "rank") == top


def test_summaries_of_unique_events(both):
    work, plain = both
    by_name = grouped(plain["unique"], "company_name")
    mix = {r["company_name"]: r for r in summaries.category_mix_per_company(work.unique).collect()}
    assert {n: (r["total"], {c: r[c] for c in r.asDict() if r[c] and c not in ("company_name", "total")}) for n, r in mix.items()} == {
        n: (len(v), dict(Counter(r["category"] for r in v))) for (n,), v in by_name.items()}
    weeks = {k: (len(v), max(r["severity"] for r in v), sum(r["confidence"] for r in v) / len(v))
             for k, v in grouped(plain["unique"], "company_name", week, "category").items()}
    close(table(summaries.company_weekly_event_counts(work.unique), "company_name", "week", "category"), weeks)
    low = {k: [r["confidence"] for r in v] for k, v in by_name.items()}
    close(table(summaries.low_confidence_share(work.unique), "company_name"),
          {k: (len(c), sum(x < 0.25 for x in c), sum(x < 0.25 for x in c) / len(c), sum(c) / len(c)) for k, c in low.items()})


def test_audits(both):
    work, plain = both
    ids = grouped([r for r in plain["valid"] if (r["event_id"] or "").strip()], lambda r: r["event_id"].strip())
    reused = {k: (len(v), len({bf.key(r) for r in v}), len({r["company_name"] for r in v}), len({r["src_kind"] for r in v})) for k, v in ids.items() if len(v) > 1}
    assert table(audits.event_id_reuse(work.keyed), "event_id") == reused

    def outlet(r):
        return (r["source"] or "").strip() or None

    parts = {name: grouped(plain[name], outlet) for name in ("raw", "rejected", "duplicates", "unique", "valid")}
    got = table(audits.source_reliability(work.raw, work.rejected, work.duplicates, work.unique, work.valid), "outlet")
    want = {}
    for k in parts["raw"]:
        sure = [r["confidence"] for r in parts["valid"].get(k, [])]
        want[k] = (*[len(parts[n].get(k, [])) for n in ("raw", "rejected", "duplicates", "unique")], sum(sure) / len(sure) if sure else None)
    close(got, want)


def test_summaries_of_scores_and_profiles(both):
    work, plain = both
    scored = [(r, float(bf.event_score(r, AS_OF)[0])) for r in plain["unique"]]
    want = {}
    for category in {r["category"] for r, _ in scored}:
        own = [(r["company_name"], s) for r, s in scored if r["category"] == category]
        points = [s for _, s in own]
        want[category,] = (len(own), len({n for n, _ in own}), sum(points) / len(own), max(points), sum(s >= 70 for s in points))
    events = scoring.event_scores(work.unique, AS_OF)
    close(table(summaries.category_risk_summary(events), "category"), want)
    for r in sketches.approx_event_score_quantiles(events).collect():
        points = sorted(s for e, s in scored if e["category"] == r["category"])
        assert r["events"] == len(points) and (r["p50"], r["p99"]) == (points[-(-len(points) // 2) - 1], points[-(-99 * len(points) // 100) - 1])

    country = {n: next((r["country"] for r in v if r["country"] is not None), None) for (n,), v in grouped(plain["unique"], stripped).items()}
    rows = [(country[n.strip()], s, level, n.strip()) for n, (s, level) in bf.company_scores(plain["unique"], AS_OF).items() if n.strip()]
    found = profiles.company_profiles(scoring.company_scores(events), work.unique)
    want = {(c,): (len(v), *[sum(r[2] == x for r in v) for x in ("LOW", "MEDIUM", "HIGH")], sum(r[1] for r in v) / len(v)) for (c,), v in grouped(rows, 0).items()}
    close(table(summaries.country_risk_summary(found), "country"), want)
    best = {(c, i): (n, s, level) for (c,), v in grouped(rows, 0).items() if c is not None
            for i, (_, s, level, n) in enumerate(sorted(v, key=lambda r: (-r[1], r[3].lower(), r[3]))[:2], start=1)}
    assert table(summaries.top_companies_per_country(found, 2), "country", "rank") == best


def test_estimates(both):
    work, plain = both
    per_country = {k: len({r["company_name"] for r in v}) for k, v in grouped(plain["valid"], "country").items()}
    per_day = {k: len({bf.key(r) for r in v}) for k, v in grouped(plain["valid"], day).items()}
    for got, want in ((table(sketches.approx_companies_per_country(work.valid), "country"), per_country),
                      (table(sketches.approx_unique_events_per_day(work.keyed), "day"), per_day)):
        assert got.keys() == want.keys() and all(abs(got[k][-1] - n) <= max(2, 0.03 * n) for k, n in want.items())
    counts, total = Counter(r["company_name"] for r in plain["valid"]), len(plain["valid"])
    got = table(sketches.heavy_hitter_companies(work.valid), "company_name")
    assert got == {(n,): (c, pytest.approx(c / total)) for n, c in counts.items() if c >= total / 100}


def test_cube_totals(both, tmp_path):
    work, plain = both
    cube.summaries(work.unique).write.parquet(str(tmp_path / "cube"))
    got = table(cube.totals(work.spark.read.parquet(str(tmp_path / "cube"))), "by_country", "by_category", "by_week", "country", "category", "week")
    want = defaultdict(list)
    for r, split in itertools.product(plain["unique"], itertools.product((True, False), repeat=3)):
        want[*split, *[v if s else None for s, v in zip(split, (r["country"], r["category"], week(r)))]].append(r["company_name"])
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    assert all(abs(got[k][1] - len(set(v))) <= max(2, 0.03 * len(set(v))) for k, v in want.items())


def test_bursts(both):
    work, plain = both
    # One company takes most of the events, so its spells reach across many stretches of time.
    hot = [{**r, "company_name": "Hot" if i % 10 else r["company_name"]} for i, r in enumerate(plain["unique"])]
    schema = "company_name string, published_at string, severity int, category string"
    df = work.spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in hot], schema)
    for hours, least in ((24, 3), (1, 2), (0, 1)):
        want = {}
        for (name,), events in grouped(hot, "company_name").items():
            events.sort(key=lambda r: r["published_at"])
            runs = []
            for r in events:
                t = dt.datetime.fromisoformat(r["published_at"])
                if not runs or t - runs[-1][0] > dt.timedelta(hours=hours):
                    runs.append([t, []])
                runs[-1][0] = t
                runs[-1][1].append(r)
            want |= {(name, run[0]["published_at"]): (run[-1]["published_at"], len(run), max(r["severity"] for r in run), sorted({r["category"] for r in run}))
                     for _, run in runs if len(run) >= least}
        assert table(bursts.incident_bursts(df, hours, least), "company_name", "started_at") == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_similar_names(spark):
    # Names made up for the test: short, long, accented, padded and with swapped characters.
    base = ["", "A", "B", "Ab", "Acme", "Acme ", "Acem", "Acmé", "Brandt Water", "Brandt Wafer", "Brant Wafers", "Ōta 𝒳 Works", "Ōta 𝒴 Work", "N" * 40 + "orth", "N" * 42 + "orth"]
    base += [f"Tidewater Freight {a}{b}" for a in "abc" for b in ("", "x", "xy", "zzz")]
    df = spark.createDataFrame([(n,) for i, n in enumerate(base) for _ in range(1 + i % 3)], "company_name string")
    count = {n: 1 + i % 3 for i, n in enumerate(base)}
    want = {(a, b): (edits(a, b), count[a], count[b]) for a in base for b in base if a < b and edits(a, b) <= 2}
    assert table(company_names.similar_company_names(df), "name_a", "name_b") == want


def test_policies(both):
    work, plain = both
    got = table(policies.compare_policies(work.valid, AS_OF), "policy", "company_name")
    worst = {k: max(r["severity"] for r in v) for (k,), v in grouped(plain["valid"], bf.key).items()}
    folded = work.spark.createDataFrame([(n,) for n in {r["company_name"] for r in plain["valid"]}], "company_name string")
    name = {r["old"]: r["company_name"] for r in dedup.fold_legal_suffix(folded.withColumn("old", F.col("company_name"))).collect()}
    events = {
        "suffix_folded": bf.dedup([{**r, "company_name": name[r["company_name"]]} for r in plain["valid"]])[0],
        "no_weak_reports": [r for r in plain["unique"] if r["confidence"] >= 0.25],
        "worst_severity": [{**r, "severity": worst[bf.key(r)]} for r in plain["unique"]],
    }
    current, none = bf.company_scores(plain["unique"], AS_OF), (None, None)
    want = {}
    for policy, own in events.items():
        scores = bf.company_scores(own, AS_OF)
        want |= {(policy, n): (*current.get(n, none), *scores.get(n, none)) for n in current.keys() | scores.keys()}
    assert got == want
