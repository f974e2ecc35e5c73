"""A slow, plain-Python statement of the pipeline rules, used to check Spark.

It reads the same tables with pandas and applies each rule row by row with
Python's own string, float, JSON and date functions.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

FIELDS = ["event_id", "company_name", "category", "severity", "confidence", "published_at", "country", "source",
          "description"]
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def scan_pages(feed_pages: pd.DataFrame) -> dict:
    pages = {}
    for feed, g in feed_pages.groupby("feed"):
        for page, pg in g.groupby("page"):
            last = pg.sort_values(["attempt", "fetch_id"]).iloc[-1]
            status = _none(last["http_status"])
            body = _none(last["body"])
            outcome, has_more, results = "failed", None, None
            if status == 200 and body is not None:
                try:
                    doc = json.loads(body, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
                    outcome = "ok" if isinstance(doc, dict) else "not_object"
                    if outcome == "ok":
                        hm = doc.get("has_more")
                        has_more = hm if isinstance(hm, bool) else None
                        results = doc.get("results")
                except ValueError:
                    outcome = "failed"
            items = []
            if outcome == "ok" and isinstance(results, list):
                items = [(i, it) for i, it in enumerate(results) if isinstance(it, dict)]
            pages[(feed, int(page))] = dict(attempts=len(pg), http_status=status, outcome=outcome,
                                            has_more=has_more, items=items)
    kept = set()
    feeds = {f for f, _ in pages}
    for feed in feeds:
        p = 1
        while (feed, p) in pages and pages[(feed, p)]["outcome"] == "ok":
            kept.add((feed, p))
            if pages[(feed, p)]["has_more"] is not True:
                break
            p += 1
    for k, v in pages.items():
        v["kept"] = k in kept
    return pages


def _item_text(v):
    if v is None:
        return None
    if isinstance(v, tuple) and v[0] == "num":
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def raw_events(tables_dir: str) -> list[dict]:
    rows = load(tables_dir, "risk_csv_rows").drop_duplicates(["file_name", "line_no"])
    out = []
    for r in rows.itertuples(index=False):
        e = {"src_kind": "csv", "src_origin": r.file_name, "src_page": int(r.line_no), "src_pos": 0}
        for f in FIELDS:
            e[f] = _none(getattr(r, f))
        out.append(e)
    for (feed, page), p in scan_pages(load(tables_dir, "feed_pages")).items():
        if not p["kept"]:
            continue
        for pos, it in p["items"]:
            e = {"src_kind": "feed", "src_origin": feed, "src_page": page, "src_pos": pos}
            for f in FIELDS:
                e[f] = _item_text(it.get(f))
            out.append(e)
    return out


def company(v) -> str:
    s = " ".join((v or "").split())
    return s.rstrip(",").title()


def plain_number(v):
    if v is None:
        return None
    s = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def severity(v):
    d = plain_number(v)
    if d is None or d != d or d in (float("inf"), float("-inf")):
        return None
    n = int(d)
    return n if 1 <= n <= 5 else None


def confidence(v):
    d = plain_number(v)
    return d if d is not None and 0 <= d <= 1 else None


_PATTERNS = [
    (r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z", "YMDhms"),
    (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", "YMDhms"),
    (r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})", "YMDhm"),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", "DMY"),
    (r"([A-Za-z]+) (\d{1,2}), (\d{4})", "BDY"),
    (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", "DbY"),
]


def published(v):
    if v is None:
        return None
    s = " ".join(v.split())
    for pat, order in _PATTERNS:
        m = re.fullmatch(pat.replace(r"\d", "[0-9]"), s)
        if not m:
            continue
        parts = dict(Y=0, M=0, D=0, h=0, m=0, s=0)
        for key, g in zip(order, m.groups()):
            if key == "B":
                if g.lower() not in MONTHS:
                    return None
                parts["M"] = MONTHS.index(g.lower()) + 1
            elif key == "b":
                abbr = [x[:3] for x in MONTHS]
                if g.lower() not in abbr:
                    return None
                parts["M"] = abbr.index(g.lower()) + 1
            else:
                parts[key] = int(g)
        try:
            t = dt.datetime(parts["Y"], parts["M"], parts["D"], parts["h"], parts["m"], parts["s"])
        except ValueError:
            return None
        return t.strftime("%Y-%m-%dT%H:%M:%SZ")
    return None


def validate(raw: list[dict], tables_dir: str):
    cats = dict(load(tables_dir, "category_aliases")[["alias", "category"]].itertuples(index=False))
    ctys = dict(load(tables_dir, "country_aliases")[["alias", "country"]].itertuples(index=False))
    valid, rejected = [], []
    for e in raw:
        name = company(e["company_name"])
        cat = cats.get((e["category"] or "").strip().lower()) if e["category"] is not None else None
        sev, conf, pub = severity(e["severity"]), confidence(e["confidence"]), published(e["published_at"])
        ckey = (e["country"] or "").strip().lower()
        country = (ctys.get(ckey) or ckey.title()) if ckey else None
        reason = None
        if name == "":
            reason = "missing company name"
        elif cat is None:
            reason = "invalid category"
        elif sev is None:
            reason = "invalid severity"
        elif conf is None:
            reason = "invalid confidence"
        elif pub is None:
            reason = "invalid published date"
        if reason:
            rejected.append({**e, "reason": reason})
        else:
            valid.append({**e, "company_name": name, "category": cat, "severity": sev, "confidence": conf,
                          "published_at": pub, "country": country})
    return valid, rejected


def order(e):
    return (e["src_kind"], e["src_origin"], e["src_page"], e["src_pos"])


def key(e):
    return (e["company_name"].strip().lower(), e["category"].strip().lower(), (e["description"] or "").strip().lower())


def dedup(valid: list[dict]):
    first = {}
    for e in sorted(valid, key=order):
        first.setdefault(key(e), e)
    unique = list(first.values())
    dups = [e for e in valid if first[key(e)] is not e]
    return unique, dups


def event_score(e, as_of: dt.date):
    days = (as_of - dt.date.fromisoformat(e["published_at"][:10])).days
    w = Decimal("1.0") if days <= 7 else Decimal("0.8") if days <= 30 else Decimal("0.6")
    raw = Decimal(e["severity"]) * 20 * Decimal(repr(e["confidence"])) * w
    return min(Decimal(100), raw).quantize(Decimal("0.01"), ROUND_HALF_UP), days


def company_scores(unique: list[dict], as_of: dt.date) -> dict:
    per = {}
    for e in sorted(unique, key=order):
        s, _ = event_score(e, as_of)
        per.setdefault(e["company_name"], []).append(s)
    out = {}
    for name, scores in per.items():
        top = sorted(scores, reverse=True)[:5]
        mean = (sum(top) / len(top)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        level = "LOW" if mean < 40 else "MEDIUM" if mean < 70 else "HIGH"
        out[name] = (float(mean), level)
    return out
