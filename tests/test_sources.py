"""What the readers make of odd bodies and file names, and of fields that feed items lack or add."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from riskloom.plans import reports
from riskloom.settings import EVENT_FIELDS
from riskloom.sources import csv_folder, feed
from tests import brute_force as bf

# Bodies made up for the test.
BODIES = [
    "{}", ' {"a": 1}\n', "[1, 2]", '"text"', "null", "17", '{"a": 1, "a": 2}',
    "", " ", "{}] x", "{'a': 1}", '{"a": NaN}', "[-Infinity]", "{} {}", "{},{}", '{"a": 1', '{"a": "#end#"}', "[1],[2", "{}]", '{"a": [1}',
    "{a: 1}", "01", "tru", '{"a": "b" // c\n}', '"#end#"', '{"a":1},"#end#"]',
]


def _is_strict_json(body: str) -> bool:
    def refuse(name: str):
        raise ValueError(name)

    try:
        json.loads(body, parse_constant=refuse)
    except ValueError:
        return False
    return True


def _log(spark, bodies):
    rows = [(i, f"g{i:02}", 1, 50, 1, dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, feed string, page int, page_size int, attempt int, fetched_at timestamp, http_status int, body string")


def test_only_strict_json_is_valid(spark):
    got = {r["fetch_id"]: r["outcome"] for r in feed.attempt_outcomes(_log(spark, BODIES)).collect()}
    assert {BODIES[i]: o != "failed" for i, o in got.items()} == {b: _is_strict_json(b) for b in BODIES}


def test_item_fields_with_repeated_keys(spark):
    # A body made up for the test: a key twice, an extra and a missing field, and items that are no objects.
    item = {f: None for f in EVENT_FIELDS[1:]}
    text = json.dumps(item)[:-1] + ', "region": "x", "region": "y", "tags": {"a": [1]}}'
    body = f'{{"results": [{text}, 5, "n/a", {json.dumps(item)}], "total": 1, "total": 2}}'
    got = _log(spark, [body]).select(feed.item_fields(feed.F.col("body"))).first()[0]
    assert [sorted(keys) for keys in got] == [sorted([*item, "region", "tags"]), sorted(item)]


def test_schema_drift_equals_plain_python(spark, data_root):
    for name in ("sf0.001", "odd"):
        tables = os.path.join(data_root, name)
        if not os.path.isdir(tables):
            continue
        want = Counter()
        for (name, _), page in bf.scan_pages(bf.load(tables, "feed_pages")).items():
            for _, item in page["items"] if page["kept"] else []:
                want.update((name, f, "extra") for f in set(item) - set(EVENT_FIELDS))
                want.update((name, f, "missing") for f in set(EVENT_FIELDS) - set(item))
        got = {(r["feed"], r["field"], r["kind"]): r["items"] for r in reports.feed_schema_drift(spark, tables).collect()}
        assert got == dict(want) and got


def test_file_names_come_back_unchanged(spark, tmp_path):
    root = tmp_path / "land ing+%41"
    names = ["plain.csv", "sub dir/a b%é.csv", "x+y%20z/1.csv", f"deep{root}/2.csv"]
    for name in names:
        file = root / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(",".join(EVENT_FIELDS) + "\nE1" + "," * 8 + "\n", encoding="utf-8")
    got = csv_folder.read_event_folder(spark, str(root)).collect()
    assert sorted((r["file_name"], r["line_no"], r["event_id"], r["company_name"]) for r in got) == sorted((n, 1, "E1", "") for n in names)
