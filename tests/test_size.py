"""What jobs carry from step to step stays small; events are made up for these tests."""

from __future__ import annotations

import datetime as dt

from riskloom.functions.timestamps import with_iso_published_at
from riskloom.operators import dedup
from riskloom.operators.classify import category_from_description
from riskloom.plans import hindsight
from riskloom.sources import feed


def test_fields_of_a_feed_item_come_from_one_parse(spark):
    pages = spark.createDataFrame([("f", 1, '{"results": [{"event_id": "E1", "severity": 2.50}]}')], "feed string, page int, body string")
    items = feed.page_items(pages)
    assert [(r["event_id"], r["severity"], r["source"]) for r in items.collect()] == [("E1", "2.50", None)]
    # Two parses of the body and one of each item.
    assert items._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 3


def test_answers_are_kept_per_period_not_per_day(spark):
    first, last = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    periods = [(first, last, "Acme", 50.0, "MEDIUM"), (dt.date(2026, 3, 1), dt.date(2026, 3, 31), "ACME", 90.0, "HIGH")]
    told = hindsight.answers_in_force(spark.createDataFrame(periods, "start date, end date, company_name string, company_risk_score double, risk_level string"))
    days = [(first, 50.0), (dt.date(2026, 3, 1), 90.0), (dt.date(2026, 4, 1), 50.0), (dt.date(2027, 1, 1), None)]
    assert sorted((r["since"], r["score"]) for r in told.collect()) == [((day - dt.date(1970, 1, 1)).days, score) for day, score in days]


def test_time_parsing_is_small_enough_to_be_compiled(spark):
    times = spark.createDataFrame([("2 May 2026",), ("may 2, 2026",), ("02-05-2026",), ("2026/5/2 7:08",), ("2 Mai 2026",), ("31-02-2026",), (None,)], "t string")
    found = with_iso_published_at(times, "t", "iso")
    assert [r["iso"] for r in found.collect()] == ["2026-05-02T00:00:00Z"] * 3 + ["2026-05-02T07:08:00Z", None, None, None]
    # Parts are picked by their places, not by a branch for each layout and part.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 20
