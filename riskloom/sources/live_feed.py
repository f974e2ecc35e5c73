"""Fetches the pages of live event feeds in parallel and lands every attempt.

A feed gives its events in numbered pages and tells only in each page whether more follow.  So
pages are asked for in waves: the first few of every feed, then twice as many of those feeds whose
pages all answered with more to come, and so on.  A wave is a read through a Spark data source
whose partitions are page ranges.  Each page is asked for up to ATTEMPTS times, until it answers
with status 200; a body that is no JSON is not asked for again.

The landed log has the columns of LOG_SCHEMA.  `feed.scan_pages` decides from it which pages count,
so pages fetched beyond a feed's end do no harm.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from riskloom.sources import feed

LOG_SCHEMA = "fetch_id bigint, feed string, page int, page_size int, attempt int, fetched_at timestamp, http_status int, body string"
ATTEMPTS = 3
PAGE_SIZE = 50
TIMEOUT_SECONDS = 5
#: Pages of a feed in its first wave, and pages that one task asks for.
FIRST_WAVE = 8
PAGES_PER_TASK = 20

#: Answers (feed, page, page size, attempt) with a status and a body, both None when time ran out.
Fetch = Callable[[str, int, int, int], tuple[int | None, str | None]]


def fetch_over_http(address: str, page: int, page_size: int, attempt: int) -> tuple[int | None, str | None]:
    request = Request(f"{address}?{urlencode({'page': page, 'page_size': page_size})}", headers={"Accept": "application/json"})
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as answer:
            return answer.status, answer.read().decode("utf-8", "replace")
    except HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")
    except (URLError, TimeoutError, ConnectionError):
        return None, None


@dataclass
class PageRange(InputPartition):
    feed: str
    pages: range


class FeedPageReader(DataSourceReader):
    def __init__(self, fetch: Fetch, ranges: list[PageRange], page_size: int):
        self.fetch, self.ranges, self.page_size = fetch, ranges, page_size

    def partitions(self) -> list[PageRange]:
        return self.ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in partition.pages:
            for attempt in range(1, ATTEMPTS + 1):
                status, body = self.fetch(partition.feed, page, self.page_size, attempt)
                yield partition.feed, page, self.page_size, attempt, _dt.datetime.now(_dt.timezone.utc), status, body
                if status == 200:
                    break


class FeedPageSource(DataSource):
    """Options: `wave`, a JSON object of [first, last] page by feed, and `page_size`."""

    fetch: Fetch = staticmethod(fetch_over_http)

    @classmethod
    def name(cls) -> str:
        return "live_feed_pages"

    def schema(self) -> str:
        return LOG_SCHEMA.split(", ", 1)[1]

    def reader(self, schema) -> DataSourceReader:
        ranges = [
            PageRange(name, range(at, min(at + PAGES_PER_TASK, last + 1)))
            for name, (first, last) in json.loads(self.options["wave"]).items()
            for at in range(first, last + 1, PAGES_PER_TASK)
        ]
        return FeedPageReader(type(self).fetch, ranges, int(self.options["page_size"]))


def _going_on(wave: DataFrame) -> list[str]:
    """The feeds whose pages of a wave all answered with more to come."""
    more = F.bool_and((F.col("outcome") == feed.OK) & F.coalesce("has_more", F.lit(False)))
    return [r["feed"] for r in feed.page_outcomes(wave).groupBy("feed").agg(more.alias("more")).where("more").collect()]


def fetch_feeds(spark: SparkSession, feeds: list[str], log: str, fetch: Fetch = fetch_over_http, page_size: int = PAGE_SIZE) -> DataFrame:
    """Fetches all pages of `feeds` (their addresses) into the folder `log`; returns the attempts of this run."""
    spark.dataSource.register(type("InjectedFeedSource", (FeedPageSource,), {"fetch": staticmethod(fetch)}))
    started, first, pages = _dt.datetime.now(_dt.timezone.utc), 1, FIRST_WAVE
    folder = f"{log.rstrip('/')}/started={started:%Y%m%dT%H%M%S%f}"
    number, waves = 0, []
    while feeds:
        last = first + pages - 1
        answers = spark.read.format(FeedPageSource.name()).options(wave=json.dumps({f: [first, last] for f in feeds}), page_size=page_size).load()
        waves.append(f"{folder}/wave={number}")
        fetch_id = F.xxhash64("feed", "page", "attempt", "fetched_at")
        answers.select(fetch_id.alias("fetch_id"), "*").write.parquet(waves[-1])
        feeds = _going_on(spark.read.schema(LOG_SCHEMA).parquet(waves[-1]))
        number, first, pages = number + 1, last + 1, pages * 2
    return spark.read.schema(LOG_SCHEMA).parquet(*waves) if waves else spark.createDataFrame([], LOG_SCHEMA)
