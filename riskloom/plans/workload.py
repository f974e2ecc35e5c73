"""The shared frames of one workload folder, built lazily.

`Workload` reads the input tables of a folder and exposes each stage of the
pipeline as a DataFrame: raw events, normalized fields, valid and rejected
events, keys, unique and duplicate events, scores and profiles.  `keep()` writes
stages that a job reads several times.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.timestamps import iso_to_date
from riskloom.operators import dedup, profiles, scoring, validation
from riskloom.plans.storage import RunTables
from riskloom.settings import CSV_KIND
from riskloom.sources import feed, landed_csv, tables

#: Stages in the order in which they follow from each other.
STAGES = ("raw", "normalized", "valid", "rejected", "keyed", "unique", "duplicates")


class Workload:
    def __init__(self, spark: SparkSession, tables_dir: str | None = None, *, csv_rows: DataFrame | None = None,
                 feed_pages: DataFrame | None = None, category_aliases: DataFrame | None = None,
                 country_aliases: DataFrame | None = None, lookup_requests: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._given = {
            tables.CSV_ROWS: csv_rows,
            tables.FEED_PAGES: feed_pages,
            tables.CATEGORY_ALIASES: category_aliases,
            tables.COUNTRY_ALIASES: country_aliases,
            tables.LOOKUP_REQUESTS: lookup_requests,
        }

    def table(self, name: str) -> DataFrame:
        df = self._given.get(name)
        if df is not None:
            return df
        if self.tables_dir is None:
            raise ValueError(f"no input for table {name}")
        return tables.read_table(self.spark, self.tables_dir, name)

    # --- sources -------------------------------------------------------
    @cached_property
    def csv_rows(self) -> DataFrame:
        return self.table(tables.CSV_ROWS)

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self.table(tables.FEED_PAGES)

    @cached_property
    def category_aliases(self) -> DataFrame:
        return self.table(tables.CATEGORY_ALIASES)

    @cached_property
    def country_aliases(self) -> DataFrame:
        return self.table(tables.COUNTRY_ALIASES)

    @cached_property
    def lookup_requests(self) -> DataFrame:
        return self.table(tables.LOOKUP_REQUESTS)

    @cached_property
    def scanned_pages(self) -> DataFrame:
        return feed.scan_pages(self.feed_pages)

    @cached_property
    def csv_events(self) -> DataFrame:
        return landed_csv.csv_events(self.csv_rows)

    @cached_property
    def feed_events(self) -> DataFrame:
        return feed.feed_events(self.feed_pages, self.scanned_pages)

    @cached_property
    def raw(self) -> DataFrame:
        return self.csv_events.unionByName(self.feed_events)

    @cached_property
    def outcomes(self) -> DataFrame:
        """What every fetch attempt came to; written, since it takes a parse of all bodies."""
        return RunTables(self.spark, "attempt_outcomes").keep(feed.attempt_outcomes(self.feed_pages))

    # --- validation and dedup -----------------------------------------
    @cached_property
    def arrived(self) -> DataFrame:
        """Valid events of every line and every readable response, with its landed_at or fetch_id; written."""
        readable = self.outcomes.where(F.col("outcome") == feed.OK).select("fetch_id")
        lines = landed_csv.csv_events(self.csv_rows, keep=("landed_at",))
        items = feed.page_items(self.feed_pages.join(readable, "fetch_id", "left_semi"), keep=("fetch_id",))
        norm = validation.normalize(lines.unionByName(items, allowMissingColumns=True), self.category_aliases, self.country_aliases)
        return RunTables(self.spark, "arrived_events").keep(validation.valid_from_normalized(norm, keep=("landed_at", "fetch_id")))

    def keep_arrived(self) -> Workload:
        """Takes `valid` from `arrived`, so a job on past days and on all input validates each event once."""
        pages = feed.with_kept(RunTables(self.spark, "feed_pages").keep(feed.final_attempts(self.outcomes)))
        items = self.arrived.join(pages.where("kept").select("fetch_id"), "fetch_id", "left_semi")
        lines = self.arrived.where(F.col("src_kind") == CSV_KIND)
        self.__dict__["valid"] = lines.select(*dedup.VALID_COLS).unionByName(items.select(*dedup.VALID_COLS))
        return self

    @cached_property
    def normalized(self) -> DataFrame:
        return validation.normalize(self.raw, self.category_aliases, self.country_aliases)

    @cached_property
    def valid(self) -> DataFrame:
        return validation.valid_from_normalized(self.normalized)

    @cached_property
    def rejected(self) -> DataFrame:
        return validation.rejected_from_normalized(self.normalized)

    @cached_property
    def keyed(self) -> DataFrame:
        return dedup.with_keys(self.valid)

    @cached_property
    def unique(self) -> DataFrame:
        return dedup.unique_events(self.valid)

    @cached_property
    def duplicates(self) -> DataFrame:
        return dedup.duplicate_events(self.valid)

    def keep(self, *stages: str) -> Workload:
        """Write stages once; all that follow from them read the written tables."""
        for name in stages:
            kept = RunTables(self.spark, f"{name}_events").keep(getattr(self, name))
            for later in STAGES[STAGES.index(name) :]:
                self.__dict__.pop(later, None)
            self.__dict__[name] = kept
        return self

    # --- scoring --------------------------------------------------------
    def resolve_as_of(self, as_of=None) -> _dt.date:
        """The given date, or the day after the newest valid publication."""
        if as_of is not None:
            return as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
        if "_default_as_of" not in self.__dict__:
            row = self.valid.agg(F.max(iso_to_date("published_at")).alias("d")).first()
            newest = row["d"] if row is not None else None
            self.__dict__["_default_as_of"] = (
                newest + _dt.timedelta(days=1) if newest is not None else _dt.datetime.now(_dt.timezone.utc).date()
            )
        return self.__dict__["_default_as_of"]

    def event_scores(self, as_of=None) -> DataFrame:
        if as_of is None and "_default_as_of" not in self.__dict__:
            self.keep("valid")  # both the date and the scores read them
        date = self.resolve_as_of(as_of)
        return scoring.event_scores(self.unique, date)

    def top_event_scores(self, as_of=None) -> DataFrame:
        return scoring.top_event_scores(self.event_scores(as_of))

    def company_scores(self, as_of=None) -> DataFrame:
        return scoring.company_scores(self.event_scores(as_of))

    def profiles(self, as_of=None, keep_scored_name: bool = False) -> DataFrame:
        return profiles.company_profiles(self.company_scores(as_of), self.unique, keep_scored_name)
