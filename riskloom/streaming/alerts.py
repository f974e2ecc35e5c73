"""Standing alerts on companies that stay at HIGH risk, raised while events stream in.

A day is over once input of a later day has arrived, or when the caller says so, since quiet days
count too.  When days end, every company is scored as of each of them from the input arrived by
then, and runs of HIGH days are carried on from the days before.  An alert, once raised, stands.

Each event is validated once, when it arrives, and each response is judged once.  Events, runs,
alerts and the last day that ended are committed together per batch, so a restarted job neither
loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.timestamps import utc_date
from riskloom.operators import validation
from riskloom.plans import history
from riskloom.plans.storage import RunTables
from riskloom.plans.store import StoredTables
from riskloom.plans.workload import Workload
from riskloom.settings import LEVELS
from riskloom.sources import feed, landed_csv
from riskloom.streaming import jobs

DAYS_RUNNING = 3
WATCHED_DAYS = ("2026-06-25", "2026-07-25")
ONE_DAY = _dt.timedelta(days=1)


def _add_input(w: Workload, store: StoredTables, version: str, batch: DataFrame, tables: RunTables) -> None:
    """Stores the valid events of a batch, those of any readable response included, and the outcomes of its attempts."""
    batch = batch.withColumn("day", utc_date("arrived_at"))
    attempts = tables.keep(feed.spread(batch.where("kind = 'feed'").join(store.table("outcomes").select("fetch_id"), "fetch_id", "left_anti")))
    outcomes = tables.keep(feed.attempt_outcomes(attempts))
    readable = attempts.join(outcomes.where(F.col("outcome") == feed.OK).select("fetch_id"), "fetch_id", "left_semi")
    keep = ("day", "fetch_id")
    raw = landed_csv.csv_events(batch.where("kind = 'csv'"), keep).unionByName(feed.page_items(readable, keep))
    valid = validation.valid_from_normalized(validation.normalize(raw, w.category_aliases, w.country_aliases), keep)
    store.extend(valid.select(*store.table("arrived").columns), "arrived", version)
    store.extend(outcomes, "outcomes", version)


def _scores(store: StoredTables, days: list[_dt.date], tables: RunTables) -> DataFrame:
    """Scores of all companies as of each day, from the stored input that was there by its end."""
    arrived = store.pending("arrived")
    taken = history.taken_pages(store.pending("outcomes"), days, tables)
    lines = arrived.where("fetch_id IS NULL").withColumn("stays", history.stays_from(F.col("day"), days)).where("stays IS NOT NULL")
    items = arrived.join(taken, "fetch_id")
    return history.scores_of_days(lines.drop("day", "fetch_id").unionByName(items.drop("day", "fetch_id")), days, tables)


def high_runs(scores: DataFrame, carried: DataFrame, first: _dt.date) -> DataFrame:
    """Runs of HIGH days from `first` on: company_name, high_since, last day and the score of each day.

    `carried` has the runs (company_name, high_since) that were open on the day before `first`.
    """
    high = scores.where(F.col("risk_level") == LEVELS[-1]).select("company_name", "day", F.col("day").alias("since"), "company_risk_score")
    before = carried.select("company_name", F.lit(first - ONE_DAY).alias("day"), F.col("high_since").alias("since"), F.lit(None).cast("double").alias("company_risk_score"))
    in_order = Window.partitionBy("company_name").orderBy("day")  # one row per day
    rows = high.unionByName(before).withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
    return rows.groupBy("company_name", "run").agg(
        F.min("since").alias("high_since"), F.max("day").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("day", "company_risk_score"))).alias("scores"),
    ).drop("run")


def _end_days(store: StoredTables, version: str, days: list[_dt.date], running: int, tables: RunTables) -> None:
    """Raises the alerts of `days` and keeps the runs still open on the last of them."""
    runs = tables.keep(high_runs(_scores(store, days, tables), store.table("high_runs"), days[0]))
    alerts = runs.withColumn("alert_day", F.date_add("high_since", running - 1)).where((F.col("alert_day") >= F.lit(days[0])) & (F.col("alert_day") <= F.col("last")))
    store.extend(alerts.select("company_name", "high_since", "alert_day", F.col("scores")[F.col("alert_day")].alias("company_risk_score")), "alerts", version)
    store.replace(runs.where(F.col("last") == F.lit(days[-1])), "high_runs", version)


def stream_high_risk_alerts(spark: SparkSession, tables_dir: str, arrivals_dir: str, store_dir: str, first_day=WATCHED_DAYS[0],
                            last_day=WATCHED_DAYS[1], running: int = DAYS_RUNNING, over_until=None) -> DataFrame:
    """One alert per company and run of HIGH days, on the `running`-th day, for runs from `first_day` to `last_day`.

    Reads what has landed.  After that, days up to `over_until` (by default `last_day`) count as over;
    a job that runs while days go by passes yesterday.
    """
    w, store = Workload(spark, tables_dir), StoredTables(spark, store_dir)
    first, last = (_dt.date.fromisoformat(str(d)) for d in (first_day, last_day))

    def step(name: str, over: _dt.date | None, batch: DataFrame | None = None) -> None:
        done = store.record[2] or first - ONE_DAY
        over = min(over or done, last)
        days = [done + ONE_DAY * n for n in range(1, (over - done).days + 1)]
        if name == store.record[1] or (batch is None and not days):
            return
        tables, version = RunTables(spark, "high_risk_alerts"), store.begin()
        if batch is not None:
            _add_input(w, store, version, batch, tables)
        if days:
            _end_days(store, version, days, running, tables)
        store.commit(name, max(done, over))
        tables.drop_all()

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(utc_date("arrived_at"))).first()[0]
        step(f"stream-{batch_id:08d}", newest and newest - ONE_DAY, batch)

    jobs.drain(jobs.read_arrivals(spark, arrivals_dir), handle, f"{store.folder}/_stream_checkpoint")
    over = _dt.date.fromisoformat(str(over_until or last_day))
    step(f"over-{over}", over)
    return store.table("alerts")
