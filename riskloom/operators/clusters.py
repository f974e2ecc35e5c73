"""Incident clusters: connected components of events linked by key or event id.

Every event links to the first event of its duplicate key and to the first
event of its source event id, so a key or id that many events share costs one
link per event.  Events without an id take no part in the id links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.operators.components import connected_components
from riskloom.plans.storage import RunTables
from riskloom.settings import SRC_COLS


def incident_clusters(keyed: DataFrame) -> DataFrame:
    tables = RunTables(keyed.sparkSession, "incident_clusters")
    event_id = text.strip("event_id")
    events = tables.keep(
        keyed.select(
            F.struct(*SRC_COLS).alias("node"),
            F.struct("key_company", "key_category", "key_description").alias("key"),
            F.when(event_id != "", event_id).alias("eid"),
        )
    )
    links = _to_first(events, "key", tables).unionByName(_to_first(events.where("eid IS NOT NULL"), "eid", tables))
    found = tables.keep(connected_components(links, tables))
    members = tables.keep(
        events.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    )
    sizes = tables.keep(members.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")))
    return members.join(sizes, "label").select(
        *[F.col(f"node.{c}").alias(c) for c in SRC_COLS],
        *[F.col(f"label.{c}").alias(f"cluster_{c[4:]}") for c in SRC_COLS],
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )


def _to_first(events: DataFrame, shared: str, tables: RunTables) -> DataFrame:
    """A link from every event to the first one with the same value in `shared`."""
    first = tables.keep(events.groupBy(shared).agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return events.join(first, shared).select(F.col("node").alias("a"), "b")
