"""The paged JSON feed: page outcomes, the sequential stop rule and items.

A sequential reader starts at page 1 and takes pages in number order.  It
stops before a page whose final attempt failed, whose body is not a JSON
object, or that is missing, and stops after an ok page whose `has_more` is not
a JSON `true`.  Here that rule is evaluated for all pages at once: every page
proposes the page at which a reader would stop, and a feed's stop page is the
smallest proposal.  All steps are aggregations and equi-joins, so a feed with
a huge number of pages is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.plans.storage import RunTables
from riskloom.settings import EVENT_FIELDS, FEED_KIND

OK = "ok"
FAILED = "failed"
NOT_OBJECT = "not_object"

_ITEM_SCHEMA = ", ".join(f"{f} string" for f in EVENT_FIELDS)

# From the last match on, everything up to a bare number, and the number: strings are passed over whole.
_BARE_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++)*+)(-?[0-9][0-9.eE+\-]*+)'


def _first_json_char(body: Column) -> Column:
    # The first character after JSON white space decides the value's type.
    return F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)


def _is_json(body: Column) -> Column:
    """Whether a body is exactly one JSON value; repeated keys are valid, text after the value is not.

    The body is read as the first of two array elements, the second being its own digest,
    so a body that closes the array itself or leaves it open does not give the two.
    """
    mark = F.md5(body)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    return F.coalesce((F.size(found) == 2) & (F.get(found, F.lit(1)) == mark), F.lit(False))


def _results(body: Column) -> tuple[Column, Column]:
    """Texts of the `results` elements, numbers as written, and whether each is an object.

    A string may hold the text of an object; only the typed parse tells them apart, and it
    refuses bodies with repeated keys, for which the text decides.
    """
    quoted = F.regexp_replace(body, _BARE_NUMBER, r'$1"$2"')
    texts = F.from_json(quoted, "results array<string>").getField("results")
    typed = F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")
    kinds = F.transform(typed, lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    return texts, F.coalesce(kinds, F.transform(texts, lambda t: _first_json_char(t) == "{"))


def _object_items(body: Column) -> Column:
    """Texts of those `results` elements that are objects, in order."""
    texts, objects = _results(body)
    items = F.filter(F.arrays_zip(texts.alias("text"), objects.alias("obj")), lambda x: F.coalesce(x["obj"], F.lit(False)))
    return F.transform(items, lambda x: x["text"])


def item_fields(body: Column) -> Column:
    """The field names of each object item of a body, each name once."""
    return F.transform(_object_items(body), lambda t: F.array_distinct(F.json_object_keys(t)))


def item_digests(body: Column) -> Column:
    """One digest per object item of a body, in order, made from the text of its event fields."""
    return F.transform(_object_items(body), lambda t: F.md5(F.to_json(F.from_json(t, _ITEM_SCHEMA)).cast("binary")))


def spread(responses: DataFrame) -> DataFrame:
    """The same responses dealt over many tasks, for input that may hold a whole feed in one file."""
    return responses.repartition("feed", "page")


def attempt_outcomes(feed_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify every fetch attempt, map-side."""
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    outcome = (
        F.when(~status_ok | ~_is_json(F.col("body")), F.lit(FAILED))
        .when(_first_json_char(F.col("body")) != "{", F.lit(NOT_OBJECT))
        .otherwise(F.lit(OK))
    )
    has_more = F.when(F.col("outcome") == OK, F.from_json("body", "has_more boolean").getField("has_more"))
    _, objects = _results(F.col("body"))
    cols = ("feed", "page", "attempt", "fetch_id", "fetched_at", "http_status")
    judged = feed_pages.select(*cols, "body", outcome.alias("outcome"), *keep)
    # Each body is parsed in a step of its own, so no parse is repeated where its result is used twice.
    judged = judged.select(*cols, "outcome", has_more.alias("has_more"), F.when(F.col("outcome") == OK, objects).alias("objects"), *keep)
    found = F.size(F.filter("objects", lambda o: F.coalesce(o, F.lit(False))))
    items = F.when(F.col("objects").isNotNull(), found).otherwise(0).cast("bigint")
    return judged.select(*cols, "outcome", "has_more", items.alias("items"), *keep)


def final_attempts(outcomes: DataFrame) -> DataFrame:
    """One row per (feed, page): its final attempt decides the outcome."""
    last = F.max_by(
        F.struct("http_status", "outcome", "has_more", "items", "fetch_id", "fetched_at"),
        F.struct("attempt", "fetch_id"),
    )
    return (
        outcomes.groupBy("feed", "page")
        .agg(F.count(F.lit(1)).cast("int").alias("attempts"), last.alias("last"))
        .select("feed", "page", "attempts", "last.*")
    )


def page_outcomes(feed_pages: DataFrame) -> DataFrame:
    return final_attempts(attempt_outcomes(feed_pages))


def feed_stops(pages: DataFrame, keys: tuple[str, ...] = ("feed",)) -> DataFrame:
    """Per feed (or other `keys`), the first page number a sequential reader does not take."""
    own = pages.select(
        *keys,
        F.when(F.col("outcome") != OK, F.col("page"))
        .when(F.col("has_more").isNull() | ~F.col("has_more"), F.col("page") + 1)
        .alias("stop"),
    ).where(F.col("stop").isNotNull())
    present = pages.select(*keys, "page")
    # Page 0 stands for "before page 1", so a missing page 1 is found too.
    starts = present.select(*keys).distinct().withColumn("page", F.lit(0))
    successors = present.unionByName(starts).select(*keys, (F.col("page") + 1).alias("page"))
    gaps = successors.join(present, [*keys, "page"], "left_anti").select(*keys, F.col("page").alias("stop"))
    return own.unionByName(gaps).groupBy(*keys).agg(F.min("stop").alias("stop_page"))


def scan_pages(feed_pages: DataFrame) -> DataFrame:
    """Every (feed, page) with its attempts, final status, outcome and kept flag.

    Outcomes hold no bodies; they are written first, so bodies are parsed once for them.
    """
    return with_kept(RunTables(feed_pages.sparkSession, "feed_pages").keep(page_outcomes(feed_pages)))


def with_kept(pages: DataFrame) -> DataFrame:
    """Page outcomes and whether a sequential reader takes the page."""
    return pages.join(feed_stops(pages), "feed", "left").select(
        "feed",
        F.col("page").cast("int").alias("page"),
        "attempts",
        F.col("http_status").cast("int").alias("http_status"),
        "outcome",
        "has_more",
        F.col("items").cast("bigint").alias("items"),
        ((F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))).alias("kept"),
        "fetch_id",
        "fetched_at",
    )


def page_items(pages_with_body: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Object items of the given page bodies as raw feed events.

    Item fields come from Spark's JSON reader as text: strings decoded, numbers and
    booleans as they stand in the body.
    """
    texts, kinds = _results(F.col("body"))
    exploded = pages_with_body.select(
        *keep, "feed", "page", F.posexplode(F.arrays_zip(texts.alias("text"), kinds.alias("obj"))).alias("pos", "item")
    ).where(F.col("item.obj"))
    # All fields come from one parse; taken from the expression itself, each would have its own.
    exploded = exploded.select(*keep, "feed", "page", "pos", F.inline(F.array(F.from_json(F.col("item.text"), _ITEM_SCHEMA))))
    return exploded.select(
        F.lit(FEED_KIND).alias("src_kind"),
        F.col("feed").alias("src_origin"),
        F.col("page").cast("bigint").alias("src_page"),
        F.col("pos").cast("bigint").alias("src_pos"),
        *EVENT_FIELDS,
        *keep,
    )


def kept_bodies(feed_pages: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """The final-attempt rows of kept pages, with their bodies."""
    scanned = scan_pages(feed_pages) if scanned is None else scanned
    kept = scanned.where("kept").select("fetch_id")
    return feed_pages.join(kept, "fetch_id", "left_semi")


def feed_events(feed_pages: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """Raw events from the items of kept pages."""
    return page_items(kept_bodies(feed_pages, scanned))
