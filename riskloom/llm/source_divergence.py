"""How the sources of a corpus differ in wording, within each language.

A term is a run of letters A-Z or non-ASCII characters, in lower case A-Z.  A language keeps
the terms found in at least MIN_DOCS of its documents.  Each (language, source) group and
each language gives every kept term a smoothed share, in whole parts of SHARE_UNIT, so results
do not depend on the order of sums:

    p = 1 + floor(SHARE_UNIT * (count + PRIOR) / (total + PRIOR * terms))

`pair` rows hold the distance of a source to each other source of its language, the sum of
|p - q| over all kept terms.  `term` rows hold the TOP_TERMS terms that a source uses more than its
language does, by p - q.

The top terms come from a skyband.  A term beats another if it has no lower count in the
group, no higher one in the language, and comes earlier in UTF-8 order; it then has no smaller
p - q and wins the tie.  So a term that TOP_TERMS others beat cannot rank.  Every partition
keeps the terms beaten by fewer, the bands are merged the same way, and only what is left is
ranked exactly.

Documents are counted where they lie and texts are never shuffled.  A null text, language or
source counts as an empty one.  Repeated rows count each.  A group without kept terms has pair
rows only; an empty table gives no rows.  The number of sources in a language must leave room
for a matrix of their pairs in a task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.plans.storage import RunTables

MIN_DOCS = 30
PRIOR = 5
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 50
#: Distinct (language, source, term) a task counts before it passes them on.
MAX_COUNTED = 600_000
#: Rows compared at once when a skyband grows, and rows gathered before it does.
BAND_BLOCK = 512
BAND_ROWS = 200_000
#: Rows of a block of terms whose distances one task sums.
BLOCK_ROWS = 200_000

GROUP = ["lang", "source"]
#: Lower-case letters for A-Z, blanks for other ASCII; bytes of longer characters stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (all_, docs) in counts.items():
            found = pa.array(all_, pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(all_)), pa.repeat(source, len(all_)), found, pa.array(all_.values()), pa.array(map(docs.__getitem__, all_))]
            if all_:
                yield pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.binary()).to_pylist()):
            found, (all_, docs) = terms(text), counts[lang, source]
            all_.update(found)
            docs.update(set(found))
        if sum(len(all_) for all_, _ in counts.values()) > MAX_COUNTED:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame, tables: RunTables) -> DataFrame:
    """(lang, source, term, n, lang_n) of the terms each language keeps, where n > 0."""
    partial = docs.select(*GROUP, "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = tables.keep(partial.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = langs.where(F.col("docs") >= MIN_DOCS).drop("docs")
    return tables.keep(counts.drop("docs").join(kept, ["lang", "term"]).select(*GROUP, "term", "n", "lang_n"))


def share(count: Column | str, total: str, n_terms: str) -> Column:
    """p of a term; exact on counts of any size."""
    whole = [F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)") for c in (count, total, n_terms)]
    part = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (whole[0] + F.lit(PRIOR))
    return F.lit(1) + F.call_function("div", part, whole[1] + F.lit(PRIOR) * whole[2])


def _group_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Per occurring group: its total, its language's total and number of kept terms, and p of an absent term."""
    own = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms")
    )
    groups = docs.select(*GROUP).distinct().join(own, GROUP, "left").join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"])
    return groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0).cast("long"))


def _beaten(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """How many rows of `by` beat each of `rows`; columns: group count, language count, rank in UTF-8 order."""
    return ((by[:, 0] >= rows[:, None, 0]) & (by[:, 1] <= rows[:, None, 1]) & (by[:, 2] < rows[:, None, 2])).sum(axis=1)


def _band(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows of one group that fewer than `k` others beat."""
    order = np.argsort(np.argsort(rows["term"].to_numpy(object)))  # by code point, which is UTF-8 order
    points = np.column_stack([rows["n"], rows["lang_n"], order])
    by_strength = np.lexsort((points[:, 2], points[:, 1], -points[:, 0]))  # no row is beaten by a later one
    kept = np.empty(0, dtype=np.int64)
    for at in range(0, len(by_strength), BAND_BLOCK):
        block = by_strength[at : at + BAND_BLOCK]
        block = block[_beaten(points[block], points[kept]) < k]
        kept = np.concatenate([kept, block[_beaten(points[block], points[np.concatenate([kept, block])]) < k]])
    return rows.iloc[kept]


def skyband(k: int):
    """A function for mapInPandas: of each (lang, source) it passes on the terms that fewer than `k` others beat."""

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band, waiting = [], []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BAND_ROWS:
                band = [_band(rows, k) for _, rows in pd.concat(band + waiting).groupby(GROUP, sort=False)]
                waiting = []
        if waiting:
            band = [_band(rows, k) for _, rows in pd.concat(band + waiting).groupby(GROUP, sort=False)]
        if band:
            yield pd.concat(band)

    return narrow


def top_terms(kept: DataFrame, groups: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The `k` terms of each group whose share exceeds that in the language most."""
    bands = kept.mapInPandas(skyband(k), kept.schema).repartition(*GROUP).mapInPandas(skyband(k), kept.schema)
    gain = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    found = bands.join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), gain.cast("long").alias("value"))
    return ranked(found.where("value > 0"), "term").where(F.col("rank") <= k)


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _distances(key: tuple, rows: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums of |p - q| of all pairs of sources, over one block of terms."""
    sources = pd.Index(groups["source"])
    shares = np.tile(groups["absent"].to_numpy(np.int64), (rows["term"].nunique(), 1))
    shares[pd.factorize(rows["term"])[0], sources.get_indexer(rows["source"])] = rows["p"]
    sums = [np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(sources))]
    found = pd.DataFrame({"source": np.repeat(sources, len(sources)), "item": np.tile(sources, len(sources)), "value": np.concatenate(sums)})
    found.insert(0, "lang", key[0])
    return found[found["source"] != found["item"]]


def source_pairs(kept: DataFrame, groups: DataFrame, tables: RunTables) -> DataFrame:
    """The distance of every source to each other source of its language."""
    blocks = kept.count() // BLOCK_ROWS + 1
    shares = tables.keep(kept.join(groups, GROUP).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", share("n", "total", "terms").cast("long").alias("p")
    ))
    # Block 0 is there for every language, so that pairs without any kept term get their zero.
    used = shares.select("lang", F.col("block").alias("of_block")).union(groups.select("lang", F.lit(0).cast("long"))).distinct()
    sources = groups.select(F.col("lang").alias("of_lang"), "source", "absent").join(used.withColumnRenamed("lang", "of_lang"), "of_lang")
    sums = shares.groupBy("lang", "block").cogroup(sources.groupBy("of_lang", "of_block")).applyInPandas(
        _distances, "lang string, source string, item string, value long"
    )
    return ranked(sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")), "pair")


def divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank of all pair and term rows."""
    tables = RunTables(docs.sparkSession, "source_divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    kept = kept_terms(docs, tables)
    groups = tables.keep(_group_totals(docs, kept))
    return source_pairs(kept, groups, tables).unionByName(top_terms(kept, groups))


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of a folder's documents differ."""
    return divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
