"""Quality rules for documents: fixed limits on length and repetition, then a likelihood ratio.

The ratio compares two multinomials over hashed word unigrams and bigrams: one of
trusted texts, one of the whole corpus.  A document's score is the mean over its
n-grams of log(p_trusted / p_corpus), so length does not matter, less the same mean
over trusted texts, so zero is the score of a usual trusted text whatever else fills the
corpus.  Documents below a fixed threshold go.  Boilerplate, tables and symbol noise are
common in a corpus and rare in trusted texts and score far below zero.

Corpus counts cover every document.  Trusted texts are at most `MAX_TRUSTED`
documents labelled as good and not toxic, chosen by hash of their id; without any,
every score is zero.  The model has `BUCKETS` numbers, whatever the corpus.

A null text has no words.  Repeated rows are judged each for itself, alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.expressions import let, windows, word_hashes

BUCKETS = 65_536
MAX_TRUSTED = 20_000
#: Counts added to both multinomials, so that a bucket seen a few times says little.
SMOOTHING = 5
#: Mean log ratio per n-gram under which a document is dropped.
MIN_SCORE = -0.24
MIN_WORDS = 20
#: Percentage of words that may lie in windows of `REPEAT_WINDOW` words found more than once.
MAX_REPEATED = 30
REPEAT_WINDOW = 8


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all word unigrams and bigrams of a text, given its word hashes."""
    both = let(hashes, lambda h: F.concat(h, windows(h, 2)))
    return F.transform(both, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)


def log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each of the BUCKETS buckets log(p_trusted / p_corpus), smoothed, less its mean over trusted n-grams."""
    trusted = F.broadcast(trusted_ids(labels).withColumn("trusted", F.lit(1)))  # at most MAX_TRUSTED ids
    grams = docs.select("doc_id", "text").join(trusted, "doc_id", "left").select(
        F.explode(ngram_buckets(word_hashes(F.col("text")))).alias("bucket"), F.coalesce("trusted", F.lit(0)).alias("trusted")
    )
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("t"))
    found = counts.collect()  # at most BUCKETS rows
    n, t = [0] * BUCKETS, [0] * BUCKETS
    for r in found:
        n[r["bucket"]], t[r["bucket"]] = r["n"], r["t"]
    if not any(t):  # nothing to compare with
        return [0.0] * BUCKETS
    share = sum(t) / sum(n)
    ratios = [math.log((a + SMOOTHING) / (share * b + SMOOTHING)) for a, b in zip(t, n)]
    usual = sum(a * r for a, r in zip(t, ratios)) / sum(t)
    return [r - usual for r in ratios]


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that occurs more than once in the text."""

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: x.h.eqNullSafe(F.get(s, k - 1).h) | x.h.eqNullSafe(F.get(s, k + 1).h)),
            lambda x: x.i,
        )))
        steps = let(starts, lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(REPEAT_WINDOW)))
        ))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(windows(hashes, REPEAT_WINDOW), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _score(hashes: Column, ratios: Column) -> Column:
    """Mean log ratio over the n-grams of a text; zero for a text without words."""
    return let(ngram_buckets(hashes), lambda b: F.when(F.size(b) == 0, F.lit(0.0)).otherwise(
        F.aggregate(b, F.lit(0.0), lambda total, x: total + ratios[x]) / F.size(b)
    ))


def verdict(text: Column, ratios: list[float]) -> Column:
    """Measures of a text and whether it is kept: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score and kept."""
    numbers = ",".join(f"{x:.6g}" for x in ratios)
    model = F.split(F.lit(numbers), ",").cast("array<double>")  # a constant: Spark evaluates it once
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    measured = let(word_hashes(text), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, "[ \t-\r]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(h).cast("long").alias("n_repeat_words"),
        _score(h, model).alias("score"),
    ))

    def judge(m: Column) -> Column:
        failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED * m.n_words)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        kept = ~failed & (m.score >= MIN_SCORE)
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), kept.alias("kept"))

    return let(measured, judge)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, measures and verdict of every document."""
    found = docs.select("doc_id", verdict(F.col("text"), log_ratios(docs, labels)).alias("v"))
    return found.select("doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words", "v.base_failed", "v.kept", "v.score")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(verdict(docs["text"], log_ratios(docs, labels)).kept)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document of a folder of tables."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
