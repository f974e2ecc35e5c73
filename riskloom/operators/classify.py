"""Predicting an event's category from its description (Spark ML naive Bayes).

Unique events are split into folds by a hash of their duplicate key, so an
event and every copy sharing its key fall in the same fold.  Each fold is
scored by a model trained on the other folds; rows rejected for an invalid
category are scored by a model trained on all unique events.  Labelled events are
written first, since every model reads them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.plans.storage import RunTables
from riskloom.settings import CATEGORIES, REASON_CATEGORY, SRC_COLS

FOLDS = 3
FEATURES = 1 << 18


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred", smoothing=1.0,
                   modelType="multinomial"),
    ])


def _label() -> F.Column:
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    return (F.array_position(cats, F.col("category")) - 1).cast("double")


def _predicted() -> F.Column:
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    return F.element_at(cats, F.col("_pred").cast("int") + 1)


def category_from_description(keyed_unique: DataFrame, rejected: DataFrame, folds: int = FOLDS) -> DataFrame:
    described = text.strip("_text") != ""
    base = keyed_unique.select(
        *SRC_COLS, "category", F.col("description").alias("_text"),
        F.pmod(F.xxhash64("key_company", "key_category", "key_description"), F.lit(folds)).alias("_fold"),
    ).withColumn("_label", _label())
    base = RunTables(base.sparkSession, "labelled_events").keep(base)
    train_all = base.where(described)
    scored = None
    for f in range(folds):
        model = _pipeline().fit(train_all.where(F.col("_fold") != f))
        part = model.transform(train_all.where(F.col("_fold") == f)).select(
            *SRC_COLS, "category", _predicted().alias("predicted_category")
        )
        scored = part if scored is None else scored.unionByName(part)
    blank = base.where(~F.coalesce(described, F.lit(False))).select(
        *SRC_COLS, "category", F.lit(None).cast("string").alias("predicted_category")
    )
    rej = rejected.where(F.col("reason") == REASON_CATEGORY).select(
        *SRC_COLS, F.lit(None).cast("string").alias("category"), F.col("description").alias("_text")
    )
    full = _pipeline().fit(train_all)
    rej_described = rej.where(text.strip("_text") != "")
    rej_scored = full.transform(rej_described).select(*SRC_COLS, "category", _predicted().alias("predicted_category"))
    rej_blank = rej.where(~F.coalesce(text.strip("_text") != "", F.lit(False))).select(
        *SRC_COLS, "category", F.lit(None).cast("string").alias("predicted_category")
    )
    return scored.unionByName(blank).unionByName(rej_scored).unionByName(rej_blank)
