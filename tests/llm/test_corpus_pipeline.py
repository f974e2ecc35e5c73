"""The stages one after the other on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", None, "too short", texts[2] + " write to a@b.com"]  # the address is made up
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids[name] = {r["doc_id"] for r in docs.collect()}
    assert ids["quality"] == set(range(len(texts))) - {32, 33}
    assert 30 not in ids["near_dedup"] and set(range(30)) <= ids["near_dedup"] and ids["personal_data"] == ids["near_dedup"]
    assert docs.where("text LIKE '%@%' OR n_chars != length(text)").count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == ids["near_dedup"]
