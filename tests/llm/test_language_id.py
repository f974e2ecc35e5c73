"""The byte network: gradients against differences, accuracy on texts it has not seen, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.llm import language_id as lid

# Invented languages: texts are strings of these syllables.
SYLLABLES = {
    "en": ["the", "ing", "tion", "wh", "ly", "er", "st", "of ", "and "],
    "de": ["sch", "ung", "keit", "ü", "ß", "er", "st", "der ", "und "],
    "el": ["κα", "ι ", "το ", "μος", "ση", "er", "λο", "γα"],
}
SCHEMA = "doc_id long, text string, lang string, score string"


def prose(rng, lang, syllables):
    return "".join(rng.choice(SYLLABLES[lang]) + (" " if rng.random() < 0.3 else "") for _ in range(syllables)).strip()


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    rows, labels = np.concatenate([lid.windows("Abc déf" * 9), lid.windows("xyz")]), np.array([0, 2, 1])
    model = {k: v.astype(np.float64) for k, v in lid.new_model(3, rng).items()}

    def loss():
        found = lid.label_positions(model, lid.states(model, rows))[:, labels, np.arange(3)]
        return -(np.log(found) * (rows != 0).T).sum() / (rows != 0).sum()

    for name, g in lid.gradients(model, rows, labels).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, either = model[name][at], []
        for step in (1e-2, -1e-2):
            model[name][at] = kept + step
            either.append(loss())
        model[name][at] = kept
        assert g[at] == pytest.approx((either[0] - either[1]) / 2e-2, rel=1e-2)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    made = [(lang, prose(rng, lang, rng.choice([3, 20, 200]))) for lang in SYLLABLES for _ in range(150)]
    rows = [(i, text.upper() if i % 9 == 0 else text, lang, "x") for i, (lang, text) in enumerate(made)]
    # Odd texts made up for the test; the last is very long and mostly of one language.
    odd = {1000: None, 1001: "", 1002: "12 + 34 = !?", 1003: "\x00\x00", 1004: prose(rng, "de", 60_000) + prose(rng, "el", 500)}
    docs = spark.createDataFrame(rows + [(i, t, None, None) for i, t in odd.items()], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in lid.identified(docs, docs.where("doc_id % 4 <> 1")).collect()}
    assert set(got) == {r[0] for r in rows} | set(odd)
    unseen = [r for r in rows if r[0] % 4 == 1]
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, _ in unseen]) > 0.95
    assert {(got[i]["lang_pred"], got[i]["score"]) for i in (1000, 1001, 1002, 1003)} == {("und", 0.0)}
    assert got[1004]["lang_pred"] == "de" and all(0 <= r["score"] <= 1 for r in got.values())
    assert lid.identified(docs.where("false"), docs.where("doc_id < 40")).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None, None)], SCHEMA)
    assert [(r["lang_pred"], r["score"]) for r in lid.identified(docs, docs).collect()] == [("und", 0.0)]
