"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a lower-cased text in windows of WINDOW bytes, from both
ends of each window at once, and gives every position a probability per language.  A document's
probabilities are the means over all its positions; the language with the highest wins and its mean
is the score.  Whole texts are read, and equal texts always get equal answers.

The network is trained in numpy by backpropagation through time, inside one Spark task.  It sees at most
DOCS_PER_LANGUAGE documents of each language, chosen by a hash of their text, and of each at most
PIECES pieces from anywhere in it.  Language names are taken as they are.

A text that is null or has no letter gets `und` and the score 0, as does every text when no
labelled document exists.  With one language only, every text with a letter is in that language.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.plans.storage import RunTables

UNKNOWN = "und"
WINDOW = 48
HIDDEN = 8
DOCS_PER_LANGUAGE = 1_000
PIECES = 8
#: Training: windows in a step, number of steps, highest learning rate.
BATCH = 192
STEPS = 300
RATE = 0.03
#: Windows labelled at once.
BLOCK = 2_048

Model = dict[str, np.ndarray]


def windows(text: str) -> np.ndarray:
    """The bytes of a text, WINDOW in a row; zeros fill the last row."""
    raw = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    rows = np.zeros((-(-len(raw) // WINDOW), WINDOW), dtype=np.uint8)
    rows.reshape(-1)[: len(raw)] = raw
    return rows


def new_model(languages: int, rng: np.random.Generator) -> Model:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return {
        "byte": normal(2, 3 * HIDDEN, 256, scale=0.5),  # what a byte adds to the gates, for each direction
        "state": normal(2, 3 * HIDDEN, HIDDEN, scale=HIDDEN**-0.5),
        "label": normal(2, languages, HIDDEN, scale=HIDDEN**-0.5),
        "bias": np.zeros((languages, 1), dtype=np.float32),
    }


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), a cheap stand-in for tanh; overwrites x."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def _slope(y: np.ndarray) -> np.ndarray:
    """The derivative of _squash, given its result."""
    return np.square(1 - np.abs(y))


def states(model: Model, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (direction, step, unit, window); the second direction starts at the window's end."""
    h = np.zeros((2, HIDDEN, len(rows)), dtype=np.float32)
    found = np.empty((2, WINDOW, HIDDEN, len(rows)), dtype=np.float32)
    gates = np.empty((2, 3 * HIDDEN, len(rows)), dtype=np.float32)
    steps = np.ascontiguousarray(rows.T).astype(np.intp)
    for t in range(WINDOW):
        for d, seen in enumerate((steps[t], steps[-1 - t])):
            np.take(model["byte"][d], seen, axis=1, out=gates[d], mode="clip")
        carried = model["state"] @ h
        gates[:, : 2 * HIDDEN] += carried[:, : 2 * HIDDEN]
        open_ = _squash(gates[:, : 2 * HIDDEN])
        open_ += 1
        open_ *= 0.5
        keep, reset = open_[:, :HIDDEN], open_[:, HIDDEN:]
        gates[:, 2 * HIDDEN :] += reset * carried[:, 2 * HIDDEN :]
        new = _squash(gates[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((h, keep.copy(), reset.copy(), new.copy(), carried[:, 2 * HIDDEN :]))
        h = h - new
        h *= keep
        h += new
        found[:, t] = h
    return found


def label_positions(model: Model, found: np.ndarray) -> np.ndarray:
    """Probabilities (step, language, window) from hidden states."""
    scores = model["label"][0] @ found[0]
    scores += model["label"][1] @ found[1, ::-1]
    scores += model["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(model: Model, rows: np.ndarray, labels: np.ndarray) -> Model:
    """Gradients of the mean cross-entropy over all positions that hold a byte."""
    trace: list = []
    found = states(model, rows, trace)
    there = (rows != 0).T[:, None].astype(np.float32)
    error = label_positions(model, found)
    error[:, labels, np.arange(len(rows))] -= 1
    error *= there / max(there.sum(), 1)
    both = np.stack([error, error[::-1]])
    out = {
        "label": (both @ found.transpose(0, 1, 3, 2)).sum(axis=1),
        "bias": error.sum(axis=(0, 2))[:, None],
        "state": np.zeros_like(model["state"]),
    }
    from_labels = model["label"].transpose(0, 2, 1)[:, None] @ both
    to_input = np.empty((2, 3 * HIDDEN, WINDOW, len(rows)), dtype=np.float32)
    dh = np.zeros_like(trace[0][0])
    for t in reversed(range(WINDOW)):
        h, keep, reset, new, carried = trace[t]
        dh = dh + from_labels[:, t]
        d_new = dh * (1 - keep) * _slope(new)
        d_keep = dh * (h - new) * _slope(2 * keep - 1) / 2
        d_reset = d_new * carried * _slope(2 * reset - 1) / 2
        to_input[:, :, t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        to_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        out["state"] += to_state @ h.transpose(0, 2, 1)
        dh = dh * keep + model["state"].transpose(0, 2, 1) @ to_state
    seen = np.stack([rows.T, rows.T[::-1]]).reshape(2, -1)
    one_hot = (seen[..., None] == np.arange(256, dtype=np.uint8)).astype(np.float32)
    out["byte"] = to_input.reshape(2, 3 * HIDDEN, -1) @ one_hot
    return out


def train(rows: np.ndarray, labels: np.ndarray, languages: int, steps: int = STEPS) -> Model:
    """A network fitted to windows and their language numbers, each language drawn equally often."""
    rng = np.random.default_rng(0)
    model = new_model(languages, rng)
    mean, spread = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    of_language = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, steps + 1):
        drawn = rng.integers(0, languages, BATCH)
        chosen = np.array([rng.choice(of_language[k]) for k in drawn])
        found = gradients(model, rows[chosen], drawn)
        rate = RATE * min(1, 10 * step / steps) * (1 - (step - 1) / steps)
        for name, g in found.items():  # Adam
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g * g - spread[name])
            model[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return model


def training_pieces(docs: DataFrame) -> DataFrame:
    """(lang, text) pieces of labelled documents, a bounded number for each language."""
    labelled = docs.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    # Hashes are spread evenly, so a share of their range holds about the same share of the texts; copies have one hash.
    # The counts are written, so Spark knows that they are few and moves no text to join them.
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    texts = RunTables(docs.sparkSession, "training_pieces").keep(texts)
    share = F.lit(2.0 * DOCS_PER_LANGUAGE) / F.col("texts")
    few = labelled.join(texts, "lang").where(F.col("hash") / 2.0**64 + 0.5 <= share)
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    places = [F.pmod(F.xxhash64("hash", F.lit(i)), room).cast("int") + 1 for i in range(PIECES)]
    pieces = F.array_distinct(F.array(*[F.substring("text", at, F.lit(WINDOW)) for at in places]))
    one_each = few.select("lang", "hash", pieces.alias("pieces")).groupBy("lang", "hash").agg(F.min("pieces").alias("pieces"))
    chosen = one_each.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    return chosen.where(F.col("n") <= DOCS_PER_LANGUAGE).select("lang", F.explode("pieces").alias("text")).distinct()


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pieces = pd.concat([pd.DataFrame(columns=["lang", "text"]), *batches]).sort_values(["lang", "text"])
    languages = sorted(pieces["lang"].unique())
    if languages:
        rows = [windows(text)[:1] for text in pieces["text"]]
        model = train(np.concatenate(rows), pieces["lang"].map(languages.index).to_numpy(), len(languages))
        file = io.BytesIO()
        np.savez(file, **model)
        yield pd.DataFrame({"languages": [languages], "model": [file.getvalue()]})


def fit(docs: DataFrame) -> tuple[list[str], Model]:
    """Languages and network learned from the labelled documents."""
    found = training_pieces(docs).repartition(1).mapInPandas(_fit, "languages array<string>, model binary").first()
    if found is None:
        return [], {}
    return found["languages"], dict(np.load(io.BytesIO(found["model"])))


def text_probabilities(model: Model, texts: list[str]) -> np.ndarray:
    """Mean probabilities of each text's positions; texts must not be empty."""
    rows = [windows(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(r) for r in rows])
    rows = np.concatenate(rows)
    sums = np.zeros((len(texts), len(model["bias"])))
    for at in range(0, len(rows), BLOCK):
        block = rows[at : at + BLOCK]
        positions = label_positions(model, states(model, block))
        np.add.at(sums, owner[at : at + BLOCK], (positions * (block != 0).T[:, None]).sum(axis=0).T)
    return sums / sums.sum(axis=1, keepdims=True)


def _identify(languages: list[str], model: Model) -> Callable[[pd.Series], pd.DataFrame]:
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
        known = texts.notna().to_numpy()
        if languages and known.any():
            means = text_probabilities(model, texts[known].tolist())
            found.loc[known, "lang"] = np.array(languages, dtype=object)[means.argmax(axis=1)]
            found.loc[known, "score"] = means.max(axis=1)
        return found

    return identify


def language(text: Column, languages: list[str], model: Model) -> Column:
    """A struct of `lang` and `score` for each text."""
    readable = F.when(text.rlike(r"\p{L}"), text)
    return F.pandas_udf(_identify(languages, model), "lang string, score double")(readable)


def identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents with `lang_pred` and `score` (in place of columns so named), learned from `labelled` alone."""
    found = docs.drop("lang_pred", "score").withColumn("_found", language(F.col("text"), *fit(labelled)))
    return found.select(*found.columns[:-1], F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document of a folder, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identified(texts, docs.where(~held_out(F.col("doc_id")))).drop("text")
