"""Toxicity as a sparse logistic regression over hashed word n-grams.

Features are single words, neighbouring words and words one apart, lower-cased
and without punctuation, hashed into a fixed table. FTRL-proximal learns one
weight each with its own learning rate, and its L1 term leaves most of them at
zero, so the model that is sent to the executors is small.

An empty or null text has no features and gets the base rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.flat_text import LOWER_CASE, NOT_ALPHANUMERIC, FlatText, mix, slices
from tidewater.llm.labelled import held_out, training_sample
from tidewater.sources import read_table

TABLE_BITS = 20
SAMPLE_ROWS = 12_000
TOXIC_FROM = 0.7


def features(texts: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all features, repeats included, and the text each belongs to."""
    words = FlatText(LOWER_CASE[texts.data], texts.bounds).words(NOT_ALPHANUMERIC)
    hashes, owner = words.hashes(), words.owners()
    places, owners = [hashes], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        places.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(places) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(places: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort((owners << TABLE_BITS) | places)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & ((1 << TABLE_BITS) - 1), keys >> TABLE_BITS


class FtrlModel:
    """Logistic regression trained one row at a time, with per-coordinate rates."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 10.0, l2: float = 0.01,
                 epochs: int = 6):
        self.rate, self.smooth, self.l1, self.l2, self.epochs = rate, smooth, l1, l2, epochs

    def fit(self, rows: list[np.ndarray], labels: np.ndarray) -> FtrlModel:
        """``rows`` hold the distinct feature places of each text."""
        pull = np.zeros(1 << TABLE_BITS)
        spread = np.zeros(1 << TABLE_BITS)

        def weights(at: np.ndarray) -> np.ndarray:
            far = np.abs(pull[at]) > self.l1
            return np.where(far, (np.sign(pull[at]) * self.l1 - pull[at])
                            / ((self.smooth + np.sqrt(spread[at])) / self.rate + self.l2), 0.0)

        base = (labels.sum() + 0.5) / (len(labels) + 1)
        self.start = float(np.log(base / (1 - base)))
        order = np.random.default_rng(7)
        for _ in range(self.epochs):
            for i in order.permutation(len(rows)):
                at = rows[i]
                weight = weights(at)
                error = 1 / (1 + np.exp(-self.start - weight.sum())) - labels[i]
                grown = spread[at] + error * error
                pull[at] += error - (np.sqrt(grown) - np.sqrt(spread[at])) / self.rate * weight
                spread[at] = grown
        final = weights(np.arange(1 << TABLE_BITS))
        self.places = np.flatnonzero(final)
        self.weights = final[self.places]
        return self

    def score(self, texts: FlatText) -> np.ndarray:
        places, owners = features(texts)
        known = np.zeros(1 << TABLE_BITS)
        known[self.places] = self.weights
        places, owners = _distinct(*(x[known[places] != 0] for x in (places, owners)))
        return 1 / (1 + np.exp(-self.start - np.bincount(owners, known[places], len(texts))))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    parts = []
    for piece in slices(texts):
        places, owners = _distinct(*features(piece))
        bounds = np.searchsorted(owners, np.arange(len(piece) + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(places, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def fit_toxicity(sample: DataFrame) -> FtrlModel:
    """Fit the model to ``(doc_id, text, label)`` rows; only hashed features reach the driver."""
    rows = sample.select("doc_id", "label", _features("text").alias("f")).toArrow().sort_by("doc_id")
    labels = rows["label"].to_numpy().astype(float)
    lists = [x.values.to_numpy(zero_copy_only=False) for x in rows["f"]]
    return FtrlModel().fit(lists, labels)


def toxicity_score(text: Column, model: FtrlModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.score(p) for p in slices(texts))]))

    return score_batch(text)


def document_toxicity(spark: SparkSession, folder: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document with a model learnt from at most ``sample_rows`` labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(training_sample(docs, read_table(spark, folder, "labels"), "toxic", sample_rows))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
