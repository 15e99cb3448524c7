"""Text quality as a generalised additive model with pairwise interactions.

A document is described by a few measures of its form (letters, symbols,
repetition, lines). Each measure has a table of scores over its bins, and some
pairs of measures have a table over both. Boosted shallow trees fill the tables
in turns, so a score is a sum of table entries and can be read off by a person.

An empty or null text has all measures at zero and is scored like any other.
Language, source and ids play no part.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.flat_text import LINE_FEED, FlatText, Words, mix, runs_hash, slices
from tidewater.llm.labelled import held_out, training_sample
from tidewater.sources import read_table

SAMPLE_ROWS = 20_000
REJECT_BELOW = 0.5

UPPER, LOWER, DIGIT, COMMON_MARK, SYMBOL, WIDE, BLANK = range(7)
BYTE_KIND = np.array([WIDE if b > 127 else UPPER if chr(b).isupper() else LOWER if chr(b).islower()
                      else DIGIT if chr(b).isdigit() else COMMON_MARK if chr(b) in ".,'" else
                      BLANK if chr(b).isspace() else SYMBOL for b in range(256)])

MEASURES = ("log_bytes", "upper", "digit", "common_mark", "symbol", "wide", "word_length",
            "long_words", "symbol_ends", "same_as_previous", "distinct_words", "distinct_pairs",
            "line_length", "distinct_lines")


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys)
    return np.bincount(owner[order][np.diff(keys[order], prepend=~keys[order[:1]]) != 0], minlength=texts)


def _per_text(flags: np.ndarray, words: Words) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.bounds])


def measure(texts: FlatText) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    count, sizes = len(texts), np.diff(texts.bounds)
    kinds = np.bincount(np.repeat(np.arange(count) * 7, sizes) + BYTE_KIND[texts.data],
                        minlength=7 * count).reshape(count, 7)
    words, lines = texts.words(), texts.words(LINE_FEED)
    hashes, owner, lengths = words.hashes(), words.owners(), words.ends - words.starts
    follows = owner[1:] == owner[:-1]
    n_words, n_lines = np.maximum(words.counts(), 1), np.maximum(lines.counts(), 1)
    n_pairs = np.maximum(words.counts() - 1, 1)
    n_bytes = np.maximum(sizes, 1)
    repeats = np.append(False, (hashes[1:] == hashes[:-1]) & follows)
    return np.stack([
        np.log1p(sizes), *(kinds[:, [UPPER, DIGIT, COMMON_MARK, SYMBOL, WIDE]] / n_bytes[:, None]).T,
        _per_text(lengths, words) / n_words, _per_text(lengths > 14, words) / n_words,
        _per_text(BYTE_KIND[texts.data[words.ends - 1]] == SYMBOL, words) / n_words,
        _per_text(repeats[:len(words)], words) / n_words,
        _distinct(hashes, owner, count) / n_words,
        _distinct(runs_hash(hashes, 2)[follows], owner[1:][follows], count) / n_pairs,
        _per_text(lines.ends - lines.starts, lines) / n_lines,
        _distinct(lines.hashes(), lines.owners(), count) / n_lines], axis=1)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a small regression tree over ordered bins."""
    if depth and len(slope) > 1:
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, left_weight) + _gain(slope.sum() - left, weight.sum() - left_weight)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1),
                                   _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the rows of a table, then the columns of each half; with its gain."""
    best, table = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        halves = [_tree(slope[part].sum(0), weight[part].sum(0), 1)
                  for part in (slice(None, cut), slice(cut, None))]
        gain = sum(float((slope[part].sum(0) * half).sum())
                   for part, half in zip((slice(None, cut), slice(cut, None)), halves))
        if gain > best:
            best, table = gain, np.repeat(halves, [cut, len(slope) - cut], axis=0)
    return best, table


class AdditiveModel:
    """Score tables per measure and per pair of measures."""

    def __init__(self, bins: int = 24, rounds: int = 150, pairs: int = 6, pair_rounds: int = 40,
                 rate: float = 0.15):
        self.bins, self.rounds, self.pairs, self.pair_rounds, self.rate = bins, rounds, pairs, pair_rounds, rate

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn from rows of measures; with no rows every score is one half."""
        width = values.shape[1]
        self.cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, self.bins + 1)[1:-1]))
                     if len(values) else np.empty(0) for f in range(width)]
        self.start = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        self.tables = [np.zeros(self.bins) for _ in range(width)]
        self.pair_tables = {}
        if not len(values):
            return self
        place = self._place(values)
        total = np.full(len(labels), self.start)

        def residual(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return (np.bincount(keys, labels - chance, size),
                    np.bincount(keys, chance * (1 - chance), size))

        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                step = self.rate * _tree(*residual(place[:, f], self.bins), depth=2)
                table += step
                total += step[place[:, f]]

        def pair_step(f: int, g: int) -> tuple[float, np.ndarray]:
            slope, weight = residual(place[:, f] * self.bins + place[:, g], self.bins ** 2)
            return _pair_tree(slope.reshape(self.bins, -1), weight.reshape(self.bins, -1))

        ranked = sorted(combinations(range(width), 2), key=lambda fg: -pair_step(*fg)[0])
        self.pair_tables = {fg: np.zeros((self.bins, self.bins)) for fg in ranked[:self.pairs]}
        for _ in range(self.pair_rounds):
            for (f, g), table in self.pair_tables.items():
                step = self.rate * pair_step(f, g)[1]
                table += step
                total += step[place[:, f], place[:, g]]
        return self

    def _place(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, values[:, f], side="right")
                         for f, cuts in enumerate(self.cuts)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of measures."""
        place = self._place(values)
        total = np.full(len(values), self.start)
        for f, table in enumerate(self.tables):
            total += table[place[:, f]]
        for (f, g), table in self.pair_tables.items():
            total += table[place[:, f], place[:, g]]
        return 1 / (1 + np.exp(-total))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [row for piece in slices(texts) for row in measure(piece)]
    return pa.array(rows, pa.list_(pa.float64()))


def fit_quality(sample: DataFrame) -> AdditiveModel:
    """Fit the model to ``(doc_id, text, label)`` rows; only their measures reach the driver."""
    rows = sample.select("doc_id", "label", _measures("text").alias("m")).toArrow().sort_by("doc_id")
    values = np.array(rows["m"].to_pylist(), dtype=float).reshape(-1, len(MEASURES))
    return AdditiveModel().fit(values, rows["label"].to_numpy().astype(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The chance, from 0 to 1, that a text is of good quality."""

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.score(measure(p)) for p in slices(texts))]))

    return score_batch(text)


def quality_model(spark: SparkSession, folder: str, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """The model learnt from at most ``sample_rows`` labelled documents of ``folder``."""
    return fit_quality(training_sample(read_table(spark, folder, "documents"),
                                       read_table(spark, folder, "labels"), "quality", sample_rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; ``predicted`` is 1 for those worth keeping."""
    model = quality_model(spark, folder)
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
