"""Quality rules: two plain rules, then an isolation forest over the rules' statistics.

Fixed limits per statistic miss texts that are odd in their combination. The
forest splits a sample of good documents at random; texts unlike them end up
alone after few splits. How short an average path may be is set from labelled
documents, so that few good ones are lost.

Words are separated by ASCII white space. A null text reads as empty: it has no
words, fails the first rule and isn't kept. Without labels only the two rules apply.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.flat_text import LINE_FEED, WHITE_SPACE, FlatText, Words, mix, runs_hash, slices
from tidewater.llm.labelled import training_sample
from tidewater.sources import read_table

SAMPLE_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
LOST_GOOD = 0.005

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARK = np.isin(np.arange(256), list(b"!?#*$%&|<>{}[]=_~^@\\"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value: does its text hold it more than once, and did it hold it before?"""
    keys = mix(hashes ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


def _repeated_lines(texts: FlatText) -> tuple[np.ndarray, Words]:
    lines = texts.words(LINE_FEED)
    inked = np.concatenate([[0], np.cumsum(~WHITE_SPACE[texts.data])])
    _, later = _repeats(lines.hashes(), lines.owners())
    return later & (inked[lines.ends] > inked[lines.starts]), lines


def rule_counts(texts: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``COUNTS`` per text, and the statistics that the forest reads."""
    words = texts.words()
    hashes, owner, data = words.hashes(), words.owners(), texts.data
    windows = runs_hash(hashes, WINDOW_WORDS)
    inside = owner[:len(windows)] == owner[len(words) - len(windows):]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[inside] = _repeats(windows[inside], owner[:len(windows)][inside])[0]
    edges = np.zeros(len(words) + 1, dtype=np.int64)  # each repeated window opens and closes a stretch
    edges[:len(windows)] += repeated
    edges[WINDOW_WORDS:WINDOW_WORDS + len(windows)] -= repeated
    covered = np.cumsum(edges)[:-1]
    again, lines = _repeated_lines(texts)
    n_words = words.counts()
    chars = _sums(~WHITE_SPACE[data] & NEW_CHARACTER[data], texts.bounds)
    counts = np.stack([n_words, chars, _sums(SYMBOL[data], texts.bounds), _sums(again, lines.bounds),
                       _sums(covered > 0, words.bounds)], axis=1).astype(np.int64)
    some, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    ended = MARK[data[words.ends - 1]] if len(words) else np.empty(0, dtype=bool)
    statistics = np.stack([
        np.log1p(n_words), chars / some, counts[:, 2] / letters, counts[:, 3] / np.maximum(lines.counts(), 1),
        counts[:, 4] / some, _sums(ended, words.bounds) / some, _sums(UPPER[data], texts.bounds) / letters,
        _sums(DIGIT[data], texts.bounds) / letters], axis=1)
    return counts, statistics


def fails_rules(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """The average number of splits that part a row from ``rows`` others."""
    rows = np.asarray(rows, dtype=float)
    return np.where(rows > 1, 2 * (np.log(np.maximum(rows - 1, 1)) + np.euler_gamma) - 2 * (rows - 1) / np.maximum(rows, 1), 0)


class IsolationForest:
    """Random split trees; ``score`` runs from 0 to 1 and is high for rows that few splits isolate."""

    def __init__(self, trees: int = 150, rows: int = 256, depth: int = 10, seed: int = 5):
        self.trees, self.rows, self.depth, self.seed = trees, rows, depth, seed

    def fit(self, values: np.ndarray) -> IsolationForest:
        draw = np.random.default_rng(self.seed)
        # Node i of a tree has the children 2i + 1 and 2i + 2.
        shape = (self.trees, 2 ** (self.depth + 1) - 1)
        self.feature, self.cut = np.full(shape, -1), np.zeros(shape)
        self.length = np.zeros(shape)
        for tree in range(self.trees):
            picked = values[draw.permutation(len(values))[:self.rows]]
            self._grow(tree, 0, 0, picked, draw)
        self.usual = float(_usual_depth(min(self.rows, max(len(values), 2))))
        return self

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, draw: np.random.Generator) -> None:
        self.length[tree, node] = depth + _usual_depth(len(rows))
        spread = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            return
        feature = draw.choice(spread)
        low, high = rows[:, feature].min(), rows[:, feature].max()
        # A little beyond the sample, so that values never seen there part from it.
        cut = draw.uniform(low - (high - low) / 2, high + (high - low) / 2)
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        for child, side in ((2 * node + 1, rows[:, feature] < cut), (2 * node + 2, rows[:, feature] >= cut)):
            self._grow(tree, child, depth + 1, rows[side], draw)

    def score(self, values: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(values)), np.arange(len(values))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.zeros(len(values), dtype=np.int64)
            for _ in range(self.depth):
                split = feature[node]
                node = np.where(split < 0, node, 2 * node + 1 + (values[rows, split] >= cut[node]))
            total += length[node]
        return 2.0 ** (-total / self.trees / self.usual)


class RuleFilter:
    """The two rules and the forest's limit; keeps everything that the rules pass until it is fitted."""

    def __init__(self):
        self.forest, self.limit = None, np.inf

    def fit(self, counts: np.ndarray, statistics: np.ndarray, labels: np.ndarray) -> RuleFilter:
        """Grow the forest from good documents, and set the limit that loses ``LOST_GOOD`` of them."""
        good = statistics[(labels == 1) & ~fails_rules(counts)]
        if len(good) > 1:
            self.forest = IsolationForest().fit(good)
            self.limit = float(np.quantile(self.forest.score(good), 1 - LOST_GOOD))
            self._check_against(statistics[(labels == 0) & ~fails_rules(counts)])
        return self

    def _check_against(self, poor: np.ndarray) -> None:
        """Without poor documents beyond it, the limit would only cost good ones."""
        if not len(poor) or (self.forest.score(poor) > self.limit).mean() <= LOST_GOOD:
            self.limit = np.inf

    def keeps(self, counts: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        passed = ~fails_rules(counts)
        if np.isfinite(self.limit):
            passed[passed] = self.forest.score(statistics[passed]) <= self.limit
        return passed


@F.arrow_udf(T.StructType([T.StructField("counts", T.ArrayType(T.LongType())),
                           T.StructField("statistics", T.ArrayType(T.DoubleType()))]))
def _measured(texts: pa.Array) -> pa.Array:
    rows = [{"counts": c, "statistics": s} for piece in slices(texts) for c, s in zip(*rule_counts(piece))]
    return pa.array(rows, pa.struct([("counts", pa.list_(pa.int64())), ("statistics", pa.list_(pa.float64()))]))


def fit_rules(sample: DataFrame) -> RuleFilter:
    """Fit to ``(doc_id, text, label)`` rows; only their statistics reach the driver."""
    rows = sample.select("doc_id", "label", _measured("text").alias("m")).orderBy("doc_id").collect()
    if not rows:
        return RuleFilter()
    return RuleFilter().fit(np.array([r.m.counts for r in rows]), np.array([r.m.statistics for r in rows], dtype=float),
                            np.array([r.label for r in rows]))


def rule_verdict(text: Column, rules: RuleFilter) -> Column:
    """``COUNTS``, ``base_failed`` and ``kept`` of a text, as one struct."""
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [(np.empty((0, len(COUNTS)), dtype=np.int64), np.empty(0, dtype=bool))]
        for piece in slices(texts):
            counts, statistics = rule_counts(piece)
            parts.append((counts, rules.keeps(counts, statistics)))
        counts, kept = (np.concatenate(part) for part in zip(*parts))
        return pa.StructArray.from_arrays([*[pa.array(c) for c in counts.T], pa.array(fails_rules(counts)), pa.array(kept)],
                                          names=[*COUNTS, "base_failed", "kept"])

    return judge(text)


def document_rules(spark: SparkSession, folder: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every document with rules fitted to at most ``sample_rows`` labelled ones."""
    docs = read_table(spark, folder, "documents")
    rules = fit_rules(training_sample(docs, read_table(spark, folder, "labels"), "quality", sample_rows))
    return docs.select("doc_id", rule_verdict(F.col("text"), rules).alias("v")).select("doc_id", "v.*")
